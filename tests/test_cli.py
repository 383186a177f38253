import os
import subprocess
import sys
from pathlib import Path

import pytest

import pantrylens
from pantrylens.cli import QUERIES, main
from tests.support import run_sql, assert_same_rows


@pytest.mark.parametrize("names", ['["pie"]', "pie"])
def test_report_accepts_parameters_and_writes_output(spark, messy, tmp_path, names):
    output_path = str(tmp_path / "report")
    main(
        [
            "recipe_nutrition",
            "--source",
            messy,
            "--set",
            f"names={names}",
            "--output",
            output_path,
        ]
    )
    expected = run_sql(messy, "FROM named_totals WHERE recipe_name = 'pie'")
    assert expected
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_job_writes_tables_to_target_directory(spark, messy, tmp_path, capsys):
    main(["load_activity", "--source", messy, "--target", str(tmp_path), "--rows", "1"])
    assert "reject_reason" in capsys.readouterr().out
    assert (tmp_path / "quarantine").is_dir()


def test_rejects_unknown_parameter(messy, capsys):
    with pytest.raises(SystemExit):
        main(["backup_supplier", "--source", messy, "--set", "radius=3"])
    assert "not ['radius']" in capsys.readouterr().err


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["recipe_per_tag", "--source", str(tmp_path)])
    assert "recipe.parquet" in capsys.readouterr().err


def test_first_query_ships_package_to_workers_that_lack_it(messy, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(pantrylens.__file__).parent.parent)!r})
from pantrylens.cli import main
from pantrylens.session import build_session
build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
main(["delivery_rounds", "--source", {messy!r}])
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    stdout = subprocess.check_output(
        command, cwd=tmp_path, env=env, text=True, timeout=600
    )
    assert "round_miles" in stdout and len(stdout.splitlines()) > 6


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
