"""Test per-file schema drift in directories, catalog tables and storage only Spark can read."""

import uuid
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pantrylens import jobs
from pantrylens.plans import reports
from pantrylens.sources.footers import FileScan
from pantrylens.sources.schemas import COLUMNS, SchemaError
from pantrylens.sources.store import TableStore
from pantrylens.sources.tables import Warehouse, read_table
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_event_row,
    mount_spark_only_path,
    collect_rows,
)

EVENT_LOG_TABLE = "website_activity"


def write_files(directory: Path, *tables: pa.Table) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    for index, table in enumerate(tables, len(list(directory.iterdir()))):
        pq.write_table(table, directory / f"part-{index:04d}.parquet")


def register_catalog_table(
    spark, table: str, location, file_format: str = "parquet", by: str = ""
) -> Warehouse:
    name = f"t{uuid.uuid4().hex}"
    columns = ", ".join(map(" ".join, COLUMNS[table].items()))
    table_ddl = f"({columns}) USING {file_format}" + f" PARTITIONED BY ({by})" * bool(
        by
    )
    spark.sql(f"CREATE TABLE {name} {table_ddl} LOCATION '{location}'")
    if by:
        spark.catalog.recoverPartitions(name)
    return Warehouse({table: name})


def count_jobs(spark, action, *args) -> int:
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action(*args)
    return scheduler.numTotalJobs() - jobs_before


def create_tags_table(*ids: int) -> pa.Table:
    return create_arrow_table(
        "recipe_tags", [(tag_id, f"tag {tag_id}") for tag_id in ids]
    )


@pytest.mark.parametrize("remote", [False, True])
def test_schema_validation_is_cached_and_job_count_is_independent_of_file_count(
    spark, tmp_path, remote
):
    job_counts = []
    for num_files in (40, 160):
        write_files(
            tmp_path / str(num_files) / "recipe_tags.parquet",
            *map(create_tags_table, range(num_files)),
        )
        source = f"{mount_spark_only_path(spark, tmp_path) if remote else tmp_path}/{num_files}"
        job_counts.append(count_jobs(spark, read_table, spark, source, "recipe_tags"))
    assert job_counts[0] == job_counts[1] <= 10
    assert count_jobs(spark, read_table, spark, source, "recipe_tags") == 1

    write_files(
        tmp_path / "160" / "recipe_tags.parquet",
        create_tags_table(1).drop("tag_property"),
    )
    with pytest.raises(
        SchemaError, match="column tag_property is missing in .*part-0160"
    ):
        read_table(spark, source, "recipe_tags")


def test_spark_reader_detects_missing_columns_of_any_type_without_false_positives(
    spark, tmp_path
):
    select_list = """-9223372036854775783L AS a, 0D AS b, false AS c, '\U0010fffd' AS d,
        localtimestamp() AS e, array('x') AS f"""
    complete_df = spark.sql(f"SELECT {select_list}")
    complete_df.union(spark.sql(f"SELECT {', '.join(['NULL'] * 6)}")).write.parquet(
        f"{tmp_path}/t/sound"
    )
    complete_df.select(*"abc").write.parquet(f"{tmp_path}/t/first")
    complete_df.select(*"def").write.parquet(f"{tmp_path}/t/second")
    reader = spark.read.schema(complete_df.schema).option("recursiveFileLookup", True)
    scan = FileScan.of(reader.parquet(f"{mount_spark_only_path(spark, tmp_path)}/t"))
    missing_columns = [
        (name, file.split("/")[-2])
        for name, file in scan.first_lacking(scan.rows.schema)
    ]
    assert missing_columns == [
        (name, "second" if name in "abc" else "first") for name in "abcdef"
    ]


def test_validates_remote_table_with_variant_columns(spark, tmp_path):
    recipes_df = spark.sql(
        """SELECT 'r' AS recipe_id, 'pie' AS recipe_name, array('x') AS tag_list,
        parse_json('["egg"]') AS ingredients"""
    )
    recipes_df.write.parquet(f"{tmp_path}/recipe.parquet/part=1")
    recipes_df.drop("ingredients").write.parquet(f"{tmp_path}/recipe.parquet/part=2")
    with pytest.raises(SchemaError, match="column ingredients is missing in .*part=2"):
        read_table(spark, mount_spark_only_path(spark, tmp_path), "recipe")


def test_remote_type_mismatch_error_names_file_and_column(spark, tmp_path):
    mistyped_table = create_tags_table(2).set_column(0, "tag_id", pa.array(["2"]))
    write_files(tmp_path / "recipe_tags.parquet", create_tags_table(1), mistyped_table)
    with pytest.raises(SchemaError, match="part-0001.*tag_id"):
        read_table(spark, mount_spark_only_path(spark, tmp_path), "recipe_tags")


@pytest.mark.parametrize("remote", [False, True])
def test_report_fails_when_catalog_table_file_is_missing_a_column(
    spark, tmp_path, remote
):
    events = create_arrow_table(EVENT_LOG_TABLE, [make_event_row(1, "a", "2024-01-01")])
    write_files(tmp_path / "log" / "part=1", events)
    write_files(tmp_path / "elsewhere", events.drop("session_id"))
    root = mount_spark_only_path(spark, tmp_path) if remote else tmp_path
    source = register_catalog_table(
        spark, EVENT_LOG_TABLE, f"{root}/log", by="part int"
    )
    assert read_table(spark, source, EVENT_LOG_TABLE).count() == 1
    assert (
        read_table(
            spark,
            register_catalog_table(spark, EVENT_LOG_TABLE, f"{root}/not-yet"),
            EVENT_LOG_TABLE,
        ).count()
        == 0
    )

    spark.sql(
        f"ALTER TABLE {source.name(EVENT_LOG_TABLE)} ADD PARTITION (part=2) LOCATION '{root}/elsewhere'"
    )
    with pytest.raises(
        SchemaError, match="column session_id is missing in .*elsewhere/part-0000"
    ):
        reports.daily_session_report(spark, source)


def test_validates_orc_file_schemas(spark, tmp_path):
    for table in (create_tags_table(1), create_tags_table(2).drop("tag_id")):
        spark.createDataFrame(table).write.orc(str(tmp_path), mode="append")
    with pytest.raises(SchemaError, match="column tag_id is missing in .*orc"):
        read_table(
            spark,
            register_catalog_table(spark, "recipe_tags", tmp_path, "orc"),
            "recipe_tags",
        )


@pytest.mark.parametrize("remote", [False, True])
def test_audit_loads_valid_files_and_quarantines_entire_invalid_files(
    spark, tmp_path, remote
):
    rows = [
        make_event_row(i, None if i == 2 else "s", "2024-01-01", customer=i)
        for i in range(7)
    ]
    tables = [create_arrow_table(EVENT_LOG_TABLE, [row] * 2) for row in rows]
    source_dir = tmp_path / "a log"
    target_dir = tmp_path / "target"
    mistyped_table = tables[4].set_column(2, "customer_id", pa.array(["004", "n/a"]))
    tz_aware_table = tables[5].set_column(
        5, "received_at", tables[5][5].cast(pa.timestamp("us", "UTC"))
    )
    extra_column_table = (
        tables[1]
        .append_column("referrer", pa.array(["x", None]))
        .select(range(6, -1, -1))
    )
    write_files(
        source_dir / "day=2024-01-01" / "site=a%2Fb +c",
        tables[0],
        extra_column_table,
        tables[2],
    )
    write_files(
        source_dir / "day=2024-01-02" / "site=x",
        tables[3].drop("session_id"),
        mistyped_table,
        tables[6],
    )
    write_files(
        source_dir / "day=__HIVE_DEFAULT_PARTITION__" / "site=x", tz_aware_table
    )
    original_contents = {
        file: file.read_bytes() for file in source_dir.rglob("*.parquet")
    }
    root = mount_spark_only_path(spark, tmp_path) if remote else tmp_path
    source = register_catalog_table(
        spark, EVENT_LOG_TABLE, f"{root}/a log", by="day date, site string"
    )

    for _ in range(1 if remote else 2):
        summary_df = jobs.audit_files(spark, source, target_dir, table=EVENT_LOG_TABLE)
    assert_same_rows(
        summary_df.select(*summary_df.columns[:-1], "nulls.session_id"),
        [
            (date(2024, 1, 1), "a/b +c", [], [], ["referrer"], 6, 0, 2),
            (date(2024, 1, 2), "x", ["session_id"], ["customer_id"], [], 2, 4, 0),
            (None, "x", [], ["received_at"], [], 0, 2, 0),
        ],
    )
    store = TableStore(spark, target_dir)
    loaded_df = store.read(EVENT_LOG_TABLE).drop("day", "site")
    assert loaded_df.dtypes == list(COLUMNS[EVENT_LOG_TABLE].items())
    assert_same_rows(loaded_df, [rows[i] for i in (0, 1, 2, 6)] * 2)

    findings_df = store.read(f"{EVENT_LOG_TABLE}_findings")
    quarantine_df = store.read(f"{EVENT_LOG_TABLE}_quarantine")
    finding = findings_df.filter(
        "array_contains(mistyped_columns, 'customer_id')"
    ).first()
    assert findings_df.count() == 3 and "customer_id:string" in finding.columns
    mistyped_rows_df = quarantine_df.filter(quarantine_df.file == finding.file).select(
        f"{finding.layout}.*"
    )
    assert finding.file.endswith("site=x/part-0001.parquet")
    assert (
        mistyped_rows_df.drop("day", "site").toArrow().to_pylist()
        == mistyped_table.to_pylist()
    )
    assert original_contents == {
        file: file.read_bytes() for file in source_dir.rglob("*.parquet")
    }


def test_audit_accepts_directory_sources_and_rejects_views(spark, tmp_path):
    write_files(
        tmp_path / "recipe_tags.parquet",
        create_tags_table(1).drop("tag_property"),
        create_tags_table(2, 3),
    )
    summary_df = jobs.audit_files(spark, tmp_path, table="recipe_tags")
    assert collect_rows(summary_df) == [
        (["tag_property"], [], [], 2, 1, {"tag_id": 0, "tag_property": 0})
    ]
    with pytest.raises(SchemaError, match="not a plain table"):
        jobs.audit_files(spark, {EVENT_LOG_TABLE: spark.range(1)})
