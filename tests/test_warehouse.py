"""Tests for catalog sources, column mappings, encoded arrays and files of uneven size or schema."""

import json
import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, to_json

from pantrylens import jobs, streaming
from pantrylens.cli import main
from pantrylens.jobs import importing
from pantrylens.plans import reports
from pantrylens.sources.schemas import COLUMNS, SchemaError
from pantrylens.sources.tables import Tables, Warehouse, read_table
from tests.support import (
    append_file,
    create_arrow_table,
    assert_matches_specification,
    assert_same_rows,
    compute_column_stats,
    make_event_row,
    create_dataframe,
    read_rows,
    collect_rows,
    sum_shuffle_writes,
    capture_task_metrics,
    write_source,
)


@pytest.fixture(scope="module")
def warehouse(spark, messy, tmp_path_factory) -> Warehouse:
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    spark.sql(f"CREATE DATABASE {warehouse_dir.name} LOCATION '{warehouse_dir}'")
    tables = Tables(spark, messy).open_all()
    tables["us_cities"] = tables["us_cities"].withColumnRenamed("lon", "long")
    tables["recipe"] = tables["recipe"].withColumns(
        {
            "ingredients": to_json("ingredients"),
            "tag_list": col("tag_list").cast("variant"),
        }
    )
    qualified_names = {table: f"{warehouse_dir.name}.raw_{table}" for table in tables}
    for table, df in tables.items():
        df.write.saveAsTable(qualified_names[table])
    return Warehouse(qualified_names, {"us_cities.lon": "long"})


@pytest.mark.parametrize(
    "name", ["nearest_supplier", "preference_recommendation", "recipe_nutrition"]
)
def test_cli_runs_reports_on_catalog_tables(spark, warehouse, messy, tmp_path, name):
    table_args = [
        f"--table={table}={qualified_name}"
        for table, qualified_name in warehouse.tables.items()
    ]
    main(
        [
            name,
            *table_args,
            "--column",
            "us_cities.lon=long",
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert_matches_specification(spark.read.parquet(f"{tmp_path}/report"), name, messy)


def test_stream_runs_on_catalog_tables(spark, warehouse, messy):
    views_df = streaming.stream_supplier_views(spark, warehouse)
    assert_matches_specification(views_df, "stream_supplier_views", messy)


def test_fingerprint_is_stable_only_for_plain_table_scans(spark, warehouse):
    source_dfs = {table: spark.table(name) for table, name in warehouse.tables.items()}
    filtered_dfs = source_dfs | {
        "recipe": source_dfs["recipe"].filter("recipe_id > 'r1'")
    }
    for source, is_stable in [
        (warehouse, True),
        (source_dfs, True),
        (filtered_dfs, False),
    ]:
        assert (
            Tables(spark, source).fingerprint() == Tables(spark, source).fingerprint()
        ) == is_stable


def test_resumed_import_loads_only_missing_tables(spark, warehouse, messy, tmp_path):
    database = f"imported_{uuid.uuid4().hex}"
    source_dfs = Tables(spark, warehouse).open_all()
    # Synthetic case: a truncated JSON array.
    malformed_dfs = source_dfs | {
        "recipe": source_dfs["recipe"].withColumn("tag_list", lit('["easy"'))
    }
    with pytest.raises(PySparkException, match="Unreadable list in recipe.tag_list"):
        jobs.import_tables(spark, malformed_dfs, tmp_path, into=database)
    assert not spark.catalog.tableExists(f"{database}.recipe")
    initial_files = spark.table(f"{database}.us_cities").inputFiles()

    for _ in range(2):
        stats_df = jobs.import_tables(spark, warehouse, tmp_path, into=database)
        assert_same_rows(stats_df, compute_column_stats(messy))
    assert spark.table(f"{database}.us_cities").inputFiles() == initial_files
    for table, columns in COLUMNS.items():
        assert spark.table(f"{database}.{table}").dtypes == list(columns.items())
        imported_df = read_table(spark, Warehouse(database=database), table)
        assert_same_rows(imported_df, read_rows(messy, table))


def test_column_stats_for_large_file_are_split_across_tasks(
    spark, empty, tmp_path, monkeypatch
):
    monkeypatch.setattr(importing, "BYTES_PER_TASK", 128 << 10, raising=False)
    source_dfs = Tables(spark, empty).open_all()
    original_conf = spark.conf.getAll
    row_count = 400_000
    source_dfs["customer_survey"] = spark.range(row_count, numPartitions=1).selectExpr(
        "id AS customer_id", "id % 7 AS tag_id", "true AS is_active"
    )
    with capture_task_metrics(spark, tmp_path / "log") as tasks:
        stats_df = jobs.import_tables(spark, source_dfs)
        survey_stats = collect_rows(stats_df.filter("table_name = 'customer_survey'"))
    assert sorted(row[5] for row in survey_stats) == [1, 7, row_count]
    shuffle_map_tasks = [
        task for task in tasks if sum_shuffle_writes([task], "Records")
    ]
    assert (
        max(task["Input Metrics"]["Records Read"] for task in shuffle_map_tasks)
        < row_count / 4
    )
    # Frequent values are partially aggregated before the shuffle, so they cannot skew one task.
    assert sum_shuffle_writes(tasks, "Records") < 1.01 * row_count
    assert stats_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_column_stats_are_exact_for_nulls_duplicates_and_empty_tables(spark, tmp_path):
    # The first timestamp does not exist in the session time zone (daylight saving gap).
    timestamps = [
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 3),
        datetime(2024, 3, 10, 3, 0, 0, 1),
    ]
    source = write_source(
        tmp_path,
        website_activity=[
            (0, "", None, ts, None, ts) for ts in [*timestamps, None] * 2
        ],
        us_cities=[(1, "é", None, 0.0, None), (1, "É", None, -0.0, 1.5), (None,) * 5],
        recipe=[
            ("r", None, [], [None]),
            ("r", "", None, ["a", None, "a"]),
            (None, "a", [""], []),
        ],
    )
    assert_same_rows(jobs.import_tables(spark, source), compute_column_stats(source))


def test_json_arrays_round_trip_and_invalid_values_raise(spark):
    def decode_ingredients(*json_strings):
        rows = [("r", None, None, text) for text in json_strings]
        schema = (
            "recipe_id string, recipe_name string, tag_list string, ingredients string"
        )
        recipes_df = read_table(
            spark, {"recipe": create_dataframe(spark, rows, schema)}, "recipe"
        )
        return [row[-1] for row in collect_rows(recipes_df)]

    arrays = [None, [], [None], ['"a"', " b\\", "é\n", "", "null"]]
    assert decode_ingredients(None, *map(json.dumps, arrays)) == [None, *arrays]
    # Synthetic cases: strings that are not valid JSON arrays.
    for text in ("", "salt", '{"a": 1}', '["a"] and more', '"a"'):
        with pytest.raises(
            PySparkException, match="Unreadable list in recipe.ingredients"
        ):
            decode_ingredients(text)


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_session_report,
        jobs.validate_sources,
        streaming.stream_session_upsert,
    ],
)
def test_schema_error_identifies_file_with_missing_column(spark, tmp_path, query):
    source = write_source(
        tmp_path / "a b", website_activity=[make_event_row(1, "a", "2024-01-01")]
    )
    incomplete_table = create_arrow_table(
        "website_activity", [make_event_row(2, "b", "2024-01-01")]
    ).drop("session_id")
    pq.write_table(
        incomplete_table, f"{source}/website_activity.parquet/part-0001.parquet"
    )
    append_file(source, "website_activity", [make_event_row(3, "c", "2024-01-01")])
    with pytest.raises(
        SchemaError, match="column session_id is missing in .*part-0001"
    ):
        query(spark, source)
