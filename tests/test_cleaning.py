"""Tests for table cleaning and report diffs, with pure-Python reference implementations."""

from collections import Counter

import pytest
from pantrylens.jobs import cleaning
from pantrylens.jobs.publishing import REPORTS
from pantrylens.operators.differences import diff_tables
from pantrylens.operators.geocoding import with_anchor_miles
from pantrylens.sources.schemas import COLUMNS
from pantrylens.sources.store import TableStore
from pantrylens.sources.tables import Tables
from pantrylens.specification import load_specification
from tests.support import (
    run_sql,
    assert_same_rows,
    make_event_row,
    create_dataframe,
    collect_rows,
    override_spark_conf,
    capture_task_metrics,
    write_source,
)

PLACE_AND_TAG_COLUMNS = (
    "_city",
    "_state",
    "city_name",
    "state_abbr",
    "tag_property",
    "tag_list",
)


def normalize_value(value):
    if isinstance(value, list):
        return [*map(normalize_value, value)]
    return value.strip(" ").upper() if isinstance(value, str) else value


def reference_clean_rows(table: str, rows: list[tuple]) -> list[tuple]:
    normalize_mask = [name.endswith(PLACE_AND_TAG_COLUMNS) for name in COLUMNS[table]]
    rows = [
        tuple(
            normalize_value(cell) if flag else cell
            for cell, flag in zip(row, normalize_mask)
        )
        for row in rows
    ]
    if table == "us_cities":
        return list({row[1:3]: row for row in sorted(rows, reverse=True)}.values())
    return list({repr(row): row for row in rows}.values())


def reference_counts(report: str, raw_source: str, cleaned_source: str) -> tuple:
    def normalize_row(row: tuple) -> tuple:
        return tuple(
            round(cell, 6) if isinstance(cell, float) else normalize_value(cell)
            for cell in row
        )

    results = [
        run_sql(source, load_specification(report))
        for source in (raw_source, cleaned_source)
    ]
    before, after = (Counter(map(normalize_row, rows)) for rows in results)
    unchanged, changed = (before & after).total(), 0
    if report in cleaning.REPORT_KEYS:
        changed = (
            len({row[0] for row in before} & {row[0] for row in after}) - unchanged
        )
    row_counts = before.total(), after.total()
    return (
        report,
        *row_counts,
        unchanged,
        changed,
        *[count - unchanged - changed for count in row_counts],
    )


def test_keyed_diff_ignores_case_padding_and_differences_within_tolerance(spark):
    before = [
        (1, "a", 1.0),
        (2, "b", 1.0),
        (3, None, None),
        (None, "n", 0.0),
        (5, "e", None),
    ]
    after = [
        (1, " A", 1.0000009),
        (2, "b", 1.000002),
        (3, None, None),
        (None, "n\t", 0.0),
    ]
    sides = [[*before, (6, "f", 0.0)], [*after, (5, "e", 0.0), (7, "g", 0.0)]]
    sides = [
        create_dataframe(spark, rows, "id long, key string, miles double")
        for rows in sides
    ]
    diff_df = diff_tables(*sides, ["id"])
    assert_same_rows(
        diff_df.selectExpr("change", "before.key AS was", "after.key", "copies"),
        [("changed", "b", "b", 1), ("changed", "n", "n\t", 1), ("changed", "e", "e", 1)]
        + [("removed", "f", None, 1), ("added", None, "g", 1)],
    )


def test_unkeyed_diff_matches_rows_one_to_one(spark):
    sides = [["a", "A ", "a", "b", None], ["a", "b", "B", "c", None]]
    diff_df = diff_tables(
        *[create_dataframe(spark, zip(side), "name string") for side in sides]
    )
    expected = [
        ("removed", "A ", None, 2),
        ("added", None, "B", 1),
        ("added", None, "c", 1),
    ]
    diff_df = diff_df.selectExpr("change", "before.name AS was", "after.name", "copies")
    assert_same_rows(diff_df, expected)


def test_cleaned_event_log_is_partitioned_by_session(spark, tmp_path):
    events = [make_event_row(i, f"s{i // 20}", "2024-01-03 12:00") for i in range(600)]
    source = write_source(tmp_path, website_activity=events + events[::7])
    cleaned_df = cleaning.clean_table(
        "website_activity", Tables(spark, source)["website_activity"]
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows_with_partition = collect_rows(
            cleaned_df.selectExpr("*", "spark_partition_id()")
        )
    assert_same_rows([row[:-1] for row in rows_with_partition], events)
    assert len({(row[1], row[-1]) for row in rows_with_partition}) == 30
    assert len({row[-1] for row in rows_with_partition}) > 1


def count_rows_read(task_metrics: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in task_metrics)


def test_deduplicates_event_log_with_nulls_and_duplicate_ids_in_one_scan(
    spark, tmp_path
):
    events = [
        make_event_row(1, "a", "2024-01-03"),
        make_event_row(1, "b", "2024-01-03"),
        (2, *[None] * 5),
    ]
    events_df = Tables(spark, write_source(tmp_path, website_activity=events * 2))[
        "website_activity"
    ]
    with capture_task_metrics(spark, tmp_path / "log") as task_metrics:
        assert_same_rows(cleaning.clean_table("website_activity", events_df), events)
    assert count_rows_read(task_metrics) == 2 * len(events)
    filtered_df = events_df.filter("event_id = 1")
    assert_same_rows(cleaning.clean_table("website_activity", filtered_df), events[:2])


@pytest.mark.parametrize("report", ["nearest_supplier", "preference_recommendation"])
def test_reports_built_for_diff_skip_global_sort(spark, messy, report):
    report_df = cleaning._build_unsorted_report(spark, report, messy)
    assert (
        "rangepartitioning"
        not in report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_cities_table_is_scanned_once_for_all_anchors_and_once_for_backup_suppliers(
    spark, tmp_path
):
    cities = [
        (0, "A", "X", 0.0, 0.0),
        (1, "A", "Y", 0.0, 1.0),
        (2, "A", None, 5.0, 5.0),
    ]
    cities += [(3, "B", "X", None, None), (4, "B", "X", 0.0, 0.0)]
    cities += [(i, None, "X", 1.0, 1.0) for i in range(5, 100)]
    suppliers = [(1, "one", "a", "x"), (2, "two", "a", "y")]
    tables = Tables(
        spark, write_source(tmp_path, us_cities=cities, supplier_info=suppliers)
    )
    source = {name: tables[name] for name in ("us_cities", "supplier_info")}
    point_df = create_dataframe(spark, [(0.0, 0.0)], "lat double, lon double")
    anchors = {"a": ("A", "X"), "b": ("B", "X")}
    with capture_task_metrics(spark, tmp_path / "log") as task_metrics:
        distance_rows = collect_rows(
            with_anchor_miles(point_df, source["us_cities"], anchors)
        )
        backup_rows = collect_rows(REPORTS["backup_supplier"](spark, source))
    assert_same_rows(distance_rows, [(0.0, 0.0, 0.0, None), (0.0, 0.0, 0.0, 0.0)])
    assert_same_rows(
        backup_rows, [(1, "one", "a, x", "a, y", 69), (2, "two", "a, y", "a, x", 69)]
    )
    assert count_rows_read(task_metrics) < 2.5 * len(cities)


@pytest.mark.parametrize(
    ("sides", "counts"),
    [
        ([[], []], (0, 0, 0, 0, 0, 0)),
        ([[], [None, None]], (0, 2, 0, 0, 0, 2)),
        ([["a", "a", "a", None], ["A", None, "b"]], (4, 3, 2, 0, 2, 1)),
    ],
)
def test_counts_differences_without_reading_cleaned_report(
    spark, tmp_path, sides, counts
):
    before_df, after_df = (
        create_dataframe(spark, zip(side), "name string") for side in sides
    )
    store = TableStore(spark, tmp_path)
    with store.transaction("compared") as transaction:
        transaction.replace("names_raw", before_df)
        transaction.replace("names_differences", diff_tables(before_df, after_df))
    assert_same_rows(cleaning._count_differences(store, "names"), [("names", *counts)])
