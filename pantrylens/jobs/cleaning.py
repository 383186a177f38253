"""Clean the source tables and measure the impact on the standard reports."""

import inspect
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, transform

from pantrylens.functions.text import normalize_key
from pantrylens.functions.timestamps import time_bucket
from pantrylens.jobs.publishing import (
    REPORTS,
    compute_build_fingerprint,
    run_missing_steps,
)
from pantrylens.operators.differences import ADDED, CHANGED, REMOVED, diff_tables
from pantrylens.operators.geocoding import PLACE_KEYS
from pantrylens.operators.relational import deduplicate_by_key, total
from pantrylens.session import shuffle_partitions, run_concurrently
from pantrylens.sources.footers import FileScan
from pantrylens.sources.store import TableStore, Transaction
from pantrylens.sources.tables import Folder, Source, Tables

# String columns to trim and uppercase. The elements of recipe.tag_list are also normalized.
TEXT_COLUMNS_TO_CLEAN = {
    "customer_address": ("customer_city", "customer_state"),
    "supplier_info": ("supplier_city", "supplier_state"),
    "us_cities": PLACE_KEYS,
    "recipe_tags": ("tag_property",),
}

# Primary key of each report. The other two reports have no key and may contain duplicate rows.
REPORT_KEYS = {
    "nearest_supplier": ["customer_id"],
    "preference_recommendation": ["customer_id"],
    "recipe_nutrition": ["recipe_name"],
    "daily_session_report": ["activity_date"],
}

# Target task size for cleaning the event log: bytes on disk for plain file scans, otherwise rows.
LOG_BYTES_PER_TASK = 8 << 20
EVENTS_PER_TASK = 500_000


def clean_and_compare_reports(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Clean the sources, run each report on raw and cleaned data, and count the differences.

    Cleaned tables are stored under their original names, and the sources are not modified. Each
    report is stored as ``<report>_raw`` and ``<report>_cleaned``. ``<report>_differences`` holds
    the changed, removed and added rows with their before and after values. The comparison ignores
    case, leading and trailing spaces, floating-point differences within 1e-6, and row order, so
    reports are stored unsorted. A rerun on the same files skips completed steps.
    """
    tables = Tables(spark, source)
    raw_tables = tables.open_all()
    store = TableStore(spark, target)
    fingerprint = compute_build_fingerprint(tables)

    def write_cleaned_table(table: str, transaction: Transaction) -> None:
        transaction.replace(table, clean_table(table, raw_tables[table]))

    run_missing_steps(store, fingerprint, raw_tables, write_cleaned_table)
    cleaned_tables = {table: store.read(table) for table in raw_tables}

    def write_report_diff(diff_table: str, transaction: Transaction) -> None:
        report = diff_table.removesuffix("_differences")
        before_df, after_df = run_concurrently(
            spark,
            lambda: transaction.replace(
                f"{report}_raw", _build_unsorted_report(spark, report, raw_tables)
            ),
            lambda: transaction.replace(
                f"{report}_cleaned",
                _build_unsorted_report(spark, report, cleaned_tables),
            ),
        )
        keys = REPORT_KEYS.get(report, ())
        transaction.replace(diff_table, diff_tables(before_df, after_df, keys))

    run_missing_steps(
        store,
        fingerprint,
        [f"{report}_differences" for report in REPORTS],
        write_report_diff,
    )
    return reduce(
        DataFrame.union, [_count_differences(store, report) for report in REPORTS]
    )


def clean_table(table: str, df: DataFrame) -> DataFrame:
    """Normalize locations and tags and deduplicate a source table. This operation is idempotent.

    ``us_cities`` keeps the smallest ID per city and state, treating nulls as equal.
    """
    if table in TEXT_COLUMNS_TO_CLEAN:
        df = df.withColumns(
            {name: normalize_key(name) for name in TEXT_COLUMNS_TO_CLEAN[table]}
        )
    if table == "recipe":
        df = df.withColumn(
            "tag_list", transform("tag_list", lambda tag: normalize_key(tag))
        )
    if table == "us_cities":
        return deduplicate_by_key(df, PLACE_KEYS, "city_id", count="entries").select(
            *df.columns
        )
    if table == "website_activity":
        return _deduplicate_events(df)
    return df.distinct()


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate the event log, partitioning by session and hour.

    Hash partitioning on all columns would spread each session across every file, preventing
    downstream readers from partially aggregating it before their shuffle.
    """
    scan = FileScan.of(events_df)
    estimated_partitions = (
        math.ceil(scan.size() / LOG_BYTES_PER_TASK)
        if scan
        else events_df.count() // EVENTS_PER_TASK
    )
    num_partitions = max(
        shuffle_partitions(events_df.sparkSession), estimated_partitions
    )
    hourly_df = events_df.withColumn("_hour", time_bucket("received_at", 60 * 60))
    return (
        hourly_df.repartition(num_partitions, "session_id", "_hour")
        .distinct()
        .drop("_hour")
    )


def _build_unsorted_report(
    spark: SparkSession, report: str, source: Source
) -> DataFrame:
    """Build a report without sorting, since sampling for a sort would run the final joins twice."""
    query = REPORTS[report]
    if "ordered" in inspect.signature(query).parameters:
        return query(spark, source, ordered=False)
    return query(spark, source)


def _count_differences(store: TableStore, report: str) -> DataFrame:
    """Count rows by change type, deriving the cleaned report's row count to avoid rescanning it."""
    raw_df = store.read(f"{report}_raw").select(lit("raw"), lit(1))
    combined_df = store.read(f"{report}_differences")["change", "copies"].union(raw_df)
    before, changed, removed, added = (
        total("copies", col("change") == change_type)
        for change_type in ("raw", CHANGED, REMOVED, ADDED)
    )
    return combined_df.agg(
        lit(report).alias("report"),
        before.alias("rows_before"),
        (before - removed + added).alias("rows_after"),
        (before - changed - removed).alias("rows_unchanged"),
        changed.alias("rows_changed"),
        removed.alias("rows_removed"),
        added.alias("rows_added"),
    )
