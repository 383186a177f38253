"""Incrementally refresh the daily session report without reprocessing the full event log.

The report is backed by daily totals and by partitioned tables of parsed events, session markers and
recipe view counts. Each load retracts the affected sessions' previous contributions from the totals
and adds their updated contributions, reading only the partitions it needs.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from pantrylens.functions.payload import (
    PAYLOAD_COLUMN,
    SEARCH_EVENT,
    VIEW_EVENT,
    may_contain_any,
    with_payload_fields,
)
from pantrylens.functions.timestamps import seconds_between, week_start
from pantrylens.jobs.state import SessionState, increment_counts, read_date_ranges
from pantrylens.operators.relational import collapse_duplicates
from pantrylens.operators.sessions import (
    funnel_gaps,
    funnel_spans,
    top_item_from_counts,
    marker_merge_aggregates,
    session_markers,
)
from pantrylens.plans.entities import EVENT_COLUMNS
from pantrylens.session import run_concurrently
from pantrylens.sources.store import Partitions, TableStore, Transaction
from pantrylens.sources.tables import Folder, Source, read_table

REPORT_TABLE = "daily_session_report"
_EVENTS_TABLE = "report_events"
_SESSIONS_TABLE = "report_sessions"
_TOTALS_TABLE = "report_totals"
_VIEWS_TABLE = "report_views"

_SUM_COLUMNS = ("sessions", "seconds", "gap_sessions", "gaps")


def refresh_daily_report(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Merge the log into the stored daily session report, one load per week of ``received_at``.

    New rows are staged by load first, so the log is parsed once however many loads are pending. A
    rerun resumes from the first incomplete load. Changes to a week are detected by its row count
    and event ID checksum. If a week is redelivered with different rows, those not yet loaded are
    staged as an additional load.
    """
    store = TableStore(spark, target)
    _stage_new_rows(read_table(spark, source, "website_activity"), store)
    events_df = store.read(_EVENTS_TABLE)
    load_col = col("load")
    for load_id in range(
        store.progress("merged") or 0, store.progress("staged")["loads"]
    ):
        date_partitions = store.partitions_within(_EVENTS_TABLE, f"load={load_id}")
        with store.transaction("merged", load_id + 1) as transaction:
            _merge_new_events(
                events_df.filter(load_col == load_id),
                date_partitions,
                load_col < load_id,
                store,
                transaction,
            )
    return store.read(REPORT_TABLE)


def merge_batch(rows: DataFrame, store: TableStore, transaction: Transaction) -> None:
    """Append a batch of log rows and merge it into the report. Rows may arrive arbitrarily late."""
    new_events_df = transaction.append(
        _EVENTS_TABLE, _parse_events(rows), partition_by=["activity_date"]
    )
    _merge_new_events(
        new_events_df,
        transaction.added_partitions(_EVENTS_TABLE),
        lit(True),
        store,
        transaction,
    )


def _parse_events(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert rows to events with ``copies = 1``, parsing only possible search or view payloads."""
    log_df = log_df.withColumn(
        PAYLOAD_COLUMN,
        when(may_contain_any(SEARCH_EVENT, VIEW_EVENT), col(PAYLOAD_COLUMN)),
    )
    events_df = with_payload_fields(log_df, "event", "recipe_id").select(
        *EVENT_COLUMNS, "event", "recipe_id", *extra_columns
    )
    return events_df.selectExpr(
        "*", "1L AS copies", "to_date(event_timestamp) AS activity_date"
    )


def _stage_new_rows(log_df: DataFrame, store: TableStore) -> None:
    """Append rows not staged by a previous run, assigning one ``load`` number per week."""
    checkpoint = store.progress("staged") or {"loads": 0, "rows": {}}
    log_df = log_df.withColumn("week", week_start("received_at").cast("string"))
    week_col = col("week")
    checksum = F.sum(xxhash64("event_id").cast("decimal(38, 0)"))
    fingerprints = dict(
        log_df.groupBy(week_col).agg(concat_ws("/", count("*"), checksum)).collect()
    )
    pending_weeks = sorted(
        week
        for week in fingerprints
        if fingerprints[week] != checkpoint["rows"].get(week)
    )
    if _EVENTS_TABLE in store and not pending_weeks:
        return

    events_df = _parse_events(log_df.filter(week_col.isin(pending_weeks)), "week")
    if checkpoint["rows"].keys() & pending_weeks:
        events_df = _exclude_stored_events(
            events_df, store.read(_EVENTS_TABLE).filter(week_col.isin(pending_weeks))
        )
    load_id = (
        checkpoint["loads"]
        + array_position(lit(pending_weeks).cast("array<string>"), week_col)
        - 1
    )
    # Record one load even for an empty log so that the report table is created.
    new_checkpoint = {
        "loads": checkpoint["loads"] + max(len(pending_weeks), 1),
        "rows": checkpoint["rows"] | fingerprints,
    }
    with store.transaction("staged", new_checkpoint) as transaction:
        transaction.append(
            _EVENTS_TABLE,
            events_df.withColumn("load", load_id),
            ["load", "activity_date"],
        )


def _exclude_stored_events(events_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Subtract already stored copies from each event's count and drop events with none left."""
    stored_counts_df = stored_df.groupBy("event_id").agg(F.sum("copies").alias("taken"))
    return (
        collapse_duplicates(events_df.drop("copies"))
        .join(stored_counts_df, "event_id", "left")
        .withColumn("copies", col("copies") - zeroifnull("taken"))
        .filter("copies > 0")
        .select(*events_df.columns)
    )


def _merge_new_events(
    new_events_df: DataFrame,
    date_partitions: Partitions,
    is_merged: Column,
    store: TableStore,
    transaction: Transaction,
) -> None:
    """Merge ``new_events_df`` into the session markers, daily totals and report.

    ``is_merged`` selects the stored events that those tables already include. The new events fall
    within ``date_partitions`` and are scanned three times: for markers, views and funnel steps.
    """
    session_state = SessionState(store, _SESSIONS_TABLE)
    new_views = _filter_dated_views(new_events_df).groupBy("activity_date", "recipe_id")
    new_views = new_views.agg(F.sum("copies").alias("count"))

    def merge_markers() -> tuple[DataFrame | None, DataFrame]:
        new_markers_df = session_markers(new_events_df)
        if _SESSIONS_TABLE in store:
            # Materialize the markers so the lookup reads one row per session, not every event.
            new_markers_df = transaction.scratch.save(new_markers_df, "marks")
        stored_df = session_state.touched_by(new_markers_df, transaction)
        return stored_df, session_state.merge(
            transaction, stored_df, new_markers_df, *marker_merge_aggregates()
        )

    def update_view_counts() -> DataFrame:
        return increment_counts(
            store,
            transaction,
            _VIEWS_TABLE,
            new_views,
            "activity_date",
            ["recipe_id"],
            date_partitions,
        )

    (before_df, after_df), view_counts_df = run_concurrently(
        store.spark, merge_markers, update_view_counts
    )

    def write_report() -> None:
        contributions = [
            *_compute_session_contributions(after_df, 1),
            _steps(_get_dated_spans(after_df), new_events_df),
            _get_daily_top_recipes(view_counts_df),
        ]
        if before_df is not None:
            spans_df = transaction.scratch.save(
                _get_revised_spans(before_df, after_df), "spans"
            )
            old_events_df = read_date_ranges(
                store, _EVENTS_TABLE, _get_span_date_ranges(spans_df)
            ).filter(is_merged)
            contributions += [
                store.read(_TOTALS_TABLE),
                *_compute_session_contributions(before_df, -1),
                _steps(spans_df, old_events_df),
            ]
        transaction.replace(
            REPORT_TABLE,
            _build_report(
                transaction.replace(
                    _TOTALS_TABLE, _aggregate_daily_totals(contributions)
                )
            ),
        )

    run_concurrently(
        store.spark,
        write_report,
        lambda: session_state.replace(transaction, before_df, after_df),
    )


def _get_revised_spans(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the previous and updated spans of resumed sessions, the only ones with prior events.

    Previous spans have their ``direction`` negated, so a single pass over the prior events both
    retracts the old step counts and adds the updated ones.
    """
    resumed_df = after_df.join(before_df.select("session_id"), "session_id", "semi")
    retractions_df = _get_dated_spans(before_df).withColumn(
        "direction", -col("direction")
    )
    return retractions_df.unionByName(_get_dated_spans(resumed_df))


def _get_span_date_ranges(spans_df: DataFrame) -> DataFrame:
    """Return the date range of each funnel span, plus a null range if a span ends undated."""
    date_ranges_df = spans_df.selectExpr("to_date(span_start)", "to_date(span_end)")
    return date_ranges_df.union(
        spans_df.filter("later.undated").selectExpr("NULL", "NULL")
    )


def _compute_session_contributions(markers_df: DataFrame, sign: int) -> list[DataFrame]:
    """Return each session's signed contributions to its start date and first-view date totals."""
    durations_df = markers_df.select(
        to_date("session_start").alias("activity_date"),
        lit(sign).cast("long").alias("sessions"),
        (sign * seconds_between("session_start", "session_end")).alias("seconds"),
    )
    # Steps with the same timestamp and ID cannot be ordered, so their gap is undefined.
    spans_df = _get_dated_spans(markers_df).filter("earlier < later")
    return [
        durations_df,
        spans_df.selectExpr("gap_date AS activity_date", f"{sign}L AS gap_sessions"),
    ]


def _steps(spans_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the gap contributions of events within spans, keyed by session first-view date."""
    return funnel_gaps(spans_df, events_df).selectExpr(
        "gap_date AS activity_date", "gap AS gaps"
    )


def _get_daily_top_recipes(view_counts_df: DataFrame) -> DataFrame:
    """Return each day's most viewed recipe as a struct that sorts higher view counts first."""
    return top_item_from_counts(
        view_counts_df, "activity_date", "recipe_id"
    ).selectExpr(
        "activity_date",
        "struct(-count AS deficit, recipe_id IS NULL AS unnamed, recipe_id) AS leader",
    )


def _get_dated_spans(markers_df: DataFrame) -> DataFrame:
    return funnel_spans(markers_df).filter("gap_date IS NOT NULL")


def _filter_dated_views(events_df: DataFrame) -> DataFrame:
    return events_df.filter((col("event") == VIEW_EVENT) & isnotnull("activity_date"))


def _aggregate_daily_totals(contributions: list[DataFrame]) -> DataFrame:
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), contributions
    )
    sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return combined_df.groupBy("activity_date").agg(
        *sum_exprs, F.min("leader").alias("leader")
    )


def _build_report(totals_df: DataFrame) -> DataFrame:
    return totals_df.filter("sessions > 0").selectExpr(
        "activity_date",
        "sessions AS total_unique_sessions",
        "seconds / sessions AS avg_session_length_seconds",
        "try_divide(gaps, gap_sessions) AS avg_search_count",
        "leader.recipe_id AS most_viewed_recipe_id",
    )
