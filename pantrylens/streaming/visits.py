"""Sessionize customer events into visits that span sessions and devices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from pantrylens.functions.timestamps import seconds_to_interval, time_bucket
from pantrylens.jobs.state import upsert_rows
from pantrylens.operators.pruning import (
    ARRIVAL_COLUMNS,
    with_arrival_columns,
    filter_date_ranges,
)
from pantrylens.operators.relational import skew_join
from pantrylens.operators.sequences import number_visits
from pantrylens.plans.activity.sessions import VISIT_GAP_SECONDS
from pantrylens.plans.entities import EVENT_COLUMNS, filter_timestamped
from pantrylens.sources.store import TableStore, Transaction
from pantrylens.sources.tables import Folder, StoredSource
from pantrylens.streaming.ingest import append_new_events
from pantrylens.streaming.runner import MicroBatchConfig, StreamJob

VISITS_TABLE = "customer_visits"
_EVENTS_TABLE = "visit_events"

# One row per visit and session (a "visit part"), used to count distinct sessions when visits merge.
_VISIT_SESSIONS_TABLE = "visit_sessions"

_VISIT_KEYS = ["customer_id", "visit_start"]


def stream_customer_visits(
    spark: SparkSession,
    source: StoredSource,
    target: Folder | None = None,
    *,
    gap_seconds: int = VISIT_GAP_SECONDS,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Group each signed-in customer's events into visits, split on inactivity over ``gap_seconds``.

    Events are deduplicated. A late event can extend an existing visit or merge two visits.
    """
    job = StreamJob(spark, source, target, pace)
    signed_in_events = with_arrival_columns(filter_timestamped(job.log)).filter(
        "customer_id IS NOT NULL"
    )
    merge_fn = partial(_merge_visits, gap_seconds=gap_seconds)
    job.merge_into(
        VISITS_TABLE,
        signed_in_events.select(*EVENT_COLUMNS, "customer_id", *ARRIVAL_COLUMNS),
        merge_fn,
        reread=True,
    )
    job.run()
    return job.store.read(VISITS_TABLE).drop("last_date")


def _merge_visits(
    rows: DataFrame, store: TableStore, transaction: Transaction, gap_seconds: int
) -> None:
    """Treat each new event as a single-event visit and merge these with adjacent stored visits."""
    new_events = append_new_events(rows, store, transaction, _EVENTS_TABLE)
    new_parts = new_events.selectExpr(
        "customer_id",
        "event_timestamp AS visit_start",
        "event_timestamp AS visit_end",
        "session_id",
        "1L AS event_count",
    )
    existing_parts = new_parts.limit(0)
    if _VISIT_SESSIONS_TABLE in store:
        existing_parts = transaction.scratch.save(
            _find_adjacent_visit_parts(new_events, store, gap_seconds), "visits"
        )
    merged_parts = _merge_visit_parts(
        existing_parts.select(*new_parts.columns).union(new_parts), gap_seconds
    )

    date_columns = {
        "first_date": to_date("visit_start"),
        "last_date": to_date("visit_end"),
    }
    merged_parts = merged_parts.withColumns(date_columns)
    existing_parts = existing_parts.withColumns(date_columns)
    parts = upsert_rows(
        store,
        transaction,
        _VISIT_SESSIONS_TABLE,
        merged_parts,
        _VISIT_KEYS,
        "last_date",
        removed=existing_parts,
    )
    visits = parts.groupBy(*_VISIT_KEYS, "visit_end", "last_date").agg(
        F.sum("event_count").alias("event_count"), count("session_id").alias("sessions")
    )
    upsert_rows(
        store,
        transaction,
        VISITS_TABLE,
        visits,
        _VISIT_KEYS,
        "last_date",
        removed=existing_parts,
    )


def _find_adjacent_visit_parts(
    events: DataFrame, store: TableStore, gap_seconds: int
) -> DataFrame:
    """Return all parts of the stored visits within ``gap_seconds`` of their customer's new events."""
    lower_bound, upper_bound = (
        col("event_timestamp") + seconds_to_interval(sign * gap_seconds)
        for sign in (-1, 1)
    )
    date_ranges = events.select(to_date(lower_bound), to_date(upper_bound))
    existing_parts = filter_date_ranges(
        store.read(_VISIT_SESSIONS_TABLE), "first_date", date_ranges, "last_date"
    )
    customer_time_ranges = events.groupBy("customer_id").agg(
        F.min(lower_bound).alias("since"), F.max(upper_bound).alias("until")
    )
    candidate_parts = skew_join(existing_parts, customer_time_ranges, ["customer_id"])
    return candidate_parts.filter("visit_end >= since AND visit_start <= until")


def _merge_visit_parts(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge parts at most ``gap_seconds`` apart into visits, with one row per visit and session."""
    bucketed_parts = parts.withColumn("slot", time_bucket("visit_start", gap_seconds))
    min_start = F.min("visit_start")
    max_end = F.max("visit_end")
    bucket_bounds = bucketed_parts.groupBy("customer_id", "slot").agg(
        min_start.alias("visit_start"), max_end.alias("visit_end")
    )
    visit_window = Window.partitionBy("customer_id", "visit_number")
    visit_bounds = number_visits(
        bucket_bounds, ["customer_id"], gap_seconds
    ).withColumns(
        {
            "visit_start": min_start.over(visit_window),
            "visit_end": max_end.over(visit_window),
        }
    )
    return (
        bucketed_parts.drop("visit_start", "visit_end")
        .join(visit_bounds, ["customer_id", "slot"])
        .groupBy(*_VISIT_KEYS, "visit_end", "session_id")
        .agg(F.sum("event_count").alias("event_count"))
    )
