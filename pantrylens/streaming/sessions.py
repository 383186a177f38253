"""Streaming session aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, max_by, struct, when

from pantrylens.functions.payload import SEARCH_EVENT, VIEW_EVENT, with_payload_fields
from pantrylens.jobs.refreshing import REPORT_TABLE, merge_batch
from pantrylens.jobs.state import SessionState
from pantrylens.operators.pruning import ARRIVAL_COLUMNS, with_arrival_columns
from pantrylens.plans.entities import EVENT_COLUMNS, filter_session_events
from pantrylens.sources.store import TableStore, Transaction
from pantrylens.sources.tables import Folder, StoredSource
from pantrylens.streaming.ingest import append_new_events
from pantrylens.streaming.runner import MicroBatchConfig, StreamJob

SESSIONS_TABLE = "live_sessions"
_EVENTS_TABLE = "session_events"


def stream_daily_session_report(
    spark: SparkSession,
    source: StoredSource,
    target: Folder | None = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Maintain the daily session report, updating or deleting earlier days as late data arrives."""
    job = StreamJob(spark, source, target, pace)
    job.merge_into(REPORT_TABLE, job.log, merge_batch)
    job.run()
    return job.store.read(REPORT_TABLE)


def stream_session_upsert(
    spark: SparkSession,
    source: StoredSource,
    target: Folder | None = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Upsert sessions with their start and end times, event counts and last viewed recipe.

    Events are deduplicated against the stored events of the same hour. Each batch is merged into
    the stored sessions it affects, so the streaming query itself is stateless.
    """
    job = StreamJob(spark, source, target, pace)
    events = with_payload_fields(
        with_arrival_columns(filter_session_events(job.log)), "event", "recipe_id"
    )
    events = events.select(*EVENT_COLUMNS, "event", "recipe_id", *ARRIVAL_COLUMNS)
    job.merge_into(SESSIONS_TABLE, events, _merge_sessions, reread=True)
    job.run()
    return SessionState(job.store, SESSIONS_TABLE).read().drop("last_view")


def _merge_sessions(
    rows: DataFrame, store: TableStore, transaction: Transaction
) -> None:
    new_events = append_new_events(rows, store, transaction, _EVENTS_TABLE)
    is_view = col("event") == VIEW_EVENT
    view_struct = struct("event_timestamp", "event_id", "recipe_id")
    batch_sessions = new_events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        count("*").alias("event_count"),
        count_if(col("event") == SEARCH_EVENT).alias("searches"),
        count_if(is_view).alias("recipe_views"),
        F.max(when(is_view & isnotnull("recipe_id"), view_struct)).alias("last_view"),
    )
    session_state = SessionState(store, SESSIONS_TABLE)
    session_state.update(
        transaction,
        session_state.touched_by(new_events, transaction),
        batch_sessions.withColumn("last_recipe_id", col("last_view.recipe_id")),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[
            F.sum(name).alias(name)
            for name in ("event_count", "searches", "recipe_views")
        ],
        max_by("last_recipe_id", "last_view").alias("last_recipe_id"),
        F.max("last_view").alias("last_view"),
    )
