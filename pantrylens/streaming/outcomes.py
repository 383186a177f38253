"""Track whether each search in the stream converts to a recipe view."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, struct, to_date, when

from pantrylens.functions.payload import SEARCH_EVENT, VIEW_EVENT
from pantrylens.functions.timestamps import seconds_to_interval, time_bucket
from pantrylens.jobs.state import upsert_rows, read_date_ranges
from pantrylens.operators.sequences import scan_events
from pantrylens.plans.entities import (
    EVENT_COLUMNS,
    filter_session_events,
    filter_events_by_name,
)
from pantrylens.sources.store import TableStore, Transaction
from pantrylens.sources.tables import Folder, StoredSource
from pantrylens.streaming.runner import MicroBatchConfig, StreamJob

OUTCOMES_TABLE = "search_outcomes"
_STEPS_TABLE = "search_steps"


def stream_search_outcomes(
    spark: SparkSession,
    source: StoredSource,
    target: Folder | None = None,
    *,
    patience_seconds: int = 10 * 60,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Match each search to the next recipe view in its session within ``patience_seconds``.

    An unmatched search is written as ``abandoned`` immediately and updated when its view arrives.
    """
    job = StreamJob(spark, source, target, pace)
    steps = filter_events_by_name(
        filter_session_events(job.log), [SEARCH_EVENT, VIEW_EVENT], "recipe_id"
    ).select(
        *EVENT_COLUMNS,
        "event",
        "recipe_id",
        to_date("event_timestamp").alias("event_date"),
    )
    job.merge_into(
        OUTCOMES_TABLE,
        steps,
        partial(_merge_outcomes, patience_seconds=patience_seconds),
    )
    job.run()
    return job.store.read(OUTCOMES_TABLE).drop("search_date")


def _merge_outcomes(
    steps: DataFrame, store: TableStore, transaction: Transaction, patience_seconds: int
) -> None:
    """Recompute and upsert the search outcomes of every time bucket the batch can affect.

    Sessions are split into buckets of ``patience_seconds``, so a search's matching view is in the
    same bucket or the next. Each view is therefore also replicated to the preceding bucket.
    """
    timeout = seconds_to_interval(patience_seconds)
    is_view = col("event") == VIEW_EVENT
    event_bucket = time_bucket("event_timestamp", patience_seconds)
    exploded_buckets = explode(
        sequence(event_bucket - is_view.cast("long"), event_bucket)
    )
    bucket_keys = ["session_id", "slot"]

    new_steps = transaction.append(_STEPS_TABLE, steps.distinct(), ["event_date"])
    event_time = col("event_timestamp")
    date_ranges = new_steps.select(
        to_date(event_time - 2 * timeout), to_date(event_time + 2 * timeout)
    )
    existing_steps = read_date_ranges(store, _STEPS_TABLE, date_ranges, like=new_steps)
    new_steps = new_steps.withColumn("slot", exploded_buckets)
    existing_steps = existing_steps.withColumn("slot", exploded_buckets)
    affected_steps = existing_steps.join(
        new_steps.select(*bucket_keys).distinct(), bucket_keys, "left_semi"
    ).unionByName(new_steps)

    view_struct = when(is_view, struct("event_timestamp", "event_id", "recipe_id"))
    outcomes = (
        scan_events(
            affected_steps, by=bucket_keys, carry={"next": view_struct}, backwards=True
        )
        .filter(~is_view)
        .withColumn(
            "view",
            when(col("next.event_timestamp") - event_time <= timeout, col("next")),
        )
        .selectExpr(
            "event_id AS search_event_id",
            "session_id",
            "view.event_id AS view_event_id",
            "view.recipe_id",
            "view IS NULL AS abandoned",
            "to_date(event_timestamp) AS search_date",
        )
    )
    upsert_keys = ["search_event_id"]
    upsert_rows(
        store,
        transaction,
        OUTCOMES_TABLE,
        outcomes.distinct(),
        upsert_keys,
        "search_date",
    )
