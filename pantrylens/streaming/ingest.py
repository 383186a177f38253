"""Ingest the event stream into a table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pantrylens.functions.payload import with_payload_fields
from pantrylens.jobs.state import read_date_ranges
from pantrylens.operators.pruning import (
    ARRIVAL_COLUMNS,
    deduplicate_new_events,
    with_arrival_columns,
)
from pantrylens.plans.entities import is_late
from pantrylens.sources.store import TableStore, Transaction
from pantrylens.sources.tables import Folder, StoredSource
from pantrylens.streaming.runner import MicroBatchConfig, StreamJob

EVENTS_TABLE = "ingested_events"


def stream_activity_ingest(
    spark: SparkSession,
    source: StoredSource,
    target: Folder | None = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Parse, deduplicate and append incoming events, flagging malformed and late ones.

    Duplicates are dropped no matter how late they arrive. They are detected against the target
    table, so there is no streaming state that grows with the log.
    """
    job = StreamJob(spark, source, target, pace)
    events = with_payload_fields(
        with_arrival_columns(job.log), "event", "recipe_id"
    ).select(
        "event_id",
        "session_id",
        "customer_id",
        "event_timestamp",
        "event",
        "recipe_id",
        "readable",
        is_late().alias("is_late"),
        *ARRIVAL_COLUMNS,
    )
    job.merge_into(
        EVENTS_TABLE,
        events,
        partial(append_new_events, table=EVENTS_TABLE),
        reread=True,
    )
    job.run()
    return job.store.read(EVENTS_TABLE).drop(*ARRIVAL_COLUMNS)


def append_new_events(
    events: DataFrame, store: TableStore, transaction: Transaction, table: str
) -> DataFrame:
    """Deduplicate events within the batch and against the table; append and return the new ones."""
    date_ranges = events.select("received_date", "received_date")
    new_events = deduplicate_new_events(
        events, read_date_ranges(store, table, date_ranges) if table in store else None
    )
    return transaction.append(table, new_events, partition_by=["received_date"])
