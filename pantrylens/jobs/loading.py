"""Load the raw event log into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, to_date, when

from pantrylens.functions.payload import with_payload_fields
from pantrylens.operators.pruning import (
    ARRIVAL_COLUMNS,
    deduplicate_new_events,
    with_arrival_columns,
)
from pantrylens.sources.scratch import Snapshots
from pantrylens.sources.store import TableStore
from pantrylens.sources.tables import Folder, Source, read_table

EVENTS_TABLE = "events"
QUARANTINE_TABLE = "quarantine"

_EVENT_COLUMNS = [
    "event_id",
    "session_id",
    "customer_id",
    "event_timestamp",
    "event_date",
    "event",
    "recipe_id",
]

# Extra columns retained in the quarantine table so rejected rows can be fixed and replayed.
_RAW_COLUMNS = ["event_details", "received_at"]


def load_activity(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Deduplicate new events and append them to ``events`` (partitioned by date) or ``quarantine``.

    Quarantined rows retain the raw payload and the first matching ``reject_reason``:
    ``bad_payload``, ``no_event``, ``no_timestamp`` or ``no_session``. Event IDs already in either
    table are skipped, so loads may contain overlapping data. Returns the union of both tables.
    """
    activity_df = read_table(spark, source, "website_activity")
    store = TableStore(spark, target)
    reject_reason = (
        when(~col("readable"), "bad_payload")
        .when(isnull("event"), "no_event")
        .when(isnull("event_timestamp"), "no_timestamp")
        .when(isnull("session_id"), "no_session")
    )
    is_rejected = isnotnull("reject_reason")
    parsed_df = (
        with_payload_fields(with_arrival_columns(activity_df), "event", "recipe_id")
        .withColumns(
            {"event_date": to_date("event_timestamp"), "reject_reason": reject_reason}
        )
        .withColumns({name: when(is_rejected, col(name)) for name in _RAW_COLUMNS})
        .select(*_EVENT_COLUMNS, *ARRIVAL_COLUMNS, "reject_reason", *_RAW_COLUMNS)
    )
    with Snapshots("parsed") as scratch, store.transaction(
        "load_activity"
    ) as transaction:
        new_df = deduplicate_new_events(
            scratch.save(parsed_df),
            _read_loaded_rows(store) if EVENTS_TABLE in store else None,
        )
        valid_df = new_df.filter(~is_rejected).select(*_EVENT_COLUMNS, *ARRIVAL_COLUMNS)
        transaction.append(EVENTS_TABLE, valid_df, partition_by=["event_date"])
        transaction.append(QUARANTINE_TABLE, new_df.filter(is_rejected))
    return _read_loaded_rows(store).select(*_EVENT_COLUMNS, "reject_reason")


def _read_loaded_rows(store: TableStore) -> DataFrame:
    return store.read(EVENTS_TABLE).unionByName(
        store.read(QUARANTINE_TABLE), allowMissingColumns=True
    )
