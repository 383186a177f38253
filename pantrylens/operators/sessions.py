"""Metrics for the daily session report, computed as aggregates that need no ordered window.

Events have ``session_id``, ``event_timestamp`` and ``event_id``; funnel steps also need ``event``.
Null session ids are grouped into one session, which is excluded from funnels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    to_date,
    when,
)

from pantrylens.functions.payload import SEARCH_EVENT, VIEW_EVENT
from pantrylens.functions.timestamps import seconds_between, time_bucket
from pantrylens.operators.relational import top_k_per_group
from pantrylens.operators.sequences import SLICE_SECONDS, event_order_key

# Number of time-based buckets per session, used to salt joins on the session id.
NUM_BUCKETS = 4096
_UNDATED_BUCKET = -1


def session_markers(
    events: DataFrame, from_event: str = SEARCH_EVENT, to_event: str = VIEW_EVENT
) -> DataFrame:
    """Return each session's bounds and the sort keys of its first occurrence of two funnel steps.

    The keys are ``first_from`` for ``from_event`` and ``first_to`` for ``to_event``.
    """
    return events.groupBy("session_id").agg(*marker_aggregates(from_event, to_event))


def marker_aggregates(from_event: str, to_event: str) -> list[Column]:
    """Return the aggregate expressions used by :func:`session_markers`."""
    event_type = col("event")
    return [
        *_bounds_aggregates(),
        F.min(when(event_type == from_event, event_order_key())).alias("first_from"),
        F.min(when(event_type == to_event, event_order_key())).alias("first_to"),
    ]


def marker_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial results of :func:`session_markers`."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.min("first_from").alias("first_from"),
        F.min("first_to").alias("first_to"),
    ]


def compute_session_bounds(events: DataFrame) -> DataFrame:
    """Return each session's ``session_start``, ``session_end`` and ``length_seconds``."""
    bounds = events.groupBy("session_id").agg(*_bounds_aggregates())
    return bounds.withColumn(
        "length_seconds", seconds_between("session_start", "session_end")
    )


def daily_sessions(events: DataFrame) -> DataFrame:
    """Return the count and average length of the sessions starting on each ``activity_date``."""
    return daily_sessions_from_bounds(compute_session_bounds(events))


def daily_sessions_from_bounds(bounds: DataFrame) -> DataFrame:
    """Compute :func:`daily_sessions` from each session's ``session_start`` and ``session_end``."""
    return bounds.groupBy(to_date("session_start").alias("activity_date")).agg(
        count("*").alias("total_unique_sessions"),
        avg(seconds_between("session_start", "session_end")).alias(
            "avg_session_length_seconds"
        ),
    )


def funnel_spans(markers: DataFrame) -> DataFrame:
    """Return the span from the ``earlier`` to the ``later`` step for sessions with both steps.

    ``span_start`` and ``span_end`` bound the span's timestamped events and are null if it has none.
    """
    return (
        markers.dropna(subset=["session_id", "first_from", "first_to"])
        .selectExpr(
            "session_id",
            "to_date(first_to.event_timestamp) AS gap_date",
            "IF(first_to < first_from, -1, 1) AS direction",
            "least(first_from, first_to) AS earlier",
            "greatest(first_from, first_to) AS later",
            "session_end",
        )
        .selectExpr(
            "* EXCEPT (session_end)",
            "earlier.event_timestamp AS span_start",
            "IF(earlier.undated, NULL, coalesce(later.event_timestamp, session_end)) AS span_end",
        )
    )


def funnel_gaps(spans: DataFrame, events: DataFrame) -> DataFrame:
    """Return, per session, the position of its first to-step minus that of its first from-step.

    This ``gap`` is the number of rows from the earlier step up to the later one, negative if the
    to-step came first, so it can be counted with a join instead of numbering the session's rows.
    ``gap_date`` is the date of the to-step. Each row of ``events`` is weighted by its ``copies``.

    Long sessions are salted by time bucket (``_lane``). Each bucket joins to a single span row, so
    Spark can split a skewed one.
    """
    first_slice = time_bucket("span_start", SLICE_SECONDS)
    last_slice = time_bucket("span_end", SLICE_SECONDS)
    dated_slices = sequence(
        first_slice, least(last_slice, first_slice + (NUM_BUCKETS - 1))
    )
    undated_slice = when(col("later.undated"), array(lit(None).cast("long")))
    slices = flatten(array_compact(array(dated_slices, undated_slice)))
    salted_spans = spans.withColumn("_slice", explode(slices)).withColumn(
        "_lane", _lane(col("_slice"))
    )
    salted_events = events.select(
        "session_id",
        "copies",
        _lane(time_bucket("event_timestamp", SLICE_SECONDS)).alias("_lane"),
        event_order_key().alias("_key"),
    )
    return (
        salted_events.join(salted_spans, ["session_id", "_lane"])
        .filter("_key >= earlier AND _key < later")
        .groupBy("session_id", "gap_date")
        .agg(expr("sum(direction * copies) AS gap"))
    )


def most_frequent_item(
    df: DataFrame, period_column: str, item_column: str
) -> DataFrame:
    """Return each period's most frequent item and its ``count``.

    See :func:`top_item_from_counts` for tie-breaking.
    """
    return top_item_from_counts(
        df.groupBy(period_column, item_column).count(), period_column, item_column
    )


def top_item_from_counts(
    counts: DataFrame, period_column: str, item_column: str
) -> DataFrame:
    """Return each period's row with the highest ``count``, breaking ties by item, nulls last."""
    return top_k_per_group(
        counts, [period_column], [desc("count"), asc_nulls_last(item_column)]
    )


def _bounds_aggregates() -> list[Column]:
    return [
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
    ]


def _lane(slice_number: Column) -> Column:
    return coalesce(pmod(slice_number, lit(NUM_BUCKETS)), lit(_UNDATED_BUCKET))
