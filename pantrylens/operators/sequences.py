"""Prefix scans over ordered groups, such as sessions, without sending a whole group to one task.

Each group is split into ordered slices. Every slice is aggregated, a window over the aggregates
computes the state carried in from preceding slices, and that state is prepended to the slice as
one extra row. Row-level windows therefore never span more than one slice.

A session's events are ordered by ``event_timestamp``, nulls last, then ``event_id``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc_nulls_first,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pantrylens.functions.timestamps import seconds_to_interval, time_bucket
from pantrylens.operators.relational import is_broadcastable, top_k_per_group

SLICE_SECONDS = 600

# The HOT_SLICE_SPLITS largest slices are each split into at most that many parts, of roughly
# CROWD_ROWS_PER_PART rows or more. No part or unsplit slice then holds more than a small fraction
# of all rows.
HOT_SLICE_SPLITS = 256
CROWD_ROWS_PER_PART = 16_384

# Events with a null timestamp sort after all others.
_UNDATED_SLICE = 2**50

NamedColumns = Mapping[str, Column] | None


def event_order_key() -> Column:
    """Return a sort key that orders events by timestamp, nulls last, then by id."""
    return expr("struct(event_timestamp IS NULL AS undated, event_timestamp, event_id)")


def scan_events(
    events: DataFrame,
    event_log: DataFrame | None = None,
    *,
    by: Sequence[str] = ("session_id",),
    carry: NamedColumns = None,
    running: NamedColumns = None,
    backwards: bool = False,
) -> DataFrame:
    """Run :func:`scan` in event-time order, using slices of ``SLICE_SECONDS``.

    Bursts and stuck or missing timestamps can skew a slice, so the largest slices are split
    further. If the source ``event_log`` is given, they are detected there to avoid reading payloads.
    """
    slice_number = coalesce(
        time_bucket("event_timestamp", SLICE_SECONDS), lit(_UNDATED_SLICE)
    )
    order_by = ["event_timestamp", "event_id"]
    event_log = (events if event_log is None else event_log).select(*by, *order_by)
    if not is_broadcastable(event_log):
        slice_hash = xxhash64(*by, slice_number)
        split_points = broadcast(
            _cuts(event_log.withColumn("_group", slice_hash), order_by)
        )
        events = events.withColumn("_group", slice_hash).join(
            split_points, "_group", "left"
        )
        preceding_splits = F.filter(
            "_cuts", lambda split_point: split_point <= struct(*order_by)
        )
        slice_number = slice_number * HOT_SLICE_SPLITS + zeroifnull(
            array_size(preceding_splits)
        )
    return scan(
        events,
        by,
        slice_number,
        order_by,
        carry=carry,
        running=running,
        backwards=backwards,
    ).drop("_group", "_cuts")


def _cuts(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sample sort keys by hash as split points (``_cuts``) for the largest ``_group`` values.

    Split points only distribute the work; any choice gives the same result. Their number is
    bounded, so they are safe to broadcast.
    """
    sample_hash = shiftrightunsigned(xxhash64(*order_by), 1)
    sample = rows.filter(sample_hash < 2**63 // CROWD_ROWS_PER_PART).withColumn(
        "_draw", sample_hash
    )
    # Larger groups tend to have lower bottom-k hash values, so these serve as a size estimate.
    return (
        top_k_per_group(sample, ["_group"], ["_draw"], HOT_SLICE_SPLITS - 1)
        .groupBy("_group")
        .agg(
            collect_list(struct(*order_by)).alias("_cuts"),
            F.max("_draw").alias("_draw"),
        )
        .orderBy(size("_cuts").desc(), "_draw", "_group")
        .limit(HOT_SLICE_SPLITS)
        .drop("_draw")
    )


def scan(
    rows: DataFrame,
    by: Sequence[str],
    slice_number: Column,
    order_by: Sequence[str],
    *,
    carry: NamedColumns = None,
    running: NamedColumns = None,
    backwards: bool = False,
) -> DataFrame:
    """Add columns computed from the preceding rows in each row's group.

    A group is ordered by ``slice_number``, then by ``order_by``; null keys form one group. Each
    ``carry`` column is the last non-null value of its expression among the preceding rows. Each
    ``running`` column is a cumulative sum that includes the current row. ``backwards`` reverses the
    order, so that ``carry`` looks at later rows.
    """
    carry, running = dict(carry or {}), dict(running or {})
    sort_order = desc_nulls_first if backwards else asc_nulls_first

    def build_scan_columns(window: WindowSpec, sum_frame_end: int) -> dict[str, Column]:
        carry_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        sum_frame = window.rowsBetween(Window.unboundedPreceding, sum_frame_end)
        last_values = {
            name: last(name, ignorenulls=True).over(carry_frame) for name in carry
        }
        return last_values | {name: F.sum(name).over(sum_frame) for name in running}

    sliced = rows.withColumns({"_slice": slice_number, **carry, **running})
    last_by = min_by if backwards else max_by
    slice_summaries = sliced.groupBy(*by, "_slice").agg(
        *[
            last_by(name, when(isnotnull(name), struct(*order_by))).alias(name)
            for name in carry
        ],
        *[F.sum(name).alias(name) for name in running],
    )
    group_window = Window.partitionBy(*by).orderBy(sort_order("_slice"))
    carry_in_rows = (
        slice_summaries.withColumns(build_scan_columns(group_window, -1))
        .dropna(how="all", subset=[*carry, *running])
        .withColumn("_inherited", lit(True))
    )

    # A carry-in row has nulls in the sort columns, so it sorts first in its slice.
    slice_window = Window.partitionBy(*by, "_slice").orderBy(*map(sort_order, order_by))
    return (
        sliced.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(build_scan_columns(slice_window, Window.currentRow))
        .filter("_inherited IS NULL")
        .drop("_slice", "_inherited")
    )


def number_visits(slots: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Add a 1-based ``visit_number`` that increments after each gap longer than ``gap_seconds``.

    ``slots`` has one interval from ``visit_start`` to ``visit_end`` per key and time bucket of
    ``gap_seconds``. Intervals that start in the same bucket cannot be separated by such a gap, so
    callers merge them first, and the window grows with the time range rather than the event count.
    """
    window = Window.partitionBy(*keys).orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = col("visit_start") - previous_end <= seconds_to_interval(
        gap_seconds
    )
    return (
        slots.withColumn("_begins", when(is_same_visit, 0).otherwise(1))
        .withColumn("visit_number", F.sum("_begins").over(window))
        .drop("_begins")
    )
