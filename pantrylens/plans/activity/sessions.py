"""Session analytics: event ordering, duration, sessionization, bot detection and concurrency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from pantrylens.functions.payload import SEARCH_EVENT, VIEW_EVENT, with_payload_fields
from pantrylens.functions.timestamps import (
    seconds_to_interval,
    seconds_between,
    time_bucket,
)
from pantrylens.operators.relational import collapse_duplicates, expand_duplicates
from pantrylens.operators.sequences import event_order_key, number_visits, scan_events
from pantrylens.operators.sessions import daily_sessions, compute_session_bounds
from pantrylens.plans.entities import EVENT_COLUMNS, filter_session_events
from pantrylens.plans.reports import daily_session_report
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, read_table

# Inactivity timeout: a longer gap between events starts a new visit.
VISIT_GAP_SECONDS = 30 * 60


def session_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the start, end and length of each session, without reading payloads."""
    return compute_session_bounds(read_table(spark, source, "website_activity"))


def daily_session_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct sessions by the date of their first event."""
    daily_stats = daily_sessions(read_table(spark, source, "website_activity"))
    return daily_stats.select("activity_date", "total_unique_sessions")


def daily_session_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average session length by start date; single-event sessions count as 0 seconds."""
    daily_stats = daily_sessions(read_table(spark, source, "website_activity"))
    return daily_stats.select("activity_date", "avg_session_length_seconds")


def sequence_events(spark: SparkSession, source: Source) -> DataFrame:
    """Number each session's events chronologically and add the time since the previous event.

    Null timestamps sort last, duplicate rows get consecutive numbers, and null session ids are
    treated as one session.
    """
    event_log = read_table(spark, source, "website_activity")
    events = scan_events(
        collapse_duplicates(
            with_payload_fields(event_log, "event").select(*EVENT_COLUMNS, "event")
        ),
        event_log,
        carry={"previous": col("event_timestamp")},
        running={"last_order": col("copies")},
    )
    previous_timestamp = expr("IF(copy = 1, previous, event_timestamp)")
    return expand_duplicates(events).select(
        "session_id",
        expr("last_order - copies + copy AS event_order"),
        "event_id",
        "event_timestamp",
        "event",
        seconds_between(previous_timestamp, "event_timestamp").alias(
            "seconds_since_previous"
        ),
    )


def session_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Build the session table: bounds, first customer, entry and exit event, and event counts.

    Duplicate rows are counted, and null session ids are treated as one session.
    """
    event_log = with_payload_fields(
        read_table(spark, source, "website_activity"), "event"
    )
    start = F.min("event_timestamp")
    end = F.max("event_timestamp")
    signed_in_order_key = when(isnotnull("customer_id"), event_order_key())
    return event_log.groupBy("session_id").agg(
        start.alias("session_start"),
        end.alias("session_end"),
        seconds_between(start, end).alias("length_seconds"),
        min_by("customer_id", signed_in_order_key).alias("customer_id"),
        min_by("event", event_order_key()).alias("entry_event"),
        max_by("event", event_order_key()).alias("exit_event"),
        count("*").alias("event_count"),
        count_if(col("event") == SEARCH_EVENT).alias("searches"),
        count_if(col("event") == VIEW_EVENT).alias("recipe_views"),
    )


def event_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute transition counts and probabilities between consecutive event types.

    Sessions begin with ``(start)`` and finish with ``(end)``; null event names become ``(unknown)``.
    """
    event_log = filter_session_events(read_table(spark, source, "website_activity"))
    parsed_log = with_payload_fields(event_log, "event").fillna("(unknown)", ["event"])
    events = parsed_log.select(*EVENT_COLUMNS, "event").distinct()
    transitions = scan_events(
        events, event_log, carry={"previous": col("event")}
    ).selectExpr(
        "session_id", "coalesce(previous, '(start)') AS from_event", "event AS to_event"
    )
    exit_transitions = events.groupBy("session_id").agg(
        max_by("event", event_order_key()).alias("from_event"),
        lit("(end)").alias("to_event"),
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_event"))
    return (
        transitions.unionByName(exit_transitions)
        .groupBy("from_event", "to_event")
        .agg(
            count("*").alias("transitions"),
            count_distinct("session_id").alias("sessions"),
        )
        .withColumn("probability", col("transitions") / outgoing_total)
    )


def visits_by_inactivity(
    spark: SparkSession, source: Source, *, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Split sessions into visits at gaps over ``gap_seconds``, so lengths exclude that idle time."""
    time_buckets = (
        filter_session_events(read_table(spark, source, "website_activity"))
        .select(*EVENT_COLUMNS)
        .distinct()
        .groupBy(
            "session_id", time_bucket("event_timestamp", gap_seconds).alias("slot")
        )
        .agg(
            F.min("event_timestamp").alias("visit_start"),
            F.max("event_timestamp").alias("visit_end"),
            count("*").alias("event_count"),
        )
    )
    start = F.min("visit_start")
    end = F.max("visit_end")
    return (
        number_visits(time_buckets, ["session_id"], gap_seconds)
        .groupBy("session_id", "visit_number")
        .agg(
            start.alias("visit_start"),
            end.alias("visit_end"),
            seconds_between(start, end).alias("length_seconds"),
            F.sum("event_count").alias("event_count"),
        )
    )


def peak_concurrent_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily peak concurrent sessions, measured at session starts, for capacity planning.

    A session is open from its first to its last timestamp, inclusive. Each day is a running sum of
    start (+1) and end (-1) deltas, seeded with the sessions carried over from the previous day.
    """
    sessions = compute_session_bounds(
        filter_session_events(read_table(spark, source, "website_activity"))
    )
    # Delta types, in the order they are applied when timestamps tie.
    carryover_type, start_type, end_type = range(3)
    carryovers = (
        sessions.selectExpr(
            "to_date(session_start) + 1 AS first", "to_date(session_end) AS last"
        )
        .filter("first <= last")
        .groupBy("first", "last")
        .count()
        .selectExpr("explode(sequence(first, last)) AS day", "count")
        .selectExpr("CAST(day AS timestamp_ntz)", f"{carryover_type}", "count")
    )
    deltas = (
        sessions.selectExpr(
            f"stack(2, session_start, {start_type}, 1L, session_end, {end_type}, -1L)"
        )
        .union(carryovers)
        .toDF("event_timestamp", "event_id", "step")
        .groupBy("event_timestamp", "event_id")
        .agg(F.sum("step").alias("change"))
        .withColumn("activity_date", to_date("event_timestamp"))
    )
    running_counts = scan_events(
        deltas, by=["activity_date"], running={"open": col("change")}
    )
    session_starts = running_counts.filter(col("event_id") == start_type)
    return session_starts.groupBy("activity_date").agg(
        F.sum("change").alias("sessions_started"),
        F.max("open").alias("peak_sessions"),
        min_by("event_timestamp", struct(-col("open"), "event_timestamp")).alias(
            "peak_at"
        ),
    )


def robot_sessions(
    spark: SparkSession, source: Source, *, events: int = 30, seconds: int = 60
) -> DataFrame:
    """Flag likely bot sessions: those with at least ``events`` distinct events within ``seconds``.

    ``burst`` is the event count in the sliding window ending at each event. Every event adds 1 at
    its timestamp and subtracts 1 a window length later, so a burst of any size is a running sum.
    """
    event_log = filter_session_events(read_table(spark, source, "website_activity"))
    # Prefilter: a window spans at most two buckets of its length, so one has at least half the burst.
    candidate_sessions = (
        event_log.groupBy("session_id", time_bucket("event_timestamp", seconds))
        .count()
        .filter(2 * col("count") >= events)
        .select("session_id")
        .distinct()
    )
    # The synthetic event_id orders decrements before increments when timestamps tie.
    deltas = (
        event_log.join(
            materialize(candidate_sessions, "suspects"), "session_id", "left_semi"
        )
        .groupBy("session_id", col("event_timestamp").alias("enters"))
        .agg(count_distinct("event_id").alias("n"))
        .withColumn("leaves", col("enters") + seconds_to_interval(seconds))
        .selectExpr(
            "session_id",
            "stack(2, leaves, 0L, -n, enters, 1L, n) AS (event_timestamp, event_id, change)",
        )
    )
    flagged_at = when(col("burst") >= events, col("event_timestamp"))
    return (
        scan_events(deltas, running={"burst": col("change")})
        .filter("change > 0")
        .groupBy("session_id")
        .agg(
            F.max("burst").alias("peak_burst"),
            F.min(flagged_at).alias("first_flagged_at"),
            F.sum("change").alias("event_count"),
        )
        .filter("first_flagged_at IS NOT NULL")
    )


def human_session_report(spark: SparkSession, source: Source) -> DataFrame:
    """Build the daily session report for human traffic only.

    Excludes bot sessions and rows with a null session id or timestamp, which distort the metrics.
    """
    bot_sessions = materialize(
        robot_sessions(spark, source).select("session_id"), "robots"
    )
    event_log = filter_session_events(read_table(spark, source, "website_activity"))
    human_events = event_log.join(bot_sessions, "session_id", "left_anti")
    return daily_session_report(spark, {"website_activity": human_events})


def anonymous_event_owners(
    spark: SparkSession, source: Source, *, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Attribute anonymous events to the next customer who signs in to the same session.

    The sign-in must occur within ``gap_seconds``, so a shared or reused session id does not
    attribute one visitor's events to another. Unmatched events are dropped.
    """
    event_log = filter_session_events(read_table(spark, source, "website_activity"))
    sign_in_struct = when(
        isnotnull("customer_id"), struct("customer_id", "event_timestamp")
    )
    events = event_log.select(*EVENT_COLUMNS, "customer_id").distinct()
    is_within_gap = col("owner.event_timestamp") - col(
        "event_timestamp"
    ) <= seconds_to_interval(gap_seconds)
    elapsed_seconds = seconds_between("event_timestamp", "owner.event_timestamp")
    return (
        scan_events(events, event_log, carry={"owner": sign_in_struct}, backwards=True)
        .filter(isnull("customer_id") & is_within_gap)
        .select(
            "event_id",
            "session_id",
            "owner.customer_id",
            elapsed_seconds.alias("seconds_to_sign_in"),
        )
    )
