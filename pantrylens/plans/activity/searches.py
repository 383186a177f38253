"""Search funnels, conversion rates and search-to-view attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    to_date,
    try_divide,
    when,
)

from pantrylens.functions.payload import SAVE_EVENT, SEARCH_EVENT, VIEW_EVENT
from pantrylens.functions.text import normalize_key
from pantrylens.functions.timestamps import seconds_between
from pantrylens.operators.relational import collapse_duplicates
from pantrylens.operators.sequences import event_order_key, scan_events
from pantrylens.operators.sessions import compute_session_bounds
from pantrylens.plans.entities import (
    EVENT_COLUMNS,
    filter_session_events,
    filter_events_by_name,
)
from pantrylens.plans.reports.traffic import daily_funnel_gap
from pantrylens.sources.tables import Source, read_table


def daily_search_steps(
    spark: SparkSession,
    source: Source,
    *,
    from_event: str = SEARCH_EVENT,
    to_event: str = VIEW_EVENT
) -> DataFrame:
    """Compute the daily average number of events from a session's first search to its first view."""
    return daily_funnel_gap(
        read_table(spark, source, "website_activity"), from_event, to_event
    )


def searches_before_view(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily statistics on the number of searches before a session's first recipe view.

    Covers sessions with both a search and a view, grouped by the date of the first view.
    Duplicate rows are counted.
    """
    event_log = read_table(spark, source, "website_activity").filter(
        "session_id IS NOT NULL"
    )
    events = collapse_duplicates(
        filter_events_by_name(event_log, [SEARCH_EVENT, VIEW_EVENT]).select(
            *EVENT_COLUMNS, "event"
        )
    )
    search_count = when(col("event") == SEARCH_EVENT, col("copies")).otherwise(0)
    view_struct = when(
        col("event") == VIEW_EVENT, struct(event_order_key().alias("key"), "searches")
    )
    return (
        scan_events(events, event_log, running={"searches": search_count})
        .groupBy("session_id")
        .agg(
            F.min(view_struct).alias("first_view"),
            F.max("searches").alias("all_searches"),
        )
        .filter("first_view IS NOT NULL AND all_searches > 0")
        .groupBy(to_date("first_view.key.event_timestamp").alias("view_date"))
        .agg(
            count("*").alias("sessions"),
            count_if(col("first_view.searches") == 0).alias("view_first_sessions"),
            avg("first_view.searches").alias("avg_searches"),
            F.max("first_view.searches").alias("max_searches"),
        )
    )


def daily_search_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions at each stage of the search -> view -> save funnel, by session start date."""
    event_log = filter_session_events(read_table(spark, source, "website_activity"))
    events = (
        filter_events_by_name(event_log, [SEARCH_EVENT, VIEW_EVENT, SAVE_EVENT])
        .select(*EVENT_COLUMNS, "event")
        .distinct()
    )
    is_search, is_view, is_save = (
        col("event") == name for name in (SEARCH_EVENT, VIEW_EVENT, SAVE_EVENT)
    )
    funnel_stages = (
        scan_events(events, event_log, carry={"after_search": when(is_search, True)})
        .groupBy("session_id")
        .agg(
            bool_or(is_search).alias("has_search"),
            F.min(when(is_view & col("after_search"), event_order_key())).alias(
                "first_view"
            ),
            F.max(when(is_save, event_order_key())).alias("last_save"),
        )
    )
    return (
        compute_session_bounds(event_log)
        .join(funnel_stages, "session_id", "left")
        .groupBy(to_date("session_start").alias("activity_date"))
        .agg(
            count("*").alias("sessions"),
            count_if("has_search").alias("searched"),
            count("first_view").alias("viewed"),
            count_if(expr("last_save > first_view")).alias("saved"),
        )
        .withColumn("view_rate", try_divide("viewed", "searched"))
    )


def view_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each recipe view to the latest preceding search in its session, if any."""
    event_log = filter_session_events(read_table(spark, source, "website_activity"))
    fields = ["recipe_id", "terms"]
    events = (
        filter_events_by_name(event_log, [SEARCH_EVENT, VIEW_EVENT], *fields)
        .select(*EVENT_COLUMNS, "event", *fields)
        .distinct()
    )
    search_struct = when(
        col("event") == SEARCH_EVENT, struct("event_id", "event_timestamp", "terms")
    )
    elapsed_seconds = seconds_between("search.event_timestamp", "event_timestamp")
    return (
        scan_events(events, event_log, carry={"search": search_struct})
        .filter(col("event") == VIEW_EVENT)
        .select(
            "event_id",
            "session_id",
            "recipe_id",
            col("search.event_id").alias("search_event_id"),
            "search.terms",
            elapsed_seconds.alias("seconds_after_search"),
        )
    )


def search_term_success(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each normalized term is followed by a view, another search or neither."""
    event_log = filter_session_events(read_table(spark, source, "website_activity"))
    term = when(col("event") == SEARCH_EVENT, normalize_key("terms")).alias("term")
    events = (
        filter_events_by_name(event_log, [SEARCH_EVENT, VIEW_EVENT], "terms")
        .select(*EVENT_COLUMNS, "event", term)
        .distinct()
    )
    return (
        scan_events(events, event_log, carry={"outcome": col("event")}, backwards=True)
        .filter("term != ''")
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            count_if(col("outcome") == VIEW_EVENT).alias("viewed"),
            count_if(col("outcome") == SEARCH_EVENT).alias("retyped"),
            count_if(isnull("outcome")).alias("abandoned"),
        )
        .withColumn("success_rate", col("viewed") / col("searches"))
    )
