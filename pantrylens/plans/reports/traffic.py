"""Daily website traffic report.

The report scans the activity log twice. The first pass parses the payloads and pre-aggregates the
log before any shuffle, to one row per session and one row per date and viewed recipe. The second
pass reads only IDs and timestamps, to count the events between each session's two funnel steps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, to_date, when

from pantrylens.functions.payload import (
    PAYLOAD_COLUMN,
    SEARCH_EVENT,
    VIEW_EVENT,
    may_contain_any,
    with_payload_fields,
)
from pantrylens.operators.sessions import (
    funnel_gaps,
    funnel_spans,
    top_item_from_counts,
    marker_aggregates,
    session_markers,
    daily_sessions_from_bounds,
    most_frequent_item,
)
from pantrylens.plans.entities import (
    EVENT_COLUMNS,
    filter_timestamped,
    filter_events_by_name,
)
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, read_table


def daily_session_report(
    spark: SparkSession,
    source: Source,
    *,
    strict: bool = False,
    from_event: str = SEARCH_EVENT,
    to_event: str = VIEW_EVENT,
) -> DataFrame:
    """Report the daily session count, mean session length, mean funnel gap and most viewed recipe.

    The result has one row per session start date, plus a null-date row for sessions with no
    timestamps. Session counts and lengths are attributed to the start date, funnel gaps to the date
    of the first view, and views to their event date. Duplicate rows are counted. Malformed payloads
    are treated as events with a null name, or fail the job with ``strict``.
    """
    activity_df = read_table(spark, source, "website_activity")
    pruned_df = (
        activity_df
        if strict
        else _prune_payloads(activity_df, from_event, to_event, VIEW_EVENT)
    )
    events = with_payload_fields(pruned_df, "event", "recipe_id", strict=strict)
    summary = materialize(_summarize_events(events, from_event, to_event), "traffic")
    markers = summary.filter("viewed_on IS NULL").withColumnRenamed("id", "session_id")
    view_counts = summary.filter("viewed_on IS NOT NULL").selectExpr(
        "viewed_on AS activity_date", "id AS most_viewed_recipe_id", "count"
    )
    return (
        daily_sessions_from_bounds(markers)
        .join(_average_daily_gaps(markers, activity_df), "activity_date", "left")
        .join(
            top_item_from_counts(view_counts, *view_counts.columns[:2]).drop("count"),
            "activity_date",
            "left",
        )
    )


def daily_funnel_gap(
    activity_df: DataFrame, from_event: str = SEARCH_EVENT, to_event: str = VIEW_EVENT
) -> DataFrame:
    """Return the mean number of events from a session's first search to first view, by view date.

    All event types are counted. The gap is negative if the view precedes the search.
    """
    events = with_payload_fields(
        _prune_payloads(activity_df, from_event, to_event), "event"
    )
    return _average_daily_gaps(
        materialize(session_markers(events, from_event, to_event), "marks"), activity_df
    )


def daily_top_recipe(activity_df: DataFrame) -> DataFrame:
    """Return each date's ``most_viewed_recipe_id`` and its ``count``. Null IDs are ranked too."""
    views = filter_events_by_name(
        filter_timestamped(activity_df), [VIEW_EVENT], "recipe_id"
    ).select(
        to_date("event_timestamp").alias("activity_date"),
        col("recipe_id").alias("most_viewed_recipe_id"),
    )
    return most_frequent_item(views, "activity_date", "most_viewed_recipe_id")


def _prune_payloads(activity_df: DataFrame, *event_names: str) -> DataFrame:
    """Null out payloads that cannot match ``event_names``, to avoid parsing them.

    No rows are dropped, because every row's timestamp is still needed.
    """
    return activity_df.withColumn(
        PAYLOAD_COLUMN,
        when(may_contain_any(*dict.fromkeys(event_names)), col(PAYLOAD_COLUMN)),
    )


def _summarize_events(events: DataFrame, from_event: str, to_event: str) -> DataFrame:
    """Aggregate markers per session ``id`` and a view ``count`` per recipe ``id`` and ``viewed_on``.

    ``id`` is the first grouping key in both cases, so Spark's sort can distinguish groups by their
    key prefix.
    """
    is_view = f"event = '{VIEW_EVENT}' AND event_timestamp IS NOT NULL"
    dates_expr = f"IF({is_view}, array(NULL, to_date(event_timestamp)), array(NULL))"
    return (
        events.selectExpr("*", f"explode({dates_expr}) AS viewed_on")
        .groupBy(
            expr("IF(viewed_on IS NULL, session_id, recipe_id) AS id"), "viewed_on"
        )
        .agg(*marker_aggregates(from_event, to_event), count("*").alias("count"))
    )


def _average_daily_gaps(markers: DataFrame, activity_df: DataFrame) -> DataFrame:
    return (
        funnel_gaps(
            funnel_spans(markers), activity_df.selectExpr(*EVENT_COLUMNS, "1 AS copies")
        )
        .groupBy(col("gap_date").alias("activity_date"))
        .agg(avg("gap").alias("avg_search_count"))
    )
