"""Diagnostic views of the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, datediff, desc, to_date

from pantrylens.functions.payload import (
    SAVE_EVENT,
    SEARCH_EVENT,
    VIEW_EVENT,
    with_payload_fields,
)
from pantrylens.functions.timestamps import seconds_between
from pantrylens.operators.relational import skew_join, top_k_per_group
from pantrylens.operators.sessions import compute_session_bounds
from pantrylens.plans.entities import filter_events_by_name, recipe_views
from pantrylens.sources.tables import Source, read_table

EVENT_KINDS = ["pageview", SEARCH_EVENT, VIEW_EVENT, SAVE_EVENT, "error"]


def activity_log(spark: SparkSession, source: Source) -> DataFrame:
    """Read the event log using its declared schema."""
    return read_table(spark, source, "website_activity")


def payload_fields(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return each payload's parse status and extracted fields."""
    keys = ["event", "recipe_id", "terms", "device"]
    parsed = with_payload_fields(activity_log(spark, source), *keys, strict=strict)
    return parsed.select("event_id", "readable", *keys)


def suspicious_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return events received before their event time, or with a customer id but no session id."""
    return activity_log(spark, source).filter(
        "received_at < event_timestamp OR (customer_id IS NOT NULL AND session_id IS NULL)"
    )


def arrival_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the event date, received date and arrival delay in seconds for each event."""
    return activity_log(spark, source).select(
        "event_id",
        to_date("event_timestamp").alias("event_date"),
        to_date("received_at").alias("received_date"),
        seconds_between("event_timestamp", "received_at").alias("delay_seconds"),
    )


def daily_arrival_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate arrival delays by received date, with how many days back they revise reports."""
    return (
        arrival_delays(spark, source)
        .groupBy("received_date")
        .agg(
            F.sum("delay_seconds").alias("total_delay_seconds"),
            avg("delay_seconds").alias("avg_delay_seconds"),
            datediff("received_date", F.min("event_date"))
            .cast("long")
            .alias("days_revised"),
        )
    )


def daily_events_by_kind(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot daily event counts into one column per known event type."""
    return (
        with_payload_fields(activity_log(spark, source), "event")
        .groupBy(to_date("event_timestamp").alias("activity_date"))
        .pivot("event", EVENT_KINDS)
        .count()
        .fillna(0)
    )


def customer_activity_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last event timestamp for each customer id."""
    return (
        activity_log(spark, source)
        .groupBy("customer_id")
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


def favourite_recipes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each signed-in customer's most viewed recipe, breaking ties by recipe id."""
    views = recipe_views(activity_log(spark, source).filter("customer_id IS NOT NULL"))
    view_counts = views.groupBy("customer_id", "recipe_id").agg(
        count("*").alias("recipe_views")
    )
    return top_k_per_group(
        view_counts, ["customer_id"], [desc("recipe_views"), "recipe_id"]
    )


def long_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions longer than the mean session length for their start date."""
    sessions = compute_session_bounds(activity_log(spark, source)).select(
        to_date("session_start").alias("activity_date"), "session_id", "length_seconds"
    )
    daily_means = sessions.groupBy("activity_date").agg(
        avg("length_seconds").alias("mean_seconds")
    )
    return skew_join(sessions, daily_means, ["activity_date"]).filter(
        "length_seconds > mean_seconds"
    )


def session_step_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Count the (search, view) pairs in each session that has both funnel steps."""
    events = activity_log(spark, source)
    searches, views = (
        filter_events_by_name(events, [step])
        .groupBy("session_id")
        .agg(count("*").alias(count_column))
        for step, count_column in [
            (SEARCH_EVENT, "searches"),
            (VIEW_EVENT, "recipe_views"),
        ]
    )
    return searches.join(views, "session_id").selectExpr(
        "*", "searches * recipe_views AS pairs"
    )
