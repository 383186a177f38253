"""Data quality alerts for event log issues that would distort the daily report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, to_date, unix_date, when

from pantrylens.functions.payload import VIEW_EVENT, with_payload_fields
from pantrylens.plans.entities import is_late
from pantrylens.sources.tables import Source, Tables

# Check name -> SQL predicate that is true if an event fails, or null if the check does not apply.
CHECKS = {
    "bad_payload": "NOT readable",
    "no_session": "no_session",
    "no_timestamp": "no_timestamp",
    "late": "late",
    "no_recipe": "IF(is_view, recipe_id IS NULL, NULL)",
    "unknown_recipe": "IF(is_view, recipe_id IS NOT NULL AND known IS NULL, NULL)",
}


def daily_log_alerts(
    spark: SparkSession,
    source: Source,
    *,
    days: int = 7,
    factor: int = 3,
    min_failed: int = 10,
) -> DataFrame:
    """Run daily data quality checks on the event log and flag spikes in the failure rate.

    Events are deduplicated and grouped by received date. ``usual_rate`` is the baseline failure
    rate over the preceding ``days``. An alert requires at least ``min_failed`` failures and a rate
    above ``factor`` times the baseline. Events are pre-aggregated by recipe before the catalogue
    join to avoid skew from hot keys.
    """
    tables = Tables(spark, source)
    is_view = col("event").eqNullSafe(VIEW_EVENT)
    events = with_payload_fields(
        tables["website_activity"], "event", "recipe_id"
    ).select(
        "event_id",
        to_date("received_at").alias("received_date"),
        "readable",
        isnull("session_id").alias("no_session"),
        isnull("event_timestamp").alias("no_timestamp"),
        is_late().eqNullSafe(True).alias("late"),
        is_view.alias("is_view"),
        when(is_view, col("recipe_id")).alias("recipe_id"),
    )
    stack_args = ", ".join(
        f"'{name}', {predicate}" for name, predicate in CHECKS.items()
    )
    daily_counts = (
        events.distinct()
        .groupBy(*events.columns[1:])
        .count()
        .join(
            tables["recipe"].selectExpr("recipe_id", "true AS known"),
            "recipe_id",
            "left",
        )
        .selectExpr("*", f"stack({len(CHECKS)}, {stack_args}) AS (check_name, fails)")
        .filter("fails IS NOT NULL")
        .groupBy("received_date", "check_name")
        .agg(expr("sum(count) AS checked"), expr("sum(IF(fails, count, 0)) AS failed"))
    )

    check_window = Window.partitionBy("check_name").orderBy(unix_date("received_date"))
    checked, failed = (
        col(name).cast("decimal(19, 0)") for name in ("checked", "failed")
    )
    baseline_checked, baseline_failed = (
        F.sum(name).over(check_window.rangeBetween(-days, -1))
        for name in ("checked", "failed")
    )
    is_spike = (
        failed * baseline_checked > checked * baseline_failed * factor
    ).eqNullSafe(True)
    return daily_counts.select(
        "*",
        expr("failed / checked AS fail_rate"),
        (baseline_failed / baseline_checked).alias("usual_rate"),
        (is_spike & (failed >= min_failed)).alias("alert"),
    )
