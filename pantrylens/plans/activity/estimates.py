"""Approximate metrics that use mergeable sketches and sampling to avoid shuffling every id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
)

from pantrylens.functions.timestamps import week_start
from pantrylens.operators.relational import blocked_cross_join
from pantrylens.operators.sessions import compute_session_bounds
from pantrylens.plans.entities import cleaned_recipes, filter_timestamped, recipe_views
from pantrylens.sources.scratch import materialize
from pantrylens.sources.store import TableStore
from pantrylens.sources.tables import Folder, Source, Tables, read_table

# HyperLogLog sketches have 2**14 registers: at most 16 kB, with a standard error of 0.8%.
SKETCH_BITS = 14

DAILY_SKETCHES = "daily_reach_sketches"


def approx_rolling_reach(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    periods: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Estimate distinct sessions and customers over rolling windows ending on each day.

    Daily HyperLogLog sketches are stored under ``target``, so :func:`estimate_rolling_reach` can
    compute other window lengths without rescanning the event log.
    """
    sketches = (
        filter_timestamped(read_table(spark, source, "website_activity"))
        .groupBy(to_date("event_timestamp").alias("activity_date"))
        .agg(
            # Append a suffix because the sketch ignores empty strings.
            hll_sketch_agg(concat("session_id", lit(".")), SKETCH_BITS).alias(
                "sessions"
            ),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )
    store = TableStore(spark, target)
    with store.transaction(DAILY_SKETCHES) as transaction:
        transaction.replace(DAILY_SKETCHES, sketches)
    return estimate_rolling_reach(store.read(DAILY_SKETCHES), periods)


def estimate_rolling_reach(sketches: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Merge daily sketches into rolling distinct counts per sketch date and window length."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("sessions", "customers")
    ]
    return (
        sketches.withColumn(
            "period_days", explode(lit(list(periods)).cast("array<long>"))
        )
        .withColumn("age", expr("explode(sequence(0, int(period_days) - 1))"))
        .groupBy(date_add("activity_date", "age").alias("activity_date"), "period_days")
        .agg(*estimates, F.min("age").alias("age"))
        .filter("age = 0")
        .drop("age")
    )


def approx_session_length_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 session length by start date, to show the tail that the mean hides.

    Each estimate is an observed length with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    length_quantiles = percentile_approx(
        "length_seconds", [p / 100 for p in percentiles], accuracy
    )
    return (
        compute_session_bounds(
            filter_timestamped(read_table(spark, source, "website_activity"))
        )
        .groupBy(to_date("session_start").alias("activity_date"))
        .agg(
            count("*").alias("sessions"),
            *[
                length_quantiles[i].alias(f"p{p}_seconds")
                for i, p in enumerate(percentiles)
            ],
        )
    )


def approx_popular_recipes(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find the heavy hitters: recipes with at least ``share`` of a week's views.

    Recipes below ``share / 2`` are never returned. A frequent-items sketch tracking ``m`` recipes
    has an error of at most ``3.5 / m`` of all views. It is sized for an error below ``share / 4``,
    and the threshold is set midway between ``share / 2`` and ``share``.
    """
    heavy_hitters = expr(
        f"approx_top_k(recipe_id, {round(2 / share)}, {round(20 / share)})"
    )
    return (
        recipe_views(filter_timestamped(read_table(spark, source, "website_activity")))
        .groupBy(week_start("event_timestamp").alias("week_start"))
        .agg(heavy_hitters.alias("heaviest"), count("*").alias("week_views"))
        .selectExpr(
            "week_start",
            "inline(heaviest) AS (recipe_id, estimated_views)",
            "week_views",
        )
        .filter(col("estimated_views") >= 0.75 * share * col("week_views"))
    )


def approx_tag_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct customers viewing each recipe tag, and the union for each tag pair.

    The event log is aggregated to one sketch per tag, so only the sketches are cross joined.
    """
    tables = Tables(spark, source)
    views = recipe_views(tables["website_activity"].filter("customer_id IS NOT NULL"))
    recipe_sketches = views.groupBy("recipe_id").agg(
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    )
    audiences = (
        cleaned_recipes(tables, "tags")
        .join(recipe_sketches, "recipe_id")
        .select(explode("tags").alias("tag"), "sketch")
        .groupBy("tag")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .withColumn("audience", hll_sketch_estimate("sketch"))
    )
    audiences = materialize(audiences, "audiences")
    left, right = (
        audiences.toDF(*[f"{name}_{suffix}" for name in audiences.columns])
        for suffix in "ab"
    )
    audience_cols = ["audience_a", "audience_b"]
    union_size = greatest(
        hll_sketch_estimate(hll_union("sketch_a", "sketch_b")), *audience_cols
    )
    return (
        blocked_cross_join(left, right, ["tag_a"], ["tag_b"], mirrored=True)
        .withColumn(
            "audience_either", least(union_size, expr("audience_a + audience_b"))
        )
        .selectExpr(
            "least(tag_a, tag_b) AS tag_a",
            "greatest(tag_a, tag_b) AS tag_b",
            "IF(tag_a < tag_b, audience_a, audience_b) AS audience_a",
            "IF(tag_a < tag_b, audience_b, audience_a) AS audience_b",
            "audience_either",
        )
    )


def session_sample(
    spark: SparkSession, source: Source, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a fraction of sessions, keeping all their distinct events, for exploratory analysis.

    Sampling hashes only the session id and seed, so late-arriving events stay with their session.
    """
    normalized_hash = xxhash64(lit(seed), "session_id") / 2.0**64 + 0.5
    event_log = read_table(spark, source, "website_activity")
    return event_log.filter(
        isnotnull("session_id") & (normalized_hash < fraction)
    ).distinct()
