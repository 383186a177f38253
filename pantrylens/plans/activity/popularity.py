"""Recipe popularity metrics and recipe-to-recipe navigation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    to_date,
    unix_date,
    when,
)

from pantrylens.functions.payload import SAVE_EVENT, VIEW_EVENT
from pantrylens.operators.graph import pagerank
from pantrylens.operators.relational import top_k_per_group, total
from pantrylens.operators.sequences import event_order_key, scan_events
from pantrylens.plans.entities import (
    EVENT_COLUMNS,
    filter_timestamped,
    filter_session_events,
    filter_events_by_name,
    recipe_views,
)
from pantrylens.plans.reports.traffic import daily_top_recipe
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, Tables, read_table


def daily_leading_recipe(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's most viewed recipe id, or null if views without a recipe id rank first."""
    top_recipes = daily_top_recipe(read_table(spark, source, "website_activity"))
    return top_recipes.withColumnRenamed("count", "recipe_views")


def daily_top_recipes(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return each day's ``k`` most viewed recipes with name, session count and share of views."""
    tables = Tables(spark, source)
    view_counts = (
        _views_with_date(tables["website_activity"])
        .groupBy("activity_date", "recipe_id", "session_id")
        .count()
        .groupBy("activity_date", "recipe_id")
        .agg(
            F.sum("count").alias("recipe_views"), count("session_id").alias("sessions")
        )
    )
    daily_totals = view_counts.groupBy("activity_date").agg(
        F.sum("recipe_views").alias("day_views")
    )
    order_by = [desc("recipe_views"), "recipe_id"]
    return (
        top_k_per_group(view_counts, ["activity_date"], order_by, k, rank="recipe_rank")
        .join(daily_totals, "activity_date")
        .join(tables["recipe"], "recipe_id", "left")
        .select(
            "activity_date",
            "recipe_rank",
            "recipe_id",
            "recipe_name",
            "recipe_views",
            "sessions",
            expr("recipe_views / day_views AS share"),
        )
    )


def trending_recipes(
    spark: SparkSession, source: Source, *, k: int = 10, days: int = 7
) -> DataFrame:
    """Return each day's top ``k`` recipes by views above their mean over the preceding ``days``."""
    recipe_window = Window.partitionBy("recipe_id").orderBy(unix_date("activity_date"))
    trending = (
        _views_with_date(read_table(spark, source, "website_activity"))
        .groupBy("activity_date", "recipe_id")
        .agg(count("*").alias("recipe_views"))
        .withColumn(
            "prior_views",
            F.sum("recipe_views").over(recipe_window.rangeBetween(-days, -1)),
        )
        .fillna(0, ["prior_views"])
        .withColumn("rise", days * col("recipe_views") - col("prior_views"))
        .filter("rise > 0")
    )
    ranked = top_k_per_group(
        trending, ["activity_date"], [desc("rise"), "recipe_id"], k, "trend_rank"
    )
    return ranked.select(
        "activity_date", "trend_rank", "recipe_id", "recipe_views", "prior_views"
    )


def recipe_save_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the view-to-save conversion rate of each viewed recipe, counted by session."""
    event_log = filter_session_events(read_table(spark, source, "website_activity"))
    event_name = col("event")
    return (
        filter_events_by_name(event_log, [VIEW_EVENT, SAVE_EVENT], "recipe_id")
        .groupBy("recipe_id", "session_id")
        .agg(
            F.min(when(event_name == VIEW_EVENT, event_order_key())).alias(
                "first_view"
            ),
            F.max(when(event_name == SAVE_EVENT, event_order_key())).alias("last_save"),
        )
        .dropna(subset=["recipe_id", "first_view"])
        .groupBy("recipe_id")
        .agg(
            count("*").alias("viewing_sessions"),
            count_if(expr("last_save > first_view")).alias("saving_sessions"),
        )
        .withColumn("save_rate", expr("saving_sessions / viewing_sessions"))
    )


def next_viewed_recipes(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """For each recipe, return the top ``k`` other recipes viewed next, ranked by session count."""
    transitions = (
        _view_transitions(read_table(spark, source, "website_activity"))
        .filter("src != dst")
        .groupBy(col("src").alias("recipe_id"), col("dst").alias("next_recipe_id"))
        .agg(count_distinct("session_id").alias("sessions"), count("*").alias("moves"))
    )
    order_by = [desc("sessions"), "next_recipe_id"]
    ranked = top_k_per_group(transitions, ["recipe_id"], order_by, k, rank="next_rank")
    return ranked.select(
        "recipe_id", "next_rank", "next_recipe_id", "sessions", "moves"
    )


def recipe_browse_rank(
    spark: SparkSession, source: Source, *, damping: float = 0.85
) -> DataFrame:
    """Score viewed recipes by PageRank over the graph of recipe-to-recipe transitions."""
    edges = _view_transitions(read_table(spark, source, "website_activity"))
    edges = materialize(
        edges.groupBy("src", "dst").agg(count("*").alias("weight")), "moves"
    )
    is_transition = expr("src != dst")
    nodes = (
        edges.groupBy("dst")
        .agg(total("weight", is_transition))
        .toDF("node", "moves_in")
    )
    out_weights = (
        edges.filter(is_transition)
        .groupBy("src")
        .sum("weight")
        .toDF("node", "moves_out")
    )
    return (
        pagerank(nodes, edges.filter(is_transition), damping)
        .join(nodes, "node")
        .join(out_weights, "node", "left")
        .selectExpr(
            "node AS recipe_id",
            "moves_in",
            "zeroifnull(moves_out) AS moves_out",
            "score",
        )
    )


def _views_with_date(event_log: DataFrame) -> DataFrame:
    return recipe_views(filter_timestamped(event_log)).withColumn(
        "activity_date", to_date("event_timestamp")
    )


def _view_transitions(event_log: DataFrame) -> DataFrame:
    """Return deduplicated views with their recipe (``dst``) and the session's previous (``src``)."""
    views = (
        recipe_views(filter_session_events(event_log))
        .selectExpr(*EVENT_COLUMNS, "recipe_id AS dst")
        .distinct()
    )
    return scan_events(
        views, filter_session_events(event_log), carry={"src": col("dst")}
    )
