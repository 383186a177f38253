"""Demand on each supplier from its assigned customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    min_by,
)

from pantrylens.functions.timestamps import week_start
from pantrylens.operators.relational import skew_join, top_k_per_group
from pantrylens.plans.entities import (
    cleaned_recipes,
    filter_timestamped,
    recipe_views,
    tag_answers,
)
from pantrylens.plans.reports.assignment import customer_assignment
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, Tables


def supplier_outage_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report each supplier's customer count and fallback distances if only that supplier fails."""
    tables = Tables(spark, source)
    customers = (
        customer_assignment(tables, k=2)
        .groupBy("customer_id")
        .agg(
            min_by("supplier_id", "rank").alias("supplier_id"),
            F.min("miles").alias("miles"),
            expr("min(miles) FILTER (WHERE rank = 2) AS fallback_miles"),
        )
    )
    supplier_stats = customers.groupBy("supplier_id").agg(
        count("*").alias("customers"),
        avg("miles").alias("avg_miles"),
        avg("fallback_miles").alias("avg_fallback_miles"),
        F.max("fallback_miles").alias("max_fallback_miles"),
    )
    suppliers = tables["supplier_info"].select("supplier_id")
    return suppliers.join(supplier_stats, "supplier_id", "left").fillna(
        0, ["customers"]
    )


def supplier_top_preferences(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Return each supplier's top ``k`` liked tags, with the share of its customers liking each."""
    tables = Tables(spark, source)
    assignments = customer_assignment(tables).select("customer_id", "supplier_id")
    assignments = materialize(assignments, "assignment")
    tag_counts = (
        tag_answers(tables)
        .distinct()
        .join(assignments, "customer_id")
        .groupBy("supplier_id", "tag")
        .agg(count("*").alias("customers"))
    )
    return (
        top_k_per_group(
            tag_counts, ["supplier_id"], [desc("customers"), "tag"], k, rank="tag_rank"
        )
        .join(assignments.groupBy("supplier_id").count(), "supplier_id")
        .selectExpr(
            "supplier_id", "tag_rank", "tag", "customers", "customers / count AS share"
        )
    )


def supplier_ingredient_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each supplier's weekly ingredient demand from its customers' recipe views.

    Each view counts once per distinct ingredient in the recipe.
    """
    tables = Tables(spark, source)
    customer_events = filter_timestamped(tables["website_activity"]).filter(
        "customer_id IS NOT NULL"
    )
    views = (
        recipe_views(customer_events)
        .groupBy(
            "customer_id",
            week_start("event_timestamp").alias("week_start"),
            "recipe_id",
        )
        .agg(count_distinct("event_id").alias("views"))
    )
    assignments = customer_assignment(tables).select("customer_id", "supplier_id")
    views_with_ingredients = views.join(
        cleaned_recipes(tables, "ingredients"), "recipe_id"
    )
    return (
        skew_join(views_with_ingredients, assignments, ["customer_id"])
        .withColumn("ingredient", explode("ingredients"))
        .groupBy("supplier_id", "week_start", "ingredient")
        .agg(
            F.sum("views").alias("recipe_views"),
            count_distinct("customer_id").alias("customers"),
        )
    )
