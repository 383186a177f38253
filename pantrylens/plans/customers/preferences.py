"""Customer tag preferences and how well the catalogue matches them.

A customer's liked tags are the distinct cleaned tags from their active survey answers.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    asc_nulls_last,
    coalesce,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    lit,
    try_divide,
    zeroifnull,
)

from pantrylens.operators.containment import find_first_superset, with_sort_position
from pantrylens.operators.relational import broadcast_if_small, skew_join, with_scalar
from pantrylens.plans.entities import (
    cleaned_recipes,
    liked_tags,
    offered_tags,
    recipe_views,
    tag_answers,
)
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, Tables


def active_preferences_wide(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Pivot each account's first ``n`` liked tags into columns, with its total liked tag count."""
    tables = Tables(spark, source)
    return (
        tables["customer_data"]
        .join(liked_tags(tables), "customer_id", "left")
        .select(
            "customer_id",
            zeroifnull(array_size("liked")).cast("long").alias("preference_count"),
            *[get("liked", i).alias(f"preference_{i + 1}") for i in range(n)],
        )
    )


def tag_demand_supply(spark: SparkSession, source: Source) -> DataFrame:
    """Compare customer demand with the recipe count for each tag, to identify catalogue gaps."""
    tables = Tables(spark, source)
    demand = (
        tag_answers(tables)
        .unionByName(offered_tags(tables), allowMissingColumns=True)
        .groupBy("tag")
        .agg(count_distinct("customer_id").alias("customers"))
    )
    supply = (
        cleaned_recipes(tables, "tags")
        .select(explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("recipes"))
    )
    return (
        demand.join(supply, "tag", "full")
        .fillna(0)
        .withColumn("customers_per_recipe", try_divide("customers", "recipes"))
    )


def tag_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of liked tags.

    A ``lift`` above 1 means the tags co-occur more often than expected by chance. Pairs are
    aggregated map-side, so each task's shuffle output is bounded by the number of possible tag
    pairs, regardless of the number of customers or answers.
    """
    tables = Tables(spark, source)
    customers = liked_tags(tables)
    tags = customers.selectExpr("liked", "posexplode(liked) AS (position, tag_a)")
    pairs = (
        tags.selectExpr(
            "tag_a", "explode(slice(liked, position + 2, size(liked))) AS tag_b"
        )
        .groupBy("tag_a", "tag_b")
        .agg(count("*").alias("both_customers"))
    )
    tag_counts = broadcast_if_small(
        tags.groupBy("tag_a").count(), tables["recipe_tags"]
    )
    return (
        with_scalar(pairs, "everyone", customers.agg(count_if(F.size("liked") > 0)))
        .join(tag_counts.toDF("tag_a", "customers_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "customers_b"), "tag_b")
        .selectExpr(
            *pairs.columns,
            "customers_a",
            "customers_b",
            "double(both_customers) * everyone / (double(customers_a) * customers_b) AS lift",
        )
    )


def best_matching_recipe(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Recommend the recipe that matches the most of each customer's first ``n`` liked tags.

    Ties are broken by recipe name (nulls last), then id. To avoid cross joining customers and
    recipes, the first matching recipe is computed once per distinct subset of liked tags. Each
    preference list then uses its largest subset that has a match.
    """
    tables = Tables(spark, source)
    customers = liked_tags(tables).select(
        "customer_id", F.slice("liked", 1, n).alias("wish")
    )
    customers = materialize(customers, "wishes")
    index_sets = [
        list(combo) for size in range(n) for combo in combinations(range(n), size + 1)
    ]
    tag_subsets = (
        customers.select("wish")
        .distinct()
        .withColumn("picks", explode(lit(index_sets)))
        .filter("array_max(picks) < size(wish)")
        .selectExpr("wish", "transform(picks, pick -> wish[pick]) AS items")
    )
    tag_subsets = materialize(tag_subsets, "wanted-tags")

    sort_keys = [asc_nulls_last("recipe_name"), "recipe_id"]
    recipes = materialize(
        with_sort_position(cleaned_recipes(tables, "tags"), *sort_keys), "recipe-tags"
    )
    recipe_tag_sets = recipes.selectExpr("place", "tags AS items")
    first_matches = find_first_superset(
        tag_subsets.select("items").distinct(), recipe_tag_sets
    )
    position_exprs = [
        f"min(IF(size(items) = {size}, place, NULL))" for size in range(n, 0, -1)
    ]
    best_matches = (
        skew_join(tag_subsets, first_matches, ["items"])
        .groupBy("wish")
        .agg(
            expr("bigint(max(size(items))) AS matched"),
            coalesce(*map(expr, position_exprs)).alias("place"),
        )
        .join(recipes.select("place", "recipe_id", "recipe_name"), "place")
    )
    return skew_join(customers, best_matches, ["wish"], "left").selectExpr(
        "customer_id",
        "bigint(size(wish)) AS preferences",
        "zeroifnull(matched) AS matched",
        "recipe_id",
        "recipe_name",
    )


def preference_view_match(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count and share of each customer's recipe views that match a liked tag."""
    tables = Tables(spark, source)
    customers = liked_tags(tables)
    views = (
        recipe_views(tables["website_activity"].filter("customer_id IS NOT NULL"))
        .select("event_id", "customer_id", "recipe_id")
        .distinct()
        .join(cleaned_recipes(tables, "tags"), "recipe_id")
        .select("customer_id", "tags")
    )
    view_counts = (
        skew_join(views, customers, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("recipe_views"),
            count_if(arrays_overlap("tags", "liked")).alias("matching_views"),
        )
    )
    return (
        customers.select("customer_id")
        .join(view_counts, "customer_id", "left")
        .fillna(0)
        .withColumn("match_rate", try_divide("matching_views", "recipe_views"))
    )
