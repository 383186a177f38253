"""Recipe similarity and near-duplicate detection.

Recipes are compared by the Jaccard similarity of their cleaned ingredient sets (intersection size
divided by union size). Recipes without ingredients never match.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pantrylens.operators.graph import with_component
from pantrylens.operators.relational import attach_count, skew_join, tiled_join
from pantrylens.operators.similarity import (
    distinct_sets,
    approximate_neighbours,
    similarity_edges,
    similar_pairs,
)
from pantrylens.plans.entities import cleaned_recipes
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, Tables


def near_duplicate_recipes(
    spark: SparkSession, source: Source, *, threshold: float = 0.8
) -> DataFrame:
    """Find all unique recipe pairs with a similarity of at least ``threshold``."""
    recipes = _recipes_with_ingredient_sets(Tables(spark, source))
    sets = _select_distinct_sets(recipes)
    exact_duplicates = sets.filter("copies > 1").selectExpr(
        "id", "id AS other_id", "bigint(size(items)) AS shared", "1D AS similarity"
    )
    set_pairs = (
        similar_pairs(sets, _to_fraction(threshold))
        .unionByName(exact_duplicates)
        .join(sets.selectExpr("id AS other_id", "copies"), "other_id")
    )
    left = set_pairs.join(recipes.selectExpr("id", "recipe_id AS one"), "id")
    right = recipes.selectExpr("id AS other_id", "recipe_id AS other", "copies")
    return (
        tiled_join(left, right, "other_id", "copies", "one")
        .filter("id != other_id OR one < other")
        .selectExpr(
            "least(one, other) AS recipe_id_a",
            "greatest(one, other) AS recipe_id_b",
            "shared AS shared_ingredients",
            "similarity",
        )
    )


def recipe_families(
    spark: SparkSession, source: Source, *, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate recipes into connected components, labelled by minimum recipe id."""
    tables = Tables(spark, source)
    recipes = _recipes_with_ingredient_sets(tables)
    edges = similarity_edges(_select_distinct_sets(recipes), _to_fraction(threshold))
    families = with_component(
        recipes, "id", edges.selectExpr("id AS src", "other_id AS dst"), "family_id"
    )
    with_family_size = attach_count(families, families, ["family_id"], "family_size")
    return (
        tables["recipe"]
        .join(with_family_size, "recipe_id", "left")
        .selectExpr(
            "recipe_id",
            "coalesce(family_id, recipe_id) AS family_id",
            "coalesce(family_size, 1) AS family_size",
        )
    )


def approx_similar_recipes(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 0.5,
    num_orderings: int = 20,
    window_size: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Find an approximate nearest neighbour for each recipe, trading recall for speed.

    The reported similarity is exact. Recipes with no candidate at or above ``threshold`` get nulls.
    Increasing ``num_orderings`` or ``window_size`` improves recall but costs more compute.
    """
    recipes = _recipes_with_ingredient_sets(Tables(spark, source))
    best_matches = (
        approximate_neighbours(
            _select_distinct_sets(recipes), num_orderings, window_size, seed
        )
        .filter(col("similarity") >= threshold)
        .groupBy("id")
        .agg(F.max(struct("similarity", "other_id")).alias("best"))
    )
    return skew_join(recipes, best_matches, ["id"], "left").selectExpr(
        "recipe_id",
        "IF(copies > 1, IF(recipe_id = id, last_id, id), best.other_id) AS similar_recipe_id",
        "IF(copies > 1, 1D, best.similarity) AS similarity",
    )


def _recipes_with_ingredient_sets(tables: Tables) -> DataFrame:
    """Join each recipe that has ingredients to the :func:`distinct_sets` row for its set."""
    recipe_items = cleaned_recipes(tables, "ingredients").selectExpr(
        "recipe_id AS id", "ingredients AS items"
    )
    sets = distinct_sets(recipe_items.filter("size(items) > 0"))
    recipes = skew_join(
        recipe_items.withColumnRenamed("id", "recipe_id"), sets, ["items"]
    )
    return materialize(recipes, "recipe-sets")


def _select_distinct_sets(recipes: DataFrame) -> DataFrame:
    return recipes.filter("recipe_id = id").drop("recipe_id")


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)
