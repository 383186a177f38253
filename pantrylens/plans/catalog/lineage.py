"""Lineage of user-submitted home recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    nvl,
    try_divide,
)

from pantrylens.functions.text import ingredient_key
from pantrylens.operators.graph import trace_lineage
from pantrylens.operators.nested import clean_set
from pantrylens.sources.tables import Source, read_table


def home_recipe_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each home recipe to its root recipe, with its depth, descendant count and similarity.

    A recipe is a root if its ``based_on_id`` is null or matches no recipe. ``generation`` is the
    number of hops to the root, and ``descendants`` counts direct and indirect descendants.
    ``similarity`` is the Jaccard similarity of the recipe's and root's cleaned ingredients, or null
    if both are empty. Recipes whose ancestor chain reaches a cycle get nulls.

    The traversal uses only ids, and its iteration count is logarithmic in the chain length.
    """
    recipes = read_table(spark, source, "home_recipe")
    ids = recipes.selectExpr("home_recipe_id AS node")
    # Half of the recipes have a null parent, which would skew an outer join into a single task.
    edges = recipes.selectExpr("home_recipe_id AS node", "based_on_id AS parent")
    parents = ids.join(
        edges.dropna().join(ids.toDF("parent"), "parent"), "node", "left"
    )
    column_mapping = {
        "node": "home_recipe_id",
        "root": "original_id",
        "hops": "generation",
    }
    lineage = trace_lineage(parents).withColumnsRenamed(column_mapping)

    ingredients = nvl(clean_set("ingredients", ingredient_key), array())
    ingredient_sets = recipes.select("home_recipe_id", ingredients.alias("own"))
    with_roots = lineage.join(
        ingredient_sets.toDF("original_id", "original"), "original_id"
    )
    intersection_size = array_size(array_intersect("own", "original"))
    similarity = try_divide(
        intersection_size, array_size(array_union("own", "original"))
    )
    return ingredient_sets.join(with_roots, "home_recipe_id", "left").select(
        *lineage.columns, similarity.alias("similarity")
    )
