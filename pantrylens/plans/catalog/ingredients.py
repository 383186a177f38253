"""Queries that join recipe ingredients to the nutrition table across the full catalogue."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    explode_outer,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from pantrylens.functions.numbers import parse_quantity
from pantrylens.functions.text import leading_term_key, ingredient_key
from pantrylens.operators.itemsets import mine_frequent_itemsets
from pantrylens.operators.nested import clean_list, consolidate_lookup
from pantrylens.operators.relational import top_k_per_group
from pantrylens.operators.spelling import edit_distance_join
from pantrylens.plans.entities import cleaned_recipes
from pantrylens.plans.reports.nutrition import nutrition_totals
from pantrylens.sources.scratch import Snapshots
from pantrylens.sources.tables import Source, Tables, read_table


def nutrition_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate food varieties to one row per ingredient, with the maximum calories and fat.

    Unlike the standard report, this keeps names without a comma and compares fat numerically.
    """
    return build_food_lookup(read_table(spark, source, "nutrition"))


def build_food_lookup(nutrition: DataFrame) -> DataFrame:
    """Build the :func:`nutrition_lookup` result from a nutrition DataFrame."""
    return (
        nutrition.withColumn("grams", parse_quantity("total_fat", "g"))
        .groupBy(
            leading_term_key("ingredient_name", keep_plain_names=True).alias(
                "ingredient"
            )
        )
        .agg(
            count("*").alias("varieties"),
            F.min("id").alias("first_record"),
            F.max("calories").alias("calories"),
            F.max("grams").alias("fat_grams"),
            (count("total_fat") - count("grams")).alias("unreadable_fat"),
        )
        .filter("ingredient != ''")
    )


def nutrition_by_head(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lookup used by the standard nutrition report, which compares fat as strings."""
    nutrition = read_table(spark, source, "nutrition")
    return consolidate_lookup(
        nutrition, "ingredient_name", "id", ["calories", "total_fat"]
    )


def nutrition_by_recipe_name(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the standard nutrition report logic to every recipe name in the catalogue."""
    tables = Tables(spark, source)
    return nutrition_totals(tables["recipe"], tables["nutrition"])


def recipe_ingredient_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Explode ingredient lists into zero-indexed rows and left join their nutrition records."""
    tables = Tables(spark, source)
    return (
        tables["recipe"]
        .select("recipe_id", posexplode("ingredients").alias("position", "element"))
        .withColumn("ingredient", ingredient_key("element"))
        .join(build_food_lookup(tables["nutrition"]), "ingredient", "left")
        .selectExpr(
            "recipe_id",
            "bigint(position) AS line_index",
            "ingredient",
            "first_record",
            "calories",
        )
    )


def catalog_nutrition(spark: SparkSession, source: Source) -> DataFrame:
    """Sum calories and fat per recipe, with total and matched ingredient counts."""
    tables = Tables(spark, source)
    return sum_recipe_nutrition(tables["recipe"], tables["nutrition"], "recipe_name")


def sum_recipe_nutrition(
    recipes: DataFrame, nutrition: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute the :func:`catalog_nutrition` metrics, retaining the recipe's ``extra_cols``.

    Exploded ingredients are aggregated map-side, so only one row per recipe is shuffled.
    """
    ingredient = explode_outer(clean_list("ingredients", ingredient_key)).alias(
        "ingredient"
    )
    return (
        recipes.select("recipe_id", *extra_cols, ingredient)
        .join(build_food_lookup(nutrition), "ingredient", "left")
        .groupBy("recipe_id", *extra_cols)
        .agg(
            count("ingredient").alias("ingredient_count"),
            count("first_record").alias("matched_count"),
            F.sum("calories").alias("total_calories"),
            F.sum("fat_grams").alias("total_fat_grams"),
        )
    )


def unmatched_ingredients(spark: SparkSession, source: Source) -> DataFrame:
    """List ingredients that the standard nutrition report skips, with affected recipe counts.

    ``has_plain_name`` flags those skipped only because their nutrition name has no comma.
    """
    tables = Tables(spark, source)
    nutrition_keys = (
        tables["nutrition"]
        .groupBy(
            leading_term_key("ingredient_name", keep_plain_names=True).alias(
                "ingredient"
            )
        )
        .agg(bool_or(col("ingredient_name").contains(",")).alias("matches"))
    )
    return (
        tables["recipe"]
        .withColumn("ingredient", explode(clean_list("ingredients", ingredient_key)))
        .join(nutrition_keys, "ingredient", "left")
        .filter("matches IS NOT TRUE")
        .groupBy("ingredient", "matches", "recipe_id")
        .count()
        .groupBy("ingredient")
        .agg(
            F.sum("count").alias("mentions"),
            count("*").alias("recipes"),
            F.min("recipe_id").alias("example_recipe_id"),
            (count("matches") > 0).alias("has_plain_name"),
        )
    )


def ingredient_spelling_repair(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Suggest a spelling correction for each ingredient missing from the nutrition table.

    Picks the food with the smallest edit distance, breaking ties by name. Ingredients with no
    candidate are omitted. ``recipes`` counts the recipes whose totals the correction would improve.
    """
    tables = Tables(spark, source)
    known = build_food_lookup(tables["nutrition"]).select("ingredient")
    unmatched = (
        cleaned_recipes(tables, "ingredients")
        .select(explode("ingredients").alias("ingredient"))
        .join(known, "ingredient", "left_anti")
        .groupBy("ingredient")
        .agg(count("*").alias("recipes"))
    )
    names = known.toDF("suggestion")
    candidates = edit_distance_join(
        unmatched, names, "ingredient", "suggestion", [], max_edits
    )
    return top_k_per_group(candidates, ["ingredient"], ["edits", "suggestion"])


def frequent_ingredient_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_support: float = 0.01,
    min_recipes: int = 10
) -> DataFrame:
    """Mine frequent itemsets of two or more ingredients as candidates for ingredient kits."""
    sets = cleaned_recipes(Tables(spark, source), "ingredients").selectExpr(
        "ingredients AS items"
    )
    baskets, recipe_count = Snapshots("baskets").save_and_measure(
        sets.filter("size(items) > 0").groupBy("items").count(), F.sum("count")
    )
    min_count = max(
        min_recipes, math.ceil(Fraction(str(min_support)) * recipe_count), 1
    )
    return (
        mine_frequent_itemsets(baskets, min_count)
        .filter("size(items) > 1")
        .select(
            sort_array("items").alias("ingredient_set"),
            size("items").cast("long").alias("set_size"),
            col("count").alias("recipes"),
            try_divide("count", lit(recipe_count)).alias("support"),
        )
    )
