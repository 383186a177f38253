"""Diagnostic views of recipes and their ingredients."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, desc, explode

from pantrylens.functions.numbers import parse_quantity, parse_integer_quantity
from pantrylens.functions.text import ingredient_key, as_list
from pantrylens.operators.relational import top_k_per_group
from pantrylens.plans.catalog.ingredients import nutrition_by_head
from pantrylens.plans.reports.nutrition import COOKIE_RECIPES
from pantrylens.sources.tables import Source, read_table


def recipe_tag_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Explode ``tag_list`` into one row per raw tag; null and empty arrays produce no rows."""
    recipes = read_table(spark, source, "recipe")
    return recipes.select("recipe_id", explode("tag_list").alias("tag"))


def chosen_recipes(
    spark: SparkSession, source: Source, *, names: Iterable[str] = COOKIE_RECIPES
) -> DataFrame:
    """Return the recipes that the nutrition report aggregates under the given names."""
    return read_table(spark, source, "recipe").filter(
        col("recipe_name").isin(as_list(names))
    )


def long_recipes(spark: SparkSession, source: Source, *, lines: int = 12) -> DataFrame:
    """Return recipes with more than ``lines`` ingredients."""
    return read_table(spark, source, "recipe").filter(array_size("ingredients") > lines)


def longest_recipes_per_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recipes with the most ingredients for each raw tag, including ties."""
    recipe_tags = read_table(spark, source, "recipe").selectExpr(
        "explode(array_distinct(tag_list)) AS tag",
        "recipe_id",
        "bigint(array_size(ingredients)) AS lines",
    )
    return top_k_per_group(recipe_tags.dropna(), ["tag"], [desc("lines")], ties=True)


def ingredient_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw ingredient with its lookup key (``head``) and parsed fat quantities."""
    return (
        read_table(spark, source, "recipe")
        .select("recipe_id", explode("ingredients").alias("typed"))
        .withColumn("head", ingredient_key("typed"))
        .join(nutrition_by_head(spark, source), "head", "left")
        .select(
            "recipe_id",
            "typed",
            "head",
            "total_fat",
            parse_quantity("total_fat", "g").alias("grams"),
            parse_integer_quantity("total_fat", "g").alias("whole_grams"),
        )
    )
