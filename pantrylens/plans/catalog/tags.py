"""Recipe aggregations by food tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnull, percentile, struct

from pantrylens.operators.nested import clean_set, min_item_per_tag
from pantrylens.plans.catalog.ingredients import sum_recipe_nutrition
from pantrylens.sources.tables import Source, Tables, read_table


def first_recipe_by_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recipe name that the standard recommendation report suggests for each raw tag."""
    return min_item_per_tag(
        read_table(spark, source, "recipe"), "tag_list", "recipe_name"
    )


def recipe_per_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw tag's recipe count and its first recipe, ordered by name and then id."""
    return (
        read_table(spark, source, "recipe")
        .selectExpr(
            "recipe_id", "recipe_name", "explode(array_distinct(tag_list)) AS tag"
        )
        .filter("tag IS NOT NULL")
        .groupBy("tag")
        .agg(
            count("*").alias("recipes"),
            F.min(struct(isnull("recipe_name"), "recipe_name", "recipe_id")).alias(
                "first"
            ),
        )
        .selectExpr(
            "tag", "recipes", "first.recipe_name AS suggested_recipe", "first.recipe_id"
        )
    )


def tag_calorie_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute calorie statistics per cleaned tag, excluding recipes with null total calories.

    The median is exact. Its aggregation buffer holds a count per distinct calorie total rather
    than a value per recipe.
    """
    tables = Tables(spark, source)
    return (
        sum_recipe_nutrition(tables["recipe"], tables["nutrition"], "tag_list")
        .filter("total_calories IS NOT NULL")
        .select(explode(clean_set("tag_list")).alias("tag"), "total_calories")
        .groupBy("tag", "total_calories")
        .count()
        .groupBy("tag")
        .agg(
            F.sum("count").alias("recipes"),
            expr("sum(total_calories * count) / sum(count) AS avg_calories"),
            percentile("total_calories", 0.5, col("count")).alias("median_calories"),
            F.max("total_calories").alias("max_calories"),
        )
    )
