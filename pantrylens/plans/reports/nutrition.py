"""Report of total calories and fat for selected recipes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pantrylens.functions.numbers import parse_integer_quantity
from pantrylens.functions.text import ingredient_key, as_list
from pantrylens.operators.nested import array_rollup, consolidate_lookup
from pantrylens.sources.tables import Source, Tables

# Recipes included in the report by default.
COOKIE_RECIPES = (
    "birthday cookie",
    "a perfect sugar cookie",
    "honey oatmeal raisin cookies",
    "frosted lemon cookies",
    "snickerdoodles cinnamon cookies",
)


def recipe_nutrition(
    spark: SparkSession,
    source: Source,
    *,
    names: Iterable[str] = COOKIE_RECIPES,
    strict: bool = False,
    keep_plain_names: bool = False,
    numeric_fat: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Sum the calories and whole grams of fat across the ingredients of the named recipes.

    Recipes with the same name are aggregated together, and rows are sorted by name if ``ordered``.
    See :func:`nutrition_totals` for the matching rules and the remaining options.
    """
    tables = Tables(spark, source)
    selected_recipes = tables["recipe"].filter(col("recipe_name").isin(as_list(names)))
    totals = nutrition_totals(
        selected_recipes, tables["nutrition"], strict, keep_plain_names, numeric_fat
    )
    return totals.orderBy("recipe_name") if ordered else totals


def nutrition_totals(
    recipes: DataFrame,
    nutrition: DataFrame,
    strict: bool = False,
    keep_plain_names: bool = False,
    numeric_fat: bool = False,
) -> DataFrame:
    """Return ``total_calories`` and ``total_fat`` for each recipe name with a matched ingredient.

    Each ingredient gets the maximum calories and maximum fat among the foods whose name starts
    with the ingredient followed by a comma; ``keep_plain_names`` also matches names without a
    comma. Fat is compared as a string, so ``9g`` ranks above ``10g``, unless ``numeric_fat`` is
    set. A fat value that needs parsing but is not a valid number of grams is treated as null, or
    fails the job with ``strict``.
    """
    fat_grams = parse_integer_quantity("total_fat", "g", strict)
    if numeric_fat:
        nutrition = nutrition.withColumn("total_fat", fat_grams)
        fat_grams = col("total_fat")
    lookup = consolidate_lookup(
        nutrition, "ingredient_name", "id", ["calories", "total_fat"], keep_plain_names
    )
    measures = {"total_calories": "calories", "total_fat": fat_grams}
    return array_rollup(
        recipes, "ingredients", lookup, ["recipe_name"], measures, ingredient_key
    )
