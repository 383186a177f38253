"""Catalogue coverage of visitor search terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    regexp_extract_all,
    sort_array,
    upper,
)

from pantrylens.functions.payload import SEARCH_EVENT
from pantrylens.functions.text import normalize_key
from pantrylens.operators.containment import count_supersets, with_sort_position
from pantrylens.plans.entities import filter_events_by_name
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, Tables

# Matches one token: a maximal sequence of Unicode letters and decimal digits.
WORD = r"[\p{L}\p{Nd}]+"


def search_term_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the recipes containing every token of each search term, to identify catalogue gaps.

    Tokens come from the recipe name, tags and ingredients; ``name_matches`` uses only the name.
    ``recipe_id`` is the top match, preferring name matches and then ordering by name and id.
    Matches are counted per block of recipes to avoid producing a row per (term, recipe) pair.
    """
    tables = Tables(spark, source)
    terms = (
        filter_events_by_name(tables["website_activity"], [SEARCH_EVENT], "terms")
        .groupBy(normalize_key("terms").alias("term"))
        .agg(count_distinct("event_id").alias("searches"))
        .withColumn("items", _words(col("term")))
        .filter("size(items) > 0")
    )
    recipes = with_sort_position(
        tables["recipe"], asc_nulls_last("recipe_name"), "recipe_id"
    ).select(
        "recipe_id",
        "place",
        _words(concat_ws(" ", "recipe_name")).alias("in_name"),
        _words(concat_ws(" ", "recipe_name", "tag_list", "ingredients")).alias(
            "offered"
        ),
    )
    terms, recipes = materialize(terms, "terms"), materialize(recipes, "recipe-words")

    token_sets = terms.select("items").distinct()
    all_matches, name_matches = (
        count_supersets(
            token_sets, recipes.select("place", col(token_col).alias("items"))
        )
        for token_col in ("offered", "in_name")
    )
    return (
        terms.join(
            all_matches.toDF("items", "matching_recipes", "first_match"),
            "items",
            "left",
        )
        .join(
            name_matches.toDF("items", "name_matches", "first_by_name"), "items", "left"
        )
        .withColumn("place", coalesce("first_by_name", "first_match"))
        .join(recipes.select("place", "recipe_id"), "place", "left")
        .select("term", "searches", "matching_recipes", "name_matches", "recipe_id")
        .fillna(0)
    )


def _words(text: Column) -> Column:
    return sort_array(array_distinct(regexp_extract_all(upper(text), lit(WORD), 0)))
