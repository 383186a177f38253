"""Report that recommends an initial recipe to each customer who is eligible to order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, expr, get

from pantrylens.operators.geocoding import PLACE_KEYS, canonical_places, geocode
from pantrylens.operators.nested import min_item_per_tag
from pantrylens.operators.relational import broadcast_if_small, top_n_wide
from pantrylens.sources.tables import Source, Tables


def preference_recommendation(
    spark: SparkSession,
    source: Source,
    *,
    n: int = 3,
    dedupe_cities: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """List each eligible customer's first ``n`` food preferences and recommend a recipe.

    Eligible customers have an account, an address in the gazetteer and a survey answer, active or
    not. Preferences are raw values sorted by code point. Each is repeated once per combination of
    answer, address and matching gazetteer entry; ``dedupe_cities`` counts one entry per place. The
    recommendation is the first recipe by name that is tagged with the first preference. Rows are
    sorted by email if ``ordered``.
    """
    tables = Tables(spark, source)
    cities = tables["us_cities"]
    tags = tables["recipe_tags"]
    if dedupe_cities:
        cities = canonical_places(cities)

    place_counts = cities.groupBy(*PLACE_KEYS).count()
    match_counts = (
        geocode(
            tables["customer_address"], place_counts, "customer_city", "customer_state"
        )
        .groupBy("customer_id")
        .agg(F.sum("count").alias("matches"))
    )
    answers = tables["customer_survey"].join(tags, "tag_id")
    top_answers = top_n_wide(
        answers, ["customer_id"], "tag_property", n, prefix="answer"
    )

    # Each answer is repeated `matches` times, so preference i is the answer at index i // matches.
    answer_array = array(*top_answers.columns[1:])
    preference_cols = [
        get(answer_array, (i / col("matches")).cast("int")).alias(f"preference_{i + 1}")
        for i in range(n)
    ]
    suggestions = (
        min_item_per_tag(tables["recipe"], "tag_list", "recipe_name")
        .join(tags, col("tag") == col("tag_property"), "left_semi")
        .withColumnRenamed("recipe_name", "suggested_recipe")
    )
    report_df = (
        top_answers.join(match_counts, "customer_id")
        .join(tables["customer_data"], "customer_id")
        .select("customer_id", "first_name", "email", *preference_cols)
        .join(broadcast_if_small(suggestions, tags), expr("preference_1 = tag"), "left")
        .drop("tag")
    )
    return (
        report_df.orderBy(asc_nulls_last("email"), "customer_id")
        if ordered
        else report_df
    )
