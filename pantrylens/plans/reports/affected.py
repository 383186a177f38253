"""Customers affected by delivery outages and their distances to replacement supply cities."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pantrylens.functions.geo import EARTH, EarthConstants
from pantrylens.functions.numbers import round_to_long
from pantrylens.functions.text import joined
from pantrylens.operators.geocoding import (
    PLACE_KEYS,
    canonical_places,
    clean_gazetteer,
    with_anchor_miles,
    with_place_keys,
)
from pantrylens.operators.relational import attach_count, filter_by_region
from pantrylens.sources.tables import Source, Tables

# Default affected cities, keyed by state. Note the underscore in PLEASANT_HILL.
REGIONS = {
    "KY": ("CONCORD", "GEORGETOWN", "ASHLAND"),
    "CA": ("OAKLAND", "PLEASANT_HILL"),
    "TX": ("ARLINGTON", "BROWNSVILLE"),
}

# Supply origin cities, keyed by the prefix of their distance column.
ANCHORS = {"chicago": ("CHICAGO", "IL"), "gary": ("GARY", "IN")}


def affected_customers(
    spark: SparkSession,
    source: Source,
    *,
    regions: Mapping[str, Iterable[str]] | DataFrame | str = REGIONS,
    anchors: Mapping[str, tuple[str, str]] = ANCHORS,
    dedupe_cities: bool = False,
    earth: EarthConstants = EARTH,
) -> DataFrame:
    """List addresses in ``regions`` with active preference counts and rounded miles to each anchor.

    ``regions`` maps states to normalized city names. It may also be a DataFrame or catalog table
    name with ``city_name`` and ``state_abbr`` columns and any number of rows, which are normalized
    the same way as addresses.

    Addresses with no account, answers or coordinates are kept, with nulls. Unless ``dedupe_cities``
    is set, the joins fan out to one row per gazetteer entry of the address's city and of each
    anchor. The result is empty if any anchor has no exact match in the gazetteer.
    """
    tables = Tables(spark, source)
    cities = (
        canonical_places(tables["us_cities"]) if dedupe_cities else tables["us_cities"]
    )
    if not isinstance(regions, Mapping):
        regions = with_place_keys(
            spark.table(regions) if isinstance(regions, str) else regions, *PLACE_KEYS
        )

    def filter_to_regions(df: DataFrame) -> DataFrame:
        return filter_by_region(df, "state_abbr", "city_name", regions)

    addresses = with_place_keys(
        tables["customer_address"], "customer_city", "customer_state"
    )
    answers = tables["customer_survey"].filter("is_active")
    customers = (
        attach_count(
            filter_to_regions(addresses), answers, ["customer_id"], "food_pref_count"
        )
        .join(tables["customer_data"], "customer_id", "left")
        .join(filter_to_regions(clean_gazetteer(cities)), PLACE_KEYS, "left")
    )
    distance_columns = [f"{label}_distance_miles" for label in anchors]
    return with_anchor_miles(customers, cities, anchors, earth=earth).select(
        joined("first_name", " ", "last_name").alias("customer_name"),
        col("city_name").alias("cleaned_city"),
        col("state_abbr").alias("cleaned_state"),
        "food_pref_count",
        *[round_to_long(name).alias(name) for name in distance_columns],
    )
