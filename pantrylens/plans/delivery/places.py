"""Address geocoding and diagnostics for unmatched addresses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc_nulls_last,
    col,
    element_at,
    forall,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from pantrylens.functions.numbers import round_to_long
from pantrylens.operators.geocoding import (
    PLACE_KEYS,
    canonical_places,
    clean_gazetteer,
    geocode,
    geocoded_places,
    with_anchor_miles,
    with_place_keys,
)
from pantrylens.operators.relational import top_k_per_group
from pantrylens.operators.spatial import diameters
from pantrylens.operators.spelling import edit_distance_join
from pantrylens.plans.reports.affected import ANCHORS
from pantrylens.sources.tables import Source, Tables, read_table


def geocode_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Left join each address row to the first gazetteer entry for its place.

    ``match_count`` is 0 for an unmatched place and greater than 1 for an ambiguous one.
    """
    tables = Tables(spark, source)
    addresses = tables["customer_address"]
    places = canonical_places(tables["us_cities"])
    return geocode(addresses, places, "customer_city", "customer_state", "left").select(
        *addresses.columns,
        zeroifnull("entries").alias("match_count"),
        "city_id",
        "lat",
        "lon",
    )


def canonical_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the gazetteer by place and add the maximum distance between its entries.

    A large ``spread_miles`` indicates different towns that share a name.
    """
    cities = read_table(spark, source, "us_cities")
    spreads = diameters(clean_gazetteer(cities), PLACE_KEYS).withColumnRenamed(
        "miles", "spread_miles"
    )
    return canonical_places(cities).join(spreads, PLACE_KEYS, "left")


def place_spelling_repair(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Suggest a spelling correction for each address place with no gazetteer match.

    The suggestion is the city in the same state with the lowest edit distance, with ties broken by
    smallest id. ``addresses`` is the number of rows the correction would fix.
    """
    tables = Tables(spark, source)
    has_place_keys = "city_name != '' AND state_abbr != ''"
    known_places = (
        canonical_places(tables["us_cities"])
        .filter(has_place_keys)
        .select(*PLACE_KEYS, "city_id")
    )
    unmatched = (
        with_place_keys(tables["customer_address"], "customer_city", "customer_state")
        .filter(has_place_keys)
        .join(known_places, PLACE_KEYS, "left_anti")
        .groupBy(*PLACE_KEYS)
        .count()
        .toDF("cleaned_city", "cleaned_state", "addresses")
    )
    fuzzy_matches = edit_distance_join(
        unmatched,
        known_places.toDF("suggested_city", "cleaned_state", "city_id"),
        "cleaned_city",
        "suggested_city",
        ["cleaned_state"],
        max_edits,
    )
    # Add a null-suggestion row per place, ranked last, so places with no fuzzy match are retained.
    candidates = unmatched.unionByName(fuzzy_matches, allowMissingColumns=True)
    best_matches = top_k_per_group(
        candidates, unmatched.columns[:2], [asc_nulls_last("edits"), "city_id"]
    )
    return best_matches.select(*unmatched.columns, "city_id", "suggested_city", "edits")


def anchor_distances(
    spark: SparkSession,
    source: Source,
    *,
    anchors: Mapping[str, tuple[str, str]] = ANCHORS,
) -> DataFrame:
    """Compute the distance from each address row to each anchor city and identify the nearest.

    ``nearer_anchor`` is based on unrounded distances, with ties broken by the order of ``anchors``.
    It is null if any distance is null.
    """
    tables = Tables(spark, source)
    places = geocoded_places(tables["us_cities"])
    distance_columns = [f"{label}_distance_miles" for label in anchors]
    distances = array(*distance_columns)
    min_position = array_position(distances, array_min(distances)).cast("int")
    nearest_anchor = element_at(lit(list(anchors)), min_position)
    place_distances = with_anchor_miles(places, places, anchors, required=False).select(
        *PLACE_KEYS,
        *[round_to_long(name).alias(name) for name in distance_columns],
        when(forall(distances, isnotnull), nearest_anchor).alias("nearer_anchor"),
    )
    addresses = tables["customer_address"]
    return geocode(
        addresses, place_distances, "customer_city", "customer_state", "left"
    ).select(
        "customer_id",
        col("city_name").alias("cleaned_city"),
        col("state_abbr").alias("cleaned_state"),
        *distance_columns,
        "nearer_anchor",
    )
