"""Geocoding of free-text city and state names against the gazetteer."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    struct,
    when,
)

from pantrylens.functions.geo import EARTH, EarthConstants, great_circle_miles
from pantrylens.functions.text import normalize_key
from pantrylens.operators.relational import deduplicate_by_key, with_scalar

PLACE_KEYS = ["city_name", "state_abbr"]


def with_place_keys(
    df: DataFrame,
    city_col: str,
    state_col: str,
    clean: Callable[[str], Column] = normalize_key,
) -> DataFrame:
    """Add the normalized city and state as join keys, using the gazetteer's column names."""
    return df.withColumns(
        {"city_name": clean(city_col), "state_abbr": clean(state_col)}
    )


def geocode(
    df: DataFrame,
    cities: DataFrame,
    city_col: str,
    state_col: str,
    how: str = "inner",
    clean: Callable[[str], Column] = normalize_key,
) -> DataFrame:
    """Join each row to all gazetteer entries for its city and state. Null keys never match.

    Only ``df`` is normalized; pass the gazetteer as stored, or from :func:`clean_gazetteer` or
    :func:`canonical_places`. Use a left join to keep unmatched rows.
    """
    return with_place_keys(df, city_col, state_col, clean).join(cities, PLACE_KEYS, how)


def clean_gazetteer(cities: DataFrame) -> DataFrame:
    """Drop gazetteer entries with a null city or state, and normalize both columns."""
    return with_place_keys(cities.dropna(subset=PLACE_KEYS), *PLACE_KEYS)


def canonical_places(cities: DataFrame) -> DataFrame:
    """Deduplicate by normalized place, keeping the lowest id and adding an ``entries`` count."""
    return deduplicate_by_key(
        clean_gazetteer(cities), PLACE_KEYS, "city_id", count="entries"
    )


def geocoded_places(cities: DataFrame) -> DataFrame:
    """Return the canonical places that have coordinates."""
    return canonical_places(cities).drop("entries").dropna(subset=["lat", "lon"])


def with_anchor_miles(
    df: DataFrame,
    cities: DataFrame,
    anchors: Mapping[str, tuple[str, str]],
    required: bool = True,
    earth: EarthConstants = EARTH,
) -> DataFrame:
    """Add the unrounded ``<label>_distance_miles`` from each row's coordinates to each anchor.

    ``anchors`` maps a label to a city and state, spelled as in ``cities``. Rows are duplicated for
    each gazetteer entry that matches an anchor. If an anchor has no match, the result is empty
    when ``required`` is true; otherwise its distances are null.
    """
    explode_fn = explode if required else explode_outer
    # Spark merges aggregates over the same input, so all anchors are resolved in a single scan.
    anchor_cities = cities.filter(
        col("city_name").isin([city for city, _ in anchors.values()])
    )
    for label, (city, state) in anchors.items():
        is_anchor = (col("city_name") == city) & (col("state_abbr") == state)
        points = anchor_cities.agg(collect_list(when(is_anchor, struct("lat", "lon"))))
        miles = great_circle_miles("lat", "lon", "_anchor.lat", "_anchor.lon", earth)
        df = (
            with_scalar(df, "_anchors", points)
            .withColumn("_anchor", explode_fn("_anchors"))
            .withColumn(f"{label}_distance_miles", miles)
            .drop("_anchors", "_anchor")
        )
    return df
