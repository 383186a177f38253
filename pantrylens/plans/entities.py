"""Shared business entity definitions, such as geocoded addresses, liked tags and recipe views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array

from pantrylens.functions import with_non_inlined_column
from pantrylens.functions.payload import (
    VIEW_EVENT,
    may_contain_any,
    with_payload_fields,
)
from pantrylens.functions.text import ingredient_key, normalize_key
from pantrylens.functions.timestamps import seconds_to_interval
from pantrylens.operators.geocoding import PLACE_KEYS, geocode, geocoded_places
from pantrylens.operators.nested import clean_set
from pantrylens.sources.tables import Tables

POINT_COLUMNS = ["city_id", "lat", "lon"]
EVENT_COLUMNS = ["session_id", "event_timestamp", "event_id"]

LATE_AFTER_SECONDS = 60 * 60


def geocoded_addresses(tables: Tables) -> DataFrame:
    """Return ``customer_id`` and location for each address row whose place has coordinates."""
    places = geocoded_places(tables["us_cities"])
    geocoded = geocode(
        tables["customer_address"], places, "customer_city", "customer_state"
    )
    return geocoded.select("customer_id", *POINT_COLUMNS)


def geocoded_suppliers(tables: Tables) -> DataFrame:
    """Return ``supplier_id`` and location for each supplier whose place has coordinates."""
    places = geocoded_places(tables["us_cities"])
    geocoded = geocode(
        tables["supplier_info"], places, "supplier_city", "supplier_state"
    )
    return geocoded.select("supplier_id", *POINT_COLUMNS)


def address_places(tables: Tables) -> DataFrame:
    """Aggregate geocoded addresses by place, with the row count in ``addresses``."""
    return (
        geocoded_addresses(tables)
        .groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("addresses"))
    )


def supplier_places(tables: Tables) -> DataFrame:
    """Aggregate geocoded suppliers by place, with their count and smallest supplier id."""
    return (
        geocoded_suppliers(tables)
        .groupBy(*POINT_COLUMNS)
        .agg(
            count("*").alias("suppliers"),
            F.min("supplier_id").alias("first_supplier_id"),
        )
    )


def all_places(tables: Tables) -> DataFrame:
    """Return the location of every gazetteer place that has coordinates."""
    return geocoded_places(tables["us_cities"]).drop(*PLACE_KEYS)


def offered_tags(tables: Tables) -> DataFrame:
    """Return ``tag_id`` and normalized ``tag`` for each non-empty food property."""
    tags = tables["recipe_tags"].select(
        "tag_id", normalize_key("tag_property").alias("tag")
    )
    return tags.filter("tag != ''")


def tag_answers(tables: Tables) -> DataFrame:
    """Return ``customer_id`` and normalized ``tag`` for each active answer, keeping duplicates."""
    answers = tables["customer_survey"].filter("is_active AND customer_id IS NOT NULL")
    return answers.join(offered_tags(tables), "tag_id").select("customer_id", "tag")


def liked_tags(tables: Tables) -> DataFrame:
    """Collect each customer's ``liked`` tags as a sorted set, bounded by the offered tag count."""
    sorted_tags = sort_array(collect_set("tag")).alias("liked")
    return tag_answers(tables).groupBy("customer_id").agg(sorted_tags)


def cleaned_recipes(tables: Tables, *array_columns: str) -> DataFrame:
    """Return recipe ids and names with ``tags``, ``ingredients`` or both as normalized sets."""
    column_specs = {
        "tags": ("tag_list", normalize_key),
        "ingredients": ("ingredients", ingredient_key),
    }
    recipes = tables["recipe"]
    for name in array_columns:
        recipes = with_non_inlined_column(recipes, name, clean_set(*column_specs[name]))
    return recipes.select("recipe_id", "recipe_name", *array_columns)


def filter_timestamped(events: DataFrame) -> DataFrame:
    """Return events with a non-null timestamp."""
    return events.filter("event_timestamp IS NOT NULL")


def is_late() -> Column:
    """Return whether an event arrived over an hour after its event time; null if either is null."""
    return col("received_at") - col("event_timestamp") > seconds_to_interval(
        LATE_AFTER_SECONDS
    )


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return events with the session id and timestamp needed to order them within a session."""
    return events.filter("session_id IS NOT NULL AND event_timestamp IS NOT NULL")


def filter_events_by_name(events: DataFrame, names: list[str], *keys: str) -> DataFrame:
    """Return rows whose ``event`` is in ``names``, extracting the additional payload ``keys``."""
    parsed = with_payload_fields(events.filter(may_contain_any(*names)), "event", *keys)
    return parsed.filter(col("event").isin(names))


def recipe_views(events: DataFrame) -> DataFrame:
    """Return recipe view events with a non-null ``recipe_id`` extracted from the payload."""
    return filter_events_by_name(events, [VIEW_EVENT], "recipe_id").filter(
        "recipe_id IS NOT NULL"
    )
