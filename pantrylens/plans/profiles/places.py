"""Diagnostic views of addresses, suppliers and the gazetteer."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc, expr, trim, upper

from pantrylens.functions.numbers import round_to_long
from pantrylens.functions.text import normalize_key
from pantrylens.operators.geocoding import (
    PLACE_KEYS,
    geocode,
    with_anchor_miles,
    with_place_keys,
)
from pantrylens.operators.relational import filter_by_region, top_k_per_group
from pantrylens.operators.spatial import pairs_within
from pantrylens.plans.delivery.coverage import DELIVERY_RADIUS_MILES
from pantrylens.plans.delivery.network import HUB
from pantrylens.plans.entities import POINT_COLUMNS, address_places, supplier_places
from pantrylens.plans.reports.affected import REGIONS
from pantrylens.sources.tables import Source, Tables, read_table


def address_cleaning_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each address's city in raw, trimmed-only, upper-cased-only and join key form."""
    return read_table(spark, source, "customer_address").select(
        "customer_id",
        "customer_city",
        trim("customer_city").alias("trimmed"),
        upper("customer_city").alias("upper_cased"),
        normalize_key("customer_city").alias("join_key"),
    )


def addresses_per_place(spark: SparkSession, source: Source) -> DataFrame:
    """Count address rows per normalized city and state, including places not in the gazetteer."""
    return (
        _read_cleaned_addresses(spark, source)
        .groupBy(*PLACE_KEYS)
        .agg(count("*").alias("addresses"))
    )


def largest_places_per_state(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """Return the top ``k`` cities per state by address count, breaking ties by name."""
    order_by = [desc("addresses"), asc_nulls_last("city_name")]
    places = addresses_per_place(spark, source)
    return top_k_per_group(places, ["state_abbr"], order_by, k, rank="place_rank")


def addresses_in_regions(
    spark: SparkSession,
    source: Source,
    *,
    regions: Mapping[str, Iterable[str]] = REGIONS
) -> DataFrame:
    """Return the address rows in ``regions``, a mapping of state to cities."""
    return filter_by_region(
        _read_cleaned_addresses(spark, source), "state_abbr", "city_name", regions
    )


def address_entry_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Join each address to every raw gazetteer entry that qualifies its customer for assignment."""
    tables = Tables(spark, source)
    addresses = tables["customer_address"]
    matches = geocode(addresses, tables["us_cities"], "customer_city", "customer_state")
    return matches.select(*addresses.columns, "city_id")


def suppliers_with_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the suppliers eligible for assignment, joined to each matching gazetteer entry."""
    tables = Tables(spark, source)
    join_condition = expr(
        "upper(supplier_city) = city_name AND upper(supplier_state) = state_abbr"
    )
    suppliers = tables["supplier_info"].alias("supplier")
    entries = tables["us_cities"].alias("entry")
    return suppliers.join(entries, join_condition).select("supplier.*", "entry.*")


def supplier_export(spark: SparkSession, source: Source) -> DataFrame:
    """Return the suppliers with unprefixed column names for export."""
    return read_table(spark, source, "supplier_info").toDF(
        "id", "name", "city", "state"
    )


def untidy_supplier_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return suppliers excluded from customer assignment by an untrimmed city or state."""
    return (
        read_table(spark, source, "supplier_info")
        .withColumn("cleaned_city", normalize_key("supplier_city"))
        .withColumn("cleaned_state", normalize_key("supplier_state"))
        .filter(
            "cleaned_city != upper(supplier_city) OR cleaned_state != upper(supplier_state)"
        )
    )


def miles_from_hub(
    spark: SparkSession, source: Source, *, hub: tuple[str, str] = HUB
) -> DataFrame:
    """Return exact and rounded miles from the hub to each gazetteer entry matching an address."""
    tables = Tables(spark, source)
    cities = tables["us_cities"]
    matches = geocode(
        tables["customer_address"], cities, "customer_city", "customer_state"
    )
    return with_anchor_miles(matches, cities, {"hub": hub}, required=False).select(
        "customer_id",
        "city_id",
        "hub_distance_miles",
        round_to_long("hub_distance_miles").alias("whole_miles"),
    )


def delivery_options(
    spark: SparkSession, source: Source, *, miles: float = DELIVERY_RADIUS_MILES
) -> DataFrame:
    """Pair each customer place with every supplier place within the delivery radius."""
    tables = Tables(spark, source)
    sites = supplier_places(tables).withColumnRenamed("city_id", "supplier_city_id")
    return pairs_within(address_places(tables), sites, miles).selectExpr(
        "city_id",
        "addresses",
        "supplier_city_id",
        "suppliers",
        "miles AS distance_in_miles",
    )


def supplier_transfer_options(
    spark: SparkSession, source: Source, *, miles: float = DELIVERY_RADIUS_MILES
) -> DataFrame:
    """Self-join supplier places within ``miles``, including both directions and self-pairs."""
    places = supplier_places(Tables(spark, source)).select(*POINT_COLUMNS)
    origins, destinations = (
        places.toDF(name, "lat", "lon") for name in ("from_city_id", "to_city_id")
    )
    pairs = pairs_within(origins, destinations, miles)
    return pairs.selectExpr("from_city_id", "to_city_id", "miles AS distance_in_miles")


def _read_cleaned_addresses(spark: SparkSession, source: Source) -> DataFrame:
    addresses = read_table(spark, source, "customer_address")
    return with_place_keys(addresses, "customer_city", "customer_state")
