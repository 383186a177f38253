"""Fallback supplier assignment for outages that close every supplier in an area."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pantrylens.functions.geo import EARTH, EarthConstants
from pantrylens.operators.geocoding import PLACE_KEYS, geocoded_places, with_place_keys
from pantrylens.operators.relational import attach_count, skew_join
from pantrylens.operators.spatial import nearest_join
from pantrylens.plans.entities import POINT_COLUMNS, supplier_places
from pantrylens.plans.reports.affected import REGIONS
from pantrylens.sources.scratch import Workspace, materialize
from pantrylens.sources.tables import Source, Tables

# Initial k for the nearest-neighbour search over supplier places, and its multiplier per iteration.
WIDENING = 8

_LISTING_KEYS = ["area_id", "city_id"]


def plan_area_outages(
    spark: SparkSession,
    source: Source,
    *,
    areas: DataFrame | str | None = None,
    earth: EarthConstants = EARTH,
) -> DataFrame:
    """List the customers in each outage area with their nearest open supplier.

    ``areas`` is a DataFrame or catalog table name with ``area_id``, ``city_name`` and
    ``state_abbr`` columns and any number of rows. It defaults to ``REGIONS``, with one area per
    state. Areas may overlap; each is evaluated independently, with the suppliers in its places
    closed. Duplicate rows and rows containing nulls are ignored.

    ``addresses`` counts the customer's address rows in the area. ``food_pref_count`` counts their
    active survey answers and is null if there are none. The supplier is the one nearest to any of
    those addresses, with ties broken by smallest id. It is null if none of the addresses has
    coordinates or no geocoded supplier is open.
    """
    tables = Tables(spark, source)
    if areas is None:
        default_areas = [
            (state, city, state) for state, cities in REGIONS.items() for city in cities
        ]
        areas = spark.createDataFrame(default_areas, ["area_id", *PLACE_KEYS])
    elif isinstance(areas, str):
        areas = spark.table(areas)
    addresses = with_place_keys(
        tables["customer_address"], "customer_city", "customer_state"
    )
    address_counts = addresses.dropna().groupBy("customer_id", *PLACE_KEYS).count()

    with Workspace() as workspace:
        area_places = (
            with_place_keys(areas, *PLACE_KEYS)
            .select("area_id", *PLACE_KEYS)
            .dropna()
            .distinct()
        )
        area_places = area_places.join(
            geocoded_places(tables["us_cities"]), PLACE_KEYS, "left"
        )
        area_places = workspace.save(area_places, "listings")
        customer_places = area_places.join(
            address_counts.select(*PLACE_KEYS).distinct(), PLACE_KEYS
        )
        customer_places = workspace.save(customer_places, "inhabited")
        sites = workspace.save(supplier_places(tables), "sites")
        matches = _find_nearest_open_sites(
            customer_places.dropna(), sites, area_places, earth, workspace
        )
        assignments = customer_places.join(matches, _LISTING_KEYS, "left").select(
            "area_id", *PLACE_KEYS, "offer"
        )
        assignments = materialize(assignments, "offers")

    customers = (
        skew_join(address_counts, assignments, PLACE_KEYS)
        .groupBy("area_id", "customer_id")
        .agg(F.sum("count").alias("addresses"), F.min("offer").alias("offer"))
    )
    answers = tables["customer_survey"].filter("is_active")
    return attach_count(customers, answers, ["customer_id"], "food_pref_count").select(
        "area_id",
        "customer_id",
        "addresses",
        "food_pref_count",
        "offer.supplier_id",
        col("offer.miles").alias("distance_in_miles"),
    )


def _find_nearest_open_sites(
    unmatched: DataFrame,
    sites: DataFrame,
    area_places: DataFrame,
    earth: EarthConstants,
    workspace: Workspace,
) -> DataFrame:
    """Return the nearest site outside the area, as ``offer``, for each (area, place) pair.

    Places are deduplicated across areas before each search. Only pairs whose k nearest sites are
    all closed are retried with a larger k, until k covers every site.
    """
    sites = sites.selectExpr("first_supplier_id AS supplier_id", *POINT_COLUMNS)
    closed_sites = area_places.join(sites, "city_id").select("area_id", "supplier_id")
    results, k, n_sites = [], WIDENING, sites.count()
    while True:
        places = unmatched.select(*POINT_COLUMNS).distinct()
        candidates = nearest_join(
            places, sites, ["city_id"], "supplier_id", k, earth=earth
        )
        matches = (
            skew_join(unmatched, candidates, ["city_id"])
            .join(closed_sites, ["area_id", "supplier_id"], "left_anti")
            .groupBy(*_LISTING_KEYS)
            .agg(F.min(struct("miles", "supplier_id")).alias("offer"))
        )
        results.append(workspace.save(matches, "offers"))
        unmatched = workspace.save(
            unmatched.join(results[-1], _LISTING_KEYS, "left_anti"), "waiting"
        )
        if k >= n_sites or unmatched.isEmpty():
            return reduce(DataFrame.union, results)
        k *= WIDENING
