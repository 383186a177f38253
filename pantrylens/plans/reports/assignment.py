"""Assignment of customers to their nearest suppliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, upper

from pantrylens.functions.geo import EARTH, EarthConstants
from pantrylens.operators.geocoding import (
    PLACE_KEYS,
    canonical_places,
    geocode,
    with_place_keys,
)
from pantrylens.operators.relational import (
    broadcast_if_small,
    top_k_per_group,
    with_scalar,
)
from pantrylens.operators.spatial import top_k_nearest, nearest_candidates
from pantrylens.sources.tables import Source, Tables


def nearest_supplier(
    spark: SparkSession,
    source: Source,
    *,
    dedupe_cities: bool = False,
    earth: EarthConstants = EARTH,
    ordered: bool = True,
) -> DataFrame:
    """Assign every customer in a known city to the nearest supplier and report the distance.

    Rows are sorted by last and first name if ``ordered``. See :func:`assign_suppliers` for the
    matching rules. With ``dedupe_cities``, only the first gazetteer entry for each place is
    used.
    """
    tables = Tables(spark, source)
    suppliers = tables["supplier_info"]
    cities = tables["us_cities"]
    if dedupe_cities:
        cities = canonical_places(cities)
    assignments = (
        assign_suppliers(tables["customer_address"], suppliers, cities, earth=earth)
        .join(tables["customer_data"], "customer_id")
        .join(suppliers, "supplier_id")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "supplier_id",
            "supplier_name",
            col("miles").alias("distance_in_miles"),
        )
    )
    order_by = asc_nulls_last("last_name"), asc_nulls_last("first_name"), "customer_id"
    return assignments.orderBy(*order_by) if ordered else assignments


def customer_assignment(tables: Tables, k: int = 1) -> DataFrame:
    """Run :func:`assign_suppliers` and keep only customers who have an account."""
    assignments = assign_suppliers(
        tables["customer_address"], tables["supplier_info"], tables["us_cities"], k
    )
    return assignments.join(
        tables["customer_data"].select("customer_id"), "customer_id"
    )


def assign_suppliers(
    addresses: DataFrame,
    suppliers: DataFrame,
    cities: DataFrame,
    k: int = 1,
    earth: EarthConstants = EARTH,
) -> DataFrame:
    """Return each customer's ``k`` nearest suppliers as ``supplier_id``, ``miles`` and ``rank``.

    Address join keys are trimmed and upper-cased to match the raw gazetteer; supplier join keys are
    only upper-cased. Distances are minimized over all of a place's entries and all of a customer's
    addresses. Ties are broken by smallest supplier id, and customers with no known distance fall
    back to the smallest supplier id.

    The nearest-neighbour search runs once per gazetteer place, so each address costs a single
    lookup regardless of the number of addresses.
    """
    keyed_suppliers = with_place_keys(
        suppliers, "supplier_city", "supplier_state", clean=upper
    )
    sites = top_k_per_group(keyed_suppliers, PLACE_KEYS, ["supplier_id"], k).join(
        cities, PLACE_KEYS
    )
    entries = cities.select(*PLACE_KEYS, "lat", "lon")
    nearby_sites = nearest_candidates(entries, sites, "supplier_id", k, earth)
    fallback = with_scalar(
        cities.select(*PLACE_KEYS), "supplier_id", sites.agg(F.min("supplier_id"))
    )
    place_candidates = fallback.dropna().unionByName(
        nearby_sites, allowMissingColumns=True
    )
    lookup = broadcast_if_small(
        top_k_nearest(place_candidates, PLACE_KEYS, "supplier_id", k), cities, k
    )

    valid_addresses = addresses.filter("customer_id IS NOT NULL")
    customer_candidates = geocode(
        valid_addresses, lookup, "customer_city", "customer_state"
    )
    return top_k_nearest(customer_candidates, ["customer_id"], "supplier_id", k)
