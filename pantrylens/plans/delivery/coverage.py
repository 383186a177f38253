"""Supplier coverage of customers and site selection for new suppliers.

Each place uses the coordinates of its first gazetteer entry. Distances are computed between
places, whose count is bounded by the gazetteer size, and then joined to customers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    lit,
    percentile,
    sort_array,
    when,
)

from pantrylens.operators.geocoding import (
    PLACE_KEYS,
    geocode,
    geocoded_places,
    with_place_keys,
)
from pantrylens.operators.matching import match_with_capacity
from pantrylens.operators.relational import (
    broadcast_if_small,
    skew_join,
    salted_join,
    top_k_per_group,
    total,
)
from pantrylens.operators.spatial import top_k_nearest, nearest_join, pairs_within
from pantrylens.plans.delivery.places import place_spelling_repair
from pantrylens.plans.entities import (
    address_places,
    all_places,
    geocoded_addresses,
    geocoded_suppliers,
    supplier_places,
)
from pantrylens.sources.scratch import Snapshots, materialize
from pantrylens.sources.tables import Source, Tables

DELIVERY_RADIUS_MILES = 50


def place_nearest_supplier(
    spark: SparkSession, source: Source, *, k: int = 1
) -> DataFrame:
    """Precompute the ``k`` nearest suppliers per gazetteer place, as a lookup for new customers."""
    tables = Tables(spark, source)
    return _nearest_suppliers_by_place(tables, k).selectExpr(
        "city_id", "rank AS supplier_rank", "supplier_id", "miles AS distance_in_miles"
    )


def nearest_three_suppliers(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """Rank the ``k`` nearest suppliers for each geocoded customer, across all their addresses."""
    tables = Tables(spark, source)
    nearest = broadcast_if_small(
        _nearest_suppliers_by_place(tables, k), tables["us_cities"], k
    )
    candidates = (
        geocoded_addresses(tables)
        .filter("customer_id IS NOT NULL")
        .join(nearest, "city_id")
    )
    return top_k_nearest(candidates, ["customer_id"], "supplier_id", k).selectExpr(
        "customer_id",
        "rank AS supplier_rank",
        "supplier_id",
        "miles AS distance_in_miles",
    )


def recoverable_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find a supplier for accounts that can only be geocoded after a spelling correction.

    Picks the correction with the smallest edit distance, breaking ties by distance to a supplier.
    """
    tables = Tables(spark, source)
    corrections = (
        place_spelling_repair(spark, source)
        .withColumnsRenamed(
            {"cleaned_city": "city_name", "cleaned_state": "state_abbr"}
        )
        .join(_nearest_suppliers_by_place(tables, 1), "city_id")
    )
    addresses = with_place_keys(
        tables["customer_address"], "customer_city", "customer_state"
    )
    best_matches = top_k_per_group(
        skew_join(addresses, corrections, PLACE_KEYS),
        ["customer_id"],
        ["edits", "miles", "city_id"],
    )
    return (
        best_matches.join(
            geocoded_addresses(tables).select("customer_id").distinct(),
            "customer_id",
            "anti",
        )
        .join(tables["customer_data"], "customer_id", "left_semi")
        .withColumnRenamed("miles", "distance_in_miles")
        .select(
            "customer_id",
            "city_id",
            "suggested_city",
            "edits",
            "supplier_id",
            "distance_in_miles",
        )
    )


def suppliers_within_radius(
    spark: SparkSession, source: Source, *, radii: Sequence[int] = (25, 50, 100)
) -> DataFrame:
    """Count the distinct suppliers within each radius (in miles) of any of a customer's addresses.

    Single-place customers reuse per-place counts. For multi-place customers, suppliers are
    deduplicated once per distinct set of places, so a supplier near two addresses counts once.
    """
    tables = Tables(spark, source)
    count_cols = [f"within_{radius}" for radius in radii]
    count_exprs = [
        total("suppliers", col("miles") <= radius).alias(name)
        for radius, name in zip(radii, count_cols)
    ]
    sites = supplier_places(tables).selectExpr(
        "city_id AS site_id", "suppliers", "lat", "lon"
    )
    in_range = pairs_within(address_places(tables).drop("addresses"), sites, max(radii))
    in_range = materialize(
        in_range.select("city_id", "site_id", "suppliers", "miles"), "in-reach"
    )

    customers = (
        geocoded_addresses(tables)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(sort_array(collect_set("city_id")).alias("places"))
    )
    customers = materialize(customers, "customer-places")
    by_place = broadcast_if_small(
        in_range.groupBy("city_id").agg(*count_exprs), tables["us_cities"]
    )
    single_place_counts = (
        customers.filter("size(places) = 1")
        .selectExpr("customer_id", "places[0] AS city_id")
        .join(by_place, "city_id", "left")
        .drop("city_id")
        .fillna(0, count_cols)
    )
    multi_place = customers.filter("size(places) > 1")
    place_sets = (
        multi_place.select("places").distinct().withColumn("city_id", explode("places"))
    )
    by_place_set = (
        salted_join(place_sets, in_range, "city_id", "places")
        .groupBy("places", "site_id", "suppliers")
        .agg(F.min("miles").alias("miles"))
        .groupBy("places")
        .agg(*count_exprs)
    )
    multi_place_counts = (
        skew_join(multi_place, by_place_set, ["places"], "left")
        .drop("places")
        .fillna(0, count_cols)
    )
    return single_place_counts.unionByName(multi_place_counts)


def state_coverage(
    spark: SparkSession, source: Source, *, miles: int = DELIVERY_RADIUS_MILES
) -> DataFrame:
    """Summarise the distance from each address to its nearest supplier, per state and overall.

    The median is exact. It is computed over places weighted by address count, so its aggregation
    buffer is bounded by the gazetteer size.
    """
    tables = Tables(spark, source)
    places = geocoded_places(tables["us_cities"]).select(*PLACE_KEYS, "city_id")
    by_place = (
        geocode(
            tables["customer_address"],
            places,
            "customer_city",
            "customer_state",
            "left",
        )
        .groupBy(col("state_abbr").alias("state"), "city_id")
        .count()
        .join(_nearest_suppliers_by_place(tables, 1), "city_id", "left")
        .withColumn("is_total", explode(lit([False, True])))
    )
    # Emit the grand total row even when there are no addresses.
    empty_total = spark.range(1, numPartitions=1).select(lit(True).alias("is_total"))
    return (
        by_place.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("is_total", when(~col("is_total"), col("state")).alias("state"))
        .agg(
            total("count").alias("addresses"),
            total("count", isnotnull("city_id")).alias("located"),
            total("count", col("miles") <= miles).alias(f"within_{miles}"),
            percentile("miles", 0.5, col("count")).alias("median_miles"),
            F.max("miles").alias("max_miles"),
        )
    )


def new_supplier_sites(
    spark: SparkSession,
    source: Source,
    *,
    sites: int = 10,
    miles: float = DELIVERY_RADIUS_MILES,
) -> DataFrame:
    """Select cities for new suppliers by greedy maximum coverage of unserved addresses.

    Every geocoded place is a candidate, and ties are broken by smallest id. Selection stops early
    once no candidate would cover an additional address.
    """
    tables = Tables(spark, source)
    demand = materialize(address_places(tables), "demand")
    served = pairs_within(demand, supplier_places(tables).select("lat", "lon"), miles)
    unserved, uncovered_count = Snapshots("unserved").save_and_measure(
        demand.join(served.select("city_id").distinct(), "city_id", "left_anti"),
        F.sum("addresses"),
    )
    targets = unserved.withColumnRenamed("city_id", "served_id")
    pairs = pairs_within(all_places(tables), targets, miles)
    coverage = materialize(pairs.select("city_id", "served_id", "addresses"), "reach")

    selected_sites = []
    while uncovered_count and len(selected_sites) < sites:
        covered = coverage.filter(
            col("city_id").isin([site[1] for site in selected_sites])
        )
        best = (
            coverage.join(covered.select("served_id"), "served_id", "left_anti")
            .groupBy("city_id")
            .agg(F.sum("addresses").alias("gain"))
            .orderBy(desc("gain"), "city_id")
            .first()
        )
        uncovered_count -= best.gain
        selected_sites.append(
            [len(selected_sites) + 1, best.city_id, best.gain, uncovered_count]
        )

    rows = explode(lit(selected_sites).cast("array<array<long>>")).alias("row")
    columns = ["site_rank", "city_id", "newly_covered", "still_uncovered"]
    report = spark.range(1, numPartitions=1).select(rows)
    return report.select([report.row[i].alias(name) for i, name in enumerate(columns)])


def capacity_limited_assignment(
    spark: SparkSession, source: Source, *, headroom: int = 3
) -> DataFrame:
    """Assign geocoded customers to nearby suppliers under a capacity limit, closest first.

    Each supplier's capacity is ``headroom`` times the mean customers per supplier, rounded up.
    """
    tables = Tables(spark, source)
    customers = geocoded_addresses(tables).filter("customer_id IS NOT NULL")
    assignments = match_with_capacity(customers, geocoded_suppliers(tables), headroom)
    return assignments.withColumnRenamed("miles", "distance_in_miles")


def _nearest_suppliers_by_place(tables: Tables, k: int) -> DataFrame:
    places = all_places(tables)
    suppliers = geocoded_suppliers(tables)
    return nearest_join(places, suppliers, ["city_id"], "supplier_id", k)
