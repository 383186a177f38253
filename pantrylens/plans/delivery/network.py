"""Supplier network analysis: backup suppliers, zones and transfer routes.

Each place uses the coordinates of its first gazetteer entry. Graph nodes are places rather than
suppliers, so graph size is bounded by the gazetteer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct

from pantrylens.operators.geocoding import geocoded_places
from pantrylens.operators.graph import find_roots, shortest_paths, with_component
from pantrylens.operators.relational import attach_count, broadcast_if_small
from pantrylens.operators.spatial import (
    distance_matrix,
    nearest_nonzero_join,
    nearest_join,
    pairs_within,
)
from pantrylens.plans.entities import POINT_COLUMNS, geocoded_suppliers, supplier_places
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, Tables

# Default origin (city, state) for truck routes.
HUB = ("CHICAGO", "IL")


def supplier_distance_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build the distance matrix between all supplier places, in both directions."""
    places = supplier_places(Tables(spark, source)).select(
        "city_id", "suppliers", "lat", "lon"
    )
    return distance_matrix(
        places.toDF("from_city_id", "from_suppliers", "lat", "lon"),
        places.toDF("to_city_id", "to_suppliers", "lat", "lon"),
    ).selectExpr(
        "from_city_id",
        "to_city_id",
        "from_suppliers",
        "to_suppliers",
        "miles AS distance_in_miles",
    )


def neighbouring_supplier_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Find each supplier place's nearest neighbours at a nonzero distance, including ties."""
    places = supplier_places(Tables(spark, source)).select(*POINT_COLUMNS)
    neighbours = places.withColumnRenamed("city_id", "neighbour_city_id")
    return nearest_nonzero_join(places, neighbours, ["city_id"]).selectExpr(
        "city_id", "neighbour_city_id", "miles AS distance_in_miles"
    )


def nearest_other_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each supplier one backup: the nearest other supplier, possibly in the same city.

    Ties are broken by smallest id. The backup columns are null if the supplier has no coordinates
    or is the only geocoded supplier.
    """
    tables = Tables(spark, source)
    suppliers = tables["supplier_info"].select("supplier_id")
    return suppliers.join(_find_backup_suppliers(tables), "supplier_id", "left")


def backup_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Traverse each supplier's backup chain to the pair of mutual backups at its root.

    ``root_supplier_id`` is the smaller id of the pair. ``hops`` is the number of edges to reach
    either member, and ``group_size`` is the number of suppliers that depend on the pair.
    """
    backups = _find_backup_suppliers(Tables(spark, source)).select(
        "supplier_id", "backup_supplier_id"
    )
    backups = materialize(backups, "backups")
    edges = backups.join(
        backups.toDF("backup_supplier_id", "second_backup"), "backup_supplier_id"
    )
    paths = find_roots(
        edges.selectExpr(
            "supplier_id AS node",
            "IF(second_backup = supplier_id, supplier_id, backup_supplier_id) AS parent",
        )
    )
    chains = paths.join(backups.toDF("root", "partner"), "root").selectExpr(
        "node AS supplier_id", "least(root, partner) AS root_supplier_id", "hops"
    )
    return (
        attach_count(chains, chains, ["root_supplier_id"], "group_size")
        .join(backups, "supplier_id")
        .select(
            "supplier_id",
            "backup_supplier_id",
            "root_supplier_id",
            "hops",
            "group_size",
        )
    )


def supplier_zones(
    spark: SparkSession, source: Source, *, miles: float = 50
) -> DataFrame:
    """Group geocoded suppliers into connected components, using edges of at most ``miles``.

    ``zone_id`` is the smallest supplier id in the component.
    """
    tables = Tables(spark, source)
    places = materialize(supplier_places(tables), "supplier-places")
    nodes = places.select("first_supplier_id", "lat", "lon")
    edges = pairs_within(
        nodes.toDF("src", "lat", "lon"), nodes.toDF("dst", "lat", "lon"), miles
    )
    components = with_component(
        places, "first_supplier_id", edges.filter("src > dst"), "zone_id"
    )
    zone_sizes = components.groupBy("zone_id").agg(
        F.sum("suppliers").alias("zone_suppliers"), count("*").alias("zone_cities")
    )
    zones = components.select("city_id", "zone_id").join(zone_sizes, "zone_id")
    return (
        geocoded_suppliers(tables)
        .join(broadcast_if_small(zones, places), "city_id")
        .select("supplier_id", *zone_sizes.columns)
    )


def relay_routes(
    spark: SparkSession,
    source: Source,
    *,
    hub: tuple[str, str] = HUB,
    leg_miles: float = 300,
) -> DataFrame:
    """Find the shortest path from the hub to each supplier city, with legs up to ``leg_miles``.

    Valid stops are the hub and places with a supplier. Unreachable stops have null route columns;
    for the rest, following ``previous_city_id`` reconstructs the path back to the hub.
    """
    tables = Tables(spark, source)
    city, state = hub
    is_hub = (col("city_name") == city) & (col("state_abbr") == state)
    stops = (
        geocoded_places(tables["us_cities"])
        .join(supplier_places(tables).select("city_id", "suppliers"), "city_id", "left")
        .filter(is_hub | isnotnull("suppliers"))
        .select(*POINT_COLUMNS, is_hub.alias("is_hub"))
    )
    stops = materialize(stops, "stops").withColumnRenamed("city_id", "node")
    nodes = stops.drop("is_hub")
    edges = pairs_within(
        nodes.toDF("src", "lat", "lon"), nodes.toDF("dst", "lat", "lon"), leg_miles
    )
    routes = shortest_paths(
        edges.withColumnRenamed("miles", "length"), stops.filter("is_hub")
    )
    return stops.join(routes, "node", "left").selectExpr(
        "node AS city_id", "distance AS route_miles", "previous AS previous_city_id"
    )


def _find_backup_suppliers(tables: Tables) -> DataFrame:
    """Pick each supplier's backup, if any, from the two nearest to its place, excluding itself."""
    suppliers = geocoded_suppliers(tables)
    candidate = struct(
        col("miles").alias("distance_in_miles"),
        col("supplier_id").alias("backup_supplier_id"),
    )
    two_nearest = (
        nearest_join(
            supplier_places(tables), suppliers, ["city_id"], "supplier_id", k=2
        )
        .groupBy("city_id")
        .agg(F.min(candidate).alias("first"), F.max(candidate).alias("second"))
    )
    return (
        suppliers.join(broadcast_if_small(two_nearest, tables["us_cities"]), "city_id")
        .withColumn(
            "other", expr("IF(first.backup_supplier_id = supplier_id, second, first)")
        )
        .select("supplier_id", "other.backup_supplier_id", "other.distance_in_miles")
        .filter("backup_supplier_id != supplier_id")
    )
