"""Delivery route planning for suppliers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pantrylens.operators.relational import repartition_for_fanout
from pantrylens.operators.spatial import nearest_join
from pantrylens.operators.tours import plan_tour
from pantrylens.plans.entities import address_places, supplier_places
from pantrylens.session import ship_package
from pantrylens.sources.scratch import materialize
from pantrylens.sources.tables import Source, Tables

_STOPS_SCHEMA = "city_id long, supplier_id long, stop_number long, leg_miles double, round_miles double"


def delivery_rounds(spark: SparkSession, source: Source) -> DataFrame:
    """Assign customer places to their nearest supplier and plan a short round trip per supplier.

    ``leg_miles`` is the distance from the previous stop, or from the supplier for the first stop.
    ``round_miles`` includes the return leg. No trip is longer than the greedy nearest-neighbour
    tour. Stops are places rather than customers, so the number of stops is bounded by the
    gazetteer regardless of the number of addresses.
    """
    ship_package(spark)
    tables = Tables(spark, source)
    stops = materialize(address_places(tables).drop("addresses"), "stops")
    depots = supplier_places(tables).selectExpr(
        "first_supplier_id AS supplier_id", "lat", "lon"
    )
    assignments = (
        nearest_join(stops, depots, ["city_id"], "supplier_id")
        .join(stops, "city_id")
        .join(depots.toDF("supplier_id", "depot_lat", "depot_lon"), "supplier_id")
    )
    return (
        repartition_for_fanout(assignments, "supplier_id")
        .groupBy("supplier_id")
        .applyInArrow(_plan_trip, _STOPS_SCHEMA)
    )


def _plan_trip(stops: pa.Table) -> pa.Table:
    stops = stops.sort_by("city_id")
    lat, lon = (
        np.append(stops[f"depot_{axis}"][:1], stops[axis]) for axis in ("lat", "lon")
    )
    visit_order, leg_miles = plan_tour(lat, lon)
    return pa.table(
        {
            "city_id": stops["city_id"].take(visit_order - 1),
            "supplier_id": stops["supplier_id"],
            "stop_number": np.arange(len(stops)) + 1,
            "leg_miles": leg_miles[:-1],
            "round_miles": np.full(len(stops), leg_miles.sum()),
        }
    )
