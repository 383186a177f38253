"""Greedy nearest-first assignment of customers to suppliers with limited capacity.

The result is equivalent to sorting all pairs by distance, customer id and supplier id, and
accepting each pair whose customer is unassigned and whose supplier has capacity left, but the
pairs are never enumerated. A place is a customer location, and a site is a supplier location.

Customers at one place rank the suppliers identically, and suppliers rank those customers
identically. Each place is therefore a queue that is allocated, in id order, to the capacity that
closer customers leave at its nearest suppliers. A customer with several places has one entry (a
seat) in each queue and occupies the one with the best offer. Allocation changes the remaining
capacity, so it is repeated until convergence. Every iteration corrects at least the earliest
incorrect pair, and a dense place can overflow to any number of suppliers in a single iteration.

No pair depends on a more distant one, so pairs closer than an iteration's nearest change are
final. Their customers leave the working set, and later iterations only track the capacity they
use at each site.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from pantrylens.operators.relational import broadcast_if_small, top_k_per_group
from pantrylens.operators.sequences import scan
from pantrylens.operators.spatial import nearest_join
from pantrylens.sources.scratch import Snapshots, materialize

# Initial number of nearest sites per place, and the factor by which that number grows whenever the
# place's queue exhausts them.
INITIAL_SITE_COUNT = 4
SITE_GROWTH_FACTOR = 16

# Finalized seats are removed once they reach this fraction of the working set, so removal happens
# only a logarithmic number of times.
SETTLED_SHARE = 0.5

_PLACE_COLUMNS = ["place", "lat", "lon"]
_MATCH_COLUMNS = ["customer_id", "supplier_id", "miles"]
_OFFER_COLUMNS = ["miles", "supplier_id"]


def match_with_capacity(
    customers: DataFrame, suppliers: DataFrame, headroom: int
) -> DataFrame:
    """Assign customers to suppliers and return ``customer_id``, ``supplier_id`` and ``miles``.

    Both inputs need their id column, ``lat`` and ``lon``, with one row per supplier. A supplier's
    capacity is ``headroom`` times the number of customers per supplier, rounded up. The result is
    empty if there are no suppliers.
    """
    if headroom < 1:
        raise ValueError(
            "With a headroom below 1, some customers would get no supplier"
        )
    suppliers, supplier_count = _build_queues(suppliers, "site", "supplier_id")
    seats, customer_count = _build_queues(customers, "place", "customer_id")
    seats = seats.selectExpr(
        "*",
        "true AS occupied",
        "double(NULL) AS miles",
        "bigint(NULL) AS supplier_id",
        "string(NULL) AS site",
    )
    if not supplier_count or not customer_count:
        return seats.select(*_MATCH_COLUMNS).limit(0)
    capacity = -(-headroom * customer_count // supplier_count)
    numbered = scan(
        suppliers, ["site"], col("band"), ["supplier_id"], running={"nth": lit(1)}
    )
    suppliers = materialize(numbered, "suppliers")

    seat_snapshots = Snapshots("seats")
    site_snapshots = Snapshots("site-lists")
    usage_snapshots = Snapshots("used-room")
    sites = site_snapshots.save(_nearest_sites(seats, suppliers, INITIAL_SITE_COUNT))
    finalized = []
    site_usage = suppliers.selectExpr("site", "0L AS used").limit(0)
    metrics = [
        count_if("moved"),
        count_if("unserved"),
        coalesce(F.min("changed_at"), lit(math.inf)),
        percentile_approx(coalesce("miles", lit(math.inf)), SETTLED_SHARE, 100),
    ]
    while True:
        options = _with_remaining_capacity(
            _candidate_suppliers(sites, seats, suppliers, site_usage, capacity),
            seats,
            capacity,
        )
        allocated = _pour(seats, options, capacity)
        seats, moved_count, unserved_count, cutoff_miles, quantile_miles = (
            seat_snapshots.save_and_measure(allocated, *metrics)
        )
        extended = (
            _extend_site_lists(sites, seats, suppliers, supplier_count)
            if unserved_count
            else None
        )
        if extended:
            sites = site_snapshots.save(extended.sites)
            cutoff_miles = min(cutoff_miles, extended.known_miles)
        elif not moved_count:
            parts = [
                part.select(*_MATCH_COLUMNS)
                for part in (*finalized, seats.filter("occupied"))
            ]
            return reduce(DataFrame.union, parts)
        if quantile_miles < cutoff_miles:
            is_final = coalesce(col("miles") < cutoff_miles, lit(False))
            finalized.append(
                materialize(seats.filter(is_final & col("occupied")), "settled")
            )
            usage_rows = (
                finalized[-1].selectExpr("site", "1L AS used").unionByName(site_usage)
            )
            site_usage = usage_snapshots.save(
                usage_rows.groupBy("site").agg(F.sum("used").alias("used"))
            )
            seats = seats.filter(~is_final)
            sites = site_snapshots.save(
                sites.join(seats.select("place").distinct(), "place", "left_semi")
            )


class _ExtendedSiteLists(NamedTuple):
    """The extended ``sites`` lists, and the distance up to which the old lists were sufficient."""

    sites: DataFrame
    known_miles: float


def _build_queues(
    locations: DataFrame, location_column: str, id_column: str
) -> tuple[DataFrame, int]:
    """Return one row per id and location, and the number of distinct ids.

    ``band`` is the row's range partition by location and id, so queues can be numbered in parallel.
    """
    queues = (
        locations.select(id_column, "lat", "lon")
        .distinct()
        .withColumn(location_column, expr("concat(lat, ' ', lon)"))
        .repartitionByRange(location_column, id_column)
        .withColumn("band", spark_partition_id())
    )
    return Snapshots(location_column).save_and_measure(
        queues, count_distinct(id_column)
    )


def _nearest_sites(seats: DataFrame, suppliers: DataFrame, length: int) -> DataFrame:
    """Return the ``length`` nearest sites for each place in ``seats``, including ties."""
    places = seats.groupBy(*_PLACE_COLUMNS).agg(count("*").alias("seats"))
    sites = suppliers.groupBy("site", "lat", "lon").agg(count("*").alias("suppliers"))
    return (
        nearest_join(places, sites, ["place", "seats"], "site", length, ties=True)
        .join(sites, "site")
        .select(
            "place", "seats", "site", "suppliers", "miles", lit(length).alias("length")
        )
    )


def _extend_site_lists(
    sites: DataFrame, seats: DataFrame, suppliers: DataFrame, supplier_count: int
) -> _ExtendedSiteLists | None:
    """Extend the site lists of places with unserved seats; return None if they are complete."""
    unserved_places = seats.filter("unserved").select("place").distinct()
    exhausted_lists = sites.join(unserved_places, "place", "left_semi")
    list_bounds = exhausted_lists.groupBy("place", "length").agg(
        F.max("miles").alias("miles")
    )
    min_length, max_length, known_miles = list_bounds.agg(
        F.min("length"), F.max("length"), F.min("miles")
    ).first()
    if min_length >= supplier_count:
        return None
    length = min(max_length * SITE_GROWTH_FACTOR, supplier_count)
    extended_lists = _nearest_sites(
        seats.join(unserved_places, "place", "left_semi"), suppliers, length
    )
    return _ExtendedSiteLists(
        sites.join(unserved_places, "place", "left_anti").unionByName(extended_lists),
        known_miles,
    )


def _candidate_suppliers(
    sites: DataFrame,
    seats: DataFrame,
    suppliers: DataFrame,
    site_usage: DataFrame,
    capacity: int,
) -> DataFrame:
    """Return the suppliers at each listed site that the place's queue can reach.

    A site's suppliers fill in id order, so customers from closer places exhaust the first few and
    overflow into the next one (``spill``). Finalized customers (``settled``) take precedence over
    all others.
    """
    assigned_counts = seats.filter("occupied").groupBy("place", "site").count()
    assigned_sum = F.sum(zeroifnull("count"))
    cumulative_usage = zeroifnull("used") + assigned_sum.over(
        Window.partitionBy("site").orderBy("miles")
    )
    return (
        sites.join(assigned_counts, ["place", "site"], "left")
        .join(site_usage, "site", "left")
        .withColumn("as_close", cumulative_usage)
        .withColumn(
            "closer",
            col("as_close") - assigned_sum.over(Window.partitionBy("site", "miles")),
        )
        .withColumn("first", expr(f"closer DIV {capacity} + 1"))
        .withColumn(
            "last", expr(f"least((as_close + seats) DIV {capacity} + 1, suppliers)")
        )
        .filter("first <= last")
        .withColumn("nth", explode(sequence("first", "last")))
        .join(broadcast_if_small(suppliers, bound=suppliers), ["site", "nth"])
        .selectExpr(
            "place",
            "site",
            *_OFFER_COLUMNS,
            f"closer - (nth - 1) * {capacity} AS spill",
            f"greatest(used - (nth - 1) * {capacity}, 0) AS settled",
        )
    )


def _with_remaining_capacity(
    options: DataFrame, seats: DataFrame, capacity: int
) -> DataFrame:
    """Keep the options with capacity (``room``) left after assignments from other places.

    Closer customers always consume capacity. Equidistant ones do only if their id is lower than
    that of the place's first customer with a worse offer.
    """
    outcomes = seats.groupBy("place", *_OFFER_COLUMNS).agg(
        F.min("customer_id").alias("customer_id")
    )
    # An option sorts before an equal outcome, so its window frame contains only worse outcomes.
    worst_first = Window.partitionBy("place").orderBy(
        *map(desc_nulls_first, [*_OFFER_COLUMNS, "customer_id"])
    )
    candidates = (
        options.unionByName(outcomes, allowMissingColumns=True)
        .withColumn("customer_id", F.min("customer_id").over(worst_first))
        .filter("site IS NOT NULL")
    )
    accepted = top_k_per_group(
        seats.filter("occupied AND supplier_id IS NOT NULL"),
        ["supplier_id"],
        ["miles", "customer_id"],
        capacity,
    ).select("place", *_OFFER_COLUMNS, "customer_id", "occupied")

    def count_accepted_before(*keys: str) -> Column:
        order = ["miles", asc_nulls_last("customer_id")]
        return count("occupied").over(Window.partitionBy(*keys).orderBy(*order))

    used_by_others = count_accepted_before("supplier_id") - count_accepted_before(
        "supplier_id", "place"
    )
    return (
        candidates.unionByName(accepted, allowMissingColumns=True)
        .withColumn(
            "room", capacity - greatest(col("settled") + used_by_others, "spill")
        )
        .filter("site IS NOT NULL AND room > 0")
    )


def _pour(seats: DataFrame, options: DataFrame, capacity: int) -> DataFrame:
    """Allocate capacity to seats by queue position, then pick each customer's best offer."""
    nearest_first = Window.partitionBy("place").orderBy(*_OFFER_COLUMNS)
    # An option spans at most two blocks of positions, which makes the range lookup an equi-join.
    offer_ranges = options.withColumn(
        "until", F.sum("room").over(nearest_first)
    ).selectExpr(
        "place AS queue",
        "struct(miles, supplier_id, site, place) AS offer",
        "until - room AS since",
        "until",
        f"explode(sequence((until - room) DIV {capacity}, (until - 1) DIV {capacity})) AS block",
    )
    running_count = {"count": col("occupied").cast("long")}
    queues = scan(seats, ["place"], col("band"), ["customer_id"], running=running_count)
    join_condition = (
        f"queue = place AND block = position DIV {capacity}"
        " AND position >= since AND position < until"
    )
    return (
        queues.withColumn("position", expr("count - bigint(occupied)"))
        .join(offer_ranges, expr(join_condition), "left")
        .withColumn("best", F.min("offer").over(Window.partitionBy("customer_id")))
        .withColumn("chosen", expr("offer <=> best"))
        .withColumn(
            "moved", expr("chosen != occupied OR NOT best.supplier_id <=> supplier_id")
        )
        .withColumn("changed_at", expr("IF(moved, least(miles, best.miles), NULL)"))
        .selectExpr(
            "customer_id",
            *_PLACE_COLUMNS,
            "band",
            "chosen AS occupied",
            "best.miles",
            "best.supplier_id",
            "best.site",
            "offer IS NULL AS unserved",
            "moved",
            "changed_at",
        )
    )
