"""Exact great-circle distance joins that use a grid index to avoid a cross join.

Points are mapped to the unit sphere and bucketed into a 3D grid. Each point probes the cells that
overlap its search radius with an equi-join on the cell key, and the candidate sites are then
compared by haversine distance. A 3D grid needs no special cases at the poles or the antimeridian.

Both inputs must have ``lat`` and ``lon`` and share no other column name; rows with null coordinates
are ignored. Results rename the site coordinates to ``site_lat`` and ``site_lon`` and add ``miles``.
Pass distinct locations where possible, since rows with the same coordinates get the same result.

Sites are materialized first, so their actual size decides between a broadcast and a shuffle join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    dense_rank,
    expr,
    lit,
    max_by,
    struct,
)

from pantrylens.functions.geo import (
    EARTH,
    EarthConstants,
    great_circle_miles,
    unit_vector,
)
from pantrylens.operators.relational import (
    blocked_cross_join,
    broadcast_if_small,
    repartition_for_fanout,
    top_k_per_group,
)
from pantrylens.sources.scratch import materialize

# Cell edge lengths in earth radii, doubling from 12 km up to one cell covering the whole sphere.
CELL_SIZES = [2.0**power for power in range(-9, 3)]

# Pads every search radius by 6 mm, well above any floating-point rounding error.
DISTANCE_EPSILON = 1e-9

_AXES = ("_x", "_y", "_z")
_CELL_KEYS = ["_edge", *[f"{axis}_cube" for axis in _AXES]]


def pairs_within(
    points: DataFrame, sites: DataFrame, max_miles: float, earth: EarthConstants = EARTH
) -> DataFrame:
    """Return all point-site pairs that are at most ``max_miles`` apart."""
    radius = lit(earth.chord(max_miles) + DISTANCE_EPSILON)
    sites = materialize(sites, "sites")
    probes = _with_unit_vector(_repartition_points(points)).withColumns(
        {"_reach": radius, "_edge": radius}
    )
    index = _with_grid_cells(_with_unit_vector(sites).withColumn("_edge", radius))
    return _probe_index(probes, broadcast_if_small(index, sites), earth).filter(
        col("miles") <= max_miles
    )


def nearest_join(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    site_id: str,
    k: int = 1,
    ties: bool = False,
    earth: EarthConstants = EARTH,
) -> DataFrame:
    """Return the ``k`` nearest site ids for each key, with their ``miles`` and ``rank``.

    If a key or site id has several locations, the minimum distance is used. Ties are broken by the
    smallest site id, unless ``ties`` is set, in which case tied sites share a rank and are all kept.
    """
    points = points.select(*keys, "lat", "lon")
    if ties:
        candidates = _bounded_search(points, sites, [site_id], k, earth)
    else:
        candidates = nearest_candidates(points, sites, site_id, k, earth)
    return top_k_nearest(candidates, keys, site_id, k, ties)


def nearest_candidates(
    points: DataFrame,
    sites: DataFrame,
    site_id: str,
    k: int = 1,
    earth: EarthConstants = EARTH,
) -> DataFrame:
    """Return candidate pairs and distances that include each point's ``k`` nearest site ids."""
    rank_at_location = dense_rank().over(
        Window.partitionBy("lat", "lon").orderBy(site_id)
    )
    pruned_sites = sites.select(
        site_id, "lat", "lon", rank_at_location.alias("_nth")
    ).filter(f"_nth <= {k:d}")
    return _bounded_search(points, pruned_sites.drop("_nth"), [site_id], k, earth)


def top_k_nearest(
    pairs: DataFrame, keys: Sequence[str], site_id: str, k: int = 1, ties: bool = False
) -> DataFrame:
    """Keep the ``k`` nearest distinct sites per key, ranking null distances last."""
    if k > 1:
        pairs = pairs.groupBy(*keys, site_id).agg(F.min("miles").alias("miles"))
    order_by = [asc_nulls_last("miles"), *([] if ties else [site_id])]
    return top_k_per_group(
        pairs.select(*keys, site_id, "miles"), keys, order_by, k, "rank", ties
    )


def nearest_nonzero_join(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    earth: EarthConstants = EARTH,
) -> DataFrame:
    """Join distinct points to sites, keeping all pairs at each key's minimum nonzero distance."""
    candidates = _bounded_search(points, sites, ["lat", "lon"], 2, earth)
    return top_k_per_group(candidates.filter("miles > 0"), keys, ["miles"], ties=True)


def distance_matrix(
    points: DataFrame, sites: DataFrame, earth: EarthConstants = EARTH
) -> DataFrame:
    """Compute the distance of every point-site pair, for callers that need the full matrix."""
    valid_points = materialize(_drop_null_coordinates(points), "points")
    valid_sites = materialize(_rename_as_sites(_drop_null_coordinates(sites)), "sites")
    return _with_miles(
        blocked_cross_join(
            valid_points, valid_sites, ["lat", "lon"], ["site_lat", "site_lon"]
        ),
        earth,
    )


def diameters(
    points: DataFrame, keys: Sequence[str], earth: EarthConstants = EARTH
) -> DataFrame:
    """Compute the maximum pairwise distance in ``miles`` within each group.

    Distances from the point farthest from the centroid give a lower bound. By the triangle
    inequality only points far enough from the centroid can exceed it, so only those are self-joined.
    """
    group_window = Window.partitionBy(*keys)
    centroid = [avg(name).over(group_window) for name in ("lat", "lon")]
    farthest_point = max_by(struct("lat", "lon"), "_out").over(group_window)
    lower_bound = F.max(
        great_circle_miles("lat", "lon", "_far.lat", "_far.lon", earth)
    ).over(group_window)
    candidates = (
        _drop_null_coordinates(points)
        .select(*keys, "lat", "lon")
        .distinct()
        .withColumn("_out", great_circle_miles("lat", "lon", *centroid, earth))
        .withColumn("_far", farthest_point)
        .withColumn(
            "_needed", lower_bound * (1 - 1e-6) - F.max("_out").over(group_window)
        )
        .filter("_out >= _needed")
        .select(*keys, "lat", "lon")
    )
    pairs = _with_miles(
        candidates.join(_rename_as_sites(candidates), list(keys)), earth
    )
    return pairs.groupBy(*keys).agg(F.max("miles").alias("miles"))


def _bounded_search(
    points: DataFrame,
    sites: DataFrame,
    site_keys: Sequence[str],
    k: int,
    earth: EarthConstants,
) -> DataFrame:
    """Return candidate pairs covering each point's ``k`` nearest sites, distinct by ``site_keys``.

    If a point's cell contains ``k`` sites, the farthest corner of their bounding box is an upper
    bound on the distance to the ``k``-th nearest. The tightest bound across all cell sizes becomes
    the search radius, so the radius adapts to site density and a single pass is enough.
    """
    sites = materialize(sites, "sites")
    cell_sizes_sql = ", ".join(f"{cell_size!r}D" for cell_size in CELL_SIZES)
    exploded_cell_sizes = expr(f"explode(array({cell_sizes_sql}))")
    index = _with_grid_cells(
        _with_unit_vector(sites).withColumn("_edge", exploded_cell_sizes)
    )

    extent_exprs = [
        f"{agg}({axis}) AS {axis}_{agg}" for axis in _AXES for agg in ("min", "max")
    ]
    site_count = count_distinct(*site_keys) if k > 1 else count("*")
    bounding_boxes = (
        index.groupBy(*_CELL_KEYS)
        .agg(site_count.alias("_sites"), *map(expr, extent_exprs))
        .filter(f"_sites >= {k:d} OR _edge = {CELL_SIZES[-1]!r}D")
    )

    corner_distance_squared = " + ".join(
        f"pow(greatest({axis} - {axis}_min, {axis}_max - {axis}), 2)" for axis in _AXES
    )
    probe_cell_size = f"greatest(pow(2, ceil(log2(_reach))), {CELL_SIZES[0]!r}D)"
    probes = (
        _with_grid_cells(
            _with_unit_vector(_repartition_points(points)).withColumn(
                "_edge", exploded_cell_sizes
            )
        )
        .join(broadcast_if_small(bounding_boxes, sites, len(CELL_SIZES)), _CELL_KEYS)
        .groupBy(*points.columns)
        .agg(
            expr(
                f"sqrt(min({corner_distance_squared})) + {DISTANCE_EPSILON!r}D AS _reach"
            )
        )
        .withColumn("_edge", expr(probe_cell_size))
    )
    return _probe_index(
        _with_unit_vector(probes),
        broadcast_if_small(index, sites, len(CELL_SIZES)),
        earth,
    )


def _probe_index(
    probes: DataFrame, index: DataFrame, earth: EarthConstants
) -> DataFrame:
    """Join each probe to the indexed sites within its search radius, ``_reach``."""
    for axis in _AXES:
        min_cell, max_cell = (
            _cell_index_expr(f"{axis} {sign} _reach") for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS {axis}_cube"
        )
    site_axes = {axis: f"{axis}_site" for axis in _AXES}
    chord_squared = " + ".join(
        f"pow({axis} - {site_axis}, 2)" for axis, site_axis in site_axes.items()
    )
    pairs = (
        probes.join(_rename_as_sites(index).withColumnsRenamed(site_axes), _CELL_KEYS)
        .filter(f"{chord_squared} <= pow(_reach, 2)")
        .drop("_reach", *_CELL_KEYS, *_AXES, *site_axes.values())
    )
    return _with_miles(pairs, earth)


def _repartition_points(points: DataFrame) -> DataFrame:
    """Repartition points by their non-coordinate columns, so dense areas do not cause skew."""
    return repartition_for_fanout(
        points, *[name for name in points.columns if name not in ("lat", "lon")]
    )


def _drop_null_coordinates(points: DataFrame) -> DataFrame:
    return points.filter("lat IS NOT NULL AND lon IS NOT NULL")


def _with_unit_vector(points: DataFrame) -> DataFrame:
    return _drop_null_coordinates(points).withColumns(
        dict(zip(_AXES, unit_vector("lat", "lon")))
    )


def _cell_index_expr(coordinate: str) -> str:
    return f"floor(({coordinate} + 1) / _edge)"


def _with_grid_cells(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*", *[f"{_cell_index_expr(axis)} AS {axis}_cube" for axis in _AXES]
    )


def _rename_as_sites(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})


def _with_miles(pairs: DataFrame, earth: EarthConstants) -> DataFrame:
    miles = great_circle_miles("lat", "lon", "site_lat", "site_lon", earth)
    return pairs.withColumn("miles", miles)
