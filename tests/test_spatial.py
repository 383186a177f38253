"""Tests that compare the grid-based spatial joins with brute-force results."""

import random
from itertools import product

import pytest

from pantrylens.operators.spatial import (
    diameters,
    nearest_nonzero_join,
    nearest_join,
    pairs_within,
)
from tests.support import assert_same_rows, create_dataframe, haversine_miles


def generate_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate points worldwide, with clusters at a pole, on the antimeridian and near (0, 0)."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(89, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(50, 51), rng.choice([-1, 1]) * rng.uniform(179.5, 180)),
        lambda: (rng.gauss(0, 0.001), rng.gauss(0, 0.001)),
    ]
    points = [rng.choice(samplers)() for _ in range(count)]
    return points + points[: count // 10]


POINTS = list(enumerate(generate_points(seed=1, count=200)))
SITES = [
    (i % 100, point)
    for i, point in enumerate(generate_points(seed=2, count=120) + [POINTS[0][1]])
]


def table(spark, rows, key_column):
    flattened_rows = [(key, *point) for key, point in rows]
    return create_dataframe(
        spark,
        [*flattened_rows, (-1, None, 1.0)],
        f"{key_column} long, lat double, lon double",
    )


@pytest.mark.parametrize("radius", [0, 0.1, 40, 5000, 20_000])
def test_pairs_within(spark, radius):
    pairs_df = pairs_within(
        table(spark, POINTS, "point"), table(spark, SITES, "site"), radius
    )
    all_pairs = [
        (i, j, haversine_miles(a, b)) for (i, a), (j, b) in product(POINTS, SITES)
    ]
    assert_same_rows(
        pairs_df.select("point", "site", "miles"),
        [p for p in all_pairs if p[2] <= radius],
    )


@pytest.mark.parametrize(("k", "site_count"), [(1, 133), (3, 133), (3, 2), (1, 0)])
def test_nearest_join(spark, k, site_count):
    sites, expected = SITES[:site_count], []
    for key, point in POINTS:
        min_distance_by_site = {}
        for distance, site in sorted(
            (haversine_miles(point, coords), site) for site, coords in sites
        ):
            min_distance_by_site.setdefault(site, distance)
        expected += [
            (key, *pair, rank + 1)
            for rank, pair in enumerate(min_distance_by_site.items())
        ][:k]
    points, sites = table(spark, POINTS, "point"), table(spark, sites, "site")
    assert_same_rows(nearest_join(points, sites, ["point"], "site", k), expected)


def test_nearest_nonzero_join_keeps_ties(spark):
    expected = []
    for key, point in POINTS:
        candidates = [
            (key, site, haversine_miles(point, coords))
            for site, coords in POINTS
            if coords != point
        ]
        min_distance = min(distance for *_, distance in candidates)
        expected += [pair for pair in candidates if pair[2] == min_distance]
    points = table(spark, POINTS, "point")
    sites = table(spark, POINTS, "site")
    result = nearest_nonzero_join(points, sites, ["point"])
    assert_same_rows(result.select("point", "site", "miles"), expected)


def test_diameters(spark):
    all_points = [point for _, point in POINTS]
    groups = [
        all_points,
        all_points[:1],
        all_points[:2],
        [p for p in all_points if 50 < p[0] < 51],
    ]
    rows = [(key, point) for key, group in enumerate(groups) for point in group]
    expected = [
        (key, max(haversine_miles(a, b) for a, b in product(group, group)))
        for key, group in enumerate(groups)
    ]
    assert_same_rows(diameters(table(spark, rows, "key"), ["key"]), expected)
