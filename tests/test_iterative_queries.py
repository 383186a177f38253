"""Compare iterative queries that SQL cannot express directly with Python reference implementations."""

import math
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from pantrylens.operators import matching
from pantrylens.plans import activity, delivery
from tests.support import (
    run_sql,
    assert_same_rows,
    haversine_miles,
    collect_rows,
    write_source,
)


def greedy_assignment(source: str, headroom: int) -> list[tuple]:
    pairs = run_sql(
        source,
        "SELECT min($miles), customer_id, supplier_id FROM located_addresses a, located_suppliers b"
        " WHERE customer_id IS NOT NULL GROUP BY ALL",
    )
    num_customers, num_suppliers = (len({pair[i] for pair in pairs}) for i in (1, 2))
    capacity = math.ceil(headroom * num_customers / num_suppliers)
    assignments, supplier_load = {}, Counter()
    for distance, customer, supplier in sorted(pairs):
        if customer not in assignments and supplier_load[supplier] < capacity:
            assignments[customer] = (customer, supplier, distance)
            supplier_load[supplier] += 1
    return list(assignments.values())


@pytest.mark.parametrize("headroom", [1, 3])
def test_capacity_limited_assignment(spark, messy, headroom):
    result_df = delivery.capacity_limited_assignment(spark, messy, headroom=headroom)
    assert_same_rows(result_df, greedy_assignment(messy, headroom))


def test_assignment_breaks_distance_ties_by_customer_id(spark, tmp_path):
    rng = random.Random(0)
    customer_cities = [
        (1, "WEST", "S", 0.0, -1.0),
        (2, "EAST", "S", 0.0, 1.0),
        (3, "ALIAS", "S", 0.0, 1.0),
    ]
    supplier_cities = [(10 + i, f"STOP {i}", "S", i / 2, 0.0) for i in range(7)]
    source = write_source(
        tmp_path,
        us_cities=customer_cities + supplier_cities,
        customer_address=[
            (rng.randrange(90), rng.choice(customer_cities)[1], "S") for _ in range(120)
        ],
        supplier_info=[
            (i, None, rng.choice(supplier_cities)[1], "S") for i in range(12)
        ],
    )
    result_df = delivery.capacity_limited_assignment(spark, source, headroom=2)
    assert_same_rows(result_df, greedy_assignment(source, headroom=2))


def test_assigning_many_cities_to_one_large_site_converges_in_few_iterations(
    spark, tmp_path, monkeypatch
):
    source = write_source(
        tmp_path,
        us_cities=[(i, f"TOWN {i}", "S", i / 10, 0.0) for i in range(200)],
        customer_address=[(i, f"TOWN {i % 200}", "S") for i in range(300)],
        supplier_info=[(i, None, "TOWN 0", "S") for i in range(150)],
    )
    allocation_spy = Mock(wraps=matching._pour)
    monkeypatch.setattr(matching, "_pour", allocation_spy)
    result_df = delivery.capacity_limited_assignment(spark, source)
    assert_same_rows(result_df, greedy_assignment(source, headroom=3))
    assert allocation_spy.call_count == 3


@pytest.mark.parametrize("seed", [0, 1])
def test_finalized_customers_are_pruned_from_later_iterations_on_skewed_data(
    spark, tmp_path, monkeypatch, seed
):
    rng = random.Random(seed)
    cities = [(i, f"TOWN {i}", "S", i // 5 - 2.0, i % 5 - 2.0) for i in range(25)]
    addresses = [
        (i, "TOWN 12" if i % 3 == 0 else rng.choice(cities)[1], "S") for i in range(150)
    ]
    source = write_source(
        tmp_path,
        us_cities=cities,
        customer_address=addresses
        + [(i, rng.choice(cities)[1], "S") for i in range(0, 150, 7)],
        supplier_info=[(i, None, rng.choice(cities)[1], "S") for i in range(30)],
    )
    original_allocate, row_counts = matching._pour, []

    def allocation_spy(pending_df, *args):
        row_counts.append(pending_df.count())
        return original_allocate(pending_df, *args)

    monkeypatch.setattr(matching, "_pour", allocation_spy)
    monkeypatch.setattr(matching, "SETTLED_SHARE", 0.0)
    result_df = delivery.capacity_limited_assignment(spark, source, headroom=1 + seed)
    assert_same_rows(result_df, greedy_assignment(source, headroom=1 + seed))
    # The first iteration updates every customer and the last only confirms convergence,
    # so a three-iteration run has no later iterations that benefit from pruning.
    assert len(row_counts) == 3 if seed else row_counts[-1] < row_counts[0] / 3


def test_assignment_terminates_when_no_capacity_remains_for_second_address(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        us_cities=[(1, "NEAR", "S", 0.0, 0.0), (2, "FAR", "S", 0.0, 1.0)],
        customer_address=[(1, "NEAR", "S"), (1, "FAR", "S")],
        supplier_info=[(9, None, "NEAR", "S")],
    )
    assert_same_rows(
        delivery.capacity_limited_assignment(spark, source, headroom=1), [(1, 9, 0.0)]
    )


@pytest.mark.parametrize(("sites", "reach"), [(2, 30), (10, 30), (10, 36)])
def test_new_supplier_sites(spark, messy, sites, reach):
    suppliers = run_sql(messy, "SELECT lat, lon FROM located_suppliers")
    places = sorted(run_sql(messy, "SELECT city_id, [lat, lon] FROM located_places"))
    uncovered = [
        address
        for address in run_sql(messy, "SELECT lat, lon FROM located_addresses")
        if all(haversine_miles(address, supplier) > reach for supplier in suppliers)
    ]
    expected = []
    while uncovered and len(expected) < sites:
        remaining = {
            city: [a for a in uncovered if haversine_miles(a, point) > reach]
            for city, point in places
        }
        city = min(remaining, key=lambda city: len(remaining[city]))
        gain = len(uncovered) - len(remaining[city])
        expected.append((len(expected) + 1, city, gain, len(remaining[city])))
        uncovered = remaining[city]
    assert expected
    assert_same_rows(
        delivery.new_supplier_sites(spark, messy, sites=sites, miles=reach), expected
    )


@pytest.mark.parametrize(("leg", "all_reached"), [(40, False), (150, True)])
def test_relay_routes(spark, messy, leg, all_reached):
    hub_from_clause = "FROM located_places WHERE city = 'CHICAGO' AND state = 'IL'"
    ((hub,),) = run_sql(messy, f"SELECT city_id {hub_from_clause}")
    select_clause = "SELECT city_id, [lat, lon]"
    stops = dict(
        run_sql(
            messy,
            f"{select_clause} FROM located_suppliers UNION {select_clause} {hub_from_clause}",
        )
    )
    distances = {hub: 0.0}
    for _ in stops:
        for src, src_distance in list(distances.items()):
            for dst, point in stops.items():
                if (edge_miles := haversine_miles(stops[src], point)) <= leg:
                    distances[dst] = min(
                        distances.get(dst, math.inf), src_distance + edge_miles
                    )

    routes = collect_rows(delivery.relay_routes(spark, messy, leg_miles=leg))
    assert_same_rows(
        [row[:2] for row in routes], [(stop, distances.get(stop)) for stop in stops]
    )
    predecessors = {
        stop: prev_stop for stop, _, prev_stop in routes if prev_stop is not None
    }
    assert set(predecessors) == set(distances) - {hub}
    assert len(distances) > 2 and (len(distances) == len(stops)) == all_reached
    for stop, prev_stop in predecessors.items():
        edge_miles = haversine_miles(stops[prev_stop], stops[stop])
        assert edge_miles <= leg and distances[prev_stop] + edge_miles == pytest.approx(
            distances[stop]
        )
        for _ in stops:
            stop = predecessors.get(stop, stop)
        assert stop == hub


def test_all_stops_are_unreachable_when_hub_is_unknown(spark, messy):
    routes = collect_rows(delivery.relay_routes(spark, messy, hub=("NOWHERE", "TX")))
    assert routes and {route[1:] for route in routes} == {(None, None)}


def test_recipe_browse_rank(spark, messy):
    views = run_sql(messy, "SELECT recipe_id, next_recipe_id FROM view_successions")
    recipes = sorted({recipe for recipe, _ in views})
    adjacency = np.zeros((len(recipes), len(recipes)))
    for src, dst in views:
        if dst not in (None, src):
            adjacency[recipes.index(src), recipes.index(dst)] += 1
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(recipes)
    expected_pagerank = np.linalg.matrix_power(transition_matrix, 256)[0]

    actual = sorted(collect_rows(activity.recipe_browse_rank(spark, messy)))
    assert [row[:3] for row in actual] == list(
        zip(recipes, adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row[3] for row in actual] == pytest.approx(expected_pagerank, rel=1e-6)


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_delivery_routes_outperform_nearest_neighbor_baseline(spark, request, tables):
    source = request.getfixturevalue(tables)
    stops = run_sql(
        source,
        "SELECT DISTINCT ON (a.city_id) a.city_id, supplier_id, [a.lat, a.lon], [b.lat, b.lon]"
        " FROM located_addresses a, located_suppliers b ORDER BY a.city_id, $miles, supplier_id",
    )
    actual = sorted(
        collect_rows(delivery.delivery_rounds(spark, source)), key=lambda row: row[1:3]
    )
    assert_same_rows([row[:2] for row in actual], [stop[:2] for stop in stops])

    points = {stop[0]: stop[2] for stop in stops}
    planned_total = 0.0
    baseline_total = 0.0
    for supplier, depot in {stop[1]: stop[3] for stop in stops}.items():
        cities, _, stop_numbers, legs, totals = zip(
            *[row for row in actual if row[1] == supplier]
        )
        route = [depot, *[points[city] for city in cities], depot]
        expected_legs = list(map(haversine_miles, route, route[1:]))
        assert stop_numbers == tuple(range(1, len(cities) + 1))
        assert legs == pytest.approx(expected_legs[:-1]) and set(totals) == {totals[0]}
        assert totals[0] == pytest.approx(sum(expected_legs))

        position, unvisited, baseline_miles = depot, set(cities), 0.0
        while unvisited:
            leg, city = min(
                (haversine_miles(position, points[city]), city) for city in unvisited
            )
            position, unvisited, baseline_miles = (
                points[city],
                unvisited - {city},
                baseline_miles + leg,
            )
        baseline_miles += haversine_miles(position, depot)
        assert totals[0] <= baseline_miles + 1e-6
        if len(cities) >= 10:
            planned_total = planned_total + totals[0]
            baseline_total = baseline_total + baseline_miles
    assert tables == "messy" or planned_total < 0.95 * baseline_total
