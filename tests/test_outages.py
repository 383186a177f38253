"""Test outage areas and city lists supplied as tables."""

import random

from pantrylens.plans import delivery, reports
from pantrylens.plans.delivery import outages
from pantrylens.plans.reports.affected import REGIONS
from tests.support import (
    assert_matches_specification,
    assert_same_rows,
    create_dataframe,
    haversine_miles,
    override_spark_conf,
    write_source,
)

AREAS_SCHEMA = "area_id long, city_name string, state_abbr string"


def test_large_city_table_produces_same_report_as_literal_list(spark, messy):
    region_rows = [
        (0, f" {city.lower()}", state) for state in REGIONS for city in REGIONS[state]
    ]
    unmatched_rows = [(0, f"NOWHERE {i}", "KY") for i in range(50_000)] + [
        (0, None, "CA")
    ]
    create_dataframe(
        spark, region_rows * 2 + unmatched_rows, AREAS_SCHEMA
    ).createOrReplaceTempView("listed_cities")
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = reports.affected_customers(spark, messy, regions="listed_cities")
        assert_matches_specification(report_df, "affected_customers", messy)


def test_overlapping_areas_of_any_size_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outages, "WIDENING", 4)
    rng = random.Random(0)
    coords = {f"C{i}": (40 + i / 4, rng.uniform(-91, -90)) for i in range(24)}
    coords["TWIN"] = coords["C13"]
    cities = [
        (city_id, name, "AA", *point)
        for city_id, (name, point) in enumerate(coords.items())
    ]
    cities += [(90, "C0", "AA", 0.0, 0.0), (91, "UNLOCATED", "AA", None, None)]
    city_names = [*coords, "UNLOCATED", "UNKNOWN"]
    suppliers = list(enumerate(rng.sample(city_names * 2, 40)))
    addresses = [
        (rng.choice([None, *range(40)]), rng.choice(city_names)) for _ in range(120)
    ]
    areas = {
        1: city_names[:13],
        2: city_names[10:15],
        3: city_names,
        4: city_names[1:],
        5: city_names[-2:],
        6: ["C13"],
    }
    source = write_source(
        tmp_path,
        us_cities=cities,
        supplier_info=[
            (supplier_id, None, city.lower(), "aa ") for supplier_id, city in suppliers
        ],
        customer_address=[(customer, f" {city}", "AA") for customer, city in addresses],
        customer_survey=[(0, 1, True), (0, 1, True), (1, 1, False), (None, 1, True)],
    )
    area_rows = [
        (area, city.lower(), "aa") for area in areas for city in areas[area]
    ] * 2
    areas_df = create_dataframe(
        spark, [*area_rows, (None, "C1", "AA"), (1, None, "AA")], AREAS_SCHEMA
    )

    expected = []
    for area, area_cities in areas.items():
        available_suppliers = [
            (i, coords[city])
            for i, city in suppliers
            if city in coords.keys() - {*area_cities}
        ]
        for customer in range(40):
            affected_cities = [
                city
                for customer_id, city in addresses
                if customer_id == customer and city in area_cities
            ]
            geocoded = [coords[city] for city in affected_cities if city in coords]
            candidates = [
                (haversine_miles(point, site), supplier_id)
                for point in geocoded
                for supplier_id, site in available_suppliers
            ]
            nearest = min(candidates, default=(None, None))
            expected += [
                (
                    area,
                    customer,
                    len(affected_cities),
                    {0: 2}.get(customer),
                    *nearest[::-1],
                )
            ] * bool(affected_cities)
    assert_same_rows(
        delivery.plan_area_outages(spark, source, areas=areas_df), expected
    )
