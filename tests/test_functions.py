import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from pantrylens.functions.geo import great_circle_metres
from pantrylens.functions.numbers import (
    parse_quantity,
    round_to_long,
    parse_integer_quantity,
)
from pantrylens.functions.payload import may_contain_any, with_payload_fields
from pantrylens.functions.text import (
    leading_term_key,
    ingredient_key,
    joined,
    normalize_key,
)
from pantrylens.functions.timestamps import seconds_between, week_start
from tests.support import create_dataframe, collect_rows


def assert_expression_results(spark, schema, expressions, cases):
    """Check expressions against cases of input values followed by expected outputs."""
    num_inputs = len(cases[0]) - len(expressions)
    input_df = create_dataframe(spark, [case[:num_inputs] for case in cases], schema)
    assert collect_rows(input_df.select(*expressions)) == [
        case[num_inputs:] for case in cases
    ]


def test_key_normalization_trims_only_leading_and_trailing_spaces(spark):
    cases = [
        (" café  au lait ", "CAFÉ  AU LAIT", "CAFÉ  AU LAIT"),
        ("\ta\xa0", "\tA\xa0", "\tA\xa0"),
        (' " oat" ', '" OAT"', "OAT"),
        (None, None, None),
    ]
    assert_expression_results(
        spark, "s string", [normalize_key("s"), ingredient_key("s")], cases
    )


def test_leading_term_key(spark):
    cases = [
        (" Flour , rye, dark", "FLOUR", "FLOUR"),
        ("Salt", "", "SALT"),
        (", plain", "", ""),
        (None, None, None),
    ]
    assert_expression_results(
        spark,
        "s string",
        [leading_term_key("s"), leading_term_key("s", keep_plain_names=True)],
        cases,
    )


def test_concatenation_propagates_nulls(spark):
    cases = [("a", "", "a, "), ("a", None, None)]
    assert_expression_results(
        spark, "a string, b string", [joined("a", ", ", "b")], cases
    )


def test_rounds_half_away_from_zero(spark):
    cases = [(2.5, 3), (-2.5, -3), (2.7, 3), (0.49, 0), (None, None)]
    assert_expression_results(spark, "x double", [round_to_long("x")], cases)


def test_quantity_parsing(spark):
    valid_cases = [
        ("2.5g", 2.5, 3),
        (" 3 g", 3.0, 3),
        ("-0.5", -0.5, -1),
        ("g1.", 1.0, 1),
    ]
    invalid_inputs = [
        "5mg",
        "4G",
        "3,5g",
        "<1g",
        "NaN",
        "1e3",
        "3d",
        "3\t",
        "3\n",
        ".",
        "",
        None,
    ]
    cases = valid_cases + [(text, None, None) for text in invalid_inputs]
    assert_expression_results(
        spark,
        "s string",
        [parse_quantity("s", "g"), parse_integer_quantity("s", "g")],
        cases,
    )


def test_seconds_between_counts_second_boundaries_regardless_of_time_zone(spark):
    cases = [
        (
            datetime(2024, 1, 1, 0, 0, 0, 900_000),
            datetime(2024, 1, 1, 0, 0, 1, 100_000),
            1,
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            datetime(1970, 1, 1, 0, 0, 0, 500_000),
            1,
        ),
        (datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 2, 30), 5400),
        (datetime(2024, 3, 10, 1), None, None),
    ]
    assert_expression_results(
        spark, "a timestamp_ntz, b timestamp_ntz", [seconds_between("a", "b")], cases
    )


def test_weeks_start_on_monday(spark):
    cases = [
        (datetime(2024, 3, 10, 23, 59), date(2024, 3, 4)),
        (datetime(2024, 3, 11), date(2024, 3, 11)),
    ]
    assert_expression_results(spark, "t timestamp_ntz", [week_start("t")], cases)


def test_great_circle_distance(spark):
    half_circumference = pytest.approx(math.pi * 6_371_008.8)
    antipodes = [
        (lat / 7, 10.0, -lat / 7, -170.0, half_circumference) for lat in range(600)
    ]
    cases = [
        (41.9, -87.6, 41.9, -87.6, 0.0),
        (0.0, 179.5, 0.0, -179.5, pytest.approx(111_195.08)),
        (1.0, None, 2.0, 3.0, None),
        *antipodes,
    ]
    assert_expression_results(
        spark,
        "a double, b double, c double, d double",
        [great_circle_metres(*"abcd")],
        cases,
    )


# Synthetic payloads, mostly malformed, as (payload, expected readable flag, expected event).
PAYLOAD_CASES = [
    ('{"event": "search"}', True, "search"),
    (' {\n"\\u0065vent": "s\\u0065arch"} \n', True, "search"),
    ('{"origin": {"event": "search"}}', True, None),
    ('{"Event": "search"}', True, None),
    ('{"event": "search", "event": "search"}', False, None),
    ('{"event": "search"} trailing', False, None),
    ('{"event": "search"}] trailing', False, None),
    ('{"event": "search"}, 1', False, None),
    ('{"event":"search"},21', False, None),
    ('{"event":"search"},{"_seal":0}', False, None),
    ('{"event": "pageview", "ctx": {"a": 1, "a": 2}}', True, "pageview"),
    ('{"event": "pageview", "ctx": [{"a": 1, "a": 2}]}, {}', False, None),
    ('{"event": "pageview", "ctx": {"a": 1, "a": NaN}}', False, None),
    ('{"event": "pageview", "ctx": 1, "c\\u0074x": 2}', False, None),
    ('[{"event": "search"}]', False, None),
    ("{'event': 'search'}", False, None),
    ("", False, None),
    (None, False, None),
]


def test_payload_must_be_a_single_json_object(spark):
    events_df = create_dataframe(
        spark, [case[:1] for case in PAYLOAD_CASES], "event_details string"
    )
    parsed_df = with_payload_fields(events_df, "event")
    assert (
        collect_rows(parsed_df.select("event_details", "readable", "event"))
        == PAYLOAD_CASES
    )
    assert (
        parsed_df.filter(may_contain_any("search") & (col("event") == "search")).count()
        == 2
    )


def test_filtering_on_payload_fields_parses_json_once(spark, messy):
    events_df = spark.read.parquet(f"{messy}/website_activity.parquet")
    filtered_df = with_payload_fields(events_df, "event", "recipe_id").filter(
        "event = 'x' AND recipe_id IS NOT NULL"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
        == 1
    )
