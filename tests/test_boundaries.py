"""Boundary tests for each business rule, with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from pantrylens.plans import activity, catalog, customers, delivery, profiles
from tests.support import assert_same_rows, make_event_row, collect_rows, write_source

NOON = datetime(2024, 1, 3, 12)
ONE_MICROSECOND = timedelta.resolution

# One degree of longitude at the equator: 6,371,008.8 m * pi / 180 / 1609.
MILES_PER_DEGREE = 69.10819156838589


def test_burst_requires_thirty_events_in_under_a_minute(spark, tmp_path):
    minute, events = timedelta(minutes=1), []
    for session_id, end_time in [
        ("robot", NOON + minute - ONE_MICROSECOND),
        ("person", NOON + minute),
    ]:
        for ts in [NOON] * 29 + [end_time]:
            events.append(make_event_row(len(events), session_id, ts))
    source = write_source(tmp_path, website_activity=events + events[30:40])
    assert_same_rows(
        activity.robot_sessions(spark, source), [("robot", 30, events[29][3], 30)]
    )


def test_session_end_time_is_inclusive(spark, tmp_path):
    hour, day = timedelta(hours=1), timedelta(days=1)
    intervals = {
        "a": (NOON, NOON + hour),
        "b": (NOON + hour, NOON + day),
        "c": (NOON + 2 * hour, NOON + 2 * hour),
        "d": (NOON + day + ONE_MICROSECOND, NOON + day + hour),
    }
    endpoints = [
        (session_id, ts)
        for session_id, interval in intervals.items()
        for ts in interval
    ]
    events = [make_event_row(i, *endpoint) for i, endpoint in enumerate(endpoints)]
    assert_same_rows(
        activity.peak_concurrent_sessions(
            spark, write_source(tmp_path, website_activity=events)
        ),
        [
            (date(2024, 1, 3), 3, 2, NOON + hour),
            (date(2024, 1, 4), 1, 1, NOON + day + ONE_MICROSECOND),
        ],
    )


def test_retention_week_starts_on_monday_at_midnight(spark, tmp_path):
    monday = datetime(2024, 1, 8)
    visits = [
        (1, monday - ONE_MICROSECOND),
        (1, monday),
        (2, monday - timedelta(7)),
        (2, monday - ONE_MICROSECOND),
    ]
    visits += [(3, monday), (3, monday + timedelta(14))]
    events = [
        make_event_row(i, None, ts, customer=customer_id)
        for i, (customer_id, ts) in enumerate(visits)
    ]
    survey = [(1, 1, False), (2, 1, None), (3, None, True)]
    source = write_source(tmp_path, website_activity=events, customer_survey=survey)
    assert_same_rows(
        customers.weekly_retention(spark, source),
        [
            (date(2024, 1, 1), False, 0, 2, 2, 1.0),
            (date(2024, 1, 1), False, 1, 1, 2, 0.5),
            (date(2024, 1, 8), True, 0, 1, 1, 1.0),
            (date(2024, 1, 8), True, 2, 1, 1, 1.0),
        ],
    )


@pytest.fixture
def equator(tmp_path):
    """Write a source with two suppliers in one city and cities 49.8 and 50.4 miles east of it."""
    longitudes = {"DEPOT": 0.0, "NEAR": 0.72, "FAR": 0.73}
    addresses = [(1, "near"), (2, "far"), (3, "far"), (3, "depot"), (4, "unknown")]
    return write_source(
        tmp_path,
        us_cities=[
            (i, name, "AA", 0.0, lon)
            for i, (name, lon) in enumerate(longitudes.items())
        ],
        supplier_info=[(9, "S", "depot", "aa"), (8, "S", "depot", "aa")],
        customer_address=[(*address, "aa") for address in addresses],
    )


def test_fifty_mile_radius_includes_near_city_and_excludes_far_city(spark, equator):
    expected_metrics = (5, 4, 2, 0.725 * MILES_PER_DEGREE, 0.73 * MILES_PER_DEGREE)
    coverage_df = delivery.state_coverage(spark, equator)
    assert_same_rows(
        coverage_df, [(False, "AA", *expected_metrics), (True, None, *expected_metrics)]
    )
    within_radius_df = delivery.suppliers_within_radius(spark, equator)
    assert_same_rows(within_radius_df, [(1, 0, 2, 2), (2, 0, 0, 2), (3, 2, 2, 2)])


def test_route_through_collinear_cities_includes_return_leg(spark, equator):
    leg_miles = [0.0, 0.72 * MILES_PER_DEGREE, 0.01 * MILES_PER_DEGREE]
    expected = [
        (city_id, 8, city_id + 1, miles, 1.46 * MILES_PER_DEGREE)
        for city_id, miles in enumerate(leg_miles)
    ]
    assert_same_rows(delivery.delivery_rounds(spark, equator), expected)


def test_best_match_uses_only_first_three_preferences(spark, tmp_path):
    source = write_source(
        tmp_path,
        recipe_tags=list(enumerate(["a", " B", "c", "d", "e"])),
        customer_survey=[
            *[(1, tag_id, True) for tag_id in range(4)],
            (2, 4, True),
            (2, 0, False),
        ],
        recipe=[
            ("r1", "apple", ["a", "A ", "d"], None),
            ("r2", None, ["a", "b"], None),
            ("r4", "tart", ["b", "c"], None),
            ("r3", "tart", ["a", "c"], None),
        ],
    )
    result_df = customers.best_matching_recipe(spark, source)
    assert_same_rows(result_df, [(1, 3, 2, "r3", "tart"), (2, 1, 0, None, None)])


@pytest.mark.parametrize(
    "days_between, checked, failed, usual_rate, alert",
    [
        (7, 40, 13, 0.1, True),
        (7, 40, 12, 0.1, False),
        (1, 10, 10, 0.1, True),
        (1, 9, 9, 0.1, False),
        (8, 40, 40, None, False),
    ],
)
def test_alert_requires_ten_failures_and_over_three_times_baseline_rate(
    spark, tmp_path, days_between, checked, failed, usual_rate, alert
):
    check_time = NOON + timedelta(days_between)
    events = [make_event_row(-1 - i, "s" if i else None, NOON) for i in range(10)]
    events += [
        make_event_row(i, None if i < failed else "s", check_time)
        for i in range(checked)
    ]
    source = write_source(tmp_path, website_activity=events + events[:15])
    alerts_df = activity.daily_log_alerts(spark, source)
    assert_same_rows(
        alerts_df.filter("check_name = 'no_session'").drop("check_name"),
        [
            (NOON.date(), 10, 1, 0.1, None, False),
            (check_time.date(), checked, failed, failed / checked, usual_rate, alert),
        ],
    )


def test_search_term_requires_whole_word_match_for_every_token(spark, tmp_path):
    terms = [" pie-apple ", "PIE-APPLE", "app", "sauté", "saute", "apple 2", "!?", None]
    events = [
        make_event_row(i, None, None, "search", terms=term)
        for i, term in enumerate(terms)
    ]
    recipes = [
        ("r1", "a tart", ["pie"], ['"apple"', None]),
        ("r2", "pie, apple", None, None),
        ("r3", None, ["sauté"], ["2 apple"]),
    ]
    source = write_source(
        tmp_path, website_activity=events + events[:1], recipe=recipes
    )
    assert_same_rows(
        catalog.search_term_coverage(spark, source),
        [
            ("PIE-APPLE", 2, 2, 1, "r2"),
            ("APP", 1, 0, 0, None),
            ("SAUTÉ", 1, 1, 0, "r3"),
            ("SAUTE", 1, 0, 0, None),
            ("APPLE 2", 1, 1, 0, "r3"),
        ],
    )


def test_customer_directory_sorts_by_code_point_with_nulls_last(spark, tmp_path):
    names = [(None, None), ("Bo", "ash"), (None, "Ash"), ("Bo", "Öst")]
    names += [("Bo", "Ash"), ("Al", "Ash")]
    accounts = [(i, *name, None) for i, name in enumerate(names)]
    directory_df = profiles.customer_directory(
        spark, write_source(tmp_path, customer_data=accounts)
    )
    assert [row[0] for row in collect_rows(directory_df)] == [5, 4, 2, 1, 3, 0]
