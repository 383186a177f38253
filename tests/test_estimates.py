"""Compare approximate query results with exact results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pantrylens.plans import activity, catalog
from pantrylens.plans.activity.estimates import DAILY_SKETCHES, estimate_rolling_reach
from pantrylens.sources.store import TableStore
from pantrylens.sources.tables import read_table
from tests.support import run_sql, assert_same_rows, collect_rows


@pytest.fixture(params=["messy", "sample"])
def source(request):
    return request.getfixturevalue(request.param)


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_rolling_reach(spark, source, tmp_path):
    events = run_sql(
        source, "SELECT DISTINCT event_date, session_id, customer_id FROM log_rows"
    )
    days = {day for day, *_ in events} - {None}
    estimates = collect_rows(activity.approx_rolling_reach(spark, source, tmp_path))
    estimates += collect_rows(
        estimate_rolling_reach(TableStore(spark, tmp_path).read(DAILY_SKETCHES), [3])
    )
    assert_same_rows(
        [row[:2] for row in estimates], [(d, n) for d in days for n in (1, 3, 7, 28)]
    )
    for day, window_days, sessions, customers in estimates:
        window_rows = [
            row for row in events if row[0] and 0 <= (day - row[0]).days < window_days
        ]
        assert close(sessions, len({row[1] for row in window_rows} - {None}))
        assert close(customers, len({row[2] for row in window_rows} - {None}))


def test_session_length_quantiles(spark, source):
    query = "SELECT opened::DATE, list(length_seconds) FROM session_facts"
    lengths_by_day = dict(
        run_sql(source, f"{query} WHERE opened IS NOT NULL GROUP BY ALL")
    )
    daily_quantiles = collect_rows(
        activity.approx_session_length_quantiles(spark, source)
    )
    assert_same_rows(
        [row[:2] for row in daily_quantiles],
        [(day, len(v)) for day, v in lengths_by_day.items()],
    )
    for day, n, *estimates in daily_quantiles:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranked = enumerate(sorted(lengths_by_day[day]), start=1)
            assert estimate in [
                v for rank, v in ranked if abs(rank - quantile * n) <= 1 + 0.005 * n
            ]


@pytest.mark.parametrize("share", [0.002, 0.05])
def test_popular_recipes(spark, source, share):
    week_expr = "date_trunc('week', event_date)::DATE"
    views = run_sql(
        source,
        f"SELECT {week_expr}, recipe_id FROM view_rows WHERE event_date IS NOT NULL",
    )
    view_counts = Counter(views)
    weekly_totals = Counter(week for week, _ in views)
    actual = collect_rows(activity.approx_popular_recipes(spark, source, share=share))
    for week, recipe, estimate, total in actual:
        assert (
            total == weekly_totals[week]
            and view_counts[week, recipe] >= share / 2 * total
        )
        assert abs(estimate - view_counts[week, recipe]) <= share / 2 * total
    heavy_hitters = {
        key
        for key, count in view_counts.items()
        if count >= share * weekly_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in actual}


def test_tag_audience(spark, source):
    audience = defaultdict(set)
    from_clause = "FROM view_rows JOIN carried_tags USING (recipe_id) WHERE customer_id IS NOT NULL"
    for tag, customer in run_sql(source, f"SELECT tag, customer_id {from_clause}"):
        audience[tag].add(customer)
    pairs = sorted(collect_rows(activity.approx_tag_audience(spark, source)))
    assert [pair[:2] for pair in pairs] == list(combinations(sorted(audience), 2))
    sizes = {}
    for a, b, size_a, size_b, union_size in pairs:
        assert close(size_a, len(audience[a])) and close(size_b, len(audience[b]))
        assert (sizes.setdefault(a, size_a), sizes.setdefault(b, size_b)) == (
            size_a,
            size_b,
        )
        assert close(union_size, len(audience[a] | audience[b]))
        assert max(size_a, size_b) <= union_size <= size_a + size_b


def test_similar_recipes(spark, source):
    similarity = defaultdict(dict)
    jaccard_query = (
        "SELECT recipe_id_a, recipe_id_b, shared / combined AS s FROM recipe_overlaps"
    )
    for recipe, neighbor, score in run_sql(source, f"{jaccard_query} WHERE s >= 0.5"):
        similarity[recipe].update({neighbor: score} if neighbor != recipe else {})
    actual = collect_rows(catalog.approx_similar_recipes(spark, source))
    assert sorted(row[0] for row in actual) == sorted(similarity)
    within_tolerance = []
    for recipe, neighbor, score in actual:
        assert score == (None if neighbor is None else similarity[recipe][neighbor])
        if (best_score := max(similarity[recipe].values(), default=0)) >= 0.6:
            within_tolerance.append((score or 0) >= best_score - 0.1)
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance) > 0


def test_sampled_sessions_are_complete_and_independent_of_other_rows(spark, source):
    events = run_sql(
        source, "SELECT DISTINCT * FROM website_activity WHERE session_id IS NOT NULL"
    )
    sampled_rows = collect_rows(activity.session_sample(spark, source))
    sampled_ids = {row[1] for row in sampled_rows}
    n = len({row[1] for row in events})
    assert sampled_ids and abs(len(sampled_ids) - n / 10) <= 1 + 1.5 * math.sqrt(n)
    assert_same_rows(sampled_rows, [row for row in events if row[1] in sampled_ids])

    signed_in_df = read_table(spark, source, "website_activity").filter(
        "customer_id IS NOT NULL"
    )
    resampled_df = activity.session_sample(
        spark, {"website_activity": signed_in_df.repartition(3)}
    )
    assert_same_rows(resampled_df, [row for row in sampled_rows if row[2] is not None])
