"""Test each model's output structure on messy tables and its accuracy on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from pantrylens import models
from pantrylens.sources.schemas import COLUMNS
from pantrylens.sources.tables import Tables
from tests.support import (
    run_sql,
    assert_same_rows,
    make_event_row,
    haversine_miles,
    read_rows,
    collect_rows,
    override_spark_conf,
    write_source,
)

CUTOFFS = {"messy": "2024-03-12", "sample": "2024-03-18", "distorted": "2024-03-18"}


@pytest.fixture(scope="module")
def distorted(sample, tmp_path_factory):
    """Skew the sample so a third of events share one customer and a fifth share one timestamp."""
    rows = {table: read_rows(sample, table) for table in COLUMNS}
    fixed_ts = datetime(2024, 3, 6)
    rows["website_activity"] = [
        (
            event_id,
            session,
            customer if event_id % 3 else -1,
            ts if event_id % 5 else fixed_ts,
            *rest,
        )
        for event_id, session, customer, ts, *rest in rows["website_activity"]
    ]
    return write_source(tmp_path_factory.mktemp("distorted"), **rows)


@pytest.fixture(params=["messy", "sample"])
def tables(request):
    return request.param


@pytest.fixture
def source(request, tables):
    return request.getfixturevalue(tables)


def group_into_sets(pairs) -> dict:
    sets = defaultdict(set)
    for key, value in pairs:
        sets[key].add(value)
    return dict(sets)


def collect_validated_rankings(df) -> dict:
    """Validate the rankings in (key, rank, item, score) rows and return each key's ranked items."""
    rows_by_key = defaultdict(list)
    for key, *rest in sorted(collect_rows(df)):
        rows_by_key[key].append(rest)
    for entries in rows_by_key.values():
        ranks, items, scores = zip(*entries)
        assert ranks == tuple(range(1, len(set(items)) + 1))
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        key: [entry[1] for entry in entries] for key, entries in rows_by_key.items()
    }


def load_tables_before_cutoff(spark, source, cutoff):
    dfs = Tables(spark, source).open_all()
    history_df = dfs["website_activity"].filter(
        f"event_timestamp < TIMESTAMP_NTZ '{cutoff}'"
    )
    return dfs | {"website_activity": history_df}


@pytest.mark.parametrize("tables", CUTOFFS)
def test_recommendations_are_unseen_and_beat_popularity_baseline(spark, source, tables):
    cutoff = CUTOFFS[tables]
    views_sql = "SELECT customer_id, recipe_id FROM view_rows SEMI JOIN recipe USING (recipe_id)"
    views_sql += " WHERE customer_id IS NOT NULL AND event_date"
    train_views, test_views = (
        group_into_sets(run_sql(source, f"{views_sql} {op} '{cutoff}'"))
        for op in ("<", ">=")
    )
    viewer_counts = Counter(
        recipe for recipes in train_views.values() for recipe in sorted(recipes)
    )
    popular = [recipe for recipe, _ in viewer_counts.most_common()]

    rankings = collect_validated_rankings(
        models.learned_recipe_recommendations(spark, source, cutoff=cutoff)
    )
    assert set(rankings) <= set(train_views)
    hits = baseline_hits = 0
    for customer, seen in train_views.items():
        unseen = [recipe for recipe in popular[: len(seen) + 10] if recipe not in seen][
            :10
        ]
        recommended = set(rankings.get(customer, []))
        assert (
            len(recommended) == len(unseen)
            and recommended <= viewer_counts.keys()
            and not recommended & seen
        )
        hits += bool(test_views.get(customer, set()) & recommended)
        baseline_hits += bool(test_views.get(customer, set()) & set(unseen))
    assert tables == "messy" or hits >= 1.2 * baseline_hits > 0


def test_tag_predictions_beat_most_common_tags_baseline(spark, source, tables):
    recipe_tags = group_into_sets(run_sql(source, "FROM carried_tags"))
    recipe_ingredients = group_into_sets(run_sql(source, "FROM held_ingredients"))
    tag_counts = Counter(tag for tags in recipe_tags.values() for tag in tags)
    rankings = collect_validated_rankings(models.recipe_tag_prediction(spark, source))
    assert set(rankings) == set(recipe_ingredients)
    for recipe, tags in rankings.items():
        assert len(tags) == 5
        assert all(
            tag_counts[tag] > (tag in recipe_tags.get(recipe, ())) for tag in tags
        )

    labelled = recipe_ingredients.keys() & recipe_tags.keys()
    top_tags = {tag for tag, _ in tag_counts.most_common(5)}
    hits = sum(len(recipe_tags[recipe] & set(rankings[recipe])) for recipe in labelled)
    assert tables == "messy" or hits >= 1.2 * sum(
        len(recipe_tags[r] & top_tags) for r in labelled
    )


def test_tag_predictions_ignore_the_recipes_own_tags(spark, tmp_path):
    other_recipes = [
        (f"r{i}", None, ["sweet", "cold"][: i % 2 + 1], ["sugar"]) for i in range(8)
    ]
    results = []
    for run, own_tags in enumerate([None, ["cold", "mine"]]):
        recipes = [*other_recipes, ("mine", None, own_tags, ["sugar", "ice"])]
        source = write_source(tmp_path / str(run), recipe=recipes)
        result_df = models.recipe_tag_prediction(spark, source)
        results.append(sorted(collect_rows(result_df.filter("recipe_id = 'mine'"))))
    assert results[0] == results[1] and [row[2] for row in results[0]] == [
        "SWEET",
        "COLD",
    ]


def test_view_predictions_beat_base_rate(spark, source, tables):
    cutoff = CUTOFFS[tables]

    def get_session_labels(where_clause: str, having_clause: str) -> dict:
        query = (
            "SELECT session_id, count(*) FILTER (event = 'view_recipe') > 0 FROM session_events"
            f" WHERE {where_clause} GROUP BY ALL HAVING {having_clause}"
            " AND first(event ORDER BY step) IS DISTINCT FROM 'view_recipe'"
        )
        return dict(run_sql(source, query))

    base_rate = np.mean(
        list(get_session_labels(f"event_date < '{cutoff}'", "true").values())
    )
    labels = get_session_labels("true", f"min(event_date) >= '{cutoff}'")
    predictions = collect_rows(
        models.session_view_prediction(spark, source, cutoff=cutoff)
    )
    assert_same_rows([row[:2] for row in predictions], labels.items())
    assert predictions and all(0 < row[2] < 1 for row in predictions)
    squared_error = sum(
        (viewed - probability) ** 2 for _, viewed, probability in predictions
    )
    assert tables == "messy" or squared_error <= 0.9 * sum(
        (v - base_rate) ** 2 for v in labels.values()
    )


def test_view_predictions_do_not_train_on_views_after_cutoff(spark, tmp_path):
    events = [
        make_event_row(1, "across", "2024-03-17 23:59"),
        make_event_row(2, "across", "2024-03-18 00:01", "view_recipe"),
        make_event_row(3, "asked", "2024-03-18 00:00"),
    ]
    result_df = models.session_view_prediction(
        spark, write_source(tmp_path, website_activity=events)
    )
    assert_same_rows(result_df, [("asked", False, 1 / 3)])


@pytest.mark.parametrize("tables", CUTOFFS)
def test_forecasts_beat_seasonal_naive_baseline(spark, source, tables):
    cutoff = date.fromisoformat(CUTOFFS[tables])
    rows = run_sql(
        source,
        "SELECT min(state), event_date FROM log_rows JOIN address_rows USING (customer_id)"
        " WHERE event_date IS NOT NULL AND state IN (SELECT state FROM entries)"
        " GROUP BY event_date, customer_id",
    )
    active_counts = Counter(row[:2] for row in rows)
    forecast_days = [cutoff + timedelta(days=i) for i in range(7)]
    states = {state for state, day in active_counts if day < cutoff}

    forecasts = collect_rows(
        models.state_traffic_forecast(spark, source, cutoff=str(cutoff))
    )
    actuals = [
        (state, day, active_counts[state, day])
        for state in states
        for day in forecast_days
    ]
    assert_same_rows([row[:3] for row in forecasts], actuals)
    assert all(0 <= row[3] < math.inf for row in forecasts)
    squared_error = sum((row[2] - row[3]) ** 2 for row in forecasts)
    baseline_error = sum(
        (n - active_counts[state, day - timedelta(weeks=1)]) ** 2
        for state, day, n in actuals
    )
    assert tables == "messy" or squared_error < 0.9 * baseline_error

    history = load_tables_before_cutoff(spark, source, cutoff)
    history_only_df = models.state_traffic_forecast(spark, history, cutoff=str(cutoff))
    assert_same_rows(
        history_only_df, [(state, day, 0, value) for state, day, _, value in forecasts]
    )


def test_taste_segments_are_compact_and_deterministic(spark, source, tables):
    likes = group_into_sets(run_sql(source, "FROM likes"))
    tags = sorted(set().union(*likes.values()))
    actual = sorted(collect_rows(models.customer_taste_segments(spark, source)))
    assert [row[:2] for row in actual] == sorted(
        (key, len(liked)) for key, liked in likes.items()
    )
    segments_by_tag_set = group_into_sets(
        (frozenset(likes[row[0]]), row[2]) for row in actual
    )
    assert all(len(segments) == 1 for segments in segments_by_tag_set.values())

    vectors = np.array(
        [[tag in likes[row[0]] for tag in tags] for row in actual], dtype=float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    segments, distances = (np.array([row[i] for row in actual]) for i in (2, 3))
    assert set(segments) <= set(range(1, 13))
    for mask in (segments == segment for segment in set(segments)):
        offsets = vectors[mask] - vectors[mask].mean(axis=0)
        assert distances[mask] == pytest.approx(
            np.linalg.norm(offsets, axis=1), abs=1e-7
        )
    assert (distances**2).sum() <= 0.93 * ((vectors - vectors.mean(axis=0)) ** 2).sum()

    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun = sorted(collect_rows(models.customer_taste_segments(spark, source)))
    assert [row[:3] for row in rerun] == [row[:3] for row in actual]


def test_territories_are_compact(spark, source, tables):
    cities = run_sql(
        source,
        "SELECT city_id, count(*), [lat, lon] FROM located_addresses GROUP BY ALL",
    )
    coords = {city: point for city, _, point in cities}
    actual = collect_rows(models.delivery_territories(spark, source))
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in cities])
    centroids = {row[2]: row[3:5] for row in actual}
    assert set(centroids) <= set(range(1, 21))
    for city, _, territory, *centroid, distance in actual:
        assert centroids[territory] == tuple(centroid)
        assert distance == pytest.approx(
            haversine_miles(coords[city], centroid), abs=1e-6
        )
        assert (
            distance
            <= min(haversine_miles(coords[city], other) for other in centroids.values())
            + 1e-6
        )

    baseline_centroids = [
        row[2] for row in sorted(cities, key=lambda c: (-c[1], c[0]))[:20]
    ]
    baseline_cost = sum(
        n * min(haversine_miles(point, other) for other in baseline_centroids) ** 2
        for _, n, point in cities
    )
    assert (
        tables == "messy"
        or sum(row[1] * row[5] ** 2 for row in actual) <= baseline_cost / 3
    )


def test_substitutes_recover_interchangeable_ingredients(spark, tmp_path):
    # Each dish has six ingredient slots, and a recipe picks one of two alternatives per slot.
    rng = random.Random(0)
    ingredient_lists = [
        [f"{i % 10}-{slot}-{rng.randrange(2)}" for slot in range(6)] for i in range(500)
    ]
    recipes = [
        (f"r{i}", None, None, ["salt", *names])
        for i, names in enumerate(ingredient_lists)
    ]
    rare_ingredients = [f"rare {i}" for i in range(40)]
    edge_cases = [
        ("long", None, None, [*rare_ingredients, None, ""]),
        ("none", None, None, None),
    ]
    result_df = models.ingredient_substitutes(
        spark, write_source(tmp_path, recipe=recipes + edge_cases)
    )
    rankings = collect_validated_rankings(result_df)
    correct = [
        name
        for name, (best, *_) in rankings.items()
        if best[:-1] == name[:-1] and "-" in name
    ]
    assert (
        len(correct) >= 0.95 * 120
        and len(rankings) == 161
        and rankings["RARE 0"][0] == "SALT"
    )
    assert all(
        len(substitutes) == 5 and name not in substitutes
        for name, substitutes in rankings.items()
    )


def test_substitute_metrics_match_brute_force_on_long_recipes(spark, tmp_path):
    rng = random.Random(1)
    names = [f"FOOD {i}" for i in range(400)]
    sizes = [*[60] * 25, *[5] * 40, 257, 300]
    ingredient_lists = [rng.sample(names, size) for size in sizes]
    ingredient_lists += ingredient_lists[:3]
    recipes = [(f"r{i}", None, None, items) for i, items in enumerate(ingredient_lists)]
    source = write_source(tmp_path, recipe=recipes)
    actual = collect_rows(models.ingredient_substitutes(spark, source, explain=True))

    incidence = np.array(
        [[name in items for name in names] for items in ingredient_lists], float
    )
    cooccurrence = incidence.T @ incidence
    counts = incidence.sum(axis=0)
    lift = (
        cooccurrence * len(ingredient_lists) / np.maximum(np.outer(counts, counts), 1)
    )
    context_vectors = (
        np.sqrt(cooccurrence) * np.log(np.maximum(lift, 1)) * (1 - np.eye(400))
    )
    assert {row[0] for row in actual} == {name for name, n in zip(names, counts) if n}
    for ingredient, _, substitute, similarity, overlap, swaps, score in actual:
        a = names.index(ingredient)
        b = names.index(substitute)
        norm_product = np.linalg.norm(context_vectors[a]) * np.linalg.norm(
            context_vectors[b]
        )
        assert similarity == pytest.approx(
            context_vectors[a] @ context_vectors[b] / norm_product, abs=1e-8
        )
        assert overlap == cooccurrence[a, b] / min(counts[a], counts[b])
        assert swaps == 0 and score == pytest.approx(similarity * (1 - overlap))


def test_tied_substitutes_are_ranked_by_name(spark, tmp_path):
    fats = [f"FAT {i}" for i in range(8)]
    ingredient_lists = [["flour", fat] for fat in fats] * 3 + [["tea"]] * 24
    recipes = [(f"r{i}", None, None, items) for i, items in enumerate(ingredient_lists)]
    result_df = models.ingredient_substitutes(
        spark, write_source(tmp_path, recipe=recipes)
    )
    expected = [
        (fat, rank, other, math.sqrt(1 + (fats[0] in (fat, other))))
        for fat in fats
        for rank, other in enumerate([name for name in fats if name != fat][:5], 1)
    ]
    for name, first in [("FLOUR", "TEA"), ("TEA", "FLOUR")]:
        expected += [
            (name, rank, other, 0.0) for rank, other in enumerate([first, *fats[:4]], 1)
        ]
    assert_same_rows(result_df, expected)


def test_top_five_substitutes_match_brute_force_across_tiles(
    spark, tmp_path, monkeypatch
):
    original_tile_pairs = models.substitutes._tile_pairs
    recorded_pairs = []

    def spy_tile_pairs(*args):
        pairs_df = original_tile_pairs(*args)
        recorded_pairs.extend(
            collect_rows(pairs_df.select("tile", "other_tile").distinct())
        )
        return pairs_df

    monkeypatch.setattr(models.substitutes, "_tile_pairs", spy_tile_pairs)
    rng = random.Random(2)
    foods = [f"FOOD {i:04d}" for i in range(1300)]
    substitutes = [f"STAND-IN {i:02d}" for i in range(27)]
    ingredient_lists = [rng.sample(foods, 12) for _ in range(900)]
    ingredient_lists += [
        [name, foods[i % 3], foods[3 + i % 3]] for i, name in enumerate(substitutes)
    ] * 3
    names = foods + substitutes
    for replaced, *rest in ingredient_lists[:60]:
        ingredient_lists += [
            [rng.choice(sorted({*foods} - {replaced, *rest})), *rest],
            [replaced, *rest],
        ]
    home_recipes = [
        (recipe_id, None, None, items)
        for recipe_id, items in enumerate(ingredient_lists)
    ]
    source = write_source(tmp_path, home_recipe=home_recipes)
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        actual = models.ingredient_substitutes(spark, source, explain=True)
    assert sorted(recorded_pairs) == [(0, 0), (0, 1), (1, 1)]

    choices_by_context, swaps = defaultdict(Counter), np.zeros(
        (len(names), len(names)), int
    )
    for items in ingredient_lists:
        for name in items:
            choices_by_context[frozenset(items) - {name}][names.index(name)] += 1
    for choices in choices_by_context.values():
        most_common, *others = sorted(
            choices, key=lambda choice: (-choices[choice], choice)
        )
        swaps[most_common, others] += 1
    swaps = swaps + swaps.T
    incidence = np.array(
        [[name in items for name in names] for items in ingredient_lists], float
    )
    cooccurrence = incidence.T @ incidence
    counts = np.maximum(incidence.sum(axis=0), 1)
    lift = cooccurrence * len(ingredient_lists) / np.outer(counts, counts)
    context_vectors = (
        np.sqrt(cooccurrence) * np.log(np.maximum(lift, 1)) * (1 - np.eye(len(names)))
    )
    context_vectors /= np.maximum(
        np.linalg.norm(context_vectors, axis=1, keepdims=True), 1e-300
    )
    similarity = (context_vectors @ context_vectors.T).round(9)
    overlap = cooccurrence / np.minimum.outer(counts, counts)
    score = similarity * (1 - overlap) * np.sqrt(1 + swaps)
    expected = [
        (
            name,
            rank,
            names[b],
            similarity[a, b],
            overlap[a, b],
            swaps[a, b],
            score[a, b],
        )
        for a, name in enumerate(names)
        for rank, b in enumerate(np.argsort(-score[a], kind="stable")[:5], 1)
        if score[a, b] > 0
    ]
    actual = sorted(collect_rows(actual.filter("score > 0")))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], 0, 1e-8
    )
    assert len(actual) > 5 * models.substitutes.INGREDIENTS_PER_TILE


def test_observed_swaps_rank_first_regardless_of_based_on_id(spark, tmp_path):
    ingredient_lists = [["flour", "butter"]] * 2 + [
        ["flour", "oil"],
        ["flour", "lard", "rum"],
        *[["tea"]] * 9,
    ]
    home_recipes = [
        (recipe_id, 3, None, items)
        for recipe_id, items in enumerate([*ingredient_lists, None])
    ]
    source = write_source(tmp_path, home_recipe=home_recipes)
    result_df = models.ingredient_substitutes(spark, source, k=2, explain=True)
    result_df = result_df.filter("ingredient = 'BUTTER'")[
        "substitute_rank", "substitute", "swaps"
    ]
    assert_same_rows(result_df, [(1, "OIL", 1), (2, "LARD", 0)])


def test_substitutes_predict_most_swaps_without_based_on_id(spark, sample):
    tables = Tables(spark, sample)
    unlinked_df = tables["home_recipe"].withColumn(
        "based_on_id", lit(None).cast("long")
    )
    source = {"recipe": tables["recipe"], "home_recipe": unlinked_df}
    rankings = collect_validated_rankings(models.ingredient_substitutes(spark, source))
    home_recipes = {}
    for recipe_id, parent_id, _, items in collect_rows(tables["home_recipe"]):
        names = {
            name.replace('"', "").strip(" ").upper() for name in items or [] if name
        }
        home_recipes[recipe_id] = parent_id, names - {""}
    diffs = [
        (home_recipes[p][1] - child, child - home_recipes[p][1])
        for p, child in home_recipes.values()
        if p in home_recipes
    ]
    hits = [
        min(added) in rankings[min(removed)]
        for removed, added in diffs
        if len(removed) == len(added) == 1
    ]
    assert len(hits) > 1000 and np.mean(hits) >= 0.6


def test_view_predictions_handle_high_cardinality_pages(spark, tmp_path):
    events = []
    for page, visit in product(range(1500), range(5)):
        session = f"{page}/{visit}"
        day = "2024-03-11" if visit else "2024-03-18"
        events.append(
            make_event_row(len(events), session, f"{day} 10:00", page=f"/page/{page}")
        )
        if page % 2:
            events.append(
                make_event_row(len(events), session, f"{day} 10:01", "view_recipe")
            )
    result_df = models.session_view_prediction(
        spark, write_source(tmp_path, website_activity=events)
    )
    within_tolerance = [
        abs(viewed - probability) < 0.4
        for _, viewed, probability in collect_rows(result_df)
    ]
    assert len(within_tolerance) == 1500 and np.mean(within_tolerance) > 0.95


def test_forecasts_train_on_history_of_any_age(spark, tmp_path):
    days = [
        datetime(2024, 3, 18) - timedelta(weeks=9, days=offset) for offset in range(45)
    ]
    visits = enumerate(product(days, [1, 2]))
    source = write_source(
        tmp_path,
        website_activity=[
            make_event_row(i, "s", day, customer=customer)
            for i, (day, customer) in visits
        ],
        customer_address=[(1, None, "aa"), (2, None, "aa")],
        us_cities=[(1, "A", "AA", None, None)],
    )
    forecasts_df = models.state_traffic_forecast(spark, source)
    assert_same_rows(forecasts_df.select("forecast_customers"), [(2.0,)] * 7)


def test_tag_can_rank_first_overall_without_ranking_first_for_any_ingredient(
    spark, tmp_path
):
    recipes = [("asked", None, None, list("abcdef"))]
    for ingredient, copy_index in product("abcdef", range(20)):
        tags = [f"{ingredient}{i}" for i in range(12)] + ["shared"] * (copy_index < 16)
        recipes.append((f"{ingredient}{copy_index}", None, tags, [ingredient]))
    result_df = models.recipe_tag_prediction(
        spark, write_source(tmp_path, recipe=recipes)
    )
    assert collect_validated_rankings(result_df)["asked"][0] == "SHARED"


def test_tag_scores_match_brute_force_and_hot_ingredient_is_replicated_once_per_block(
    spark, tmp_path, monkeypatch
):
    original_in_blocks = models.tagging._in_blocks
    row_counts = []

    def spy_in_blocks(*args):
        ingredient_sets_df, rates_df = original_in_blocks(*args)
        row_counts.extend(
            [ingredient_sets_df.count(), rates_df.filter("ingredient = 'SALT'").count()]
        )
        return ingredient_sets_df, rates_df

    monkeypatch.setattr(models.tagging, "_in_blocks", spy_in_blocks)
    monkeypatch.setattr(models.tagging, "SETS_PER_BLOCK", 150)
    rng = random.Random(3)
    tags = [f"T{i}" for i in range(3000)]
    foods = [f"F{i}" for i in range(400)]
    ingredient_lists = [["SALT", *rng.sample(foods, 3)] for _ in range(500)] + [
        ["SALT", "EGG"]
    ] * 250
    recipes = [
        (f"r{i}", None, rng.sample(tags, 8), items)
        for i, items in enumerate(ingredient_lists)
    ]
    actual = models.recipe_tag_prediction(
        spark, write_source(tmp_path, recipe=recipes), folds=2
    )
    actual = collect_rows(actual.withColumn("fold", pmod(F.hash("recipe_id"), lit(2))))
    assert row_counts == [502, 4]

    folds = {row[0]: row[-1] for row in actual}
    training_tags = defaultdict(list)
    expected = []
    for recipe_id, _, recipe_tags, items in recipes:
        for item in items:
            training_tags[1 - folds[recipe_id], item].append(recipe_tags)
    for recipe_id, _, _, items in recipes[::10]:
        vote_sums = Counter()
        for tag_lists in (training_tags[folds[recipe_id], item] for item in items):
            counts = Counter(tag for recipe_tags in tag_lists for tag in recipe_tags)
            vote_sums.update(
                {
                    tag: (count / (len(tag_lists) + 3)) ** 2
                    for tag, count in counts.items()
                }
            )
        ranked = sorted(
            (-round(math.sqrt(vote / len(items)), 9), tag)
            for tag, vote in vote_sums.items()
        )
        expected += [
            (recipe_id, rank, tag, -score)
            for rank, (score, tag) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows([row[:-1] for row in actual if row[0].endswith("0")], expected)
