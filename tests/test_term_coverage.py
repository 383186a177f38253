"""Tests that matching search terms against recipe blocks gives exact counts with little shuffle."""

import random

from pantrylens.operators import containment
from pantrylens.plans import catalog
from tests.support import (
    assert_same_rows,
    make_event_row,
    create_dataframe,
    sum_shuffle_writes,
    capture_task_metrics,
    write_source,
)


def test_supersets_are_counted_across_blocks_and_query_batches(spark, monkeypatch):
    monkeypatch.setattr(containment, "HOLDERS_PER_BLOCK", 150)
    rng = random.Random(0)
    candidates = [
        (sorted(rng.sample("abcdefghé", rng.randrange(6))), 7 * i) for i in range(500)
    ]
    candidates += [(["a", "rare"], 3), (["other"], 1)]
    query_sets = {
        tuple(sorted(rng.sample("abcdefghéz", rng.randint(1, 6)))) for _ in range(300)
    }
    query_sets = [*map(list, query_sets), ["a", "rare"], ["other", "rare"]]
    matches = [
        [position for items, position in candidates if set(query) <= set(items)]
        for query in query_sets
    ]
    expected = [
        (query, len(positions), min(positions))
        for query, positions in zip(query_sets, matches)
        if positions
    ]
    query_sets_df = create_dataframe(spark, zip(query_sets), "items array<string>")
    candidates_df = create_dataframe(
        spark, [*candidates, (None, 2)], "items array<string>, place long"
    )
    assert_same_rows(
        containment.count_supersets(query_sets_df, candidates_df), expected
    )

    monkeypatch.setattr(containment, "WORDS_AT_ONCE", 40)
    result = containment._match_block(query_sets_df.toArrow(), candidates_df.toArrow())
    assert_same_rows(zip(*result.to_pydict().values()), expected)


def test_recipes_are_not_shuffled_once_per_search_term(spark, tmp_path):
    rng = random.Random(0)
    words = [f"{rng.getrandbits(64):016X}" for _ in range(400)]
    recipes = [(f"r{i:03d}", None, None, rng.sample(words, 150)) for i in range(200)]
    events = [
        make_event_row(i, None, None, "search", terms=word)
        for i, word in enumerate(words)
    ]
    source = write_source(tmp_path, website_activity=events, recipe=recipes)
    recipe_ids_by_word = {
        word: [recipe[0] for recipe in recipes if word in recipe[3]] for word in words
    }
    with capture_task_metrics(spark, tmp_path / "log") as tasks:
        assert_same_rows(
            catalog.search_term_coverage(spark, source),
            [
                (word, 1, len(ids), 0, ids[0])
                for word, ids in recipe_ids_by_word.items()
            ],
        )
    assert (
        0
        < sum_shuffle_writes(tasks, "Bytes")
        < 5 * sum(len("".join(recipe[3])) for recipe in recipes)
    )
