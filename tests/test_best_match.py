"""Tests for finding the first superset of each tag set without enumerating a recipe's subsets."""

import random
from itertools import combinations

from pantrylens.operators import containment
from pantrylens.plans import customers
from tests.support import (
    assert_matches_specification,
    assert_same_rows,
    create_dataframe,
    sum_shuffle_writes,
    override_spark_conf,
    capture_task_metrics,
    write_source,
)


def test_finds_first_superset_when_frequent_item_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(containment, "HOLDERS_PER_BLOCK", 70)
    rng = random.Random(0)
    candidates = [
        (["a", *sorted(rng.sample("bcdefghi", rng.randrange(4)))], rank)
        for rank in range(400)
    ]
    subsets = [
        list(subset)
        for size in (1, 2, 3, 4)
        for subset in combinations("abcdefghiz", size)
    ]
    superset_ranks = [
        [rank for items, rank in candidates if set(subset) <= set(items)]
        for subset in subsets
    ]
    result_df = containment.find_first_superset(
        create_dataframe(spark, zip(subsets), "items array<string>"),
        create_dataframe(
            spark,
            [*candidates, (None, -1), ([], -2)],
            "items array<string>, place long",
        ),
    )
    assert_same_rows(
        result_df,
        [
            (subset, min(ranks))
            for subset, ranks in zip(subsets, superset_ranks)
            if ranks
        ],
    )


def test_recipes_are_not_shuffled_once_per_preference_subset(spark, tmp_path):
    tags = [f"t{i:02d}" for i in range(14)]
    preferences = list(combinations(range(len(tags)), 3))
    recipes = [(f"r{i:03d}", f"dish {i % 7}", tags, None) for i in range(300)]
    source = write_source(
        tmp_path,
        recipe_tags=list(enumerate(tags)),
        customer_survey=[
            (i, tag_id, True)
            for i, tag_ids in enumerate(preferences)
            for tag_id in tag_ids
        ],
        recipe=recipes,
    )
    no_broadcasts = override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, capture_task_metrics(spark, tmp_path / "log") as task_metrics:
        result_df = customers.best_matching_recipe(spark, source)
        assert_matches_specification(result_df, "best_matching_recipe", source)
    assert (
        0
        < sum_shuffle_writes(task_metrics, "Records")
        < len(recipes) * len(preferences) / 5
    )
