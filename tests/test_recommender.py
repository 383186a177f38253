"""Test that the recommender prunes candidates that cannot reach the top k and bounds task size."""

import random

import pytest

from pantrylens import models
from pantrylens.models import recommender
from tests.support import (
    assert_same_rows,
    make_event_row,
    create_dataframe,
    collect_rows,
    sum_shuffle_writes,
    capture_task_metrics,
    write_source,
)


@pytest.mark.parametrize("head_seen", [1, 32])
def test_pruning_keeps_candidates_at_or_above_customer_score_threshold(
    spark, monkeypatch, head_seen
):
    monkeypatch.setattr(recommender, "HEAD_SEEN", head_seen)
    viewer_counts = {"a": [9, 8, 6, 6, 5], "b": [7, 3, 2, 1], "c": [1]}
    tag_rankings = [
        (tag, rank, f"{tag}{rank}", n)
        for tag in viewer_counts
        for rank, n in enumerate(viewer_counts[tag], 1)
    ]
    customer_tags = [
        (1, "a", 1.0, 4),
        (1, "b", 2.0, 3),
        (1, "c", 5.0, 3),
        (2, "c", 1.0, 3),
    ]
    candidates_df = recommender._score_candidates(
        create_dataframe(
            spark,
            customer_tags,
            "customer_id long, tag string, boost double, copies long",
        ),
        create_dataframe(
            spark,
            tag_rankings,
            "tag string, position long, recipe_id string, viewers long",
        ),
        views=1,
        k=2,
        tasks=3,
    )
    expected_scores = {
        "a1": 9.0,
        "a2": 8.0,
        "a3": 6.0,
        "a4": 6.0,
        "b1": 14.0,
        "b2": 6.0,
    }
    assert_same_rows(
        candidates_df,
        [*[(1, *entry) for entry in expected_scores.items()], (2, "c1", 1.0)],
    )


def test_does_not_shuffle_every_tag_ranking_per_customer(spark, tmp_path):
    rng = random.Random(0)
    num_cuisines = 2
    customers_per_cuisine = 100
    num_tags = 12
    k = 20
    recipes = [
        (
            f"r{cuisine}-{i}",
            None,
            [f"t{cuisine}-{tag}" for tag in range(num_tags)],
            None,
        )
        for cuisine in range(num_cuisines)
        for i in range(40)
    ]
    recipes = [(*recipe[:2], rng.sample(recipe[2], 9), None) for recipe in recipes]
    views = [
        (customer, f"r{customer % num_cuisines}-{int(40 * rng.random() ** 3)}")
        for customer in range(num_cuisines * customers_per_cuisine)
        for _ in range(4)
    ]
    events = [
        make_event_row(
            event_id, "s", "2024-01-01", "view_recipe", customer, recipe_id=recipe
        )
        for event_id, (customer, recipe) in enumerate(views)
    ]
    source = write_source(tmp_path, website_activity=events, recipe=recipes)
    with capture_task_metrics(spark, tmp_path / "log") as task_metrics:
        recommendations = collect_rows(
            models.learned_recipe_recommendations(spark, source, k=k)
        )
    assert len(recommendations) == num_cuisines * customers_per_cuisine * k
    assert (
        0
        < sum_shuffle_writes(task_metrics, "Records")
        < len(recommendations) * num_tags
    )
