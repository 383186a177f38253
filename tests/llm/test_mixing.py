"""Test source mixing: per-source targets, exact word budgets and the output rows."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pantrylens.llm import queries
from pantrylens.llm.mixing import mix_sources, plan_mixture
from pantrylens.llm.prefix_sums import with_exclusive_prefix_sum
from tests.llm.support import edge_case_texts, prose, with_clashing_columns, split_words
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_rows,
    override_spark_conf,
)

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["hot"] * 8 + ["Z", "a", "é", "\U0001f600", "～", "", None]
    regular_rows = [
        (i, prose(rng, rng.randrange(50)), rng.choice(sources)) for i in range(400)
    ]
    edge_case_rows = [(*row, rng.choice(sources)) for row in edge_case_texts(rng)]
    duplicate_rows = [(701, "one\trow  many\ntimes", "same")] * 99
    return [*regular_rows, *edge_case_rows, (700, None, "wordless"), *duplicate_rows]


def water_filling_targets(
    source_sizes: dict, weight_pattern=(5, 2, 1), scale=Fraction(3, 2), max_epochs=2
) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle(weight_pattern),
        )
    )
    caps, capped = {
        source: max_epochs * size for source, size in source_sizes.items()
    }, {}
    while True:
        remaining_budget = scale * sum(source_sizes.values()) - sum(capped.values())
        total_weight = sum(
            weights[source] for source in source_sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in source_sizes
            if source not in capped
        }
        newly_capped = {
            source: caps[source] for source in targets if targets[source] > caps[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_follows_targets(plan_df, rows, scale=Fraction(3, 2)) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = water_filling_targets(source_sizes, scale=scale)
    plan_rows = collect_rows(plan_df)
    assert_same_rows(
        [(*row[:4], row[5]) for row in plan_rows],
        [
            (i, len(split_words(text)), source_sizes[s], float(targets[s]), s)
            for i, text, s in rows
        ],
    )
    for _, doc_size, _, _, n_words, source in plan_rows:
        full_epochs = targets[source] // max(source_sizes[source], 1)
        assert full_epochs * doc_size <= n_words <= min(full_epochs + 1, 2) * doc_size
        sampled_words[source] += n_words
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5 for source in source_sizes
    )


def test_prefix_sums_span_range_partitions_of_a_large_group(spark):
    values = [(None if i % 5 == 0 else "hot", i, i % 7) for i in range(500)]
    df = create_dataframe(spark, values, "name string, place long, amount long")
    expected_sums = [
        sum(a for n, p, a in values if n == name and p < position)
        for name, position, _ in values
    ]
    result_df = with_exclusive_prefix_sum(
        df, ["name"], ["place"], col("amount"), "before"
    )
    assert_same_rows(
        result_df,
        [(*row, prefix_sum) for row, prefix_sum in zip(values, expected_sums)],
    )


def test_plan_meets_source_targets_regardless_of_partitioning(spark, rows):
    docs_df = with_clashing_columns(create_dataframe(spark, rows, SCHEMA))
    plan_df = plan_mixture(docs_df, **queries.MIXTURE_CONFIG)
    assert_follows_targets(plan_df, rows)
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            plan_mixture(docs_df.repartition(5), **queries.MIXTURE_CONFIG),
            collect_rows(plan_df),
        )


@pytest.mark.parametrize("scale", [Fraction(1, 80), Fraction(3, 2)])
def test_mixed_output_matches_planned_word_counts(spark, rows, scale):
    docs_df = with_clashing_columns(create_dataframe(spark, rows, SCHEMA))
    plan_df = plan_mixture(docs_df, (5, 2, 1), float(scale), 2)
    assert_follows_targets(plan_df, rows, scale)
    mixed_df = mix_sources(docs_df, (5, 2, 1), float(scale), 2)
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)

    planned_words = Counter()
    actual_words = Counter()
    truncated_counts = Counter()
    for doc_id, n_words in collect_rows(plan_df["doc_id", "taken"]):
        planned_words[doc_id] += n_words
    for doc_id, text, source, epoch in collect_rows(
        mixed_df["doc_id", "text", "source", "epoch"]
    ):
        originals = [
            original for original_id, original, _ in rows if original_id == doc_id
        ]
        assert epoch in (1, 2) and any(
            original.startswith(text) for original in originals
        )
        actual_words[doc_id] += len(split_words(text))
        truncated_counts[source] += text not in originals
    assert actual_words == +planned_words and max(truncated_counts.values()) == 1


def test_named_weights_exclude_unlisted_sources_and_seed_changes_selection(spark):
    docs_df = create_dataframe(
        spark, [(i, "w w", ["a", "b", None][i % 3]) for i in range(90)], SCHEMA
    )
    plan_dfs = [
        plan_mixture(docs_df, {"a": 1, None: 2}, 0.25, seed=seed) for seed in (0, 1)
    ]
    assert_same_rows(
        plan_dfs[0].groupBy("source").sum("taken"), [("a", 15), ("b", 0), (None, 30)]
    )
    assert set(collect_rows(plan_dfs[0])) != set(collect_rows(plan_dfs[1]))


@pytest.mark.parametrize("operator", [plan_mixture, mix_sources])
def test_empty_input_returns_no_rows(spark, operator):
    assert not collect_rows(
        operator(create_dataframe(spark, [], SCHEMA), **queries.MIXTURE_CONFIG)
    )


def test_source_mixture_query_covers_all_documents(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    rows = list(zip(docs["doc_id"], docs["text"], docs["source"]))
    assert_follows_targets(queries.source_mixture(spark, sample), rows)
