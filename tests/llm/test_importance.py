"""Test radix sort and importance resampling against Python references. All texts are synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest

from pantrylens.llm import queries, radix_sort
from pantrylens.llm.importance import (
    HashedNgrams,
    fit_importance_model,
    rank_by_importance,
    resample_to_target,
)
from pantrylens.llm.radix_sort import with_radix_rank
from tests.llm.support import (
    edge_case_texts,
    prose,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_dataframe, collect_rows


def ngram_buckets(text: str | None, max_n: int, n_buckets: int) -> list[int]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    ngrams = [
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    ]
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def reference_sample(
    rows, target_rows, max_n: int, n_buckets: int, percent: int, seed: int
) -> list[tuple]:
    source_counts, target_counts = (
        Counter(
            bucket
            for _, text in corpus
            for bucket in ngram_buckets(text, max_n, n_buckets)
        )
        for corpus in (rows, target_rows)
    )
    scale = (source_counts.total() + n_buckets) / (target_counts.total() + n_buckets)
    log_ratios = {
        b: math.floor(
            1000 * math.log((target_counts[b] + 1) / (source_counts[b] + 1) * scale)
        )
        for b in source_counts
    }
    eligible, ineligible = [], []
    for doc_id, text in rows:
        features = ngram_buckets(text, max_n, n_buckets)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        id_hash = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        score = None if doc_id is None else weight + gumbel_noise
        is_eligible = doc_id is not None and len(ngram_buckets(text, 1, 1)) >= 20
        (eligible if is_eligible else ineligible).append(
            (doc_id, len(features), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0]))
    sample_size = len(eligible) * percent // 100
    return [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + ineligible, 1)
    ]


def test_radix_rank_handles_full_key_range_and_mixed_sort_directions(spark):
    rng = random.Random(0)
    values = [
        -(2**63),
        2**63 - 1,
        -1,
        0,
        1,
        *[rng.randrange(-(2**62), 2**62) for _ in range(40)],
    ]
    rows = [(a, b, f"{a} {b}") for a in (-3, 0, 4) for b in values]
    df = create_dataframe(
        spark, rng.sample(rows, len(rows)), "digit int, `a.b` long, position string"
    )
    ranked_df = with_radix_rank(df, ["digit", "a.b"], descending=["a.b"], digit_bits=15)
    rows.sort(key=lambda row: (row[0], -row[1]))
    assert_same_rows(ranked_df, [(*row, rank) for rank, row in enumerate(rows, 1)])


def test_ties_and_duplicates_get_consecutive_ranks_with_bounded_group_sizes(
    spark, monkeypatch
):
    original_counting_pass = radix_sort._counting_pass
    max_group_sizes = []

    def counting_pass_spy(pass_df, *args):
        max_group_sizes.append(
            max(
                row[2]
                for row in collect_rows(pass_df.groupBy("digit", "block").count())
            )
        )
        return original_counting_pass(pass_df, *args)

    monkeypatch.setattr(radix_sort, "_counting_pass", counting_pass_spy)
    rows = (
        [(i % 50, i) for i in range(800)]
        + [(7, i) for i in range(800)]
        + [(9, 0)] * 800
    )
    df = create_dataframe(spark, rows, "key long, value long")
    ranked_rows = sorted(
        collect_rows(with_radix_rank(df, ["key"], digit_bits=3)), key=lambda row: row[2]
    )
    assert [(key, rank) for key, _, rank in ranked_rows] == [
        (key, rank) for rank, (key, _) in enumerate(sorted(rows), 1)
    ]
    assert Counter(row[:2] for row in ranked_rows) == Counter(rows)
    assert len(max_group_sizes) == 2 and max(max_group_sizes) <= len(rows) / 8
    assert_same_rows(
        with_radix_rank(df.repartition(5), ["key"], digit_bits=3), ranked_rows
    )


def test_radix_rank_rejects_null_keys(spark):
    with pytest.raises(ValueError, match="null"):
        with_radix_rank(create_dataframe(spark, [(1,), (None,)], "key long"), ["key"])


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 100), (3, 61, 35)])
def test_importance_ranking_matches_reference_on_edge_case_rows(
    spark, longest, buckets, percent
):
    rng = random.Random(1)
    rows = [
        (i, prose(rng, rng.randint(15, 25), rng.choice(["aa", "bb"])))
        for i in range(200)
    ]
    rows += [
        (i, "Same WORDS, É_é\x00x9 " * 5) for i in range(200, 500)
    ] + edge_case_texts(rng)
    target_rows = [(0, prose(rng, 500, "bb")), (1, None), (2, "")]
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    model = fit_importance_model(
        docs_df, make_texts_df(spark, target_rows), HashedNgrams(longest, buckets)
    )
    expected = reference_sample(rows, target_rows, longest, buckets, percent, seed=7)
    assert len({row[3] for row in expected}) < len(
        {row[0] for row in expected}
    ), "scores must tie"
    assert_same_rows(rank_by_importance(docs_df, model, percent, seed=7), expected)


def test_resampling_favours_target_distribution(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 80, "aa" if i % 5 else "cc")) for i in range(500)]
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    model = fit_importance_model(
        docs_df, make_texts_df(spark, [(0, prose(rng, 40_000, "cc"))])
    )
    sampled_df = resample_to_target(docs_df, model, percent=10)
    sampled_ids = [row[0] for row in collect_rows(sampled_df)]
    assert sampled_df.columns == docs_df.columns
    assert (
        len(sampled_ids) == 50 and sum(doc_id % 5 == 0 for doc_id in sampled_ids) >= 40
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_texts_df(spark, [])
    assert not collect_rows(
        rank_by_importance(docs_df, fit_importance_model(docs_df, docs_df))
    )


def test_benchmark_like_sample_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        expected = connection.execute(queries.BENCHMARK_LIKE_SAMPLE_SQL).fetchall()
    result_df = queries.benchmark_like_sample(spark, sample)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_same_rows(result_df, expected)
