"""Test substring deduplication against a brute-force index of all sliding windows."""

import random

import duckdb
import pytest

from pantrylens.llm import queries, substrings
from pantrylens.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    edge_case_texts,
    prose,
    make_texts_df,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_deduplicate(rows, window: int) -> list[tuple]:
    def sliding_windows(words: list[str]):
        return [
            (i, tuple(words[i : i + window])) for i in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, passage in (
            sliding_windows(split_words(text)) if doc_id is not None else []
        ):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    results = []
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for i, passage in sliding_windows(words) if doc_id is not None else []:
            removed.update(
                range(i, i + window) if min_doc_ids[passage] < doc_id else []
            )
        kept_words = [word for i, word in enumerate(words) if i not in removed]
        results.append((doc_id, kept_words, len(words), len(removed), sorted(removed)))
    return results


def collect_results(cleaned_df) -> list[tuple]:
    results = []
    for doc_id, text, *counts, spans in collect_rows(
        cleaned_df["doc_id", "text", "n_words", "n_removed", "spans"]
    ):
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(spans, spans[1:])
        )
        removed = [i for span in spans for i in range(span["start"], span["end"])]
        results.append((doc_id, split_words(text), *counts, removed))
    return results


@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_brute_force_on_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(120)]
    cleaned_df = remove_repeated_passages(
        make_texts_df(spark, rows), window, chunk_bytes=2000
    )
    assert_same_rows(collect_results(cleaned_df), brute_force_deduplicate(rows, window))


def test_relay_stage_preserves_results_and_reuses_text_shuffle(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(200)]
    rows += edge_case_texts(rng)
    cleaned_df = remove_repeated_passages(
        make_texts_df(spark, rows), chunk_bytes=9000, direct_buckets=1
    )
    assert_same_rows(collect_results(cleaned_df), brute_force_deduplicate(rows, 13))
    cleaned_df.collect()
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert "origin" in plan and plan.count("ReusedExchange") == 2


def test_detects_duplicates_at_every_offset_unless_shorter_than_window(spark):
    rng, rows = random.Random(0), []
    for offset in range(15):
        for length in (12, 13):
            passage = " ".join(f"{offset}-{length}-{i}" for i in range(length))
            prefix = f"a{len(rows)} " * offset
            rows.append((len(rows), f"{prefix}{passage} b"))
            rows.append((len(rows), f"{'c ' * rng.randrange(9)}{passage}"))
    actual = collect_results(remove_repeated_passages(make_texts_df(spark, rows)))
    assert [row[3] for row in sorted(actual)] == [0, 0, 0, 13] * 15


def test_handles_high_frequency_passage_and_edge_cases(spark):
    rng = random.Random(1)
    passage = prose(rng, 55)
    edge_cases = edge_case_texts(rng)
    rows = [
        (i, f"{prose(rng, i % 9)}\n{passage}\t{prose(rng, i % 4)}") for i in range(300)
    ]
    rows += [
        *edge_cases,
        (None, passage),
        (950, edge_cases[3][1][1000:]),
        (951, f"{prose(rng, 20)} " * 3),
    ]
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    cleaned_df = remove_repeated_passages(docs_df, chunk_bytes=50_000)
    assert_same_rows(collect_results(cleaned_df), brute_force_deduplicate(rows, 13))
    assert set(cleaned_df.columns) == {*docs_df.columns, "n_removed"}
    unchanged_rows = collect_rows(
        cleaned_df.filter("n_removed = 0")["doc_id", "text", "chunk", "`a.b`"]
    )
    assert set(unchanged_rows) <= {(*row, "extra", "extra") for row in rows}


def test_heavily_duplicated_rows_are_cleaned_once(spark, monkeypatch):
    rng = random.Random(3)
    input_counts = []
    original_clean = substrings._clean
    passage = prose(rng, 20)
    rows = [
        (1, passage),
        *[(2, f"{passage} own"), (None, None), (None, "")] * 400,
        *edge_case_texts(rng),
    ]

    def clean_spy(texts_df, *args):
        input_counts.append(texts_df.count())
        return original_clean(texts_df, *args)

    monkeypatch.setattr(substrings, "_clean", clean_spy)
    docs_df = with_clashing_columns(make_texts_df(spark, rows)).selectExpr(
        "*", "1 AS digest"
    )
    cleaned_df = remove_repeated_passages(docs_df, chunk_bytes=50_000)
    assert_same_rows(collect_results(cleaned_df), brute_force_deduplicate(rows, 13))
    assert set(cleaned_df.columns) == {*docs_df.columns, "n_removed"}
    assert input_counts == [len(set(rows))]


def test_preserves_whitespace_and_shuffles_texts_once(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty a  b\nc z\n\nw"),
        (3, "é a b c\n"),
        (4, "a b c"),
        (5, "A b c"),
    ]
    cleaned_df = remove_repeated_passages(make_texts_df(spark, rows), window=3)[
        "doc_id", "text"
    ]
    assert_same_rows(
        cleaned_df, [rows[0], (2, " x\ty z\n\nw"), (3, "é"), (4, ""), rows[4]]
    )
    assert (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(remove_repeated_passages(make_texts_df(spark, [])))


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.execute(queries.REPEATED_PASSAGE_DIGESTS_SQL).fetchall()
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(queries.repeated_passage_digests(spark, sample), expected)
