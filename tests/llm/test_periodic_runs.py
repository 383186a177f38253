"""Test periodic run detection against a brute-force check of every lag. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylens.llm.periodic_runs import (
    collapse_periodic_runs,
    find_runs,
    find_minimizers,
    iter_seeds_by_scale,
    most_repeated_run,
)
from pantrylens.llm.words import Words
from tests.llm.support import (
    reference_collapse_runs,
    edge_case_texts,
    prose,
    reference_periodic_runs,
    make_texts_df,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def find_runs_per_text(texts: list[list[str]], *limits: int) -> list[list[tuple]]:
    runs = find_runs(Words.of(pa.array([" ".join(words) for words in texts])), *limits)
    rows = list(zip(*[column.tolist() for column in runs]))
    return [
        [row[1:] for row in rows if row[0] == text_index]
        for text_index in range(len(texts))
    ]


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 5))
    unit = generate_nested_repeats(rng, depth - 1) + rng.choices(
        "abc", k=rng.randint(0, 3)
    )
    return (unit * 5)[: int(len(unit) * rng.uniform(2.5, 4.5))]


def expand_rewrite_rules(rules: dict[str, str], length: int) -> list[str]:
    word = "a"
    while len(word) < length:
        word = "".join(rules[letter] for letter in word)
    return list(word[:length])


@pytest.mark.parametrize("width", [1, 2, 5, 16])
def test_minimizers_are_leftmost_minima_of_all_windows(width):
    values = np.random.default_rng(0).integers(0, 12, 200).astype(np.uint64)
    expected = {i + values[i : i + width].argmin() for i in range(201 - width)}
    assert find_minimizers(values << 32, width).tolist() == sorted(expected)


@pytest.mark.parametrize("direct_periods", [1, 8])
def test_finds_runs_of_exactly_three_repeats_at_every_period(direct_periods):
    rng, texts = random.Random(1), []
    for period in range(1, 330):
        unit = rng.choices(rng.choice(["ab", "aaaaaaaaab", "abcdefgh"]), k=period)
        texts += [
            unit * 3,
            (unit * 3)[:-1],
            ["x"] * rng.randrange(4) + unit * 3 + ["y"],
        ]
    assert find_runs_per_text(texts, 24, 3, direct_periods) == list(
        map(reference_periodic_runs, texts)
    )


@settings(max_examples=40)
@given(st.integers(), st.integers(1, 30), st.integers(3, 5), st.integers(1, 10))
def test_nested_and_overlapping_runs_match_brute_force(
    seed, min_words, min_repeats, direct_periods
):
    rng = random.Random(seed)
    texts = [
        generate_nested_repeats(rng, rng.randrange(5)) + generate_nested_repeats(rng, 2)
        for _ in range(6)
    ]
    expected = [
        reference_periodic_runs(words, min_words, min_repeats) for words in texts
    ]
    assert find_runs_per_text(texts, min_words, min_repeats, direct_periods) == expected


def test_highly_repetitive_texts_match_brute_force():
    fibonacci = expand_rewrite_rules({"a": "ab", "b": "a"}, 5000)
    cube_free = expand_rewrite_rules({"a": "ab", "b": "ba"}, 4096)
    texts = [fibonacci, cube_free, cube_free[:2048] * 3, (["a"] * 99 + ["b"]) * 7]
    actual = find_runs_per_text(texts, 24, 3)
    assert actual == list(map(reference_periodic_runs, texts))
    assert len(actual[0]) > 100 and not actual[1]


def test_runs_do_not_cross_text_boundaries():
    assert (
        find_runs_per_text([list("abcdefghijkl") * 2] * 9 + [["a"] * 23] * 9, 24, 3)
        == [[]] * 18
    )


def test_seed_count_is_bounded_for_a_single_repeated_word():
    codes = np.array([-1, *[0] * 100_000, -2])
    assert (
        sum(
            len(positions)
            for positions, _ in iter_seeds_by_scale(codes, np.array([0, 100_001]), 8)
        )
        < 50
    )


def test_collapses_runs_to_one_period_and_preserves_whitespace(spark):
    texts = [
        "Intro:\n\n" + "go on\t" * 12 + "done.\n",
        " end" + "  ha" * 30 + "\n",
        "Ha ha " * 11,
    ]
    collapsed_df = collapse_periodic_runs(make_texts_df(spark, enumerate(texts)))
    assert sorted(collect_rows(collapsed_df)) == [
        (
            0,
            "Intro:\n\ngo on\tdone.\n",
            26,
            22,
            [{"start": 1, "length": 24, "period": 2}],
        ),
        (1, " end  ha", 31, 29, [{"start": 1, "length": 30, "period": 1}]),
        (2, texts[2], 22, 0, []),
    ]


def test_most_repeated_run_compares_exactly_and_breaks_ties_by_position(spark):
    def make_periodic_text(prefix: str, period: int, length: int) -> str:
        return "".join(f"{prefix}{i % period} " for i in range(length))

    texts = [
        make_periodic_text("a", 1501, 4504) + make_periodic_text("b", 1500, 4501),
        make_periodic_text("a", 16, 48) + make_periodic_text("b", 8, 24),
    ]
    collapsed_df = collapse_periodic_runs(make_texts_df(spark, enumerate([*texts, ""])))
    periods_df = collapsed_df.select("doc_id", most_repeated_run("runs")["period"])
    assert_same_rows(periods_df, [(0, 1500), (1, 16), (2, None)])


def test_returns_all_edge_case_rows(spark):
    rng = random.Random(2)
    rows = edge_case_texts(rng) + [(1, " ".join(generate_nested_repeats(rng, 4)))] * 2
    rows.append((None, f"{prose(rng, 30_000)} " + f"{prose(rng, 9000)} " * 3))
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    collapsed_df = collapse_periodic_runs(docs_df)
    assert sorted(collapsed_df.columns) == sorted(
        [*docs_df.columns, "n_dropped", "runs"]
    )

    expected = []
    for doc_id, text in rows:
        runs = reference_periodic_runs(words := split_words(text))
        kept_words = reference_collapse_runs(words, runs)
        run_structs = [dict(zip(["start", "length", "period"], run)) for run in runs]
        expected.append(
            (
                doc_id,
                " ".join(kept_words) if runs else text,
                len(words) - len(kept_words),
                run_structs,
            )
        )
    assert_same_rows(collapsed_df["doc_id", "text", "n_dropped", "runs"], expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    collapsed_df = collapse_periodic_runs(make_texts_df(spark, rows))
    assert collect_rows(collapsed_df) == [(1, None, 0, 0, [])] * len(rows)
