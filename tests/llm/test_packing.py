"""Test the sequence packing solver, the packing plan and the packed output."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylens.llm import queries
from pantrylens.llm.packing import assemble_sequences, pack_documents
from pantrylens.llm.packing_gaps import fill_padding_gaps
from pantrylens.llm.packing_plan import (
    enumerate_exact_fits,
    plan_sequences,
    solve_repeats,
)
from pantrylens.llm.tokens import Vocabulary
from tests.llm.support import (
    ids_to_bytes,
    assert_each_token_once,
    reference_token_ids,
    edge_case_texts,
    prose,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_dataframe, collect_rows

HISTOGRAM_STRATEGY = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 90, 10**10]), min_size=1, max_size=20
).map(lambda counts: np.array([0, *counts]))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.VOCABULARY_FILE, 2)


def get_validated_sequence_lengths(pieces_df, window: int) -> list[int]:
    """Return sequence lengths, asserting that ids and offsets are contiguous and fit the window."""
    piece_lengths = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(pieces_df["sequence_id", "offset", "length"])
    ):
        assert offset == sum(piece_lengths[sequence_id]) and length > 0
        piece_lengths[sequence_id].append(length)
    assert list(piece_lengths) == list(range(len(piece_lengths)))
    assert all(sum(lengths) <= window for lengths in piece_lengths.values())
    return [sum(lengths) for lengths in piece_lengths.values()]


def expected_pieces(rows, vocabulary, window: int) -> list[tuple]:
    return [
        (doc_id, start, len(piece), zlib.crc32(ids_to_bytes(piece)), len(ids))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(vocabulary, [text for _, text in rows])
        )
        for start in range(0, len(ids), window)
        for piece in [ids[start : start + window]]
    ]


def test_enumerates_all_combinations_that_fill_the_window():
    lengths = [1, 2, 3, 5, 8, 9, 12]
    actual = enumerate_exact_fits(np.isin(np.arange(13), lengths), 4)
    candidates = combinations_with_replacement([0, *lengths], 4)
    assert sorted(map(sorted, actual.tolist())) == [
        list(c) for c in candidates if sum(c) == 12
    ]


@settings(max_examples=60)
@given(HISTOGRAM_STRATEGY)
def test_solver_reaches_least_squares_optimum(histogram):
    combinations = enumerate_exact_fits(np.ones(len(histogram), bool), 3)
    repeats = solve_repeats(combinations, histogram)
    matrix = np.array(
        [np.bincount(row, minlength=len(histogram))[1:] for row in combinations]
    )
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix) / max(histogram.sum(), 1)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.all(abs(neg_gradient[repeats > 0]) < 1e-6)
    )


@settings(max_examples=60)
@given(HISTOGRAM_STRATEGY, st.integers(1, 4))
def test_plan_covers_histogram_exactly(histogram, depth):
    planned_counts = np.zeros_like(histogram)
    for pieces, repeats, _ in plan_sequences(histogram, depth):
        assert 0 < sum(pieces.elements()) < len(histogram)
        planned_counts[list(pieces)] += np.array(list(pieces.values())) * repeats
    assert np.array_equal(planned_counts, histogram)


def test_solver_finds_perfect_packing_missed_by_greedy_algorithm():
    histogram = np.bincount([3, 2, 2] * 600, minlength=8)
    assert plan_sequences(histogram, 3) == [(Counter([3, 2, 2]), 600, True)]
    assert sum(pattern.repeats for pattern in plan_sequences(histogram, 1)) == 700


def test_packs_each_token_exactly_once_including_edge_cases(spark, vocabulary):
    rng = random.Random(2)
    rows = [
        (doc_id, prose(rng, rng.randrange(60))) for doc_id in range(400)
    ] + edge_case_texts(rng)
    rows += [(doc_id, "one common length") for doc_id in range(500, 700)]
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    unsplit_df = pack_documents(
        docs_df, vocabulary, window=100, slots=50, max_padding=1
    )
    assert_same_rows(
        unsplit_df[unsplit_df.columns[:5]], expected_pieces(rows, vocabulary, 100)
    )
    assert np.mean(get_validated_sequence_lengths(unsplit_df, 100)) > 98

    pieces_df = pack_documents(docs_df, vocabulary, window=100, slots=50, max_padding=0)
    doc_ids, texts = zip(*rows)
    assert_each_token_once(
        collect_rows(pieces_df), doc_ids, reference_token_ids(vocabulary, texts)
    )
    assert (
        sum(100 - length for length in get_validated_sequence_lengths(pieces_df, 100))
        < 100
    )

    repacked_df = pack_documents(
        docs_df.repartition(3), vocabulary, window=100, slots=50, max_padding=0
    )
    assert_same_rows(repacked_df, collect_rows(pieces_df))


@pytest.mark.parametrize(
    "documents, shortest, longest", [(300, 2100, 2600), (20_000, 5, 40)]
)
def test_padding_stays_low_when_lengths_have_no_exact_fit(
    spark, vocabulary, documents, shortest, longest
):
    rng = random.Random(3)
    sizes = [rng.randint(shortest, longest) - 1 for _ in range(documents)]
    texts = [" ".join(rng.choices("abcdefgh", k=size)) for size in sizes]
    pieces_df = pack_documents(make_texts_df(spark, enumerate(texts)), vocabulary)
    actual = collect_rows(pieces_df)
    lengths = get_validated_sequence_lengths(pieces_df, 4096)
    assert_each_token_once(
        actual, range(documents), reference_token_ids(vocabulary, texts)
    )
    assert np.mean(lengths) > 0.99 * 4096 and len(actual) - documents <= len(lengths)


def test_shortest_sequences_fill_gaps_in_longest_underfilled_sequences(spark):
    layout = [
        (0, 4, 0, 0),
        (1, 7, 1, 0),
        (2, 9, 2, 0),
        (3, 6, 3, 0),
        (4, 1, 4, 0),
        (5, 1, 4, 1),
    ]
    schema = "piece long, length long, sequence_id long, offset long"
    unsplit_df, fragments_df = fill_padding_gaps(
        create_dataframe(spark, layout, schema), window=10, max_padding=0.1
    )
    assert_same_rows(unsplit_df, [(2, 0, 0), (1, 1, 0), (3, 2, 0)])
    expected = [(0, 1, 7, 3, 0), (0, 2, 6, 1, 3), (4, 2, 7, 1, 0), (5, 2, 8, 1, 0)]
    assert_same_rows(fragments_df, expected)


@pytest.mark.parametrize("words, padded", [((2, 4), 8), ((2, 3), 16), ((15,), 16)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, vocabulary, words, padded
):
    texts = [" ".join("a" * count) for count in sorted(words, reverse=True)]
    pieces_df = pack_documents(
        make_texts_df(spark, enumerate(texts)), vocabulary, window=16
    )
    token_lists = reference_token_ids(vocabulary, texts)
    ids = sum(token_lists, [])
    offsets = [0, *accumulate(map(len, token_lists[:-1]))]
    expected = (0, len(ids), offsets, ids_to_bytes(ids + [7] * (padded - len(ids))))
    assert collect_rows(assemble_sequences(pieces_df, window=16, pad_id=7)) == [
        expected
    ]


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert not collect_rows(pack_documents(make_texts_df(spark, []), vocabulary))


def test_query_packs_all_documents_with_low_padding(spark, sample, vocabulary):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    pieces_df = queries.packed_pieces(spark, sample)
    actual = sorted(collect_rows(pieces_df[pieces_df.columns[:5]]))
    tokens_by_doc = dict(
        zip(docs["doc_id"], reference_token_ids(vocabulary, docs["text"]))
    )
    next_start = Counter()
    for doc_id, start, length, checksum, doc_tokens in actual:
        assert (start, doc_tokens) == (next_start[doc_id], len(tokens_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            ids_to_bytes(tokens_by_doc[doc_id][start : start + length])
        )
        next_start[doc_id] += length
    assert next_start == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}

    unsplit_pieces = expected_pieces(
        list(zip(docs["doc_id"], docs["text"])), vocabulary, 4096
    )
    assert len(set(unsplit_pieces) & set(actual)) > 0.98 * len(unsplit_pieces)
    assert np.mean(get_validated_sequence_lengths(pieces_df, 4096)) > 0.98 * 4096
