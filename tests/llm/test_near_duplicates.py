"""Test MinHash signatures against exact similarity, and clusters against a brute-force search."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pantrylens.llm import near_duplicates, queries
from pantrylens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from pantrylens.llm.probminhash import Shingles
from tests.llm.support import (
    reference_components,
    apply_random_edits,
    edge_case_texts,
    prose,
    make_texts_df,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def bag(text: str | None, width: int = 5) -> Counter:
    words = [word.lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return Counter(tuple(words[i : i + width]) for i in starts)


def probability_jaccard(x: Counter, y: Counter) -> float:
    pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count
        / sum(n * max(a / x_weight, b / y_weight) for (a, b), n in pair_counts.items())
        for (x_weight, y_weight), count in pair_counts.items()
        if x_weight and y_weight
    )


def brute_force_clusters(rows) -> list[tuple]:
    bags = [(doc_id, bag(text)) for doc_id, text in rows if doc_id is not None]
    hashed_bags = [
        (doc_id, counts, frozenset(map(hash, counts))) for doc_id, counts in bags
    ]
    edges = [
        (x_id, y_id)
        for (x_id, x, x_keys), (y_id, y, y_keys) in combinations(hashed_bags, 2)
        if not x_keys.isdisjoint(y_keys) and probability_jaccard(x, y) >= 0.8 - 1e-9
    ]
    components = reference_components([doc_id for doc_id, _ in bags], edges)
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in components.items()
    ]


@pytest.fixture(scope="module")
def weighted_texts():
    rng = random.Random(0)
    weights = [[rng.random() ** 3 for _ in range(8)] for _ in range(10)]
    texts = [
        " ".join(rng.choices("abcdefgh", w, k=rng.randint(1, 200))) for w in weights
    ]
    base = prose(rng, 3000)
    return [*texts, "a", "z", base, apply_random_edits(rng, base, 400)]


def test_similarity_and_upper_bound_agree_with_probability_jaccard(weighted_texts):
    shingles = Shingles.of(pa.array(weighted_texts), 1)
    upper_bounds = shingles.similarity_ceilings()
    for i, j in combinations(range(len(shingles)), 2):
        exact = probability_jaccard(
            bag(weighted_texts[i], 1), bag(weighted_texts[j], 1)
        )
        assert shingles.similarity(i, j) == pytest.approx(exact)
        assert upper_bounds[i, j] >= exact - 1e-12


def test_signature_collision_rate_approximates_similarity(weighted_texts):
    shingles = Shingles.of(pa.array(weighted_texts), 1)
    signatures = shingles.signatures(4096)
    for i, j in combinations(range(len(shingles)), 2):
        collision_rate = (signatures[i] == signatures[j]).mean()
        assert collision_rate == pytest.approx(shingles.similarity(i, j), abs=0.03)
    single_text_signatures = Shingles.of(pa.array(weighted_texts[3:4]), 1).signatures(
        4096
    )
    assert (single_text_signatures[0] == signatures[3]).all()


@pytest.mark.parametrize("tile_shingles", [200_000, 15_000])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, tile_shingles):
    rng = random.Random(1)
    base = prose(rng, 150)
    hub = prose(rng, 100)
    prefix = prose(rng, 70)
    texts = [base] * 40 + [apply_random_edits(rng, base, 1) for _ in range(120)]
    texts += [
        apply_random_edits(rng, base, n_edits) for n_edits in (2, 3, 3, 4, 4, 5, 6)
    ]
    # Star-shaped cluster: these are similar to the hub (the largest id) but rarely to each other.
    texts += [apply_random_edits(rng, hub, 2) for _ in range(40)]
    texts += [f"{prefix} {prose(rng, 15)}" for _ in range(40)] + [prose(rng, 100)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    rows = list(enumerate([*texts, hub]))
    clusters_df = group_near_duplicates(
        make_texts_df(spark, rows), tile_shingles=tile_shingles
    )
    assert_same_rows(clusters_df.drop("n_rows"), brute_force_clusters(rows))


def test_verification_scales_linearly_when_lowest_id_is_a_false_positive(
    spark, monkeypatch
):
    original_links = near_duplicates._CandidateVerifier.links
    cell_counts = Counter()

    def links_spy(verifier, cells_df):
        cell_counts[size] += cells_df.count()
        return original_links(verifier, cells_df)

    monkeypatch.setattr(near_duplicates._CandidateVerifier, "links", links_spy)
    words = prose(random.Random(3), 200).split()
    false_positive = " ".join(
        f"y{i}" if i % 35 == 9 else word for i, word in enumerate(words)
    )
    for size in (1000, 2000):
        cluster_rows = [(i, " ".join([*words, f"x{i}"])) for i in range(1, size + 1)]
        assert (
            0.7
            < probability_jaccard(bag(false_positive), bag(cluster_rows[0][1]))
            < 0.8
        )
        docs_df = make_texts_df(spark, [(0, false_positive), *cluster_rows])
        clusters_df = group_near_duplicates(docs_df, tile_shingles=30_000)
        assert_same_rows(
            clusters_df["doc_id", "class_id"], [(i, min(i, 1)) for i in range(size + 1)]
        )
    assert cell_counts[2000] < 2.2 * cell_counts[1000] < 5 * 1000


def test_handles_edge_cases_and_pairs_at_similarity_threshold(spark):
    rng = random.Random(2)
    edge_cases = edge_case_texts(rng)
    words = [f"w{i}" for i in range(40)]
    rows = [
        *edge_cases,
        (950, apply_random_edits(rng, edge_cases[3][1], 500)),
        *enumerate(["", "two words", "Two\n WORDS", "two words more"], 1),
        *[(10, " ".join(words[:12])), (11, " ".join(words[:14]))],
        *[(12, " ".join(words[20:31])), (13, " ".join(words[20:33]))],
    ]
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    expected = brute_force_clusters(rows)
    assert {doc_id for doc_id, _, is_kept in expected if not is_kept} == {3, 11, 950}
    assert_same_rows(group_near_duplicates(docs_df).drop("n_rows"), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    longest_text_by_id = dict(sorted(rows, key=lambda row: len(row[1] or "")))
    expected_retained = [
        row for row in longest_text_by_id.items() if row[0] not in (3, 11, 950)
    ]
    assert_same_rows(deduplicated_df["doc_id", "text"], expected_retained)


def test_empty_input_returns_no_clusters(spark):
    assert not collect_rows(group_near_duplicates(make_texts_df(spark, [])))


def test_query_matches_brute_force(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = brute_force_clusters(zip(docs["doc_id"], docs["text"]))
    assert_same_rows(queries.near_duplicate_documents(spark, sample), expected)
