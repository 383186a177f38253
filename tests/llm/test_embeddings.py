"""Test binary codes, similarity grouping, cross-polytope LSH and k-NN against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from pantrylens.llm import embedding_duplicates, neighbours, queries
from pantrylens.llm.binary_codes import Quantizer
from pantrylens.llm.cross_polytope import CrossPolytopeHasher, hadamard_transform
from pantrylens.llm.embedding_duplicates import group_similar_embeddings
from pantrylens.llm.neighbours import NeighbourIndex, find_nearest_neighbours
from pantrylens.llm.reranking import find_nearest_in_blocks
from pantrylens.llm.vectors import normalize_rows
from pantrylens.sources.scratch import Workspace
from tests.llm.support import reference_components, with_clashing_columns
from tests.support import assert_same_rows, create_dataframe, collect_rows

SCHEMA = "vec_id long, embedding array<double>, label int"

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def random_vector_at_cosine(
    rng: np.random.Generator, unit_vector: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def correlated_unit_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate unit vectors with a common direction and pairwise cosine similarity of about 0.8."""
    return normalize_rows(2 + rng.standard_normal((count, 48)))


def brute_force_groups(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = normalize_rows(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    group_ids = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (i, n, group_ids[i], i == group_ids[i])
        for i, n in zip(group_ids, adjacency.sum(axis=1).tolist())
    ]


def compute_recall(results, rows, query_ids, k: int = 10) -> float:
    """Validate the scores and ranks in the search results, then return recall@k."""
    vectors, results, hits = (
        {row[0]: np.array(row[1]) for row in rows},
        sorted(collect_rows(results)),
        0,
    )
    assert [row[:2] for row in results] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    for query_id in query_ids:
        distances = {
            i: math.dist(vectors[query_id], v)
            for i, v in vectors.items()
            if i != query_id
        }
        retrieved = [
            (score, vec_id) for q, _, vec_id, score in results if q == query_id
        ]
        assert retrieved == sorted(set(retrieved))
        assert all(
            score == pytest.approx(distances[i], rel=1e-12, abs=0)
            for score, i in retrieved
        )
        ground_truth = sorted(distances, key=lambda i: (distances[i], i))[:k]
        hits += len(set(ground_truth) & {vec_id for _, vec_id in retrieved})
    return hits / k / len(query_ids)


@pytest.mark.parametrize(
    "dimension, cosine", [(3, 0.98), (64, 0.3), (64, 0.98), (100, 0.98)]
)
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimension, cosine):
    rng = np.random.default_rng(0)
    (unit_vector,) = normalize_rows(rng.standard_normal((1, dimension)))
    pair = np.array([unit_vector, random_vector_at_cosine(rng, unit_vector, cosine)])
    estimates = []
    passed_filter = []
    for quantizer in (Quantizer(dimension, seed) for seed in range(400)):
        left_code, right_code = np.split(quantizer.encode(pair), 2)
        estimates.append(quantizer.estimates(left_code, right_code).item())
        passed_filter.append(
            quantizer.may_reach(left_code, right_code, cosine, 3.0).item()
        )
    assert abs(np.mean(estimates) - cosine) < 4 * np.std(estimates) / 20
    assert np.mean(passed_filter) >= 1 - math.exp(-4.5)


def test_error_bounds_prune_nearly_all_unrelated_pairs():
    quantizer = Quantizer(64)
    codes = quantizer.encode(
        normalize_rows(np.random.default_rng(1).standard_normal((1000, 64)))
    )
    assert quantizer.may_reach(codes[:500], codes[500:], 0.98, 5.3).mean() < 1e-4


@pytest.mark.parametrize("tile_vectors", [1024, 48])
def test_groups_match_brute_force_regardless_of_bucketing(spark, tile_vectors):
    rng = np.random.default_rng(2)
    vectors = list(normalize_rows(rng.standard_normal((300, 32))))
    vectors += [
        random_vector_at_cosine(rng, vectors[0], 0.9905) for _ in range(200)
    ] + [vectors[0]] * 30
    vectors += [
        random_vector_at_cosine(rng, vectors[i], 0.98 + (-1) ** i * 1e-9)
        for i in range(1, 80)
    ]
    for _ in range(25):
        vectors.append(random_vector_at_cosine(rng, vectors[-1], 0.985))
    ids = rng.permutation(len(vectors))
    norms = rng.choice([0.5, 8.0], len(vectors))
    labels = rng.random(len(vectors)) < 0.15
    rows = [
        (int(i), list(v * norm), int(label))
        for i, v, norm, label in zip(ids, vectors, norms, labels)
    ]
    groups_df = group_similar_embeddings(
        create_dataframe(spark, rows, SCHEMA), tile_vectors=tile_vectors
    )
    assert_same_rows(groups_df, brute_force_groups(rows))


def test_candidate_pairs_grow_subquadratically_for_correlated_vectors():
    search = embedding_duplicates._Search(0.98, 1e-6, 32, 0)
    pair_counts = []
    for count in (2000, 32_000):
        unit_vectors = correlated_unit_vectors(np.random.default_rng(7), count)
        signs = search.signs(unit_vectors[:512], count)
        tables = np.vstack(
            [search.buckets(batch, signs) for batch in np.split(unit_vectors, 20)]
        ).T
        bucket_sizes = [np.unique(table, return_counts=True)[1] for table in tables]
        pair_counts.append(sum(sizes @ (sizes - 1) for sizes in bucket_sizes) / 2)
    assert (
        math.log(pair_counts[1] / pair_counts[0], 16) < 1.5
        and pair_counts[1] < 0.1 * 32_000**2 / 2
    )


def test_hash_depth_is_tuned_per_label_without_missing_pairs(spark, monkeypatch):
    original_cells = embedding_duplicates._cells
    table_counts = {}

    def cells_spy(codes_df, *args):
        table_counts.update(collect_rows(codes_df.selectExpr("space", "size(buckets)")))
        return original_cells(codes_df, *args)

    monkeypatch.setattr(embedding_duplicates, "_cells", cells_spy)
    rng, rows = np.random.default_rng(8), []
    isotropic_vectors = normalize_rows(rng.standard_normal((700, 48)))
    for label, unit_vectors in enumerate(
        [correlated_unit_vectors(rng, 700), isotropic_vectors]
    ):
        near_duplicates = [
            random_vector_at_cosine(rng, v, 0.98 + 1e-9) for v in unit_vectors[:100]
        ]
        rows += [
            (i, list(v), label)
            for i, v in enumerate([*unit_vectors, *near_duplicates], len(rows))
        ]
    groups_df = group_similar_embeddings(
        create_dataframe(spark, rows, SCHEMA), tile_vectors=128
    )
    assert_same_rows(groups_df, brute_force_groups(rows))
    assert table_counts[0] > table_counts[800]


def test_invalid_vectors_form_singleton_groups(spark):
    singleton_rows = [
        (i, vector, 1) for i, vector in enumerate(INVALID_VECTORS * 2, 10)
    ]
    singleton_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0, 0.0], 1),
    ]
    similar_rows = [(1, [1.0, 2.0], 1)] * 2 + [
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
    ]
    rows = [*singleton_rows, *similar_rows, (3, None, 1), (None, [1.0, 2.0], 1)]
    groups_df = group_similar_embeddings(
        with_clashing_columns(create_dataframe(spark, rows, SCHEMA))
    )
    expected = [(i, 0, i, True) for i, _, _ in singleton_rows] + [
        (i, 2, 1, i == 1) for i in (1, 2, 3)
    ]
    assert_same_rows(groups_df, expected)


def test_hadamard_transform_matches_reference_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(8)] for row in range(8)
    ]
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.array(signs) / math.sqrt(8)
    )


@pytest.mark.parametrize("bits", [0, 1, 6, 9, 13])
def test_probe_sequence_starts_at_query_bucket_is_prefix_stable_and_covers_all_buckets(
    bits,
):
    hasher = CrossPolytopeHasher(np.zeros(20), 4.0, bits, tables=2)
    points = np.random.default_rng(3).standard_normal((5, 20))
    all_probes = hasher.probes(points, 1 << 14)
    assert (np.sort(all_probes) == np.arange(1 << bits)).all()
    assert (all_probes[:, :, 0] == hasher.buckets(points)).all()
    assert (all_probes[:, :, :25] == hasher.probes(points, 25)).all()
    assert np.linalg.norm(hasher.on_sphere(points), axis=1) == pytest.approx(1)


def test_clusters_with_varying_norms_and_many_duplicates_need_few_probes(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_COMPONENTS", 24 * 200)
    rng = np.random.default_rng(4)
    centres = 5 + rng.standard_normal((60, 24)) * rng.uniform(0.5, 6, (60, 1))
    points = centres[np.arange(3000) % 60] + 0.2 * rng.standard_normal((3000, 24))
    points[2000:] = points[7]
    rows = [(i, list(point), 0) for i, point in enumerate(points)]
    vectors_df = create_dataframe(spark, rows, SCHEMA)
    index = NeighbourIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 29 = 0")
    search_configs = index.calibrate(queries_df, 10, 0.97, sample=30)
    tables, probes, measured_recall = search_configs[-1]
    assert tables == 8 and measured_recall >= 0.97 and probes <= 2 and index.cells > 1
    assert index.entries.count() == 8 * len(rows)
    assert (
        compute_recall(index.search(queries_df, 10, probes), rows, range(0, 3000, 29))
        >= 0.9
    )

    tables, probes, _ = min(search_configs, key=lambda config: index.cost(config, 104))
    result_df = index.first_tables(tables).search(queries_df, 10, probes)
    assert tables <= 2 and compute_recall(result_df, rows, range(0, 3000, 29)) >= 0.9


def test_fewer_tables_need_more_probes_to_reach_calibrated_recall(spark):
    points = np.random.default_rng(6).standard_normal((2500, 16))
    rows = [(i, list(point), 0) for i, point in enumerate(points)]
    vectors_df = create_dataframe(spark, rows, SCHEMA)
    index = NeighbourIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id < 20")
    search_configs = index.calibrate(queries_df, 10, 0.9)
    assert [config.tables for config in search_configs] == list(range(1, 9))
    assert (
        search_configs[0].probes > search_configs[3].probes > search_configs[7].probes
    )
    for tables, probes, measured_recall in (search_configs[0], search_configs[3]):
        result_df = index.first_tables(tables).search(queries_df, 10, probes)
        assert (
            compute_recall(result_df, rows, range(20)) == pytest.approx(measured_recall)
            and measured_recall >= 0.9
        )


def test_pruning_duplicate_candidates_does_not_change_results(spark):
    rows = [(i, [1.0, 2.0] if i % 2 else [float(i), 9.0], 0) for i in range(60)]
    vectors_df = create_dataframe(spark, rows, SCHEMA)
    index = NeighbourIndex.build(vectors_df)
    with Workspace() as workspace:
        candidates_df = index.contenders(10, workspace).vectors.select("vec_id")
        assert_same_rows(
            candidates_df, [(i,) for i in range(60) if i % 2 == 0 or i < 22]
        )
    assert compute_recall(index.search(vectors_df, 10, 1), rows, range(60)) == 1


@pytest.mark.parametrize(
    "offset, spacing", [(0, 1.0), (1e9, 1e-3), (0, 1e200), (0, 1e-170)]
)
def test_matmul_reranking_preserves_exact_distance_order(offset, spacing):
    rng = np.random.default_rng(9)
    points = offset * rng.integers(0, 2, (300, 1)) + spacing * rng.integers(
        0, 3, (300, 6)
    )
    ids = rng.permutation(300)
    query_ids = np.arange(40)
    blocks = [(query_ids, np.arange(100)), (query_ids[:25], np.arange(100, 300))]
    with np.errstate(over="ignore"):
        actual = find_nearest_in_blocks(
            query_ids, points[:40], ids, points, blocks, 7
        ).to_pydict()
        distances = np.sqrt(np.square(points[:40, None] - points).sum(axis=2))
    expected = [
        sorted(zip(distances[q, : 300 if q < 25 else 100], ids))[:7] for q in query_ids
    ]
    assert list(zip(*actual.values())) == [
        (q, i, score) for q in query_ids for score, i in expected[q]
    ]


@pytest.mark.parametrize("noise, most_visitors", [(0, 101), (1e-6, 150)])
def test_group_sizes_stay_bounded_under_query_skew(
    spark, monkeypatch, noise, most_visitors
):
    original_meetings = NeighbourIndex._meetings
    max_group_sizes = []

    def meetings_spy(index, *args):
        sides = original_meetings(index, *args)
        size_dfs = [
            side.groupBy("table", "cell", "part", "party").count() for side in sides
        ]
        max_group_sizes.append(
            [max(row[-1] for row in collect_rows(size_df)) for size_df in size_dfs]
        )
        return sides

    monkeypatch.setattr(NeighbourIndex, "_meetings", meetings_spy)
    monkeypatch.setattr(neighbours, "CELL_COMPONENTS", 8 * 100)
    rng = np.random.default_rng(10)
    points = rng.standard_normal((1000, 8))
    points[100:] = points[0] + noise * points[100:]
    rows = [(i, list(point), 0) for i, point in enumerate(points)]
    vectors_df = create_dataframe(spark, rows, SCHEMA)
    result_df = NeighbourIndex.build(vectors_df, tables=1).search(vectors_df, 10, 16)
    assert (
        compute_recall(result_df.filter("query_id % 50 = 0"), rows, range(0, 1000, 50))
        == 1
    )
    assert all(
        n_queries <= most_visitors and n_candidates <= 260
        for n_queries, n_candidates in max_group_sizes
    )


def test_query_with_too_few_candidates_falls_back_to_full_scan(spark):
    points = np.random.default_rng(5).standard_normal((600, 16))
    rows = [(i, list(point), 0) for i, point in enumerate(points)]
    vectors_df = create_dataframe(spark, rows, SCHEMA)
    result_df = NeighbourIndex.build(vectors_df, tables=1).search(
        vectors_df.filter("vec_id < 3"), 300, 1
    )
    assert compute_recall(result_df, rows, range(3), k=300) == 1


def test_search_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (4, [1.0, -2.0]),
        *[(9, [1.0, 0.0])] * 2,
    ]
    invalid_rows = [
        *enumerate(INVALID_VECTORS, 10),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(
        create_dataframe(
            spark, [(*row, None) for row in valid_rows + invalid_rows], SCHEMA
        )
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(result_df, [(0, 1, 9, 0.0), (0, 2, 4, 2.0), (0, 3, 5, 2.0)])


def test_queries_match_only_vectors_of_the_same_dimension(spark):
    rows = [(i, [1.0, float(i * i)], 0) for i in range(4)]
    rows += [
        (10, [1.0, 0.0, 0.0], 0),
        (11, [1.0, 0.0, 3.0], 0),
        (12, [1.0, 2.0, 0.0], 0),
    ]
    rows += [(10, [9.0, 9.0], 0), (20, [1.0], 0)]
    vectors_df = create_dataframe(spark, rows, SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=2
    )
    assert_same_rows(
        result_df, [(0, 1, 1, 1.0), (0, 2, 2, 4.0), (10, 1, 12, 2.0), (10, 2, 11, 3.0)]
    )


def test_index_build_rejects_mixed_dimensions(spark):
    vectors_df = create_dataframe(
        spark, [(0, [1.0], 0), (1, [2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA
    )
    with pytest.raises(ValueError, match="one length"):
        NeighbourIndex.build(vectors_df)


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    vectors_df = create_dataframe(spark, rows, SCHEMA)
    assert not collect_rows(find_nearest_neighbours(vectors_df, vectors_df))
    assert collect_rows(group_similar_embeddings(vectors_df)) == [
        (0, 0, 0, True)
    ] * len(rows)


def test_embedding_queries_against_brute_force_on_full_dataset(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    rows = [
        tuple(row.values())
        for row in pq.read_table(source_dir / "embeddings.parquet").to_pylist()
    ]
    assert_same_rows(
        queries.similar_embedding_groups(spark, source_dir), brute_force_groups(rows)
    )
    query_ids = sorted(row[0] for row in rows if row[0] % 100 == 0)
    assert (
        compute_recall(queries.nearest_embeddings(spark, source_dir), rows, query_ids)
        >= 0.9
    )
