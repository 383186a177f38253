"""Test the generic operators against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from functools import cache
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from pantrylens.operators import relational, sequences, similarity
from pantrylens.operators.graph import connected_components, find_roots
from pantrylens.operators.pruning import filter_date_ranges
from pantrylens.operators.similarity import similarity_edges, similar_pairs
from pantrylens.operators.spelling import edit_distance_join
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_rows,
    override_spark_conf,
)

# Near-duplicate sets, each with ten shared items and one unique item.
OVERLAPPING_SETS = [(i, [*"abcdefghij", f"extra {i}"]) for i in range(2000)]


def reference_connected_components(edges) -> list[tuple]:
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize("backwards", [False, True])
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(-9, 9)),
        min_size=40,
    )
)
def test_scan_matches_sequential_scan_per_group(spark, backwards, values):
    rows = [(key, position, value) for position, (key, value) in enumerate(values)]
    expected, seen = [], defaultdict(list)
    for key, position, value in reversed(rows) if backwards else rows:
        latest = seen[key][-1] if seen[key] else None
        seen[key] += [] if value is None else [value]
        expected.append(
            (key, position, value, latest, sum(seen[key]) if seen[key] else None)
        )
    scanned_df = sequences.scan(
        create_dataframe(spark, rows, "key string, position long, value long"),
        ["key"],
        expr("position DIV 4"),
        ["position"],
        carry={"latest": col("value")},
        running={"total": col("value")},
        backwards=backwards,
    )
    assert_same_rows(scanned_df, expected)


@pytest.mark.parametrize("backwards", [False, True])
def test_scan_splits_session_with_repeated_timestamps_across_partitions(
    spark, monkeypatch, backwards
):
    monkeypatch.setattr(sequences, "CROWD_ROWS_PER_PART", 16)
    noon = datetime(2024, 1, 1, 12)
    timestamps = (
        [noon] * 900
        + [noon + timedelta(seconds=i) for i in range(1, 101)]
        + [None] * 500
    )
    rows = [("stuck", ts, event_id) for event_id, ts in enumerate(timestamps)]
    events_df = create_dataframe(
        spark, rows, "session_id string, event_timestamp timestamp_ntz, event_id long"
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_spark_conf(spark, large_input_conf):
        scanned_df = sequences.scan_events(
            events_df,
            carry={"ahead": col("event_id")},
            running={"n": lit(1)},
            backwards=backwards,
        )
        actual = collect_rows(
            scanned_df.select("event_id", "ahead", "n", spark_partition_id())
        )
    ids = sorted(range(len(rows)), reverse=backwards)
    assert_same_rows(
        [row[:3] for row in actual], zip(ids, [None, *ids], range(1, len(ids) + 1))
    )
    assert max(Counter(row[3] for row in actual).values()) < len(rows) / 3


def test_pruning_keeps_all_requested_dates_for_sparse_ranges(spark):
    days = [date(2000, 1, 1) + timedelta(days=i) for i in range(5000)]
    days_df = create_dataframe(spark, [(day,) for day in [*days, None]], "day date")

    def get_retained_days(ranges):
        ranges = create_dataframe(spark, ranges, "first date, last date")
        return {
            day for (day,) in collect_rows(filter_date_ranges(days_df, "day", ranges))
        }

    assert get_retained_days([]) == set()
    assert get_retained_days(
        [(days[0], days[5]), (days[1], days[2]), (None, None)]
    ) == {*days[:6], None}
    sparse_days = [days[i * i] for i in range(70)]
    assert (
        set(sparse_days)
        < get_retained_days([(day, day) for day in sparse_days])
        < set(days)
    )


def test_collapse_and_expand_duplicates_round_trip(spark, monkeypatch):
    monkeypatch.setattr(relational, "COPIES_PER_TASK", 4)
    counts = {"one": 1, "four": 4, "five": 5, None: 12}
    df = create_dataframe(
        spark, [(key,) for key, n in counts.items() for _ in range(n)], "key string"
    )
    assert_same_rows(
        relational.expand_duplicates(relational.collapse_duplicates(df)),
        [(key, n, i + 1) for key, n in counts.items() for i in range(n)],
    )


def test_attach_count_splits_hot_key_across_partitions(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with override_spark_conf(spark, skew_join_conf):
        counted_df = relational.attach_count(df, df, ["key"], "n")
        actual = collect_rows(counted_df.select("id", "n", spark_partition_id()))
    assert len({partition_id for _, n, partition_id in actual if n == 10_000}) > 2


def test_tiled_join_emits_each_pair_once_and_splits_hot_key(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TILE", 3)
    rows = [(i, "hot", 40) for i in range(40)] + [(99, "cold", 1)]
    left_df, right_df = (
        create_dataframe(spark, rows, f"{id_col} long, key string, size long")
        for id_col in "ab"
    )
    joined_df = relational.tiled_join(left_df, right_df, "key", "size", "a")
    actual = collect_rows(joined_df.select("a", "b", spark_partition_id()))
    expected = [(a[0], b[0]) for a, b in product(rows, rows) if a[1] == b[1]]
    assert_same_rows([row[:2] for row in actual], expected)
    assert len({row[2] for row in actual}) > 4


@pytest.mark.parametrize(
    ("threshold", "broadcast"), [("100", True), ("10", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_if_size_bound_is_below_threshold(
    spark, threshold, broadcast
):
    with override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        lookup_df = relational.broadcast_if_small(
            spark.range(1000), bound=spark.range(10)
        )
        plan = (
            spark.range(1000)
            .join(lookup_df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert ("BroadcastHashJoin" in plan) == broadcast


@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=30))
def test_connected_components(spark, edges):
    result_df = connected_components(
        create_dataframe(spark, edges, "src long, dst long")
    )
    assert_same_rows(result_df, reference_connected_components(edges))


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(2000, spoke) for spoke in range(1000, 1200)]]
    edges += [(i, i + 1) for i in range(3000, 3200)]
    result_df = connected_components(
        create_dataframe(spark, edges, "src long, dst long")
    )
    assert_same_rows(result_df, reference_connected_components(edges))


def test_find_roots_returns_root_and_depth(spark):
    parents = [(i, max(i - 1, 0)) for i in range(21)] + [(50, 50)]
    result_df = find_roots(create_dataframe(spark, parents, "node long, parent long"))
    assert_same_rows(result_df, [(i, 0, i) for i in range(21)] + [(50, 50, 0)])


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join(spark, max_edits):
    rng = random.Random(max_edits)
    words = {"".join(rng.choices("aé🍋", k=rng.randrange(11))) for _ in range(200)}
    left_df, right_df = (
        create_dataframe(spark, [(w,) for w in words], f"{name} string")
        for name in "ab"
    )
    expected = [
        (a, b, edit_distance(a, b))
        for a, b in product(words, words)
        if edit_distance(a, b) <= max_edits
    ]
    assert_same_rows(
        edit_distance_join(left_df, right_df, "a", "b", [], max_edits), expected
    )


def generate_set_variants() -> list[frozenset[str]]:
    """Generate set variants with sizes on both sides of each signature-width boundary."""
    rng, variants = random.Random(3), set()
    for size in (1, 2, 4, 5, 9, 10, 42, 46, 100, 108, 400, 410):
        universe = [f"item {i}" for i in range(2 * size + 4)]
        base = rng.sample(universe, size)
        for _ in range(25 if size <= 10 else 6):
            subset = rng.sample(base, size - rng.randrange(size // 5 + 1))
            variants.add(
                frozenset(subset + rng.sample(universe, rng.randrange(size // 4 + 2)))
            )
    return sorted(variants, key=sorted)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)], ids=str)
def test_similarity_joins_match_brute_force(spark, threshold):
    sets = list(enumerate(generate_set_variants()))
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(sets, 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    sets_df = create_dataframe(
        spark, [(i, sorted(items)) for i, items in sets], "id long, items array<string>"
    )
    pairs = collect_rows(similar_pairs(sets_df, threshold))
    assert_same_rows([(*sorted(pair[:2]), *pair[2:]) for pair in pairs], expected)
    edges = collect_rows(similarity_edges(sets_df, threshold).select("id", "other_id"))
    assert reference_connected_components(edges) == reference_connected_components(
        pair[:2] for pair in expected
    )


@pytest.mark.parametrize("volumes", ["1", "7", "60"])
def test_sorted_neighbourhood_pairs_are_independent_of_partition_count(spark, volumes):
    rng = random.Random(0)
    blocking_keys = [rng.choice([0, 0, rng.randrange(30)]) for _ in range(120)]
    rows = sorted((key, [rng.randrange(9)], i) for i, key in enumerate(blocking_keys))
    expected = [
        (row[2], neighbour[2])
        for index, row in enumerate(rows)
        for neighbour in rows[index + 1 : index + 4]
        if row[0] == neighbour[0]
    ]
    df = create_dataframe(spark, rows, "start long, word array<long>, id long")
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": volumes}):
        assert_same_rows(
            similarity.sorted_neighbourhood_pairs(df, 3)["id", "other_id"], expected
        )


def test_every_near_duplicate_finds_a_neighbour_across_partitions(spark):
    sets_df = create_dataframe(spark, OVERLAPPING_SETS, "id long, items array<string>")
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "100"}):
        neighbours_df = similarity.approximate_neighbours(
            sets_df, orders=16, reach=1, seed=0
        )
    assert_same_rows(
        neighbours_df.groupBy("id").max("similarity"),
        [(i, 10 / 12) for i, _ in OVERLAPPING_SETS],
    )


def test_similarity_edges_connect_near_duplicates_without_emitting_all_pairs(spark):
    edges_df = similarity_edges(
        create_dataframe(spark, OVERLAPPING_SETS, "id long, items array<string>"),
        Fraction(4, 5),
    )
    assert_same_rows(
        edges_df.select("id", "other_id"), [(i, 0) for i in range(1, 2000)]
    )
