"""Tests for query plans, skew handling and partition pruning in small batches."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import sort_array, spark_partition_id

from pantrylens import models, streaming
from pantrylens.operators import relational
from pantrylens.operators.itemsets import mine_frequent_itemsets
from pantrylens.plans import activity, delivery, reports
from pantrylens.plans.reports import traffic
from pantrylens.sources.store import TableStore
from pantrylens.streaming.sessions import SESSIONS_TABLE
from tests.support import (
    append_file,
    assert_matches_specification,
    assert_same_rows,
    make_event_row,
    create_dataframe,
    collect_rows,
    override_spark_conf,
    write_source,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [reports.daily_session_report, activity.daily_search_steps]
)
def test_daily_metrics_scan_events_twice_and_parse_json_once(
    spark, messy, monkeypatch, query
):
    plans = []
    original_materialize = traffic.materialize

    def materialize_spy(df, label):
        plans.append(get_executed_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(traffic, "materialize", materialize_spy)
    with override_spark_conf(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "999"}
    ):
        final_plan = get_executed_plan(query(spark, messy))
    all_plans = "".join([*plans, final_plan])
    assert (
        all_plans.count("website_activity.parquet") == 2
        and all_plans.count("parseJson") == 1
    )
    assert "ShuffledHashJoin" not in all_plans
    (join_line,) = [
        line for line in final_plan.splitlines() if "Join [session_id" in line
    ]
    assert "_lane" in join_line


def test_session_upsert_skips_unaffected_bucket_and_week_partitions(spark, tmp_path):
    events = [
        make_event_row(i, f"s{i}", datetime(2024, 1, 1 + 7 * (i % 3)))
        for i in range(150)
    ]
    source = write_source(tmp_path / "source", website_activity=events)
    target = tmp_path / "target"
    streaming.stream_session_upsert(spark, source, target)
    store_before = TableStore(spark, target)
    partition = (
        store_before.read(SESSIONS_TABLE).filter("session_id = 's2'").first().shelf
    )

    # Corrupt the other buckets' files so that reading any of them would fail the batch.
    files = target.glob(f"{SESSIONS_TABLE}/*/*/*.parquet")
    bucket = partition.partition("_")[0]
    other_bucket_files = {
        file: file.read_bytes() for file in files if f"shelf={bucket}_" not in str(file)
    }
    for file, content in other_bucket_files.items():
        file.write_bytes(bytes(len(content)))
    append_file(
        source, "website_activity", [make_event_row(999, "s2", datetime(2024, 1, 9))]
    )
    result = streaming.stream_session_upsert(spark, source, target)
    for file, content in other_bucket_files.items():
        file.write_bytes(content)

    assert_matches_specification(result, "stream_session_upsert", source)
    new_folders = set(TableStore(spark, target).folders(SESSIONS_TABLE)) - set(
        store_before.folders(SESSIONS_TABLE)
    )
    assert {name.rpartition("=")[2] for name in new_folders} <= {
        partition,
        f"{bucket}_2024-01-08",
    }


def test_frequent_itemsets_with_hot_item_and_heavily_duplicated_basket(spark):
    rng = random.Random(0)
    random_baskets = [
        sorted(rng.sample("abcdefgh", rng.randrange(5))) for _ in range(300)
    ]
    baskets = Counter(("salt", *items) for items in random_baskets)
    baskets["salt", *"uvwxy"] = 150
    support_counts = Counter()
    for items, count in baskets.items():
        for size in range(1, len(items) + 1):
            support_counts.update(
                dict.fromkeys(combinations(sorted(items), size), count)
            )
    itemsets_df = mine_frequent_itemsets(
        create_dataframe(spark, baskets.items(), "items array<string>, count long"), 9
    )
    assert_same_rows(
        itemsets_df.select(sort_array("items"), "count"),
        [(list(items), count) for items, count in support_counts.items() if count >= 9],
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TILE", 5)
    left = [(i, "hot" if i % 10 else f"k{i}") for i in range(200)]
    right = [(0, "hot"), (1, "hot"), (2, "k10"), (3, None)]
    input_dfs = create_dataframe(spark, left, "a long, key string"), create_dataframe(
        spark, right, "b long, key string"
    )
    joined_df = relational.salted_join(*input_dfs, "key", "a")
    actual = collect_rows(joined_df.select("a", "b", spark_partition_id()))
    expected = [
        (a, b)
        for (a, left_key), (b, right_key) in product(left, right)
        if left_key == right_key
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize("mirrored", [False, True])
def test_blocked_cross_join_spreads_large_inputs_across_partitions(
    spark, monkeypatch, mirrored
):
    monkeypatch.setattr(relational, "ROWS_PER_TILE", 6)
    left_df = spark.range(60).toDF("a")
    right_df = spark.range(60).toDF("b")
    joined_df = relational.blocked_cross_join(left_df, right_df, ["a"], ["b"], mirrored)
    actual = collect_rows(joined_df.select("a", "b", spark_partition_id()))
    pairs = [tuple(sorted(row[:2])) if mirrored else row[:2] for row in actual]
    expected = combinations(range(60), 2) if mirrored else product(range(60), repeat=2)
    assert_same_rows(pairs, expected)
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


def test_suppliers_within_radius_is_correct_when_skewed_city_is_split(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(relational, "ROWS_PER_TILE", 2)
    counts_df = delivery.suppliers_within_radius(spark, messy)
    assert_matches_specification(counts_df, "suppliers_within_radius", messy)


def test_recommendations_are_correct_when_skewed_customer_is_split_into_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(relational, "COPIES_PER_TASK", 16)
    views = [(1, recipe_index) for recipe_index in range(90)] + [
        (2, recipe_index) for recipe_index in range(100)
    ]
    event_time = datetime(2024, 1, 1) + timedelta(hours=1)
    events = [
        make_event_row(
            i,
            "s",
            event_time,
            "view_recipe",
            customer_id,
            recipe_id=f"r{recipe_index:03d}",
        )
        for i, (customer_id, recipe_index) in enumerate(views)
    ]
    recipes = [
        (f"r{recipe_index:03d}", None, ["easy"], None) for recipe_index in range(100)
    ]
    source = write_source(tmp_path, website_activity=events, recipe=recipes)
    recommendations_df = models.learned_recipe_recommendations(spark, source).drop(
        "score"
    )
    assert_same_rows(
        recommendations_df, [(1, rank, f"r{89 + rank:03d}") for rank in range(1, 11)]
    )
