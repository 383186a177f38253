"""Set containment queries that avoid materializing the matching pairs.

``wanted`` contains the query sets and ``holders`` the candidate supersets. Both store their set in
``items``, a sorted array of distinct strings. Query sets must be distinct and non-empty, and each
candidate must have a unique sort position in ``place``. Candidates are hash-partitioned into blocks
of a fixed target size. Within a block, each item has a bitmap with one bit per candidate, and a
query is evaluated as the bitwise AND of its items' bitmaps.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from pantrylens.functions import ColumnOrName
from pantrylens.operators.relational import top_k_per_group
from pantrylens.session import ship_package, shuffle_partitions
from pantrylens.sources.scratch import Snapshots, materialize

HOLDERS_PER_BLOCK = 32_768
BLOCKS_PER_TASK = 4

# Target number of 64-bit bitmap words that a task holds in memory at a time.
WORDS_AT_ONCE = 1 << 20

_MATCHES_SCHEMA = "items array<string>, holders long, place long"


def with_sort_position(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add a ``place`` column that increases with ``order`` but is not consecutive.

    Materialize the result before reading it more than once.
    """
    return df.orderBy(*order).withColumn("place", monotonically_increasing_id())


def count_supersets(wanted: DataFrame, holders: DataFrame) -> DataFrame:
    """Return each matched query's ``items``, superset count (``holders``) and lowest ``place``.

    Best for large sets and few queries. Each candidate is shuffled once, and each query is sent
    only to the blocks that contain its rarest item.
    """
    rows = holders.count()
    num_blocks = max(math.ceil(rows / HOLDERS_PER_BLOCK), 1)
    holders = holders.withColumn("block", pmod(xxhash64("place"), lit(num_blocks)))
    block_counts = (
        holders.selectExpr("block", "explode(items) AS item")
        .groupBy("item", "block")
        .count()
    )
    block_counts = materialize(block_counts, "items-by-block")
    item_counts = block_counts.groupBy("item").agg(F.sum("count").alias("total"))
    query_items = wanted.withColumn("item", explode("items")).join(
        item_counts, "item", "left"
    )
    rarest_items = top_k_per_group(
        query_items, ["items"], [asc_nulls_first("total"), "item"]
    )
    return _match_blocks(
        rarest_items.join(block_counts, "item"), holders, ["block"], rows
    )


def find_first_superset(wanted: DataFrame, holders: DataFrame) -> DataFrame:
    """Return each matched query's ``items`` and the lowest ``place`` among its supersets.

    Best for small sets and many queries. Each query is sent only to the blocks for its first item,
    and each candidate is shuffled once per item, with the suffix starting at that item.
    """
    suffixes = holders.selectExpr(
        "*", "posexplode(items) AS (position, lead)"
    ).withColumn("items", expr("slice(items, position + 1, size(items))"))
    wanted = wanted.withColumn("lead", get("items", 0))
    lead_items = (
        suffixes.groupBy("lead").count().join(wanted.select("lead").distinct(), "lead")
    )
    lead_items, rows = Snapshots("leading-items").save_and_measure(
        lead_items, F.sum("count")
    )
    lead_items = lead_items.select(
        "lead", ceil(col("count") / HOLDERS_PER_BLOCK).alias("blocks")
    )
    suffixes = suffixes.join(lead_items, "lead").withColumn(
        "block", pmod(xxhash64("place"), "blocks")
    )
    probes = wanted.join(lead_items, "lead").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    )
    return _match_blocks(probes, suffixes, ["lead", "block"], rows).drop("holders")


def _match_blocks(
    wanted: DataFrame, holders: DataFrame, key: list[str], rows: int
) -> DataFrame:
    """Cogroup queries and candidates by block ``key`` and aggregate the matches.

    ``rows`` is the row count of ``holders``, used to choose the number of partitions.
    """
    spark = wanted.sparkSession
    ship_package(spark)
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(rows / HOLDERS_PER_BLOCK / BLOCKS_PER_TASK)
    )
    inputs = wanted.select(*key, "items"), holders.select(*key, "items", "place")
    queries, candidates = (
        df.toDF(*df.columns).repartition(num_partitions, *key) for df in inputs
    )
    return (
        queries.groupBy(*key)
        .cogroup(candidates.groupBy(*key))
        .applyInArrow(_match_block, _MATCHES_SCHEMA)
        .groupBy("items")
        .agg(F.sum("holders").alias("holders"), F.min("place").alias("place"))
    )


def _match_block(wanted: pa.Table, holders: pa.Table) -> pa.Table:
    holders = holders.sort_by("place")
    queries = wanted["items"].combine_chunks()
    counts, first_indices = np.zeros((2, len(queries)), np.int64)
    if len(queries) and len(holders):
        for batch, matches in _iter_containment_bitmaps(
            queries, holders["items"].combine_chunks()
        ):
            word_idx = (matches != 0).argmax(axis=1)
            bits = matches[np.arange(len(matches)), word_idx]
            counts[batch] = np.bitwise_count(matches).sum(axis=1)
            first_indices[batch] = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
    matched = np.flatnonzero(counts)
    positions = holders["place"].take(first_indices[matched])
    return pa.table(
        {"items": queries.take(matched), "holders": counts[matched], "place": positions}
    )


def _iter_containment_bitmaps(
    queries: pa.ListArray, candidates: pa.ListArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``queries`` with a bitmap per query marking the ``candidates`` containing it."""
    encoded = candidates.flatten().dictionary_encode()
    num_words = math.ceil(len(candidates) / 64)
    codes = encoded.indices.to_numpy()
    parent_indices = candidates.value_parent_indices().to_numpy()
    bit_masks = np.uint64(1) << (parent_indices % 64).astype(np.uint64)
    # Reserve a sentinel code for items that appear in no candidate.
    unknown_code = len(encoded.dictionary)
    query_codes = (
        pc.index_in(queries.flatten(), encoded.dictionary)
        .fill_null(unknown_code)
        .to_numpy()
    )
    sizes = queries.value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(sizes))

    _, batch_starts = np.unique(
        offsets[:-1] * num_words // WORDS_AT_ONCE, return_index=True
    )
    for start, end in pairwise([*batch_starts, len(queries)]):
        items = np.unique(query_codes[offsets[start] : offsets[end]])
        code_to_row = np.full(unknown_code + 1, -1)
        code_to_row[items] = np.arange(len(items))
        used = np.flatnonzero(code_to_row[codes] >= 0)
        bitmaps = np.zeros((len(items), num_words), np.uint64)
        np.add.at(
            bitmaps.reshape(-1),
            code_to_row[codes[used]] * num_words + parent_indices[used] // 64,
            bit_masks[used],
        )
        matches = bitmaps[code_to_row[query_codes[offsets[start:end]]]]
        for position in range(1, sizes[start:end].max()):
            active = np.flatnonzero(sizes[start:end] > position)
            matches[active] &= bitmaps[
                code_to_row[query_codes[offsets[start + active] + position]]
            ]
        yield slice(start, end), matches
