"""Set similarity joins that find high Jaccard similarity without comparing all pairs.

Input is one row per distinct, non-empty set: an ``id`` and its ``items``. Deduplicate with
:func:`distinct_sets` first so that duplicate sets add no cost.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lead,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pantrylens.operators.relational import (
    skew_join,
    repartition_for_fanout,
    tiled_join,
    top_k_per_group,
)
from pantrylens.session import shuffle_partitions
from pantrylens.sources.scratch import materialize

# Items per signature, keyed by the maximum number of unshared items a set may have. Beyond the last
# entry the width is 1. This limits a set to a few thousand signatures regardless of its size.
SIGNATURE_WIDTHS = {8: 4, 20: 3, 80: 2}


def distinct_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate on ``items``, with the min ``id``, max id (``last_id``) and count (``copies``)."""
    return sets.groupBy("items").agg(
        F.min("id").alias("id"),
        F.max("id").alias("last_id"),
        count("*").alias("copies"),
    )


def similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id``, ``other_id``, ``shared`` and ``similarity`` for pairs meeting the threshold.

    Uses prefix filtering, with items sorted rarest first. Similar sets differ in few items, so
    their first few shared items fall in the prefix of both. Each combination of a few prefix items
    is a signature, and only sets that share a signature are compared. The result is exact.
    """
    sorted_sets = _sort_items_by_frequency(sets)
    signatures = _build_signatures(sorted_sets, threshold)
    return _verify_pairs(
        _generate_candidate_pairs(signatures, signatures, threshold),
        sorted_sets,
        threshold,
    )


def similarity_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a subset of :func:`similar_pairs` with the same connected components.

    Each set is first compared with its signature's representative (``leader``). Sets that match the
    leader are connected through it, which avoids pairwise comparison within a large cluster of
    near-duplicates.
    """
    sorted_sets = _sort_items_by_frequency(sets)
    signatures = _build_signatures(sorted_sets, threshold)
    leader_edges = _verify_pairs(
        signatures.selectExpr("id", "leader AS other_id"), sorted_sets, threshold
    )
    leader_edges = materialize(leader_edges, "leader-links")
    matched = leader_edges.selectExpr("id", "other_id AS leader")
    unmatched = signatures.join(matched, ["id", "leader"], "left_anti")
    candidates = _generate_candidate_pairs(
        unmatched, signatures, threshold
    ).unionByName(_generate_candidate_pairs(signatures, unmatched, threshold))
    return leader_edges.filter("id != other_id").unionByName(
        _verify_pairs(candidates, sorted_sets, threshold)
    )


def approximate_neighbours(
    sets: DataFrame, orders: int, reach: int, seed: int
) -> DataFrame:
    """Return ``id``, ``other_id`` and ``similarity`` for each set's approximate nearest neighbours.

    The pairs are likely to include each set's best match. For each of ``orders`` random item
    permutations, the sets are sorted lexicographically and compared with the next ``reach`` sets.
    The more similar two sets are, the more likely they are to share a prefix (Bawa et al.,
    "LSH Forest", 2005). The work per set is constant regardless of item frequency.
    """
    sorted_hashes = (
        f"sort_array(transform(items, item -> xxhash64({seed:d}, order, item)))"
    )
    hashed_sets = (
        repartition_for_fanout(sets, "id")
        .selectExpr("id", "items", f"explode(sequence(1, {orders:d})) AS order")
        .selectExpr("id", f"{sorted_hashes} AS word")
        .withColumn("start", xxhash64(F.slice("word", 1, 2)))
    )
    return (
        sorted_neighbourhood_pairs(hashed_sets, reach)
        .selectExpr("*", "size(array_intersect(word, other_word)) AS shared")
        .selectExpr(
            "shared / (size(word) + size(other_word) - shared) AS similarity",
            "stack(2, id, other_id, other_id, id) AS (this_id, that_id)",
        )
        .selectExpr("this_id AS id", "that_id AS other_id", "similarity")
    )


def sorted_neighbourhood_pairs(df: DataFrame, reach: int) -> DataFrame:
    """Pair each row with the next ``reach`` rows that share its blocking key, ``start``.

    Rows are sorted by ``word`` and ``id``, and neighbours are returned as ``other_word`` and
    ``other_id``. The input is split into evenly sized range partitions (``volume``), so a hot key
    spans many. One window finds pairs within a partition, and a second, over only the boundary
    rows, finds pairs across partitions. The result does not depend on the partition boundaries.
    """
    order_by = ["word", "id"]
    range_partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), "start", *order_by
    )
    partitioned = materialize(
        range_partitioned.withColumn("volume", spark_partition_id()), "dictionary"
    )

    def pair_with_following(rows: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        entry = struct(*order_by, "volume")
        following = array(
            *[lead(entry, offset + 1).over(window) for offset in range(reach)]
        )
        return rows.withColumn("following", following).selectExpr(
            *order_by,
            "volume",
            "inline(following) AS (other_word, other_id, other_volume)",
        )

    boundary_keys = partitioned.groupBy("volume").agg(
        array(F.min("start"), F.max("start")).alias("starts")
    )
    boundary_rows = partitioned.join(
        boundary_keys.select(explode("starts").alias("start")), "start", "left_semi"
    )
    first_rows, last_rows = (
        top_k_per_group(
            boundary_rows, ["start", "volume"], list(map(sort_order, order_by)), reach
        )
        for sort_order in (asc, desc)
    )
    local_pairs = pair_with_following(partitioned, "start", "volume").filter(
        "volume = other_volume"
    )
    boundary_pairs = pair_with_following(
        first_rows.union(last_rows).distinct(), "start"
    ).filter("volume != other_volume")
    return local_pairs.union(boundary_pairs).drop("volume", "other_volume")


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's items rarest first, and count those found in no other set as ``unique``."""
    exploded = sets.select("id", explode("items").alias("item"))
    sorted_sets = (
        skew_join(exploded, exploded.groupBy("item").count(), ["item"])
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("count", "item")))["item"].alias("items"),
            count_if(col("count") == 1).cast("int").alias("unique"),
        )
    )
    return materialize(sorted_sets, "sets")


def _build_signatures(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return signatures shared by multiple sets, with the number of items each set ``skipped``.

    The smaller set of a pair can skip fewer items; rows valid for that side are marked ``indexed``.
    ``bucket_size`` counts a signature's indexed rows and ``leader`` is the smallest set among them.
    """
    numer, denom = threshold.as_integer_ratio()

    def slack_sql(size_expr: str) -> str:
        return f"int({size_expr} * {denom - numer}L DIV {denom})"

    width_cases = " ".join(
        f"WHEN {slack_sql('n')} <= {max_slack} THEN {width}"
        for max_slack, width in SIGNATURE_WIDTHS.items()
    )
    candidate_sizes = f"sequence(size, int(size * {denom}L DIV {numer}))"
    widths = f"transform({candidate_sizes}, n -> least(n - {slack_sql('n')}, CASE {width_cases} ELSE 1 END))"
    signatures = (
        repartition_for_fanout(sorted_sets, "id")
        .selectExpr(
            "id", "items", "size(items) AS size", "unique AS skipped", "0L AS signature"
        )
        .selectExpr("*", f"explode(array_distinct({widths})) AS width")
        .selectExpr("*", f"least({slack_sql('size')}, size - width) AS slack")
        .filter("skipped <= slack")
    )
    for position in range(max(SIGNATURE_WIDTHS.values())):
        is_incomplete = f"{position} < width"
        next_skipped = expr(
            f"explode(sequence(skipped, IF({is_incomplete}, slack, skipped)))"
        )
        next_signature = expr(
            f"IF({is_incomplete}, xxhash64(signature, items[skipped + {position}]), signature)"
        )
        signatures = signatures.withColumn("skipped", next_skipped).withColumn(
            "signature", next_signature
        )
    indexed_expr = (
        f"(size - skipped) * {numer + denom}L >= size * {2 * numer}L AS indexed"
    )
    signatures = signatures.selectExpr(
        "signature", "id", "size", "skipped", indexed_expr
    )

    buckets = (
        signatures.groupBy("signature")
        .agg(
            count("*").alias("holders"),
            count_if("indexed").alias("bucket_size"),
            F.min(when(col("indexed"), struct("size", "id")))["id"].alias("leader"),
        )
        .filter("holders > 1 AND bucket_size > 0")
        .drop("holders")
        .hint("merge")
    )
    return materialize(skew_join(signatures, buckets, ["signature"]), "signatures")


def _generate_candidate_pairs(
    larger: DataFrame, smaller: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that share a signature and have enough items left to reach the threshold."""
    numer, denom = threshold.as_integer_ratio()
    other_columns = [f"{name} AS other_{name}" for name in ("id", "size", "skipped")]
    smaller = smaller.filter("indexed").selectExpr(
        "signature", "bucket_size", *other_columns
    )
    max_overlap = "least(size - skipped, other_size - other_skipped)"
    return (
        tiled_join(larger, smaller, "signature", "bucket_size", "id")
        .filter("size > other_size OR (size = other_size AND id > other_id)")
        .filter(f"{max_overlap} * {numer + denom}L >= (size + other_size) * {numer}L")
        .select("id", "other_id")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    numer, denom = threshold.as_integer_ratio()
    sets = sets.select("id", "items")
    return (
        pairs.distinct()
        .join(sets, "id")
        .join(sets.toDF("other_id", "other_items"), "other_id")
        .withColumn(
            "shared", size(array_intersect("items", "other_items")).cast("long")
        )
        .withColumn("combined", expr("size(items) + size(other_items) - shared"))
        .filter(f"shared * {denom} >= combined * {numer}")
        .selectExpr("id", "other_id", "shared", "shared / combined AS similarity")
    )
