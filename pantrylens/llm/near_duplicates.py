"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Texts with identical shingles are deduplicated first. The rest share a bucket when a band of their
signatures matches. Candidate pairs are never materialized; instead texts are shuffled to cells of
bounded size, and each cell returns just enough verified edges to connect its similar texts:

1. Each text is assigned to the cell of its pivot, the smallest id it shares a bucket with. This
   usually connects a group of near duplicates of any size at linear cost.
2. If the pivot is not similar to those texts, they now form one group per tile. So in buckets that
   are still oversized, one representative per group is compared, repeating while groups merge.
3. Buckets that still hold several groups are split into tiles, and all tile pairs that could link
   different groups are compared, so no edge within a bucket is missed. Buckets with the same
   dominant group are merged where cheaper, so that texts are compared once instead of per band.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from pantrylens.llm.arrays import matrix_to_list_array
from pantrylens.llm.frames import join_with_size_hint, quoted_col, with_computed_columns
from pantrylens.llm.probminhash import Shingles, compute_band_keys
from pantrylens.llm.workers import release_memory_after
from pantrylens.operators.graph import connected_components
from pantrylens.operators.relational import (
    repartition_for_fanout,
    top_k_per_group,
    total,
)
from pantrylens.sources.scratch import Workspace, materialize

# Shingle budget per tile. Each text adds a fixed overhead, which also bounds the texts per tile.
SHINGLES_PER_TILE = 200_000
TEXT_OVERHEAD = 400

# Most cells hold two or three texts and use too little memory to be worth releasing it.
_LARGE_CELL_BYTES = 1 << 18

# Tolerance so that floating-point error does not reject a pair exactly at the threshold.
_EPSILON = 1e-9


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 36,
    band_size: int = 7,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``kept`` and ``n_rows`` per id.

    Texts are linked if their probability Jaccard similarity, ignoring case and whitespace, is at
    least ``threshold``. ``class_id`` is the smallest id in the connected component, and that
    document is ``kept``. Banding misses a pair of similarity ``s`` with probability
    ``(1 - s ** band_size) ** bands``: by default 2 in 10,000 at 0.8, and 1 in a million at 0.85.

    A null or blank text matches nothing, and one shorter than a shingle matches only its exact
    duplicates. The ``n_rows`` rows that share an id count as one document with the edges of all
    their texts. Rows with a null id are excluded. Long texts are not truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_size) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and the sizes must be at least 1"
        )
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")

    def compute_sketches(batch: pa.Array) -> list:
        shingles = Shingles.of(batch, shingle_words)
        band_keys = compute_band_keys(shingles.signatures(bands * band_size), bands)
        return [
            pa.array(shingles.fingerprints()),
            np.diff(shingles.bounds),
            matrix_to_list_array(band_keys),
        ]

    with Workspace() as workspace:
        schema = "fingerprint binary, size long, buckets array<long>"
        sketches = with_computed_columns(texts, "text", schema, compute_sketches).drop(
            "text"
        )
        sketches = workspace.save(sketches, "sketches")
        non_empty = sketches.filter("size > 0")
        unique_sketches = non_empty.groupBy("fingerprint", "size", "buckets").agg(
            F.min("doc_id")
        )
        unique_sketches = unique_sketches.toDF(
            "fingerprint", "size", "buckets", "doc_id"
        )
        unique_sketches = workspace.save(unique_sketches, "originals")

        members = _find_candidate_buckets(unique_sketches, workspace)
        candidates = members.groupBy("doc_id").agg(F.max("load"), F.min("pivot"))
        candidates = workspace.save(
            candidates.toDF("doc_id", "load", "pivot"), "suspects"
        )
        candidate_texts = join_with_size_hint(
            texts, candidates.select("doc_id"), "semi"
        ).distinct()
        verifier = _CandidateVerifier(
            workspace.save(candidate_texts, "texts"), threshold, shingle_words
        )

        initial_groups = candidates.selectExpr(
            "*", "doc_id AS group", "pivot AS leader"
        )
        pivot_edges = verifier.links(
            _assign_pivot_cells(initial_groups, tile_shingles, workspace)
        )
        groups, unresolved = _merge_groups_by_representatives(
            members, pivot_edges, verifier, tile_shingles, workspace
        )
        exact_duplicate_edges = non_empty.selectExpr(
            "fingerprint", "doc_id AS src"
        ).join(
            unique_sketches.selectExpr("fingerprint", "doc_id AS dst"), "fingerprint"
        )
        edges = (
            verifier.links(
                _assign_remaining_cells(unresolved, tile_shingles, workspace)
            )
            .unionByName(groups.toDF("src", "dst"))
            .unionByName(exact_duplicate_edges.drop("fingerprint"))
        )
        clusters = connected_components(edges).toDF("doc_id", "class_id")
        result = (
            sketches.groupBy("doc_id")
            .agg(count("*").alias("n_rows"))
            .join(clusters, "doc_id", "left")
            .withColumn("class_id", coalesce("class_id", "doc_id"))
            .selectExpr("doc_id", "class_id", "doc_id = class_id AS kept", "n_rows")
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`group_near_duplicates`.

    If several rows share the kept id, the longest text is chosen. Rows with a null id are retained.
    """
    clusters = group_near_duplicates(docs, **options)
    unique_id_docs = join_with_size_hint(
        docs, clusters.filter("NOT kept OR n_rows > 1").select("doc_id"), "anti"
    )
    duplicate_id_docs = join_with_size_hint(
        docs, clusters.filter("kept AND n_rows > 1").select("doc_id"), "semi"
    )
    rows = duplicate_id_docs.select(
        "doc_id", "text", struct(*map(quoted_col, docs.columns)).alias("row")
    )
    order = [length("text").desc_nulls_last(), to_json("row")]
    return unique_id_docs.union(
        top_k_per_group(rows, ["doc_id"], order).select("row.*")
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Shuffles candidate ``texts`` to their cells and verifies similarity within each cell."""

    texts: DataFrame
    threshold: float
    shingle_words: int

    def links(self, cells: DataFrame) -> DataFrame:
        """Return verified ``src``/``dst`` edges given ``cell``, ``doc_id`` and current ``group``."""
        threshold = self.threshold
        shingle_words = self.shingle_words

        def verify_cell(cell: pa.Table) -> pa.Table:
            edges = _find_spanning_edges(cell, threshold, shingle_words)
            return (
                release_memory_after(edges)
                if cell.nbytes > _LARGE_CELL_BYTES
                else edges
            )

        cell_texts = repartition_for_fanout(cells.join(self.texts, "doc_id"), "cell")
        return cell_texts.groupBy("cell").applyInArrow(
            verify_cell, "src long, dst long"
        )


def _find_candidate_buckets(
    unique_sketches: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``load`` and min id (``pivot``) for buckets with several ids."""
    members = unique_sketches.select(
        explode("buckets").alias("bucket"),
        "doc_id",
        (col("size") + TEXT_OVERHEAD).alias("load"),
    )
    id_ranges = members.groupBy("bucket").agg(F.min("doc_id"), F.max("doc_id"))
    shared_buckets = (
        id_ranges.toDF("bucket", "pivot", "last").filter("pivot < last").drop("last")
    )
    return workspace.save(
        members.join(workspace.save(shared_buckets, "buckets"), "bucket"), "members"
    )


def _assign_pivot_cells(
    candidates: DataFrame, tile_shingles: int, workspace: Workspace
) -> DataFrame:
    """Hash each document to one of its pivot's tiles, and replicate the pivot to all of them.

    ``group`` is the document's current group, and ``leader`` is the pivot's.
    """
    non_pivots = candidates.filter("doc_id != pivot")
    pivots = non_pivots.groupBy("pivot", "leader").agg(_tile_count(tile_shingles))
    pivots = workspace.save(pivots, "pivots")
    tiled_docs = non_pivots.join(pivots, "pivot").select(
        "pivot", _assign_tile(), "doc_id", "group"
    )
    replicated_pivots = pivots.select(
        "pivot", _explode_tiles("tiles"), "pivot", "leader"
    )
    return tiled_docs.union(replicated_pivots).selectExpr(
        "xxhash64(pivot, tile) AS cell", "doc_id", "group"
    )


def _merge_groups_by_representatives(
    members: DataFrame,
    edges: DataFrame,
    verifier: _CandidateVerifier,
    tile_shingles: int,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Merge groups by comparing representatives; return the groups and unresolved bucket members.

    Iterates while each round merges at least a quarter of the groups compared. Edges from a round
    that merges fewer are found again in the final step, so they are not worth regrouping for.
    """
    while True:
        groups = connected_components(edges)
        members = _find_unresolved_members(members, groups, workspace)
        oversized = members.filter(col("rivals") > tile_shingles)
        if oversized.isEmpty():
            return groups, members
        representatives = workspace.save(_select_representatives(oversized), "envoys")
        new_edges = workspace.save(
            verifier.links(
                _assign_pivot_cells(representatives, tile_shingles, workspace)
            ),
            "united",
        )
        if (
            4 * new_edges.count()
            < representatives.agg(approx_count_distinct("group")).first()[0]
        ):
            return groups, members
        edges = new_edges.union(groups)


def _select_representatives(members: DataFrame) -> DataFrame:
    """Select the document with the smallest id per group and bucket.

    Each document is returned once, with the pivot of its bucket with the highest ``rivals`` load.
    """
    bucket_stats = struct("rivals", "pivot", "leader").alias("crowd")
    return (
        members.groupBy("bucket", "group", bucket_stats)
        .agg(F.min(struct("doc_id", "load")).alias("envoy"))
        .groupBy("envoy.doc_id", "group")
        .agg(F.max("envoy.load").alias("load"), F.max("crowd").alias("crowd"))
        .select("doc_id", "group", "load", "crowd.pivot", "crowd.leader")
    )


def _find_unresolved_members(
    members: DataFrame, groups: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the members of buckets that hold several groups, labelled with their ``group``.

    A bucket's ``leader`` is its group with the highest load, ``pivot`` is that group's smallest id
    in the bucket, and ``rivals`` is the total load of the other groups.
    """
    labelled = members.select("bucket", "doc_id", "load").join(
        groups.toDF("doc_id", "group"), "doc_id", "left"
    )
    labelled = workspace.save(
        labelled.withColumn("group", nvl("group", "doc_id")), "labelled"
    )
    group_loads = labelled.groupBy("bucket", "group").agg(
        F.sum("load").alias("load"), F.min("doc_id").alias("first")
    )
    buckets = (
        group_loads.groupBy("bucket")
        .agg(
            F.sum("load").alias("load"),
            F.max(struct("load", "group", "first")).alias("most"),
        )
        .selectExpr(
            "bucket",
            "most.group AS leader",
            "most.first AS pivot",
            "load - most.load AS rivals",
        )
    )
    buckets = workspace.save(buckets.filter("rivals > 0"), "contested")
    return workspace.save(labelled.join(buckets, "bucket"), "members")


def _assign_comparison_blocks(
    unresolved: DataFrame, tile_shingles: int, workspace: Workspace
) -> DataFrame:
    """Assign a blocking key (``venue``), merging a leader's buckets if that shuffles fewer shingles."""
    total_load = F.sum("load")
    non_leader_load = total("load", col("group") != col("leader"))
    shuffle_cost = (total_load - non_leader_load) * ceil(
        non_leader_load / tile_shingles
    ).cast("double")
    shuffle_cost += non_leader_load * ceil(total_load / tile_shingles).cast("double")
    bucket_costs = (
        unresolved.groupBy("leader", "bucket")
        .agg(shuffle_cost.alias("saved"))
        .drop("bucket")
    )
    negated_merged_costs = (
        unresolved.drop("bucket").distinct().groupBy("leader").agg(-shuffle_cost)
    )
    merge_decisions = (
        bucket_costs.union(negated_merged_costs)
        .groupBy("leader")
        .agg((F.sum("saved") >= 0).alias("merged"))
    )
    blocks = unresolved.join(
        workspace.save(merge_decisions, "choices"), "leader"
    ).selectExpr(
        "IF(merged, xxhash64(leader), bucket) AS venue", "doc_id", "load", "group"
    )
    return workspace.save(blocks.distinct(), "venues")


def _assign_remaining_cells(
    unresolved: DataFrame, tile_shingles: int, workspace: Workspace
) -> DataFrame:
    """Assign cells that cover every pair of block members that are not already in the same group.

    A group that fills a tile gets its own ``side``, whose tiles need not be compared with each
    other. The block's smaller groups are pooled in the null side.
    """
    block_members = _assign_comparison_blocks(unresolved, tile_shingles, workspace)
    loads = block_members.groupBy("venue", "group").agg(F.sum("load").alias("load"))
    side = when(col("load") >= tile_shingles, col("group"))
    loads = workspace.save(
        loads.withColumn("side", struct(side.alias("group"))), "loads"
    )
    sides = workspace.save(
        loads.groupBy("venue", "side").agg(_tile_count(tile_shingles)), "sides"
    )

    tile_key = struct("side", "tile")
    partner_key = expr("struct(partner AS side, partner_tile AS tile)")
    return (
        block_members.join(loads.drop("load"), ["venue", "group"])
        .join(sides, ["venue", "side"])
        .select("venue", "side", _assign_tile(), "doc_id", "group")
        .join(sides.toDF("venue", "partner", "partner_tiles"), "venue")
        .filter("side != partner OR side.group IS NULL")
        .withColumn("partner_tile", _explode_tiles("partner_tiles"))
        .withColumn(
            "cell",
            xxhash64(
                "venue", least(tile_key, partner_key), greatest(tile_key, partner_key)
            ),
        )
        .select("cell", "doc_id", "group")
    )


def _tile_count(tile_shingles: int) -> Column:
    return ceil(F.sum("load") / tile_shingles).alias("tiles")


def _assign_tile() -> Column:
    return pmod(xxhash64("doc_id"), "tiles").alias("tile")


def _explode_tiles(tile_count_col: str) -> Column:
    return explode(sequence(lit(0), col(tile_count_col) - 1))


def _find_spanning_edges(
    cell: pa.Table, threshold: float, shingle_words: int
) -> pa.Table:
    """Return a spanning forest of verified edges that connects all similar texts in a cell."""
    shingles = Shingles.of(cell["text"].combine_chunks(), shingle_words)
    doc_ids = cell["doc_id"].to_numpy()
    group_ids = cell["group"].to_numpy().copy()
    candidate_mask = np.triu(shingles.similarity_ceilings() >= threshold - _EPSILON, 1)
    edges = []
    for i in np.flatnonzero(candidate_mask.any(axis=1)):
        for j in np.flatnonzero(candidate_mask[i] & (group_ids != group_ids[i])):
            if (
                group_ids[j] != group_ids[i]
                and shingles.similarity(i, j) >= threshold - _EPSILON
            ):
                edges.append((doc_ids[i], doc_ids[j]))
                group_ids[group_ids == group_ids[j]] = group_ids[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"])
