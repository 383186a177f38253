"""Cluster near-duplicate embeddings using LSH, binary-code filtering and exact verification.

1. Identical vectors are deduplicated. The rest are bucketed by random-projection LSH, with enough
   hash tables for a linked pair to share a bucket. The number of sign bits needed to separate
   unlinked vectors depends on their angles, which are estimated from a sample of each label:
   anisotropic vectors need far more bits than uniformly distributed ones. Oversized buckets are
   split into tiles, and each pair of tiles forms a cell.
2. Only the compact codes from :mod:`pantrylens.llm.binary_codes` are shuffled to the cells. Their
   confidence bounds select the few candidate vectors that may have a link in each cell.
3. The candidates' embeddings are joined back, and candidate pairs are verified with exact cosine
   similarity. Each cell returns a link count and one edge per vector, never the full list of pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    nvl,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    unhex,
    when,
    xxhash64,
)

from pantrylens.llm.arrays import from_binary, matrix_to_list_array, to_binary
from pantrylens.llm.binary_codes import Quantizer
from pantrylens.llm.frames import join_with_size_hint
from pantrylens.llm.vectors import (
    vector_digest,
    is_valid_vector,
    normalize_rows,
    to_matrix,
)
from pantrylens.llm.workers import map_batches, prepare_workers
from pantrylens.operators.graph import with_component
from pantrylens.operators.relational import repartition_for_fanout, top_k_per_group
from pantrylens.sources.scratch import Workspace, materialize

# Target number of vectors per tile. A cell compares up to two tiles.
TILE_VECTORS = 1024

# Vectors sampled per label to estimate angles. They only tune the LSH plan, never decide links.
SAMPLE_VECTORS = 512

# A bucket's sign bits are packed into a single integer.
_MAX_SIGN_BITS = 62

# Per-batch limits on vectors encoded, projection signs computed, and vector components gathered
# for candidate pairs.
_ENCODE_BATCH_SIZE = 2048
_MAX_SIDES_PER_BATCH = 1 << 21
_MAX_COMPONENTS_PER_BATCH = 1 << 19

_HASH_DEPTH_SCHEMA = "space long, signs long"
_CODE_SCHEMA = (
    "original long, space long, dimension int, code binary, buckets array<long>"
)
_CANDIDATE_SCHEMA = "cell binary, original long, table int, side int"
_LINK_SCHEMA = "original long, links long, root long"


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_probability: float = 1e-6,
    tile_vectors: int = TILE_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity
    of their ``embedding`` is at least ``threshold``. There are no false positives. LSH bucketing
    and the confidence bounds each miss a linked pair with probability at most ``miss_probability``.
    ``component_id`` is the smallest id in the connected component, and that vector is ``kept``.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different dimensions are never linked. Rows that share an id
    are deduplicated to the smallest valid one, and rows with a null id are dropped. Other columns
    are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise ValueError("threshold must lie in (0, 1], and miss_probability in (0, 1)")
    prepare_workers(vectors.sparkSession)
    search = _Search(threshold, miss_probability, tile_vectors, seed)
    is_valid = col("label").isNotNull() & is_valid_vector("embedding")
    point = when(
        is_valid, struct("label", F.size("embedding").alias("dimension"), "embedding")
    )

    with Workspace() as workspace:
        rows = vectors.filter("vec_id IS NOT NULL").groupBy(col("vec_id").cast("long"))
        rows = workspace.save(rows.agg(F.min(point)).toDF("vec_id", "point"), "vectors")
        rows = _with_canonical_ids(rows, workspace)
        canonical_rows = rows.filter("vec_id = original AND point IS NOT NULL")

        codes = workspace.save(_encode(canonical_rows, search, workspace), "codes")
        cells = repartition_for_fanout(
            _cells(codes, tile_vectors, workspace), "cell"
        ).groupBy("cell")
        candidates = cells.applyInArrow(
            lambda cell: search.screen(cell), _CANDIDATE_SCHEMA
        )
        candidate_vectors = (
            workspace.save(candidates, "suspects")
            .join(codes.select("original", "dimension", "code", "buckets"), "original")
            .join(
                canonical_rows.select("original", "copies", "point.embedding"),
                "original",
            )
        )
        cell_links = repartition_for_fanout(candidate_vectors, "cell").groupBy("cell")
        cell_links = cell_links.applyInArrow(
            lambda cell: search.confirm(cell), _LINK_SCHEMA
        )
        cell_links = workspace.save(cell_links, "links")

        vertices = cell_links.groupBy("original").agg(F.sum("links").alias("links"))
        edges = cell_links.selectExpr("original AS src", "root AS dst")
        vertices = workspace.save(
            with_component(vertices, "original", edges, "component"), "linked"
        )
        result = rows.join(vertices, "original", "left").selectExpr(
            "vec_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, original) AS component_id",
        )
        return materialize(
            result.withColumn("kept", expr("vec_id = component_id")), "similar"
        )


def _with_canonical_ids(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``original``, the smallest id with the same ``point``, and ``copies``, the group size."""
    digests = rows.dropna().select("vec_id", vector_digest("point").alias("digest"))
    groups = digests.groupBy("digest").agg(F.min("vec_id"), count("*"))
    groups = workspace.save(
        groups.toDF("digest", "original", "copies").filter("copies > 1"), "equal"
    )
    duplicates = workspace.save(digests.join(groups, "digest").drop("digest"), "copies")
    return join_with_size_hint(rows, duplicates, "left", numbers=2).withColumns(
        {"original": nvl("original", "vec_id"), "copies": nvl("copies", lit(1))}
    )


def _encode(
    canonical_rows: DataFrame, search: "_Search", workspace: Workspace
) -> DataFrame:
    """Compute each vector's binary code and LSH buckets.

    A ``space`` is a (label, dimension) group, identified by its smallest vector id.
    """
    points = canonical_rows.select("original", "point.*")
    spaces = points.groupBy("label", "dimension").agg(F.min("original"), count("*"))
    spaces = workspace.save(
        spaces.toDF("label", "dimension", "space", "size"), "spaces"
    )
    points = points.join(spaces, ["label", "dimension"]).drop("label")

    large_space_points = points.filter(col("size") > search.tile_vectors)
    samples = top_k_per_group(
        large_space_points, ["space"], [xxhash64("original")], SAMPLE_VECTORS
    )
    depths = samples.groupBy("space").applyInArrow(
        lambda rows: search.depth(rows), _HASH_DEPTH_SCHEMA
    )
    points = points.join(workspace.save(depths, "depths"), "space", "left").fillna(
        {"signs": 0}
    )
    return map_batches(points.drop("size"), search.encode, _CODE_SCHEMA)


def _cells(codes: DataFrame, tile_vectors: int, workspace: Workspace) -> DataFrame:
    """Assign codes to cells. ``side`` is -1 or 1 in a two-tile cell and 0 in a single-tile cell."""
    bucket_key = ["space", "table", "bucket"]
    members = codes.select("*", posexplode("buckets").alias("table", "bucket")).drop(
        "buckets"
    )
    tile_counts = members.groupBy(*bucket_key).agg(
        ceil(count("*") / tile_vectors).alias("tiles")
    )
    oversized_buckets = workspace.save(tile_counts.filter("tiles > 1"), "crowded")
    cell_key = [*bucket_key, least("tile", "partner"), greatest("tile", "partner")]
    return (
        members.join(oversized_buckets, bucket_key, "left")
        .fillna({"tiles": 1})
        .withColumn("tile", pmod(xxhash64("original"), "tiles"))
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .select(
            unhex(md5(concat_ws(" ", *cell_key))).alias("cell"),
            "original",
            "table",
            signum(col("tile") - col("partner")).cast("int").alias("side"),
            "dimension",
            "code",
        )
    )


@dataclass(frozen=True)
class _Search:
    """Similarity search parameters and the NumPy steps that run on the executors."""

    threshold: float
    miss_probability: float
    tile_vectors: int
    seed: int

    def tables(self, signs: int) -> int:
        """Return the number of hash tables needed for a pair at the threshold to collide in one."""
        p_miss = 1 - (1 - math.acos(self.threshold) / math.pi) ** signs
        return (
            math.ceil(math.log(self.miss_probability) / math.log(p_miss))
            if p_miss
            else 1
        )

    def signs(self, unit_vectors: np.ndarray, size: int) -> int:
        """Return the cheapest sign-bit count for ``size`` vectors distributed like ``unit_vectors``.

        Per vector, each table costs one shuffle, modelled as one tile's worth of comparisons, plus
        one comparison per collision. The result is never below the number of bits that uniformly
        distributed vectors need.
        """
        cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        p_bit_match = 1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi
        p_bit_match, pair_counts = np.unique(p_bit_match.round(3), return_counts=True)
        min_signs = max(math.ceil(math.log2(size / self.tile_vectors)), 0)

        def estimate_cost(signs: int) -> float:
            collisions = size * np.average(p_bit_match**signs, weights=pair_counts)
            return self.tables(signs) * (self.tile_vectors + collisions)

        return min(range(min_signs, _MAX_SIGN_BITS + 1), key=estimate_cost)

    def depth(self, sample: pa.Table) -> pa.Table:
        """Choose the number of sign bits for a space from a sample of its vectors."""
        signs = self.signs(
            normalize_rows(to_matrix(sample["embedding"])), sample["size"][0].as_py()
        )
        return pa.table({"space": sample["space"][:1], "signs": [signs]})

    def buckets(self, unit_vectors: np.ndarray, signs: int) -> np.ndarray:
        """Return each unit vector's bucket id in every hash table."""
        tables = self.tables(signs)
        sign_bits = (
            unit_vectors
            @ _generate_projections(self.seed, unit_vectors.shape[1], signs, tables)
            > 0
        )
        return sign_bits.reshape(len(unit_vectors), tables, signs) @ (
            1 << np.arange(signs)
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [batch["dimension"].to_numpy(), batch["signs"].to_numpy()]
            )
            for shape in np.unique(shapes, axis=0):
                group = batch.filter((shapes == shape).all(axis=1))
                for start in range(0, len(group), _ENCODE_BATCH_SIZE):
                    yield self._encode(
                        group.slice(start, _ENCODE_BATCH_SIZE), *shape.tolist()
                    )

    def screen(self, cell: pa.Table) -> pa.Table:
        """Return the rows of the cell that belong to at least one candidate pair."""
        is_candidate = (
            np.bincount(np.concatenate(self._open_pairs(cell)), minlength=len(cell)) > 0
        )
        return cell.select(["cell", "original", "table", "side"]).filter(is_candidate)

    def confirm(self, cell: pa.Table) -> pa.Table:
        """Verify candidate pairs and return each linked row's link count and root in the cell.

        Link counts include the exact duplicates of each neighbour.
        """
        src, dst = self._open_pairs(cell)
        buckets = (
            cell["buckets"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
        )
        # Count each pair only in the first hash table where it collides.
        for earlier_buckets in buckets.T[: cell["table"][0].as_py()]:
            no_collision = earlier_buckets[src] != earlier_buckets[dst]
            src, dst = src[no_collision], dst[no_collision]

        unit_vectors = normalize_rows(to_matrix(cell["embedding"]))
        is_linked = np.zeros(len(src), bool)
        batch_size = max(_MAX_COMPONENTS_PER_BATCH // unit_vectors.shape[1], 1)
        for start in range(0, len(src), batch_size):
            batch = slice(start, start + batch_size)
            cosines = np.einsum(
                "ij,ij->i", unit_vectors[src[batch]], unit_vectors[dst[batch]]
            )
            is_linked[batch] = cosines >= self.threshold
        src, dst = np.append(src[is_linked], dst[is_linked]), np.append(
            dst[is_linked], src[is_linked]
        )

        ids = cell["original"].to_numpy()
        link_counts = np.bincount(
            src, cell["copies"].to_numpy()[dst], len(cell)
        ).astype(np.int64)
        result = pa.table(
            {
                "original": ids,
                "links": link_counts,
                "root": _find_connected_components(ids, src, dst),
            }
        )
        return result.filter(link_counts > 0)

    def _encode(
        self, rows: pa.RecordBatch, dimension: int, signs: int
    ) -> pa.RecordBatch:
        unit_vectors = normalize_rows(to_matrix(rows["embedding"]))
        codes = Quantizer(dimension, self.seed).encode(unit_vectors)
        chunks = np.array_split(
            unit_vectors,
            1 + len(unit_vectors) * signs * self.tables(signs) // _MAX_SIDES_PER_BATCH,
        )
        buckets = np.vstack([self.buckets(chunk, signs) for chunk in chunks])
        return (
            rows.select(["original", "space", "dimension"])
            .append_column("code", to_binary(codes, np.arange(len(codes) + 1)))
            .append_column("buckets", matrix_to_list_array(buckets))
        )

    def _open_pairs(self, cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of the distinct pairs that the confidence bounds cannot rule out."""
        quantizer = Quantizer(cell["dimension"][0].as_py(), self.seed)
        codes, _ = from_binary(cell["code"], quantizer.record)
        ids = cell["original"].to_numpy()
        side = cell["side"].to_numpy()
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        confidence = math.sqrt(-2 * math.log(self.miss_probability))
        is_candidate = quantizer.may_reach(
            codes[left], codes[right], self.threshold, confidence
        )
        if not side.any():
            is_candidate &= ids[:, None] < ids
        left_idx, right_idx = np.nonzero(is_candidate)
        return left[left_idx], right[right_idx]


@lru_cache(maxsize=1)
def _generate_projections(
    seed: int, dimension: int, signs: int, tables: int
) -> np.ndarray:
    rng = np.random.default_rng([seed, dimension, signs])
    return rng.standard_normal((dimension, tables * signs))


def _find_connected_components(
    ids: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's connected component.

    ``one`` and ``other`` hold the row indices of edge endpoints, with each edge in both directions.
    """
    while True:
        next_ids = ids.copy()
        np.minimum.at(next_ids, one, ids[other])
        if np.array_equal(next_ids, ids):
            return ids
        ids = next_ids
