"""Approximate nearest neighbour search by Euclidean distance, using multi-probe cross-polytope LSH.

Every vector is indexed in every hash table. A query probes the most likely buckets of each table,
and the candidates found are reranked by exact distance. The number of probes required depends on
the data, so it is calibrated against brute-force results for a sample of the queries.

Each table searched costs one shuffle of the vectors, and more probes can compensate for fewer
tables. Probes are therefore calibrated for every table count, and the cheapest combination is used.

The buckets of a table are hash-partitioned into cells of bounded size, and oversized cells are
salted. Identical queries are deduplicated. Queries are shuffled to the cells they probe and salted
in hot cells, so neither side is broadcast and group sizes stay bounded under skew on either side.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pantrylens.llm.arrays import to_list_array, matrix_to_list_array, run_bounds, mix64
from pantrylens.llm.cross_polytope import CrossPolytopeHasher
from pantrylens.llm.frames import join_with_size_hint
from pantrylens.llm.reranking import find_nearest_in_blocks
from pantrylens.llm.vectors import vector_digest, is_valid_vector, to_matrix
from pantrylens.llm.workers import prepare_workers
from pantrylens.operators.relational import repartition_for_fanout, top_k_per_group
from pantrylens.sources.scratch import Workspace, materialize

# Minimum average vectors per bucket, and target vector components per cell. The latter is also the
# approximate limit for each salted group of a cell's queries.
VECTORS_PER_BUCKET = 32
CELL_COMPONENTS = 1 << 19

# Hashing batch limits: vectors times probes, and vectors.
_PROBE_BATCH_SIZE = 1 << 16
_HASH_BATCH_SIZE = 1024

# Estimated cost of shuffling one vector, in distance computations.
SHUFFLE_COST = 64

# Probes per table in the first calibration round.
_INITIAL_PROBES = 64

_BUCKET_ASSIGNMENT_SCHEMA = "buckets array<long>, cells array<long>"
_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


class ProbeConfig(NamedTuple):
    """The number of ``tables`` to search, the ``probes`` per table, and the measured ``recall``."""

    tables: int
    probes: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index of valid ``vectors``, each stored once with its per-table ``buckets`` and ``cells``."""

    vectors: DataFrame
    hasher: CrossPolytopeHasher
    size: int
    cells: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        tables: int | None = None,
        fit_sample: int = 4096,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Index every ``embedding`` under its ``vec_id``.

        There are 8 ``tables`` by default, and two more for each doubling from 65,536 vectors on.
        Only the centre and radius of the data are estimated from a sample of ``fit_sample`` vectors.
        Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
        component. The remaining vectors must have the same dimension. Duplicate ids are resolved
        by keeping the smallest valid vector. Other columns are ignored.
        """
        prepare_workers(vectors.sparkSession)
        rows = _filter_valid_vectors(vectors)
        dimension_counts = _count_by_dimension(rows)
        if len(dimension_counts) > 1:
            raise ValueError(
                f"An index holds vectors of one length, not of {sorted(dimension_counts)}"
            )
        dimension, size = next(iter(dimension_counts.items()), (1, 0))

        sample = (
            rows.orderBy(xxhash64("vec_id"), "embedding").limit(fit_sample).toArrow()
        )
        points = to_matrix(sample["embedding"]) if size else np.zeros((1, dimension))
        centre = np.median(points, axis=0)
        radius = float(np.median(np.linalg.norm(points - centre, axis=1))) or 1.0
        bits = max((size // VECTORS_PER_BUCKET).bit_length() - 1, 0)
        hasher = CrossPolytopeHasher(
            centre, radius, bits, tables or max(2 * bits - 12, 8), seed
        )
        num_cells = max(math.ceil(size * dimension / CELL_COMPONENTS), 1)

        def assign_buckets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _parts(batches, _HASH_BATCH_SIZE):
                buckets = hasher.buckets(to_matrix(chunk["embedding"]))
                assignments = [
                    matrix_to_list_array(buckets),
                    matrix_to_list_array(_bucket_to_cell(buckets, num_cells)),
                ]
                yield pa.record_batch([*chunk.columns, *assignments], schema.names)

        rows = _deduplicate_by_id(rows)
        schema = StructType(
            [*rows.schema, *StructType.fromDDL(_BUCKET_ASSIGNMENT_SCHEMA)]
        )
        indexed = materialize(rows.mapInArrow(assign_buckets, schema), "index")
        return cls(indexed, hasher, indexed.count(), num_cells)

    @property
    def entries(self) -> DataFrame:
        """One row per vector and ``table``, with its ``bucket`` and ``cell`` in that table."""
        assignments = F.slice(arrays_zip("buckets", "cells"), 1, self.hasher.tables)
        rows = self.vectors.select("*", posexplode(assignments).alias("table", "home"))
        return rows.selectExpr(
            "vec_id",
            "embedding",
            "bigint(table)",
            "home.cells AS cell",
            "home.buckets AS bucket",
        )

    def first_tables(self, tables: int) -> "NeighbourIndex":
        """Return the index restricted to its first ``tables`` hash tables."""
        if not 1 <= tables <= self.hasher.tables:
            raise ValueError(f"tables must lie between 1 and {self.hasher.tables}")
        return replace(self, hasher=replace(self.hasher, tables=tables))

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample: int = 200
    ) -> list[ProbeConfig]:
        """Return the fewest probes that reach ``recall`` for each table count, in ascending order.

        Ground truth is a brute-force search of all vectors for ``sample`` of the queries. A table
        count may be omitted if it needs more probes per table than the full index needs in total.
        """
        sampled_queries = (
            self._queries(queries).orderBy(xxhash64("vec_id")).limit(sample).toArrow()
        )
        default_configs = [
            ProbeConfig(table + 1, 1, 1.0) for table in range(self.hasher.tables)
        ]
        if not len(sampled_queries):
            return default_configs
        sampled_queries = sampled_queries.sort_by("vec_id")
        ground_truth = broadcast(
            self.exact_neighbours(sampled_queries, k).select("query_id", "vec_id")
        )
        neighbours = (
            self.vectors.join(ground_truth, "vec_id")
            .select("query_id", "buckets")
            .toArrow()
        )
        if not len(neighbours):
            return default_configs
        query_matrix = to_matrix(sampled_queries["embedding"])
        buckets = (
            pc.list_flatten(neighbours["buckets"])
            .to_numpy()
            .reshape(len(neighbours), -1)
        )
        query_indices = np.searchsorted(
            sampled_queries["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
        )

        max_probes, next_max_probes = 0, _INITIAL_PROBES
        while max_probes < next_max_probes:
            max_probes = next_max_probes
            required_probes = _count_required_probes(
                self.hasher, query_matrix, query_indices, buckets, max_probes
            )
            probes_at_recall = np.sort(required_probes, axis=0)[
                math.ceil(recall * len(required_probes) - 1e-9) - 1
            ]
            next_max_probes = (
                int(probes_at_recall[-1]) * self.hasher.tables
                if probes_at_recall[-1] < np.inf
                else 8 * max_probes
            )
        return [
            ProbeConfig(
                table + 1,
                int(probes),
                float(np.mean(required_probes[:, table] <= probes)),
            )
            for table, probes in enumerate(probes_at_recall)
            if probes < np.inf
        ]

    def cost(self, config: ProbeConfig, queries: int) -> float:
        """Estimate the search cost in distance computations, assuming uniform bucket sizes."""
        shuffled_rows = self.size + queries * min(config.probes, self.cells)
        comparisons = queries * config.probes * self.size / 2**self.hasher.bits
        return config.tables * (SHUFFLE_COST * shuffled_rows + comparisons)

    def exact_neighbours(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact neighbours of a small query set by scanning all vectors in blocks."""
        query_ids = queries["vec_id"].to_numpy()
        query_matrix = to_matrix(queries["embedding"])

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _parts(batches, 4 * _HASH_BATCH_SIZE):
                ids = chunk["vec_id"].to_numpy()
                points = to_matrix(chunk["embedding"])
                all_pairs = [(np.arange(len(query_matrix)), np.arange(len(ids)))]
                yield find_nearest_in_blocks(
                    query_ids, query_matrix, ids, points, all_pairs, k + 1
                )

        pairs = self.vectors.select("vec_id", "embedding").mapInArrow(
            scan, _PAIR_SCHEMA
        )
        return _rank_top_k(pairs.filter("query_id != vec_id"), k)

    def contenders(self, k: int, workspace: Workspace) -> "NeighbourIndex":
        """Return the index without duplicate vectors that cannot be in any query's top ``k``.

        Ties go to the smaller id and a query excludes only itself, so only the first ``k + 1``
        identical vectors can affect a result. This caps the cost of heavily duplicated vectors.
        """
        rows = self.vectors.withColumn("content", xxhash64("embedding"))
        frequent_hashes = rows.groupBy("content").count().filter(col("count") > k + 1)
        frequent_hashes = workspace.save(frequent_hashes.select("content"), "crowds")
        if frequent_hashes.isEmpty():
            return self
        duplicates = join_with_size_hint(rows, frequent_hashes, "semi")
        retained = workspace.save(
            top_k_per_group(duplicates, ["embedding"], ["vec_id"], k + 1), "copies"
        )
        rows = join_with_size_hint(rows, frequent_hashes, "anti").unionByName(retained)
        return replace(self, vectors=rows.drop("content"))

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's approximate top ``k``.

        Each distinct query vector is searched once for ``k + 1`` neighbours, and self-matches are
        removed afterwards. A query with too few candidates falls back to a full scan.
        """
        with Workspace() as workspace:
            queries = workspace.save(self._queries(queries), "queries")
            queries = queries.withColumn("digest", vector_digest("embedding"))
            first_query = F.min(struct("vec_id", "embedding")).alias("first")
            distinct_queries = (
                queries.groupBy("digest").agg(first_query).select("digest", "first.*")
            )
            distinct_queries = workspace.save(distinct_queries, "different")
            neighbours = self.contenders(k, workspace)._answer(
                distinct_queries, k + 1, probes, workspace
            )

            representatives = distinct_queries.selectExpr("digest", "vec_id AS speaker")
            query_mapping = queries.selectExpr("vec_id AS query_id", "digest").join(
                representatives, "digest"
            )
            pairs = query_mapping.join(
                neighbours.withColumnRenamed("query_id", "speaker"), "speaker"
            )
            return materialize(
                _rank_top_k(pairs.filter("query_id != vec_id"), k), "neighbours"
            )

    def _answer(
        self, queries: DataFrame, k: int, probes: int, workspace: Workspace
    ) -> DataFrame:
        """Return the ``k`` nearest vectors for each query, including self-matches."""
        queries = queries.select("vec_id", "embedding")
        load_factor = count("*") * len(self.hasher.centre) / (2 * CELL_COMPONENTS)
        cell_splits = self.entries.groupBy("table", "cell").agg(
            ceil(load_factor).alias("parts")
        )
        cell_splits = workspace.save(cell_splits, "cells")
        neighbours = self._visit(
            self._probe(queries, probes), cell_splits, k, workspace
        )
        neighbours = workspace.save(neighbours, "found")

        complete_ids = neighbours.filter(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        incomplete_queries = workspace.save(
            queries.join(complete_ids, "vec_id", "left_anti"), "short"
        )
        if incomplete_queries.isEmpty():
            return neighbours
        full_scan_lookups = incomplete_queries.selectExpr(
            "vec_id AS query_id",
            "embedding",
            "0L AS table",
            f"explode(sequence(0L, {self.cells - 1:d}L)) AS cell",
            "CAST(NULL AS array<long>) AS buckets",
        )
        return _rank_top_k(
            neighbours.unionByName(
                self._visit(full_scan_lookups, cell_splits, k, workspace)
            ),
            k,
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        matches_dimension = F.size("embedding") == len(self.hasher.centre)
        return _deduplicate_by_id(
            _filter_valid_vectors(queries).filter(matches_dimension)
        )

    def _probe(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return one row per query, table and cell, with the buckets to probe in that cell."""
        hasher, num_cells = self.hasher, self.cells

        def generate_probes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _parts(
                batches, min(max(_PROBE_BATCH_SIZE // probes, 1), _HASH_BATCH_SIZE)
            ):
                buckets = hasher.probes(to_matrix(chunk["embedding"]), probes)
                query_table_keys = np.arange(len(chunk) * hasher.tables).reshape(
                    -1, hasher.tables, 1
                )
                lookup_keys = (
                    query_table_keys * num_cells + _bucket_to_cell(buckets, num_cells)
                ).ravel()
                order = np.argsort(lookup_keys)
                bounds = run_bounds(lookup_keys[order])
                query_table_key, cell = np.divmod(
                    lookup_keys[order[bounds[:-1]]], num_cells
                )
                query_indices, table = np.divmod(query_table_key, hasher.tables)
                probed_buckets = to_list_array(buckets.flat[order], bounds)
                yield pa.record_batch(
                    [*chunk.take(query_indices).columns, table, cell, probed_buckets],
                    ["query_id", "embedding", "table", "cell", "buckets"],
                )

        vector_type = queries.schema["embedding"].dataType.simpleString()
        schema = f"query_id long, embedding {vector_type}, table long, cell long, buckets array<long>"
        return queries.mapInArrow(generate_probes, schema)

    def _meetings(
        self, lookups: DataFrame, cell_splits: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Salt each cell's queries (``party``) and entries (``part``), replicating to cover all pairs."""
        cell_keys = ["table", "cell"]
        lookups = workspace.save(lookups, "visits")
        num_query_salts = ceil(
            count("*") * len(self.hasher.centre) / CELL_COMPONENTS
        ).alias("parties")
        salt_counts = workspace.save(
            lookups.groupBy(*cell_keys)
            .agg(num_query_salts)
            .join(cell_splits, cell_keys),
            "shapes",
        )
        salted_queries = lookups.join(salt_counts, cell_keys).selectExpr(
            *lookups.columns,
            "pmod(xxhash64(query_id), parties) AS party",
            "explode(sequence(0, parts - 1)) AS part",
        )
        salted_entries = self.entries.join(salt_counts, cell_keys).selectExpr(
            *self.entries.columns,
            "pmod(xxhash64(vec_id), parts) AS part",
            "explode(sequence(0, parties - 1)) AS party",
        )
        return salted_queries, salted_entries

    def _visit(
        self, lookups: DataFrame, cell_splits: DataFrame, k: int, workspace: Workspace
    ) -> DataFrame:
        """Cogroup queries and index entries by salted cell, and rank each query's candidates."""
        group_keys = ["table", "cell", "part", "party"]

        def rerank(cell_queries: pa.Table, cell_entries: pa.Table) -> pa.Table:
            return _rerank(cell_queries, cell_entries, k)

        sides = self._meetings(lookups, cell_splits, workspace)
        sides = [
            repartition_for_fanout(side.toDF(*side.columns), *group_keys).groupBy(
                *group_keys
            )
            for side in sides
        ]
        return _rank_top_k(
            sides[0].cogroup(sides[1]).applyInArrow(rerank, _PAIR_SCHEMA), k
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    **options: int,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact distance (``score``) per neighbour.

    Each vector dimension is handled separately: a :class:`NeighbourIndex` is built with
    ``options``, calibrated to ``recall`` and searched with the queries of that dimension.
    Both inputs have ``vec_id`` and ``embedding``, and follow the index's rules for invalid and
    duplicate rows. A query never matches the vector with its own id, and ties go to the smaller id.
    If fewer than ``k`` other vectors have its dimension, all are returned. Empty input returns no
    rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall must lie in (0, 1]")
    inputs = [_filter_valid_vectors(vectors), _filter_valid_vectors(queries)]
    vector_counts, query_counts = map(_count_by_dimension, inputs)
    results = []
    with Workspace() as workspace:
        if len(vector_counts | query_counts) > 1:
            # Deduplicate first so an id with vectors of several dimensions is ranked in only one.
            inputs = [
                workspace.save(_deduplicate_by_id(rows), "vectors") for rows in inputs
            ]
            vector_counts, query_counts = map(_count_by_dimension, inputs)
        for dimension in sorted(vector_counts.keys() & query_counts.keys()):
            index_vectors, query_vectors = (
                rows.filter(F.size("embedding") == dimension) for rows in inputs
            )
            index = NeighbourIndex.build(index_vectors, **options)
            configs = index.calibrate(query_vectors, k, recall)
            best_config = min(
                configs, key=partial(index.cost, queries=query_counts[dimension])
            )
            results.append(
                index.first_tables(best_config.tables).search(
                    query_vectors, k, best_config.probes
                )
            )
    if not results:
        return vectors.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA)
    return reduce(DataFrame.unionByName, results)


def _count_by_dimension(rows: DataFrame) -> dict[int, int]:
    """Return the number of vectors of each dimension."""
    return dict(rows.groupBy(F.size("embedding")).count().collect())


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_valid_vector("embedding")
    )
    return valid_vectors.select(col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest distinct vectors for each query.

    Duplicate pairs from different tables share a dense rank, so each task can apply the top-k limit
    before the shuffle, and deduplication happens afterwards.
    """
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _count_required_probes(
    hasher: CrossPolytopeHasher,
    query_matrix: np.ndarray,
    query_indices: np.ndarray,
    buckets: np.ndarray,
    max_probes: int,
) -> np.ndarray:
    """Return the probes needed to retrieve each true neighbour, for each table count.

    ``query_indices`` and ``buckets`` give each neighbour's query and bucket assignments. The result
    is infinite where the neighbour is not found within ``max_probes``.
    """
    required_probes = np.full((len(query_indices), hasher.tables), np.inf)
    batch_size = max(_PROBE_BATCH_SIZE // max_probes, 1)
    for start in range(0, len(query_matrix), batch_size):
        batch_rows = np.flatnonzero(
            (query_indices >= start) & (query_indices < start + batch_size)
        )
        probed_buckets = hasher.probes(
            query_matrix[start : start + batch_size], max_probes
        )
        hits = (
            probed_buckets[query_indices[batch_rows] - start]
            == buckets[batch_rows, : hasher.tables, None]
        )
        required_probes[batch_rows] = np.where(
            hits.any(axis=2), hits.argmax(axis=2) + 1, np.inf
        )
    return np.minimum.accumulate(required_probes, axis=1)


def _bucket_to_cell(buckets: np.ndarray, num_cells: int) -> np.ndarray:
    return (mix64(buckets.astype(np.uint64)) % num_cells).astype(np.int64)


def _parts(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def _rerank(cell_queries: pa.Table, cell_entries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries in its ``buckets``, or among all entries if null."""
    if not len(cell_queries) or not len(cell_entries):
        empty_ids = np.zeros(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.zeros(0)}
        )
    cell_entries = cell_entries.sort_by("bucket")
    bounds = run_bounds(cell_entries["bucket"].to_numpy())
    bucket_ids = cell_entries["bucket"].to_numpy()[bounds[:-1]]

    bucket_lists = cell_queries["buckets"].combine_chunks()
    probed_buckets = pc.list_flatten(bucket_lists).to_numpy()
    full_scan_indices = np.flatnonzero(bucket_lists.is_null())
    order = np.argsort(probed_buckets)
    query_indices = pc.list_parent_indices(bucket_lists).to_numpy()[order]
    starts, ends = (
        np.searchsorted(probed_buckets[order], bucket_ids, side)
        for side in ("left", "right")
    )
    blocks = (
        (
            np.append(query_indices[start:end], full_scan_indices),
            np.arange(*bounds[bucket : bucket + 2]),
        )
        for bucket, (start, end) in enumerate(zip(starts, ends))
    )
    queries = cell_queries["query_id"].to_numpy(), to_matrix(cell_queries["embedding"])
    points = cell_entries["vec_id"].to_numpy(), to_matrix(cell_entries["embedding"])
    return pa.table(find_nearest_in_blocks(*queries, *points, blocks, k))
