"""Cross-document substring deduplication using fixed-block anchors.

A duplicate of ``window`` words always covers one of the earlier document's non-overlapping blocks
of half that length, so only those blocks are indexed:

1. Every rolling window of block length probes the index. A block seen more than once is a hit.
2. Each hit is extended left and right to every ``window``-word range that contains it. These
   extensions are matched by fingerprint to find the first document containing each one.
3. Extensions found in an earlier document are merged into maximal spans and removed.

Documents are partitioned into chunks and hashes into buckets, both of bounded size. A chunk sends
each distinct hash once, via :mod:`pantrylens.llm.parcels`. Even a passage shared by a third of all
documents therefore costs one entry per chunk, and occurrences are never joined pairwise.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pantrylens.llm.arrays import (
    MIX_MULTIPLIER_1,
    MIX_MULTIPLIER_2,
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    run_bounds,
    mix64,
    sum_rows,
)
from pantrylens.llm.frames import ROW_BYTES, columns_except
from pantrylens.llm.parcels import (
    MAX_DIRECT_RECEIVERS,
    ShuffleRoute,
    compute_relay_group_size,
    group_by_index,
)
from pantrylens.llm.words import Words, window_hashes, remove_spans
from pantrylens.llm.workers import prepare_workers, release_memory_after
from pantrylens.operators.relational import total
from pantrylens.session import shuffle_partitions
from pantrylens.sources.scratch import materialize

# Target bytes of input text per chunk and per hash bucket.
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20

_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    chunk_bytes: int = CHUNK_BYTES,
    direct_buckets: int = MAX_DIRECT_RECEIVERS,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns every row with its remaining ``text``, its original ``n_words``, ``n_removed``, and the
    removed ``spans`` as 0-based, end-exclusive word positions. Words are compared without
    normalization and always against the original input. Retained text keeps its whitespace.

    Null, empty and short texts are returned unchanged, as are rows with a null id, which are
    excluded from matching. Passages repeated only within a document, or among rows with the same
    id, are kept. All duplicate rows are returned. Other columns are passed through unless their
    names collide with the result columns. Long texts are searched in full, and empty input gives
    empty output.

    With more than ``direct_buckets`` buckets (by default, above 256 GB of text), hashes are shuffled
    through relays. Neither this nor ``chunk_bytes`` affects the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    result_cols = StructType.fromDDL(_RESULT_SCHEMA).names
    rows = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        struct(*columns_except(docs, result_cols)).alias("rest"),
    )
    total_bytes, distinct_bytes, max_duplicate_bytes = _compute_size_stats(rows)
    if max_duplicate_bytes <= chunk_bytes:
        return _clean(rows, total_bytes, window, chunk_bytes, direct_buckets).select(
            "rest.*", *result_cols
        )

    # Rows with the same id and text hash to the same chunk and would make it oversized, so clean
    # each distinct row once and join the results back.
    digest = unhex(sha2(to_json(struct("doc_id", "text")), 256))
    distinct_df = rows.select("doc_id", "text").distinct().withColumn("rest", digest)
    distinct_df = materialize(distinct_df, "texts")
    cleaned_df = _clean(
        distinct_df, distinct_bytes, window, chunk_bytes, direct_buckets
    )
    results_df = cleaned_df.withColumnRenamed("rest", "digest")
    keyed_df = rows.select("rest", digest.alias("digest"))
    return keyed_df.join(results_df, "digest").select("rest.*", *result_cols)


def _compute_size_stats(rows: DataFrame) -> tuple[int, int, int]:
    """Return total bytes, distinct-row bytes, and the most bytes added by one row's duplicates."""
    size = zeroifnull(octet_length("text")).cast("long") + ROW_BYTES
    counts_df = rows.groupBy(_row_hash(), size.alias("size")).count()
    size, count = col("size"), col("count")
    max_duplicate_bytes = zeroifnull(F.max(size * (count - 1)))
    return counts_df.agg(total(size * count), total(size), max_duplicate_bytes).first()


def _row_hash() -> Column:
    return xxhash64("doc_id", "text")


def _clean(
    rows: DataFrame, size: int, window: int, chunk_bytes: int, direct_buckets: int
) -> DataFrame:
    """Remove duplicate passages from rows of ``doc_id``, ``text`` and ``rest``.

    Returns ``rest`` and the result columns.
    """
    prepare_workers(rows.sparkSession)
    n_partitions = shuffle_partitions(rows.sparkSession)
    n_chunks = math.ceil(max(size, 1) / chunk_bytes / n_partitions) * n_partitions
    n_buckets = math.ceil(max(size, 1) / BUCKET_BYTES / n_partitions) * n_partitions
    search = _Search(
        window, n_buckets, compute_relay_group_size(n_buckets, direct_buckets)
    )
    rows = rows.select(pmod(_row_hash(), lit(n_chunks)).cast("int").alias("chunk"), "*")

    def group_by_chunk() -> GroupedData:
        # All three consumers reuse the same exchange, so Spark shuffles the texts only once.
        return group_by_index(rows.toDF(*rows.columns), "chunk")

    def map_groups(groups: GroupedData, func: Callable, schema: str) -> DataFrame:
        return groups.applyInArrow(
            lambda group: release_memory_after(func(group)), schema
        )

    def map_chunks(
        grouped_messages: GroupedData, func: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = group_by_chunk().cogroup(grouped_messages)
        return cogrouped.applyInArrow(
            lambda texts, messages: release_memory_after(func(texts, messages)), schema
        )

    probes = map_groups(group_by_chunk(), search.list_probes, search.probes.schema)
    hits = map_groups(
        search.probes.deliver(probes), search.probe_index, search.hits.schema
    )
    extensions = map_chunks(
        search.hits.deliver(hits), search.extend, search.extensions.schema
    )
    duplicates = map_groups(
        search.extensions.deliver(extensions),
        search.match_extensions,
        search.repeats.schema,
    )
    schema = StructType([rows.schema["rest"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return map_chunks(search.repeats.deliver(duplicates), search.cut, schema)


class _Chunk:
    """The words of a chunk's documents, concatenated in ascending ``doc_id`` order."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by("doc_id")
        self.texts = self.rows["text"].combine_chunks()
        words = Words.of(self.texts)
        self.bounds = words.bounds
        self.hashes = words.hashes()
        self.row = offsets_to_row_indices(words.bounds)
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()
        is_eligible = self.rows["doc_id"].is_valid().to_numpy() & (
            words.lengths >= window
        )
        ends = np.where(is_eligible, self.bounds[1:], 0)
        self.words_ahead = ends[self.row] - np.arange(len(self.row))


class _Search:
    """The five search steps, which alternate between chunks and buckets, and their shuffle routes.

    An anchor is identified by its bucket and a 32-bit key; a hash collision only costs an extra
    extension. An extension is identified by its bucket and a 64-bit fingerprint.
    """

    def __init__(self, window: int, buckets: int, relay_group_size: int):
        self.window = window
        self.block = (window + 1) // 2
        self.buckets = buckets
        self.probes = ShuffleRoute(("<u4", "?", "?"), relay_group_size)
        self.hits = ShuffleRoute(("<u4",), relay_group_size)
        self.extensions = ShuffleRoute(("<u8", "<i8", "?"), relay_group_size)
        self.repeats = ShuffleRoute(("<u8", "<i8"), relay_group_size)

    def list_probes(self, rows: pa.Table) -> pa.Table:
        """Emit each distinct anchor, whether it is a block, and whether it repeats in the chunk."""
        chunk = _Chunk(rows, self.window)
        positions, anchors = self._anchors(chunk)
        is_block = (positions - chunk.bounds[chunk.row[positions]]) % self.block == 0
        flagged_anchors = np.sort(anchors << 1 | is_block)
        runs = run_bounds(flagged_anchors >> 1)
        last_in_run = flagged_anchors[runs[1:] - 1]
        columns = [last_in_run >> 1, last_in_run & 1, np.diff(runs) > 1]
        return self.probes.pack(rows["chunk"][0].as_py(), last_in_run >> 33, columns)

    def probe_index(self, messages: pa.Table) -> pa.Table:
        """Send each chunk its anchors that match an indexed block and occur more than once."""
        chunk_ids, (keys, is_block, is_repeated) = self.probes.unpack(messages)
        block_idx = _find_first_indices(keys, keys[is_block])
        matched = np.flatnonzero(block_idx >= 0)
        occurrences = np.bincount(block_idx[matched], 1 + is_repeated[matched])
        hits = matched[occurrences[block_idx[matched]] > 1]
        return self.hits.pack(
            messages["receiver"][0].as_py(), chunk_ids[hits], [keys[hits]]
        )

    def extend(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit each distinct window around a hit, its first document, and whether others share it."""
        chunk = _Chunk(rows, self.window)
        bucket_ids, (keys,) = self.hits.unpack(messages)
        positions, anchors = self._anchors(chunk)
        hits = positions[
            _find_first_indices(anchors, bucket_ids.astype(np.uint64) << 32 | keys) >= 0
        ]
        max_shift = self.window - self.block
        is_candidate = _build_coverage_mask(
            np.maximum(hits - max_shift, 0), hits + 1, len(chunk.row)
        )
        starts = np.flatnonzero(is_candidate & (chunk.words_ahead >= self.window))

        fingerprints = self._fingerprints(chunk)[starts]
        order = np.argsort(fingerprints)
        runs = run_bounds(fingerprints[order])[:-1]
        first_pos = np.minimum.reduceat(starts[order], runs)
        last_pos = np.maximum.reduceat(starts[order], runs)
        first_doc = chunk.doc_ids[chunk.row[first_pos]]
        last_doc = chunk.doc_ids[chunk.row[last_pos]]
        bucket_hashes = mix64(
            window_hashes(chunk.hashes, self.window, MIX_MULTIPLIER_2)[first_pos]
        )
        columns = [fingerprints[order[runs]], first_doc, last_doc > first_doc]
        return self.extensions.pack(
            rows["chunk"][0].as_py(), bucket_hashes % self.buckets, columns
        )

    def match_extensions(self, messages: pa.Table) -> pa.Table:
        """Send each chunk the extensions it must remove, each with the first document containing it."""
        chunk_ids, (fingerprints, doc_ids, in_multiple_docs) = self.extensions.unpack(
            messages
        )
        group_idx = _find_first_indices(fingerprints, fingerprints)
        first_doc = doc_ids.copy()
        np.minimum.at(first_doc, group_idx, doc_ids)
        first_doc = first_doc[group_idx]
        is_duplicate = in_multiple_docs | (first_doc < doc_ids)
        columns = [fingerprints[is_duplicate], first_doc[is_duplicate]]
        return self.repeats.pack(
            messages["receiver"][0].as_py(), chunk_ids[is_duplicate], columns
        )

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Remove the windows that occur in an earlier document from the chunk's rows."""
        chunk = _Chunk(rows, self.window)
        _, (duplicate_fingerprints, first_doc) = self.repeats.unpack(messages)
        match_idx = _find_first_indices(
            self._fingerprints(chunk), duplicate_fingerprints
        )
        starts = np.flatnonzero((match_idx >= 0) & (chunk.words_ahead >= self.window))
        starts = starts[first_doc[match_idx[starts]] < chunk.doc_ids[chunk.row[starts]]]
        removed = np.flatnonzero(
            _build_coverage_mask(starts, starts + self.window, len(chunk.row))
        )

        # A span ends at a gap in the removed positions or at a document boundary.
        runs = run_bounds(removed - np.arange(len(removed)) + chunk.row[removed])
        span_rows = chunk.row[removed[runs[:-1]]]
        lengths = np.diff(runs)
        span_starts = removed[runs[:-1]] - chunk.bounds[span_rows]
        span_ends = span_starts + lengths
        span_bounds = lengths_to_offsets(np.bincount(span_rows, minlength=len(rows)))

        spans = pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"])
        return pa.table(
            {
                "rest": chunk.rows["rest"],
                "text": remove_spans(chunk.texts, span_starts, span_ends, span_bounds),
                "n_words": np.diff(chunk.bounds),
                "n_removed": sum_rows(lengths, span_bounds),
                "spans": to_list_array(spans, span_bounds),
            }
        )

    def _anchors(self, chunk: _Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and packed (bucket, key) of each block-length rolling window."""
        positions = np.flatnonzero(chunk.words_ahead >= self.block)
        hashes = mix64(window_hashes(chunk.hashes, self.block)[positions])
        return positions, ((hashes >> 32) * self.buckets >> 32 << 32) | (
            hashes & 0xFFFFFFFF
        )

    def _fingerprints(self, chunk: _Chunk) -> np.ndarray:
        return window_hashes(chunk.hashes, self.window, MIX_MULTIPLIER_1)


def _find_first_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def _build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions covered by any range. Ends must ascend with their starts."""
    max_ends = np.zeros(length, np.int64)
    np.maximum.at(max_ends, starts, ends)
    return np.maximum.accumulate(max_ends) > np.arange(length)
