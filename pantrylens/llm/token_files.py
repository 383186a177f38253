"""Read and write a corpus as entropy-coded token ids, in files that can be decoded in parallel.

``<path>/frequencies`` stores the frequency table shared by all blocks. ``<path>/blocks`` stores one
row per :mod:`pantrylens.llm.rans` block, with its offset in the corpus and its documents' ids and
lengths. Files, blocks and documents are sorted by ascending ``doc_id``. The container format is
uncompressed Parquet, so Spark commits the files on any store and a failed task leaves no partial
output.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from pantrylens.llm.arrays import lengths_to_offsets, from_binary, run_bounds, to_binary
from pantrylens.llm.frames import iter_slices, with_computed_columns
from pantrylens.llm.rans import RansCoder, normalize_counts
from pantrylens.llm.tokens import TOKENIZER_SLICE_BYTES, Vocabulary
from pantrylens.session import ship_package, shuffle_partitions
from pantrylens.sources.scratch import Workspace

# Approximate maximum number of tokens per file.
TOKENS_PER_FILE = 1 << 27

# Number of documents sampled to estimate file boundaries: per file, and the overall minimum.
_SAMPLES_PER_FILE = 32
_MIN_SAMPLES = 10_000

BLOCK_SCHEMA = (
    "start long, first_doc_id long, last_doc_id long,"
    " doc_ids array<long>, lengths array<long>, block binary"
)

# Blocks are large rows. Small row groups keep files splittable and limit reader memory.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_tokens: int = 1 << 20
) -> None:
    """Tokenize the ``text`` of every row and write the ids under ``path``, which must not exist.

    A block ends with the document that brings it to ``block_tokens`` tokens, so documents are never
    split. A null or empty text is stored as just the end token. Every row is written: rows with the
    same ``doc_id`` are ordered by their token bytes, and null ids sort last. Other columns are
    ignored. Empty input produces files that read back as empty.
    """
    spark = docs.sparkSession
    vocab_size = vocabulary.size
    encode = vocabulary.encoder(spark)
    staging_dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"

    def tokenize(texts: pa.Array) -> list:
        ids, bounds = encode(texts)
        return [np.diff(bounds), to_binary(ids.astype(staging_dtype), bounds)]

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    schema = "length long, ids binary"
    tokens_df = with_computed_columns(
        texts_df, "text", schema, tokenize, TOKENIZER_SLICE_BYTES
    )
    with Workspace() as workspace:
        tokens_df = workspace.save(tokens_df.drop("text"), "tokens", compression="zstd")
        frequencies = normalize_counts(
            _count_token_ids(tokens_df, staging_dtype, vocab_size)
        )
        table = pa.table(
            {"id": np.arange(vocab_size), "frequency": frequencies}
        ).filter(frequencies > 0)
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")

        partitioned_df, file_offsets = _partition_into_files(tokens_df)
        metadata_bc = spark.sparkContext.broadcast((frequencies, file_offsets))

        def encode_file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            coder = RansCoder(metadata_bc.value[0])
            offsets = metadata_bc.value[1]
            n_written = 0
            for rows in _iter_blocks(batches, block_tokens):
                ids = np.frombuffer(b"".join(row["ids"] for row in rows), staging_dtype)
                yield _build_block_record(
                    offsets[rows[0]["file"]] + n_written, rows, coder.encode(ids)
                )
                n_written += len(ids)

        blocks_df = partitioned_df.mapInArrow(encode_file, BLOCK_SCHEMA)
        blocks_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{path}/blocks")


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. ``between`` selects an inclusive ``doc_id`` range; blocks outside it are
    skipped, and decoding starts at the nearest checkpoint. A corrupt block fails the job.
    """
    ship_package(spark)
    table = spark.read.parquet(f"{path}/frequencies").toArrow()
    frequencies = np.bincount(table["id"].to_numpy(), table["frequency"].to_numpy())
    frequencies_bc = spark.sparkContext.broadcast(frequencies.astype(np.int64))

    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    start_idx, end_idx = lit(0), size("doc_ids")
    if between:
        low, high = between
        blocks_df = blocks_df.filter(
            (col("last_doc_id") >= low) & (col("first_doc_id") <= high)
        )
        start_idx = size(F.filter("doc_ids", lambda doc_id: doc_id < low))
        end_idx = size(F.filter("doc_ids", lambda doc_id: doc_id <= high))

    def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies_bc.value)
        for batch in batches:
            for i in range(len(batch)):
                (row,) = batch.slice(i, 1).to_pylist()
                bounds = lengths_to_offsets(row["lengths"])[
                    row["skipped"] : row["ended"] + 1
                ]
                ids = coder.decode(row["block"], int(bounds[0]), int(bounds[-1]))
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            row["doc_ids"][row["skipped"] : row["ended"]], "int64"
                        ),
                        "start": row["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary(ids, bounds - bounds[0]),
                    }
                )

    selected_df = blocks_df.withColumns(
        {"skipped": start_idx, "ended": end_idx}
    ).filter("skipped < ended")
    return selected_df.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_ids(
    tokens_df: DataFrame, staging_dtype: str, vocab_size: int
) -> np.ndarray:
    """Count each token id across the corpus. The collected result is bounded by ``vocab_size``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["ids"]):
                ids, _ = from_binary(batch["ids"][row_slice], staging_dtype)
                counts += np.bincount(ids, minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _partition_into_files(tokens_df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the sorted rows with one ``file`` per partition, and each file's token offset.

    The range boundaries are computed up front, so a retried task receives the same rows.
    """
    boundaries = _estimate_file_boundaries(tokens_df)
    range_key = coalesce(col("doc_id").cast("double"), lit(math.inf))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="at", outputCol="file"
    )
    bucketed_df = bucketizer.transform(tokens_df.withColumn("at", range_key))
    bucketed_df = bucketed_df.select(col("file").cast("int"), "doc_id", "length", "ids")

    lengths = np.zeros(len(boundaries) + 1, np.int64)
    for file_idx, length in bucketed_df.groupBy("file").sum("length").collect():
        lengths[file_idx] = length
    partitioned_df = bucketed_df.repartitionById(len(lengths), "file")
    return partitioned_df.sortWithinPartitions(
        asc_nulls_last("doc_id"), "ids"
    ), lengths_to_offsets(lengths)


def _estimate_file_boundaries(tokens_df: DataFrame) -> list[float]:
    """Estimate the ``doc_id`` boundaries that split the corpus into files of similar token counts.

    About one document is sampled per ``stride`` tokens, weighted by length, so the number of files
    bounds the size of the collected sample. The boundaries only affect which file holds a document.
    """
    n_tokens = tokens_df.agg(F.sum("length")).first()[0] or 1
    n_files = max(
        shuffle_partitions(tokens_df.sparkSession),
        math.ceil(n_tokens / TOKENS_PER_FILE),
    )
    stride = lit(math.ceil(n_tokens / max(n_files * _SAMPLES_PER_FILE, _MIN_SAMPLES)))
    is_sampled = isnotnull("doc_id") & (
        pmod(xxhash64("doc_id"), stride) < col("length")
    )
    weight = F.sum(greatest("length", stride)).alias("weight")
    sample = (
        tokens_df.filter(is_sampled)
        .groupBy("doc_id")
        .agg(weight)
        .toArrow()
        .sort_by("doc_id")
    )

    cumulative_weights = lengths_to_offsets(sample["weight"].to_numpy())
    split_idx = run_bounds(
        cumulative_weights[:-1] // (cumulative_weights[-1] // n_files + 1)
    )[1:-1]
    return np.unique(sample["doc_id"].to_numpy()[split_idx].astype(float)).tolist() or [
        0.0
    ]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[list[dict]]:
    rows, n_tokens = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            n_tokens += row["length"]
            if n_tokens >= block_tokens:
                yield rows
                rows, n_tokens = [], 0
    if rows:
        yield rows


def _build_block_record(start: int, rows: list[dict], block: bytes) -> pa.RecordBatch:
    doc_ids = [row["doc_id"] for row in rows]
    last_doc_id = max(
        (doc_id for doc_id in doc_ids if doc_id is not None), default=None
    )
    return pa.record_batch(
        {
            "start": pa.array([start], pa.int64()),
            "first_doc_id": pa.array([doc_ids[0]], pa.int64()),
            "last_doc_id": pa.array([last_doc_id], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": pa.array(
                [[row["length"] for row in rows]], pa.list_(pa.int64())
            ),
            "block": pa.array([block], pa.binary()),
        }
    )
