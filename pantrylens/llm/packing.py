"""Pack tokenized documents into training sequences with a fixed context window.

Only the histogram of piece lengths is collected to the driver. :mod:`pantrylens.llm.packing_plan`
turns it into a short list of patterns, and each piece is assigned to a sequence by its rank among
pieces of the same length. Some length distributions cannot fill the window with whole pieces;
:mod:`pantrylens.llm.packing_gaps` then splits the pieces of the emptiest sequences to fill the rest.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from pantrylens.llm.arrays import lengths_to_offsets, offsets_to_row_indices, to_binary
from pantrylens.llm.frames import join_with_size_hint, iter_slices
from pantrylens.llm.packing_gaps import fill_padding_gaps
from pantrylens.llm.packing_plan import PackingPattern, plan_sequences
from pantrylens.llm.prefix_sums import with_exclusive_prefix_sum
from pantrylens.llm.tokens import TOKENIZER_SLICE_BYTES, Vocabulary
from pantrylens.llm.workers import map_batches
from pantrylens.sources.scratch import materialize

_OUTPUT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    slots: int = 256,
    depth: int = 4,
    max_padding: float = 0.015,
) -> DataFrame:
    """Tokenize each ``text`` and pack all tokens into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in its document, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` (from 0), ``offset`` in the sequence (contiguous from 0) and
    ``ids`` as little-endian unsigned 32-bit integers.

    A document longer than the window is split into full windows and a remainder. For planning,
    lengths are rounded up into ``slots`` bins. The solver combines up to ``depth`` pieces per
    sequence; leftovers are packed greedily with no depth limit. Pieces are split further only to
    fill sequences whose padding exceeds ``max_padding`` of the window, leaving at most one such
    sequence. A ``max_padding`` of 1 disables this splitting.

    A null or empty text yields only the end-of-text token. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns
    no pieces. The result does not depend on the input partitioning.
    """
    if min(window, slots, depth) < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "window, slots and depth must be at least 1, and max_padding in [0, 1]"
        )
    slots = min(slots, window)
    pieces = _split_into_pieces(docs, vocabulary, window).withColumns(
        {
            "ids_crc32": crc32("ids"),
            "slots": expr(f"(length * {slots:d} + {window - 1:d}) DIV {window:d}"),
            "piece": monotonically_increasing_id(),
        }
    )
    # Materialize so that piece ids are stable and the layout can be planned without the token ids.
    pieces = materialize(pieces, "pieces")
    unsplit_layout, fragments = fill_padding_gaps(
        _plan_layout(pieces, slots, depth), window, max_padding
    )

    split_pieces = join_with_size_hint(
        pieces.drop("length"), fragments.select("piece"), "semi"
    )
    split_pieces = (
        split_pieces.join(fragments, "piece")
        .withColumn("start", col("start") + col("skipped"))
        .withColumn(
            "ids", expr("substring(ids, int(4 * skipped + 1), int(4 * length))")
        )
        .withColumn("ids_crc32", crc32("ids"))
    )
    return (
        pieces.join(unsplit_layout, "piece")
        .select(*_OUTPUT_COLUMNS)
        .union(split_pieces.select(*_OUTPUT_COLUMNS))
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``offsets`` and padded ``ids``.

    A sequence is padded to the window, unless its length is a power of two.
    """
    sorted_parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        concat(token_ids, padding).alias("ids"),
    )


def _split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, window: int
) -> DataFrame:
    encode = vocabulary.encoder(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], TOKENIZER_SLICE_BYTES):
                token_ids, token_offsets = encode(batch["text"][row_slice])
                doc_lengths = np.diff(token_offsets)
                piece_offsets = lengths_to_offsets(-(-doc_lengths // window))
                doc_indices = offsets_to_row_indices(piece_offsets)
                start = (
                    np.arange(len(doc_indices)) - piece_offsets[doc_indices]
                ) * window
                length = np.minimum(doc_lengths[doc_indices] - start, window)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": to_binary(token_ids, lengths_to_offsets(length)),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, tokenize_and_split, schema)


def _plan_layout(pieces: DataFrame, slots: int, depth: int) -> DataFrame:
    """Return ``piece``, ``length``, ``sequence_id`` and ``offset`` from the solver's patterns."""
    histogram = np.zeros(slots + 1, np.int64)
    for size, count in pieces.groupBy("slots").count().collect():
        histogram[size] = count
    assignments = _build_slot_assignments(
        pieces.sparkSession, plan_sequences(histogram, depth)
    )

    sort_hash = xxhash64("doc_id", "start", "ids_crc32", "doc_tokens").alias("draw")
    hashed = pieces.select("piece", "slots", "length", sort_hash)
    ranked = with_exclusive_prefix_sum(
        hashed, ["slots"], ["draw", "piece"], lit(1), "rank"
    )
    # Assign consecutive ranks round-robin to spread duplicate documents across sequences.
    assigned = (
        ranked.join(broadcast(assignments), "slots")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) % repeats")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("slots"), "rank")
    offset = F.sum("length").over(sequence_window) - col("length")
    return assigned.select("piece", "length", "sequence_id", offset.alias("offset"))


def _build_slot_assignments(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Map each length's rank ranges to sequence ids. There are only a few patterns per length."""
    rows, next_rank, first_sequence = [], {}, 0
    for piece_counts, repeats, _ in patterns:
        for size, count in piece_counts.items():
            first_rank = next_rank.get(size, 0)
            next_rank[size] = first_rank + count * repeats
            rows.append((size, first_rank, next_rank[size], first_sequence, repeats))
        first_sequence += repeats
    column_names = ["slots", "first_rank", "end_rank", "first_sequence", "repeats"]
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
