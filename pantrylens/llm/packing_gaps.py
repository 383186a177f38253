"""Fill the padding gaps left by packing whole pieces, using at most as many splits as sequences.

Underfilled sequences are sorted from fullest to emptiest, and just enough of the first to hold all
their tokens are kept as targets. The rest are donors: their tokens form one stream and the targets'
gaps another, and each token moves to the gap at the same stream position. Both positions follow
from a sequence's rank among those with the same token count (``fill``), so only the histogram of
fills is collected to the driver, and its size is bounded by the window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from pantrylens.llm.arrays import lengths_to_offsets
from pantrylens.llm.prefix_sums import with_exclusive_prefix_sum
from pantrylens.sources.scratch import Workspace, materialize


def fill_padding_gaps(
    layout: DataFrame, window: int, max_padding: float
) -> tuple[DataFrame, DataFrame]:
    """Return the unsplit pieces and the fragments of the rest, with sequences renumbered from 0.

    The input and both outputs have ``piece``, ``sequence_id`` and ``offset``. ``layout`` also has
    ``length``, and a fragment has its own ``length`` and its token offset within the piece
    (``skipped``). At most one sequence is left with padding above ``max_padding`` of the window.
    """
    with Workspace() as workspace:
        layout = workspace.save(layout, "layout")
        sequences = layout.groupBy("sequence_id").agg(F.sum("length").alias("fill"))
        sequences = workspace.save(sequences, "fills")
        histogram = sorted(sequences.groupBy("fill").count().collect(), reverse=True)
        fills, counts = np.array(histogram, np.int64).reshape(-1, 2).T
        ranked_sequences = materialize(
            _rank_by_fill(sequences, fills, counts), "sequences"
        )
        placements = layout.join(ranked_sequences, "sequence_id").drop("sequence_id")
        placements = materialize(
            placements.withColumnRenamed("number", "sequence_id"), "places"
        )

    is_underfilled = window - fills > max_padding * window
    first_target = int(counts[~is_underfilled].sum())
    underfilled_tokens = int(fills[is_underfilled] @ counts[is_underfilled])
    first_donor = first_target + -(-underfilled_tokens // window)

    def count_tokens_before(sequence_number: int) -> int:
        return int(
            fills
            @ np.clip(sequence_number - lengths_to_offsets(counts)[:-1], 0, counts)
        )

    sequence_number = col("number")
    tokens_before = col("tokens_before")
    gap_start = (sequence_number - first_target) * window - (
        tokens_before - count_tokens_before(first_target)
    )
    targets = ranked_sequences.filter(
        sequence_number.between(first_target, first_donor - 1)
    )
    gap_spans = _with_stream_spans(
        targets, "gap", gap_start, window - col("fill"), window
    )
    donor_pieces = placements.filter(col("sequence_id") >= first_donor)
    donor_start = tokens_before - count_tokens_before(first_donor) + col("offset")
    donor_spans = _with_stream_spans(
        donor_pieces, "poured", donor_start, col("length"), window
    )

    fragments = (
        donor_spans.select("stretch", "piece", "poured")
        .join(gap_spans.select("stretch", "number", "fill", "gap"), "stretch")
        .withColumn("first", greatest("poured.first", "gap.first"))
        .withColumn("length", least("poured.end", "gap.end") - col("first"))
        .filter(f"length > 0 AND first DIV {window:d} = stretch")
        .selectExpr(
            "piece",
            "number AS sequence_id",
            "fill + first - gap.first AS offset",
            "length",
            "first - poured.first AS skipped",
        )
    )
    unsplit_pieces = placements.filter(col("sequence_id") < first_donor)
    return unsplit_pieces.select("piece", "sequence_id", "offset"), materialize(
        fragments, "fragments"
    )


def _rank_by_fill(
    sequences: DataFrame, fills: np.ndarray, counts: np.ndarray
) -> DataFrame:
    """Add each sequence's ``number`` by descending ``fill``, and the cumulative ``tokens_before`` it."""
    fill_offsets = {
        "fill": np.ascontiguousarray(fills),
        "first_number": lengths_to_offsets(counts)[:-1],
        "first_token": lengths_to_offsets(fills * counts)[:-1],
    }
    fill_offsets = sequences.sparkSession.createDataFrame(pa.table(fill_offsets))
    ranked = with_exclusive_prefix_sum(
        sequences, ["fill"], ["sequence_id"], lit(1), "rank"
    )
    return ranked.join(broadcast(fill_offsets), "fill").selectExpr(
        "sequence_id",
        "fill",
        "first_number + rank AS number",
        "first_token + rank * fill AS tokens_before",
    )


def _with_stream_spans(
    df: DataFrame, span_col: str, start: Column, length: Column, window: int
) -> DataFrame:
    """Add a span column and explode to one row per window-sized bin (``stretch``) it overlaps."""
    spans = df.withColumn(
        span_col, struct(start.alias("first"), (start + length).alias("end"))
    )
    bins_expr = f"sequence({span_col}.first DIV {window:d}, ({span_col}.end - 1) DIV {window:d})"
    return spans.withColumn("stretch", explode(expr(bins_expr)))
