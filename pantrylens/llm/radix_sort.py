"""Global ranking with a distributed least-significant-digit (LSD) radix sort.

The integer keys are bit-packed into one composite key. Each pass is a stable counting sort on one
digit: the current ordering is split into blocks, each block builds a digit histogram, and prefix
sums over digits and then blocks give the output offset of each (digit, block) pair. No step
compares keys or gathers more than one block, so the load stays balanced even with skewed keys.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    broadcast,
    col,
    exists,
    expr,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from pantrylens.llm.arrays import lengths_to_offsets
from pantrylens.llm.frames import quoted_col, columns_except
from pantrylens.operators.relational import collapse_duplicates, expand_duplicates
from pantrylens.session import shuffle_partitions
from pantrylens.sources.scratch import Snapshots, Workspace

DIGIT_BITS = 12

# Maximum number of distinct rows per block.
BLOCK_ROWS = 1 << 20

_SIGN_BIT = -(1 << 63)


class _KeyField(NamedTuple):
    """A sort key as an ascending unsigned integer, and its bit range in the composite key."""

    value: Column
    first_bit: int
    end_bit: int


def with_radix_rank(
    df: DataFrame,
    keys: Sequence[str],
    descending: Sequence[str] = (),
    name: str = "rank",
    digit_bits: int = DIGIT_BITS,
) -> DataFrame:
    """Add a 1-based row number ordered by the integer columns ``keys``, most significant first.

    Keys sort ascending unless listed in ``descending``. Ties, including duplicate rows, get
    consecutive ranks in a deterministic order. A null key raises an error, and empty input gives
    empty output. Every pass shuffles all columns, so ``df`` should be narrow. An existing column
    called ``name`` is replaced.
    """
    if not keys or not 1 <= digit_bits <= 16:
        raise ValueError(
            "There must be a key, and digit_bits must lie between 1 and 16"
        )
    # Bitwise NOT reverses the order of integers and cannot overflow.
    key_cols = [quoted_col(key).cast("long") for key in keys]
    key_cols = [
        bitwise_not(c) if key in descending else c for key, c in zip(keys, key_cols)
    ]
    rows = df.select(
        array(*key_cols).alias("keys"), struct(*columns_except(df, [name]))
    )

    snapshots = Snapshots("radix")
    rows = snapshots.save(collapse_duplicates(rows.toDF("keys", "row")))
    n_rows, fields = _compute_key_layout(rows, len(keys))
    n_blocks = max(shuffle_partitions(df.sparkSession), math.ceil(n_rows / BLOCK_ROWS))
    block_rows = max(math.ceil(n_rows / n_blocks), 1)

    rows = rows.withColumn("position", xxhash64("row"))
    block = pmod("position", lit(n_blocks))
    for first_bit in range(0, max(fields[-1].end_bit, 1), digit_bits):
        digit = _extract_digit(fields, first_bit, digit_bits)
        with Workspace() as workspace:
            binned_df = rows.withColumns({"digit": digit, "block": block})
            rows = snapshots.save(_counting_pass(binned_df, workspace))
        block = expr(f"position DIV {block_rows:d}")
    return expand_duplicates(rows).select(
        "row.*", (col("position") + col("copy")).alias(name)
    )


def _compute_key_layout(rows: DataFrame, n_keys: int) -> tuple[int, list[_KeyField]]:
    """Return the row count and the key fields, last key first, each with its minimal bit width."""
    keys = [col("keys")[i] for i in reversed(range(n_keys))]
    ranges = [array(zeroifnull(F.min(key)), zeroifnull(F.max(key))) for key in keys]
    null_check = bool_or(exists("keys", isnull))
    n_rows, has_null_key, *ranges = rows.agg(
        F.sum("copies"), null_check, *ranges
    ).first()
    if has_null_key:
        raise ValueError("A key is null")
    fields, bit_offset = [], 0
    for key, (low, high) in zip(keys, ranges):
        width = (high - low).bit_length()
        unsigned = key - low if width < 64 else key.bitwiseXOR(_SIGN_BIT)
        fields.append(_KeyField(unsigned, bit_offset, bit_offset + width))
        bit_offset += width
    return n_rows or 0, fields


def _extract_digit(fields: list[_KeyField], start: int, n_bits: int) -> Column:
    """Extract ``n_bits`` of the composite key from bit ``start``. A digit may span several keys."""
    parts = [
        (
            shiftrightunsigned(key, start - lsb)
            if lsb <= start
            else shiftleft(key, lsb - start)
        )
        for key, lsb, end in fields
        if lsb < start + n_bits and end > start
    ]
    combined = reduce(lambda acc, part: acc.bitwiseOR(part), parts, lit(0))
    return combined.bitwiseAND((1 << n_bits) - 1).cast("int")


def _counting_pass(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Run one stable counting sort on ``digit`` and return the rows with their new ``position``.

    Only one total per digit is collected to the driver and broadcast.
    """
    counts = rows.groupBy("digit", "block").agg(F.sum("copies").alias("n"))
    counts = workspace.save(counts, "counts")
    digits, totals = counts.groupBy("digit").sum("n").toArrow().sort_by("digit").columns
    starts = pa.table(
        {"digit": digits, "smaller": lengths_to_offsets(totals.to_numpy())[:-1]}
    )
    block_offset = _exclusive_prefix_sum(
        "n", Window.partitionBy("digit").orderBy("block")
    )
    offsets = counts.join(broadcast(rows.sparkSession.createDataFrame(starts)), "digit")
    offsets = offsets.select(
        "digit", "block", (col("smaller") + block_offset).alias("offset")
    )

    row_offset = _exclusive_prefix_sum(
        "copies", Window.partitionBy("digit", "block").orderBy("position")
    )
    return rows.join(offsets.hint("merge"), ["digit", "block"]).select(
        "keys", "row", "copies", (col("offset") + row_offset).alias("position")
    )


def _exclusive_prefix_sum(value: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(running_window) - col(value)
