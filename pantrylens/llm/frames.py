"""Helpers for running NumPy code over DataFrame rows in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import StructType

from pantrylens.llm.arrays import lengths_to_offsets, run_bounds
from pantrylens.llm.workers import prepare_workers, release_memory

# Bytes of text processed per slice. Intermediate arrays take a fixed multiple of this.
SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of very short texts are bounded too.
ROW_BYTES = 256

# Maximum number of ids to broadcast (about 30 MB). Larger tables use a shuffle join.
BROADCAST_IDS = 1_000_000


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows of about ``size`` bytes each, without splitting a text."""
    lengths = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    for start, stop in pairwise(run_bounds(lengths_to_offsets(lengths)[:-1] // size)):
        yield slice(int(start), int(stop))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` not in ``names``, matching case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [quoted_col(name) for name in df.columns if name.lower() not in excluded]


def quoted_col(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_computed_columns(
    df: DataFrame,
    text: str,
    schema: str,
    compute_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to slices of the ``text`` column.

    Existing columns with the same names are replaced. Only the text column is sent to Python, and
    only once, regardless of how the new columns are used downstream.
    """
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    names = output_schema.names

    @arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                compute_fn(texts[row_slice]) for row_slice in iter_slices(texts, size)
            ]
            yield pa.concat_arrays(
                [pa.StructArray.from_arrays(arrays, names) for arrays in results]
            )
        release_memory()

    new_columns = inline(array(compute_columns(col(text).cast("string"))))
    return df.select(*columns_except(df, names), new_columns)


def join_with_size_hint(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner", numbers: int = 1
) -> DataFrame:
    """Join ``df`` to a narrow lookup table, using the lookup's first column as the join key.

    ``lookup_df`` holds up to ``numbers`` numeric values per id. It is counted first, so it should
    be materialized. If it is small enough, it is broadcast to avoid shuffling ``df``.
    """
    join_key, *value_columns = lookup_df.columns
    strategy = "broadcast" if lookup_df.count() * numbers <= BROADCAST_IDS else "merge"
    return df.join(lookup_df.hint(strategy), join_key, how).select(
        *map(quoted_col, df.columns), *value_columns
    )


def collect_training_sample(
    rows: DataFrame, text: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a deterministic random sample of distinct, untruncated rows within both limits.

    Rows are selected by hash and length alone, so only the sampled texts are transferred. A text
    that exceeds the remaining byte budget is skipped, but later, shorter texts are still included.
    """
    hashed_df = rows.withColumn("_draw", xxhash64(*rows.columns))
    lengths_df = hashed_df.select(
        "_draw", coalesce(octet_length(text), lit(0)).alias("length")
    )
    eligible_df = lengths_df.filter(col("length") <= max_bytes).distinct()
    candidates = eligible_df.orderBy("_draw").limit(max_rows).toArrow()
    is_selected = np.zeros(len(candidates), bool)
    remaining_bytes = max_bytes
    for i, length in enumerate(candidates["length"].to_pylist()):
        if length <= remaining_bytes:
            is_selected[i], remaining_bytes = True, remaining_bytes - length
    selected_keys = candidates.filter(is_selected).select(["_draw"])
    keys_df = broadcast(rows.sparkSession.createDataFrame(selected_keys, "_draw long"))
    sample = hashed_df.join(keys_df, "_draw", "left_semi").distinct().toArrow()
    return sample.sort_by("_draw").drop_columns("_draw")
