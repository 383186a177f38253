"""Ranking, reshaping and join operators that tolerate heavily skewed keys."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from pantrylens.functions import ColumnOrName, as_column, with_non_inlined_column
from pantrylens.functions.text import as_list
from pantrylens.session import shuffle_partitions

# Maximum number of copies of one row that a single task writes.
COPIES_PER_TASK = 100_000

# Target number of rows per tile (salt bucket) of a key in a many-to-many join.
ROWS_PER_TILE = 256


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int = 1,
    rank: str | None = None,
    ties: bool = False,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with an optional 1-based column named by ``rank``.

    With ``ties``, rows that are equal on ``order_by`` share a rank and are all kept. Spark also
    applies the limit before the shuffle, so only each task's top rows of a hot group are shuffled.
    """
    rank_function = F.rank() if ties else row_number()
    position = rank_function.over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("_position", position).filter(f"_position <= {k:d}")
    if rank:
        top_rows = top_rows.withColumn(rank, col("_position").cast("long"))
    return top_rows.drop("_position")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], id_column: str, count: str
) -> DataFrame:
    """Keep the row with the smallest id per key, adding the key's row count as column ``count``."""
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            min_by(struct(*value_columns), id_column).alias("_first"),
            F.count("*").alias(count),
        )
        .select(*keys, "_first.*", count)
    )


def top_n_wide(
    df: DataFrame, keys: Sequence[str], value: str, n: int, prefix: str
) -> DataFrame:
    """Pivot each key's ``n`` smallest values into ``<prefix>_1`` to ``<prefix>_<n>``.

    Duplicate values are kept.
    """
    top_rows = top_k_per_group(df, keys, [asc_nulls_last(value)], n, rank="_slot")
    positions = range(1, n + 1)
    pivoted = top_rows.groupBy(*keys).pivot("_slot", list(positions)).agg(F.max(value))
    return pivoted.toDF(*keys, *[f"{prefix}_{position}" for position in positions])


def filter_by_region(
    df: DataFrame,
    state_column: str,
    city_column: str,
    regions: Mapping[str, Iterable[str]] | DataFrame,
) -> DataFrame:
    """Keep rows whose state and city exactly match an entry in ``regions``.

    A region list of any size can be passed as a DataFrame with the same two columns. Duplicate
    entries have no effect, and nulls never match.
    """
    if isinstance(regions, DataFrame):
        distinct_regions = regions.select(state_column, city_column).distinct()
        return skew_join(
            df, distinct_regions, [state_column, city_column], "left_semi"
        ).select(*df.columns)
    predicate = lit(False)
    for state_code, cities in regions.items():
        predicate |= (col(state_column) == state_code) & col(city_column).isin(
            as_list(cities)
        )
    return df.filter(predicate)


def attach_count(
    df: DataFrame, facts: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add the number of ``facts`` rows matching each row's key, or null (not 0) if none match."""
    counts = facts.groupBy(*keys).agg(F.count("*").alias(name))
    return skew_join(df, counts, keys, "left")


def with_scalar(df: DataFrame, name: str, value: DataFrame) -> DataFrame:
    """Add ``value`` to every row as a scalar subquery, avoiding both a join and a collect."""
    return with_non_inlined_column(df.withColumn(name, value.scalar()), name, col(name))


def skew_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets Spark split a hot key of ``df`` across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which a side just grouped by the key does not. Adding the key's hash as an extra join key forces
    that shuffle.
    """
    left, right = (side.withColumn("_hash", xxhash64(*keys)) for side in (df, other))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, size: str, left_id: str
) -> DataFrame:
    """Run a many-to-many equi-join, salting each key in proportion to its size.

    A large key is small in bytes but expensive to join, so Spark would not split it. On both sides,
    the ``size`` column must hold the key's row count in ``right``.
    """
    num_tiles = ceil(col(size) / ROWS_PER_TILE)
    left = left.withColumn("_tile", pmod(xxhash64(left_id), num_tiles))
    right = right.withColumn("_tile", explode(sequence(lit(0), num_tiles - 1))).drop(
        size
    )
    join_keys = [key, "_tile"]
    return (
        repartition_for_fanout(left, *join_keys)
        .join(right.hint("merge"), join_keys)
        .drop("_tile", size)
    )


def salted_join(left: DataFrame, right: DataFrame, key: str, left_id: str) -> DataFrame:
    """Run a many-to-many equi-join where ``left`` has an unbounded number of rows per key.

    Those rows are hashed into evenly sized tiles, and the key's rows in ``right`` are replicated to
    every tile.
    """
    tile_counts = left.groupBy(key).agg(
        ceil(F.count("*") / ROWS_PER_TILE).alias("_tiles")
    )
    left = left.join(tile_counts, key).withColumn(
        "_tile", pmod(xxhash64(left_id), "_tiles")
    )
    right = right.join(tile_counts, key).selectExpr(
        "*", "explode(sequence(0, _tiles - 1)) AS _tile"
    )
    join_keys = [key, "_tile"]
    return (
        repartition_for_fanout(left, *join_keys)
        .join(right.hint("merge"), join_keys)
        .drop("_tile", "_tiles")
    )


def blocked_cross_join(
    rows: DataFrame,
    columns: DataFrame,
    row_keys: Sequence[str],
    column_keys: Sequence[str],
    mirrored: bool = False,
) -> DataFrame:
    """Compute a Cartesian product in blocks, for outputs that require one row per pair.

    Do not use this to search for matches. Both sides must be materialized and reduced to the labels
    of the output matrix, such as places or tags. The matrix is split into fixed-size blocks that
    are joined on their index, so neither side is broadcast or held by one task. Set ``mirrored``
    when both sides have the same labels to get each unordered pair of distinct labels once, in
    either order.
    """
    block_counts = [
        max(math.ceil(side.count() / ROWS_PER_TILE), 1) for side in (rows, columns)
    ]
    rows = rows.withColumn("_row", pmod(F.hash(*row_keys), lit(block_counts[0])))
    columns = columns.withColumn(
        "_column", pmod(F.hash(*column_keys), lit(block_counts[1]))
    )
    column_blocks = sequence("_row" if mirrored else lit(0), lit(block_counts[1] - 1))
    row_blocks = sequence(lit(0), "_column" if mirrored else lit(block_counts[0] - 1))

    block_keys = ["_row", "_column"]
    rows = repartition_for_fanout(
        rows.withColumn("_column", explode(column_blocks)), *block_keys
    )
    pairs = rows.join(
        columns.withColumn("_row", explode(row_blocks)).hint("merge"), block_keys
    )
    if mirrored:
        is_ordered = array(*row_keys) < array(*column_keys)
        pairs = pairs.filter((col("_row") < col("_column")) | is_ordered)
    return pairs.drop(*block_keys)


def broadcast_if_small(
    lookup: DataFrame, bound: DataFrame, factor: int = 1
) -> DataFrame:
    """Broadcast ``lookup`` if ``factor`` times the size of ``bound`` is small enough.

    ``lookup`` must have at most ``factor`` rows per row of ``bound``. Spark's size estimates are
    far too high after a join, which shuffles the large side needlessly, and too low after an
    explode. They are reliable for a materialized table such as ``bound``. Above the session's
    broadcast threshold, a sort-merge join is used instead.
    """
    return lookup.hint("broadcast" if is_broadcastable(bound, factor) else "merge")


def is_broadcastable(df: DataFrame, factor: int = 1) -> bool:
    """Check whether ``factor`` times the estimated size of ``df`` fits the broadcast threshold."""
    size_in_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_in_bytes * factor <= threshold


def repartition_for_fanout(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies rows.

    Spark sizes partitions by a step's input bytes, not by the work that input generates.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its number of occurrences in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Reverse :func:`collapse_duplicates`, numbering each row's copies from 1 in ``copy``."""
    copies, start = col("copies"), col("_start")
    single_chunk = df.filter(copies <= COPIES_PER_TASK).withColumn(
        "_start", lit(1).cast("long")
    )
    multi_chunk = df.filter(copies > COPIES_PER_TASK).withColumn(
        "_start", explode(sequence(lit(1), copies, lit(COPIES_PER_TASK)))
    )
    copy_numbers = sequence(start, least(copies, start + (COPIES_PER_TASK - 1)))
    chunks = single_chunk.unionByName(repartition_for_fanout(multi_chunk, "_start"))
    return chunks.withColumn("copy", explode(copy_numbers)).drop("_start")


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional ``condition``, returning 0 instead of null."""
    value = as_column(value)
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def any_null(df: DataFrame) -> Column:
    """Return a predicate that is true for rows of ``df`` with a null in any column."""
    return array_contains(array(*map(isnull, df.columns)), True)
