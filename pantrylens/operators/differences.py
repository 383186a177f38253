"""Which rows differ between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
)

from pantrylens.functions.text import normalize_key

CHANGED = "changed"
REMOVED = "removed"
ADDED = "added"


def table_differences(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str] = (),
    tolerance: float = 1e-6,
) -> DataFrame:
    """``change``, the whole row ``before`` and ``after`` it, and its number of ``copies``.

    Nulls are equal, and so are texts that differ only in case and outer spaces. Rows pair by their
    ``keys``, which must be unique on each side, and a pair has ``changed`` if any column differs,
    doubles by more than ``tolerance``. Without keys only equal rows pair, one to one, so surplus
    repeats count. Unpaired rows are ``removed`` or ``added``, and unchanged pairs are left out.
    """
    after = after.select(*before.columns)
    kinds = dict(before.dtypes)

    def compared(name: str, value: Column) -> Column:
        return normalize_key(value) if kinds[name] == "string" else value

    key = struct(*[compared(name, col(name)).alias(name) for name in keys or kinds])
    old, new = (
        rows.select(key.alias("key"), struct(*kinds).alias(side))
        for rows, side in [(before, "before"), (after, "after")]
    )
    # Grouping, unlike a join, merges the copies of a row before they are shuffled.
    pairs = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            (count("after") - count("before")).alias("surplus"),
            *[F.min(side).alias(side) for side in ("before", "after")],
        )
    )

    def agrees(name: str) -> Column:
        was, became = (compared(name, col(side)[name]) for side in ("before", "after"))
        close = (
            F.abs(was - became) <= tolerance if kinds[name] == "double" else lit(False)
        )
        return was.eqNullSafe(became) | close.eqNullSafe(True)

    surplus = col("surplus")
    differs = array_contains(array(*map(agrees, kinds)), False)
    change = when(surplus < 0, REMOVED).when(surplus > 0, ADDED).when(differs, CHANGED)
    return pairs.select(
        change.alias("change"),
        when(surplus <= 0, col("before")).alias("before"),
        when(surplus >= 0, col("after")).alias("after"),
        greatest(F.abs(surplus), lit(1)).alias("copies"),
    ).filter("change IS NOT NULL")
