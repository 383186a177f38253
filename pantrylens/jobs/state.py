"""Update state tables by merging each batch and overwriting the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod, struct, xxhash64

from pantrylens.functions.timestamps import week_start
from pantrylens.sources.store import Partitions, TableStore, Transaction

# Bucket count for new session tables. Existing tables keep the count they were created with.
SESSION_BUCKETS = 16


def get_affected_partitions(df: DataFrame, partition_col: Column | str) -> Partitions:
    """Return the distinct values of a partition column, cast to strings."""
    values_df = (
        df.select(partition_col).toDF("value").selectExpr("string(value)").distinct()
    )
    return {value for (value,) in values_df.collect()}


def read_date_ranges(
    store: TableStore,
    table: str,
    date_ranges_df: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Read the date partitions of ``table`` that fall within any inclusive (start, end) range.

    A range of nulls selects the null-date partition. No other partitions are listed or opened.
    """
    date_ranges = (
        date_ranges_df.toDF("first", "last")
        .selectExpr("string(first)", "string(last)")
        .distinct()
    )
    date_ranges = date_ranges.collect() if table in store else []
    date_partitions = {
        day
        for day in store.partitions(table)
        if any(
            start <= day <= end if start and day else start == day
            for start, end in date_ranges
        )
    }
    return store.read(table, like, date_partitions)


def upsert_rows(
    store: TableStore,
    transaction: Transaction,
    table: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates_df`` into ``table`` by ``keys`` and return the upserted rows.

    Stored rows matching a key in ``removed`` are deleted. Both DataFrames must include
    ``partition_col``, since keys are matched within their partition.
    """
    updates_df = transaction.scratch.save(updates_df, "changes")
    _replace_rows(store, transaction, table, updates_df, keys, partition_col, removed)
    return updates_df


def _replace_rows(
    store: TableStore,
    transaction: Transaction,
    table: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    removed: DataFrame | None,
) -> None:
    join_key = struct(partition_col, *keys)
    changed_keys_df = updates_df.select(join_key.alias("_key"))
    if removed is not None:
        changed_keys_df = changed_keys_df.union(removed.select(join_key))
    partitions = (
        get_affected_partitions(changed_keys_df, f"_key.{partition_col}")
        if table in store
        else ()
    )
    unchanged_df = store.read(table, updates_df, partitions).join(
        changed_keys_df, join_key == col("_key"), "anti"
    )
    transaction.replace(
        table, updates_df.unionByName(unchanged_df), [partition_col], partitions
    )


class SessionState:
    """State table with one row per ``session_id``, including a ``session_start`` column.

    The partition column, ``shelf``, combines the session ID's hash bucket with the session's start
    week. Each batch reads only its sessions' buckets and rewrites only the partitions that those
    sessions are stored in or move to.
    """

    def __init__(self, store: TableStore, table: str):
        self._store = store
        self._table = table
        self._layout = {"buckets": SESSION_BUCKETS}
        if table in store:
            self._layout = store.schema(table)["shelf"].metadata
        self._bucket = pmod(xxhash64("session_id"), lit(self._layout["buckets"]))

    def read(self) -> DataFrame:
        """Return all stored sessions."""
        return self._store.read(self._table).drop("shelf")

    def touched_by(
        self, batch_df: DataFrame, transaction: Transaction
    ) -> DataFrame | None:
        """Return stored sessions that appear in ``batch_df``, or None before the first update."""
        if self._table not in self._store:
            return None
        buckets = get_affected_partitions(batch_df, self._bucket)
        partitions = self._store.partitions(self._table)
        partitions = {name for name in partitions if name.partition("_")[0] in buckets}
        stored_df = self._store.read(self._table, partitions=partitions)
        session_ids_df = batch_df.select(col("session_id").alias("touched")).distinct()
        matched_df = stored_df.join(
            session_ids_df, expr("session_id <=> touched"), "semi"
        )
        return transaction.scratch.save(matched_df, "sessions")

    def update(
        self,
        transaction: Transaction,
        stored_df: DataFrame | None,
        new_df: DataFrame,
        *agg_exprs: Column,
    ) -> DataFrame:
        """Merge ``new_df`` with the sessions from :meth:`touched_by`; write and return them."""
        merged_df = self.merge(transaction, stored_df, new_df, *agg_exprs)
        self.replace(transaction, stored_df, merged_df)
        return merged_df

    def merge(
        self,
        transaction: Transaction,
        stored_df: DataFrame | None,
        new_df: DataFrame,
        *agg_exprs: Column,
    ) -> DataFrame:
        """Materialize the result of :meth:`update` without writing it to the table."""
        combined_df = (
            new_df if stored_df is None else new_df.unionByName(stored_df.drop("shelf"))
        )
        partition_key = concat_ws("_", self._bucket, week_start("session_start"))
        merged_df = combined_df.groupBy("session_id").agg(*agg_exprs)
        merged_df = merged_df.select(
            "*", partition_key.alias("shelf", metadata=self._layout)
        )
        return transaction.scratch.save(merged_df, "changes")

    def replace(
        self,
        transaction: Transaction,
        stored_df: DataFrame | None,
        merged_df: DataFrame,
    ) -> None:
        """Replace the sessions in ``stored_df`` with the output of :meth:`merge`."""
        _replace_rows(
            self._store,
            transaction,
            self._table,
            merged_df,
            ["session_id"],
            "shelf",
            stored_df,
        )


def increment_counts(
    store: TableStore,
    transaction: Transaction,
    table: str,
    counts_df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    date_partitions: Partitions | None = None,
) -> DataFrame:
    """Add each ``count`` to the stored count with the same ``date_col`` and ``keys``.

    Returns all totals for the affected dates, including unchanged ones. Pass ``date_partitions``
    covering every date in ``counts_df`` to avoid evaluating it an extra time to find those dates.
    """
    counts_df = counts_df.select(date_col, *keys, "count")
    if date_partitions is None:
        date_partitions = (
            get_affected_partitions(counts_df, date_col) if table in store else ()
        )
    grouped = counts_df.unionByName(
        store.read(table, counts_df, date_partitions)
    ).groupBy(date_col, *keys)
    return transaction.replace(
        table, grouped.agg(F.sum("count").alias("count")), [date_col], date_partitions
    )
