"""Batched shuffle of large numbers of tiny records between integer-indexed groups of rows.

Each shuffled row has about 40 bytes of overhead, so records are packed into one batch per
(sender, receiver) pair. A batch is a single row of typed array columns, which Spark groups,
shuffles and compresses.

A sender holds a bounded number of records, so with millions of receivers each batch would shrink
to a single record. In that case the shuffle runs in two stages: senders and receivers are bucketed
into relay groups, and records are rebatched by one relay per pair of relay groups. With a relay
group size of ``sqrt(n)``, no task emits more than about ``sqrt(n)`` batches, and a relay holds
about as many records as a sender.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from pantrylens.llm.arrays import to_list_array, run_bounds
from pantrylens.operators.relational import repartition_for_fanout
from pantrylens.session import shuffle_partitions

_SQL_TYPES = {"?": "boolean", "<i2": "short", "<i4": "int", "<i8": "long"}

# Up to this many receivers, small batches are cheaper than the extra shuffle a relay requires.
MAX_DIRECT_RECEIVERS = 1 << 14


def compute_relay_group_size(
    n_receivers: int, direct_receivers: int = MAX_DIRECT_RECEIVERS
) -> int:
    """Return the relay group size, or 1 if batches should be sent directly to their receivers."""
    return 1 if n_receivers <= direct_receivers else math.ceil(math.sqrt(n_receivers))


def group_by_index(df: DataFrame, index_col: str) -> GroupedData:
    """Group by a zero-based index column, spreading groups evenly across shuffle partitions."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), index_col).groupBy(
        index_col
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """Packs, shuffles and unpacks one type of record.

    ``types`` holds the NumPy dtypes of the record's columns; ``district`` is the relay group size.
    """

    types: tuple[str, ...]
    district: int = 1

    @property
    def schema(self) -> str:
        """The batch schema: ``sender``, ``receiver`` and one array per record column."""
        arrays = [
            f"{name} array<{_SQL_TYPES[_to_signed_dtype(dtype)]}>"
            for name, dtype in self._fields
        ]
        return ", ".join(["sender int", "receiver int", *arrays])

    def pack(
        self, sender: int, receivers: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.Table:
        """Pack a sender's records into rows of :attr:`schema`. Runs in the sender's task."""
        relay_groups, offsets = np.divmod(receivers.astype(np.int64), self.district)
        return self._collect(sender, relay_groups, columns, offsets)

    def deliver(self, batches: DataFrame) -> GroupedData:
        """Shuffle the batches from all senders and group them by ``receiver``."""
        if self.district > 1:
            origin_df = batches.withColumn(
                "origin", expr(f"sender DIV {self.district:d}")
            )
            relays = repartition_for_fanout(origin_df, "origin", "receiver").groupBy(
                "origin", "receiver"
            )
            batches = relays.applyInArrow(lambda table: self.relay(table), self.schema)
        return group_by_index(batches, "receiver")

    def relay(self, batches: pa.Table) -> pa.Table:
        """Rebatch records between two relay groups from per-sender to per-receiver batches."""
        senders, columns, receiver_offsets = self._expand(batches)
        sender_groups, sender_offsets = np.divmod(senders, self.district)
        receivers = batches["receiver"][0].as_py() * self.district + receiver_offsets
        return self._collect(int(sender_groups[0]), receivers, columns, sender_offsets)

    def unpack(self, batches: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each record's sender and the record columns. Runs in the receiver's task."""
        sender_groups, columns, offsets = self._expand(batches)
        return sender_groups * self.district + offsets, columns

    @property
    def _fields(self) -> list[tuple[str, str]]:
        """The name and dtype of each array column.

        A relayed batch identifies one endpoint only by its relay group, so each record also
        stores that endpoint's offset within the group.
        """
        fields = [(f"column{i}", dtype) for i, dtype in enumerate(self.types)]
        return fields + [("place", "<u2")] * (self.district > 1)

    def _collect(
        self,
        sender: int,
        receivers: np.ndarray,
        columns: Sequence[np.ndarray],
        offsets: np.ndarray,
    ) -> pa.Table:
        """Build one batch per distinct receiver."""
        order = np.argsort(receivers, kind="stable")
        bounds = run_bounds(receivers[order])
        batches = {
            "sender": np.full(len(bounds) - 1, sender, np.int32),
            "receiver": receivers[order[bounds[:-1]]].astype(np.int32),
        }
        for (name, dtype), column in zip(self._fields, [*columns, offsets]):
            batches[name] = to_list_array(
                column[order].astype(dtype).view(_to_signed_dtype(dtype)), bounds
            )
        return pa.table(batches)

    def _expand(
        self, batches: pa.Table
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray | int]:
        """Flatten batches into per-record ``sender`` values, columns and relay group offsets."""
        columns = [
            pc.list_flatten(batches[name]).to_numpy().view(dtype)
            for name, dtype in self._fields
        ]
        offsets = columns.pop().astype(np.int32) if self.district > 1 else 0
        counts = pc.list_value_length(batches["column0"]).to_numpy()
        return np.repeat(batches["sender"].to_numpy(), counts), columns, offsets


def _to_signed_dtype(dtype: str) -> str:
    """Return the signed dtype of the same width, since Spark has no unsigned integer types."""
    return dtype.replace("u", "i")
