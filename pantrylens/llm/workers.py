"""Bound Python worker memory during a task and release it afterwards.

Spark reuses workers across stages, and their allocators retain freed memory. In a chain of
operators, each worker would otherwise grow to the sum of all the operators' peak memory usage.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pantrylens.session import ship_package

# Maximum Arrow batch size in bytes. By default, Spark would batch 10,000 full documents.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Only glibc retains freed memory until it is explicitly trimmed.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)

State = TypeVar("State")
Batches = Iterable[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the session's Arrow batch size in bytes.

    The setting is not restored, because Spark reads it at execution time, after the operator returns.
    """
    ship_package(spark)
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return memory freed by Arrow and numpy to the OS. Call this from within a task."""
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


def release_memory_after(result: pa.Table) -> pa.Table:
    """Release the memory used to compute a group's result, then return the result unchanged."""
    release_memory()
    return result


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on size-limited batches, releasing memory at the end of each task."""
    prepare_workers(df.sparkSession)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def cache_per_stage(
    spark: SparkSession, factory: Callable[[], State]
) -> Callable[[], State]:
    """Return an executor-side getter that caches the result of ``factory`` per worker and stage.

    The state is held in a broadcast variable, which a worker evicts at the first task that does not
    use it. A module-level cache would instead persist for the lifetime of the worker.
    """
    broadcast_state = spark.sparkContext.broadcast(_LazyState(factory))
    return lambda: broadcast_state.value.built


class _LazyState(Generic[State]):
    def __init__(self, factory: Callable[[], State]):
        self._build = factory

    @cached_property
    def built(self) -> State:
        return self._build()
