"""Tests for Arrow batch size limits and the lifetime of cached worker state."""

import sys
import weakref
from functools import partial

import numpy as np
import pyarrow as pa

from pantrylens.llm.workers import (
    BATCH_BYTES,
    map_batches,
    prepare_workers,
    cache_per_stage,
)
from tests.support import collect_rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_batches_of_long_texts_respect_byte_limit(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    texts_df = (
        spark.newSession()
        .range(300, numPartitions=1)
        .selectExpr("repeat('x', 50000 + id)")
    )
    row_counts, byte_sizes = zip(
        *collect_rows(map_batches(texts_df, measure_batches, "rows long, size long"))
    )
    assert sum(row_counts) == 300 and max(byte_sizes) < BATCH_BYTES + 60_000


def test_prepare_workers_preserves_lower_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "64k")
    prepare_workers(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "64k"


def test_cached_state_is_shared_within_stage_and_released_in_next_stage(spark):
    get_state = cache_per_stage(spark, partial(np.zeros, 1, np.int64))

    def increment_counter(batches):
        sys.watched_state = weakref.ref(get_state())
        for _ in batches:
            get_state()[0] += 1
            yield pa.record_batch({"value": get_state().copy()})

    def check_state_alive(batches):
        for _ in batches:
            if hasattr(sys, "watched_state"):
                yield pa.record_batch({"value": [int(sys.watched_state() is not None)]})

    df = spark.range(100, numPartitions=100)
    assert max(collect_rows(map_batches(df, increment_counter, "value long"))) > (1,)
    assert set(collect_rows(map_batches(df, check_state_alive, "value long"))) == {(0,)}
