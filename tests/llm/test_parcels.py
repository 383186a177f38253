"""Test that shuffled records reach their receivers intact, with and without a relay stage."""

import numpy as np
import pyarrow as pa
import pytest

from pantrylens.llm.parcels import ShuffleRoute, compute_relay_group_size

DTYPES = ("<u8", "?")


def split_by_key(batches: pa.Table, keys: np.ndarray) -> list[pa.Table]:
    return [batches.filter(keys == key) for key in np.unique(keys)]


@pytest.mark.parametrize("district", [1, 2, 7, 300])
def test_delivers_every_record_with_its_sender_id(district):
    route = ShuffleRoute(DTYPES, district)
    rng = np.random.default_rng(0)
    sent = []
    packed = []
    for sender, count in [(0, 50), (1, 0), (6, 200), (7, 1), (70_000, 90)]:
        receivers = rng.choice([0, 1, 5, 299, 300, 90_000], count)
        columns = [
            rng.integers(1 << 64, size=count, dtype=np.uint64),
            receivers % 2 == 0,
        ]
        sent += zip([sender] * count, receivers, *columns)
        packed.append(route.pack(sender, receivers, columns))

    batches = pa.concat_tables(packed)
    if district > 1:
        sender_groups = batches["sender"].to_numpy().astype(np.int64) // district
        relay_partitions = split_by_key(
            batches, sender_groups << 32 | batches["receiver"].to_numpy()
        )
        batches = pa.concat_tables(map(route.relay, relay_partitions))

    received = []
    for partition in split_by_key(batches, batches["receiver"].to_numpy()):
        senders, columns = route.unpack(partition)
        received += zip(
            senders, [partition["receiver"][0].as_py()] * len(senders), *columns
        )
    assert sorted(received) == sorted(sent)


def test_packs_records_into_typed_arrays_keyed_by_receiver():
    columns = [
        np.array([7, 8, (1 << 64) - 1], np.uint64),
        np.array([True, False, False]),
    ]
    batches = ShuffleRoute(DTYPES).pack(3, np.array([5, 2, 5]), columns)
    assert batches.schema.types[2:] == [pa.list_(pa.int64()), pa.list_(pa.bool_())]
    rows = [tuple(row.values()) for row in batches.to_pylist()]
    assert rows == [(3, 2, [8], [False]), (3, 5, [7, -1], [True, False])]


def test_batches_stay_large_with_millions_of_receivers():
    n_receivers = 6_500_000
    n_records = 700_000
    rng = np.random.default_rng(1)
    route = ShuffleRoute(("<u4",), compute_relay_group_size(n_receivers))
    hashes = rng.integers(1 << 32, size=n_records)
    batches = route.pack(0, rng.integers(n_receivers, size=n_records), [hashes])
    assert n_records / len(batches) > 250
    assert batches.nbytes / n_records < 6.5


def test_skips_relay_up_to_direct_receiver_limit():
    assert [
        compute_relay_group_size(n, direct_receivers=100) for n in (1, 100, 101)
    ] == [1, 1, 11]
