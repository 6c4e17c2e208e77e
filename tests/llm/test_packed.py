"""Test packed key tables against unpacked NumPy arrays."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import records
from tidemark.llm.packed import (
    KeyIndex,
    partition_by_key_range,
    get_shard_start_keys,
    unpack_column,
    pack_row,
    pack,
    get_row_offsets,
    sort_with_indices,
    reshard_rows,
)

UINT64_MAX = (1 << 64) - 1


@pytest.mark.parametrize(
    "numbers", [[], [0], [255, 256], [-1, 3], [0.5, np.nan], range(9000)]
)
def test_pack_unpack_round_trip(numbers):
    numbers = np.array(numbers)
    np.testing.assert_array_equal(
        unpack_column(pack_row(n=numbers), "n", numbers.dtype), numbers
    )


def test_mixed_width_cells_round_trip_in_any_row_order():
    rng = np.random.default_rng(0)
    hashes = rng.integers(UINT64_MAX, size=900, dtype=np.uint64)
    offsets = np.array([0, 0, 1, 400, 900])
    columns = [
        hashes,
        np.sort(hashes),
        np.sort(hashes).astype(np.uint32),
        np.sort(hashes.astype(np.uint32)),
        np.resize(np.array([*[1] * 99, 254, 255, 256, UINT64_MAX], np.uint64), 900),
        np.resize(np.array([*[1] * 99, 255, 1 << 50], np.uint64), 900).cumsum(),
        hashes.astype(np.uint8) | 254,
        hashes % 2 == 0,
    ]
    cells = [
        cell.tolist() for values in columns for cell in np.split(values, offsets[1:-1])
    ]
    packed = pa.table(
        {"n": pa.concat_arrays([pack(values, offsets) for values in columns])}
    )
    for order in (np.arange(len(cells))[::-1], rng.permutation(len(cells))):
        assert unpack_column(packed.take(order), "n").tolist() == [
            n for i in order for n in cells[i]
        ]
        assert np.diff(get_row_offsets(packed.take(order), "n")).tolist() == [
            len(cells[i]) for i in order
        ]


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [0],
        [UINT64_MAX],
        [5, 5, 9],
        [*range(3, 300, 2), UINT64_MAX],
        range(9, 1 << 60, 3**30),
    ],
)
def test_index_lookup_handles_any_key_distribution(keys):
    positions = {key: i for i, key in reversed(list(enumerate(keys)))}
    keys = np.array(keys, np.uint64)
    lookup_keys = np.concatenate(
        [keys, keys + 1, keys - 1, np.array([0, UINT64_MAX], np.uint64)]
    )
    assert KeyIndex(keys).places(lookup_keys).tolist() == [
        positions.get(k, -1) for k in lookup_keys.tolist()
    ]


def test_sorts_keys_differing_only_in_low_bits():
    keys = np.array([UINT64_MAX, 3, 1, UINT64_MAX - 1, 3, 0, 1 << 40, 2], np.uint64)
    sorted_keys, indices = sort_with_indices(keys)
    assert sorted_keys.tolist() == sorted(keys.tolist())
    assert indices.tolist() == np.argsort(keys, kind="stable").tolist()


@pytest.mark.parametrize("new_shards", [1, 3, 7, 12, 50])
def test_resharding_routes_every_key_to_its_new_shard(spark, new_shards):
    boundaries = np.concatenate(
        [get_shard_start_keys(12), get_shard_start_keys(new_shards)]
    )
    keys = np.unique([boundaries, boundaries - np.uint64(1)])
    resharded = records(
        reshard_rows(
            spark.createDataFrame(partition_by_key_range(keys, 12)), 12, new_shards
        )
    )

    def get_shard_key_pairs(rows):
        tables = [(row["shard"], pa.Table.from_pylist([row])) for row in rows]
        return {
            (shard, key)
            for shard, row in tables
            for key in unpack_column(row, "key").tolist()
        }

    expected = get_shard_key_pairs(partition_by_key_range(keys, new_shards).to_pylist())
    assert len(expected) == len(keys) and expected <= get_shard_key_pairs(resharded)
