"""Packed tables of 64-bit values, for data too large to store as one value per row.

Keys are unsigned hashes, range-partitioned into shards. Each row stores a sorted run of one shard's
keys in the binary column `key`, and the corresponding values in additional binary columns.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, expr, sequence
from pyspark.sql.types import StructType

from tidemark.llm.tasks import Batches, map_batches
from tidemark.shipping import shipping_own_code

LOOKUP_REQUEST_SCHEMA = "shard long, key binary, sender long"

# Cell header: bytes per value, delta encoding flag, value count, and base value for the deltas.
_HEADER = "<B?IQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BYTE_WIDTHS = np.arange(1, 9)
_MAX_VALUE_BY_WIDTH = np.array(
    [(1 << 8 * width) - 1 for width in range(1, 9)], np.uint64
)
_NAN_BITS = np.float64(np.nan).view(np.uint64)
_WIDTH_SAMPLE_SIZE = 256
_KEYS_PER_SEARCH = 1 << 14


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode one binary cell per slice of `values`. `offsets` must run from 0 to `len(values)`.

    Values are stored at a byte width that fits most of them, delta-encoded if that is smaller.
    Outliers are appended at full width. This suits counts, sorted keys, and floats with many NaNs.
    """
    if values.dtype == np.float64:
        values = values.view(np.uint64) ^ _NAN_BITS
    values = np.ascontiguousarray(values).view(f"<u{values.itemsize}")
    stride = len(values) // _WIDTH_SAMPLE_SIZE + 1
    width = _choose_byte_width(values[::stride])
    delta_width = _choose_byte_width(values[1::stride] - values[:-1:stride])
    bases = np.zeros(len(offsets) - 1, values.dtype)
    if is_delta := delta_width < width:
        deltas = np.empty(len(values) + 1, values.dtype)
        np.subtract(values[1:], values[:-1], out=deltas[1:-1])
        deltas[offsets] = 0
        bases = values.take(offsets[:-1], mode="clip")
        values = deltas[:-1]
        width = delta_width

    outliers = np.flatnonzero(
        values >= values.dtype.type(_MAX_VALUE_BY_WIDTH[width - 1])
    )
    truncated = np.ndarray(len(values), f"V{width}", values, strides=values.itemsize)
    if width < values.itemsize:
        truncated = truncated.copy()
        truncated[outliers] = np.void(b"\xff" * width)
    body = memoryview(truncated.view(np.uint8))
    tail = memoryview(values[outliers].astype("<u8"))
    outlier_offsets = outliers.searchsorted(offsets)
    parts = []
    runs = zip(
        bases.tolist(), pairwise(offsets.tolist()), pairwise(outlier_offsets.tolist())
    )
    for base, (start, stop), outlier_range in runs:
        header = struct.pack(_HEADER, width, is_delta, stop - start, base)
        parts += header, body[start * width : stop * width], tail[slice(*outlier_range)]
    byte_offsets = (
        np.arange(len(offsets)) * _HEADER_BYTES + offsets * width + outlier_offsets * 8
    )
    buffers = [
        *pa.array(byte_offsets, pa.int32()).buffers(),
        pa.py_buffer(b"".join(parts)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bases), buffers)


def _choose_byte_width(values: np.ndarray) -> int:
    outlier_counts = len(values) - np.sort(values).searchsorted(_MAX_VALUE_BY_WIDTH)
    return (
        int(
            np.argmin(
                (_BYTE_WIDTHS * len(values) + 8 * outlier_counts)[: values.itemsize]
            )
        )
        + 1
    )


def _cells(table: pa.Table, column: str) -> Iterator[tuple]:
    """Yield the header fields, packed values and outliers of each non-null cell."""
    for cell in table[column]:
        if cell.is_valid:
            data = memoryview(cell.as_buffer())
            width, is_delta, size, base = struct.unpack_from(_HEADER, data)
            body_end = _HEADER_BYTES + size * width
            yield width, is_delta, size, base, data[_HEADER_BYTES:body_end], data[
                body_end:
            ]


def unpack_column(table: pa.Table, column: str, dtype: type = np.uint64) -> np.ndarray:
    """Decode a packed column into a flat array in row order, skipping null cells."""
    cells = [cell for cell in _cells(table, column) if cell[2]]
    values = remaining = np.empty(sum(cell[2] for cell in cells), np.uint64)
    for (width, is_delta), group in groupby(cells, lambda cell: cell[:2]):
        *_, sizes, bases, bodies, tails = zip(*group)
        part = remaining[: sum(sizes)]
        remaining = remaining[sum(sizes) :]
        strided_view = np.ndarray(
            len(part), "<u8", b"".join([*bodies, bytes(8)]), strides=width
        )
        np.bitwise_and(strided_view, _MAX_VALUE_BY_WIDTH[width - 1], out=part)
        if outliers := b"".join(tails):
            part[np.flatnonzero(part == _MAX_VALUE_BY_WIDTH[width - 1])] = (
                np.frombuffer(outliers, "<u8")
            )
        if is_delta:
            starts = np.cumsum([0, *sizes[:-1]])
            boundary_deltas = np.array(bases, np.uint64)
            boundary_deltas[1:] -= (boundary_deltas + np.add.reduceat(part, starts))[
                :-1
            ]
            part[starts] = boundary_deltas
            np.cumsum(part, out=part)
    if dtype == np.float64:
        values ^= _NAN_BITS
    return values.view(dtype)


def get_row_offsets(table: pa.Table, column: str) -> np.ndarray:
    """Return each non-null cell's offset in the unpacked array, followed by the total length."""
    return np.cumsum([0, *(cell[2] for cell in _cells(table, column))])


def pack_row(**columns: np.ndarray | int) -> pa.Table:
    """Build a single-row table, packing each array into a binary cell."""
    cells = [
        (
            pack(value, np.array([0, len(value)]))
            if isinstance(value, np.ndarray)
            else [value]
        )
        for value in columns.values()
    ]
    return pa.table(cells, list(columns))


def get_shard_start_keys(shards: int) -> np.ndarray:
    """Split the key space into `shards` equal ranges and return their lower bounds."""
    return (np.arange(shards, dtype=np.uint64) << 32) // shards << 32


def partition_by_key_range(
    keys: np.ndarray, shards: int, dropped_bits: int = 0, **columns: np.ndarray | int
) -> pa.Table:
    """Pack sorted keys into one row per non-empty shard. Scalar columns repeat on every row.

    Keys may already be right-shifted by `dropped_bits` (at most 32), since those bits do not
    affect shard assignment.
    """
    start_keys = (get_shard_start_keys(shards) >> dropped_bits).astype(keys.dtype)
    offsets = np.append(np.searchsorted(keys, start_keys), len(keys))
    nonempty_shards = np.flatnonzero(np.diff(offsets))
    result = {"shard": nonempty_shards}
    for name, values in {"key": keys, **columns}.items():
        if isinstance(values, np.ndarray):
            result[name] = pack(values, np.append(offsets[nonempty_shards], len(keys)))
        else:
            result[name] = np.full(len(nonempty_shards), values)
    return pa.table(result)


def reshard_rows(df: DataFrame, shards: int, new_shards: int) -> DataFrame:
    """Replicate each packed row to every new shard that overlaps its current shard's key range."""
    first = expr(f"shard * {new_shards} div {shards}")
    last = expr(f"((shard + 1) * {new_shards} - 1) div {shards}")
    return df.withColumn("shard", explode(sequence(first, last)))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. The sort is stable."""
    # Sorting values is much faster than argsort, so encode each index in its key's low bits.
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~mask
    order |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    order.sort()
    order = np.bitwise_and(order, mask, out=order).view(np.int64)
    ordered = keys.take(order)
    # Only keys with identical high bits can still be out of order.
    ties = np.unique(ordered[np.flatnonzero(ordered[1:] < ordered[:-1])] & ~mask)
    for run in map(
        slice, ordered.searchsorted(ties), ordered.searchsorted(ties | mask, "right")
    ):
        run_order = np.argsort(ordered[run], kind="stable")
        ordered[run], order[run] = ordered[run][run_order], order[run][run_order]
    return ordered, order


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(*keys: np.ndarray) -> np.ndarray:
    """Concatenate, sort and deduplicate the key arrays."""
    merged = np.concatenate(keys)
    merged.sort()
    return merged.take(find_run_starts(merged))


class KeyIndex:
    """An index over sorted keys that stores the start offset of each small key range.

    Hashes are uniformly distributed, so most lookups resolve on the first probe. The rest fall
    back to a short linear scan and then binary search.
    """

    def __init__(self, sorted_keys: np.ndarray):
        self._keys = np.append(sorted_keys, _MAX_VALUE_BY_WIDTH[-1])
        self._lowest, highest = self._keys[[0, len(sorted_keys) - 1]]
        span = int(highest - self._lowest)
        self._shift = max(span.bit_length() - len(sorted_keys).bit_length() - 1, 0)
        range_counts = np.bincount(self._range_of(sorted_keys) + 1, minlength=1)
        self._firsts = np.cumsum(range_counts, out=range_counts).astype(np.uint32)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key's first occurrence, or -1 if it is missing."""
        indices = np.empty(len(keys), np.int64)
        for start in range(0, len(keys), _KEYS_PER_SEARCH):
            chunk = slice(start, start + _KEYS_PER_SEARCH)
            indices[chunk] = self._search(keys[chunk])
        return indices

    def _range_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys - self._lowest) >> self._shift).view(np.int64)

    def _search(self, keys: np.ndarray) -> np.ndarray:
        indices = self._firsts.take(self._range_of(keys), mode="clip").astype(np.int64)
        candidates = self._keys.take(indices)
        pending = missed = np.flatnonzero(candidates < keys)
        for _ in range(2):
            indices[pending] = next_indices = indices[pending] + 1
            pending = pending[
                np.flatnonzero(self._keys.take(next_indices) < keys[pending])
            ]
        indices[pending] = self._keys.searchsorted(keys[pending])
        candidates[missed] = self._keys.take(indices[missed])
        return (indices + 1) * (
            (candidates == keys) & (indices < len(self._keys) - 1)
        ) - 1


def repartition_and_group(
    df: DataFrame, num_partitions: int, *keys: str
) -> GroupedData:
    """Repartition and group by `keys`. One shard is too small to justify a task's startup cost."""
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def map_rows(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` row by row so that only one row is unpacked at a time."""

    def apply_per_row(batches: Batches) -> Batches:
        for batch in batches:
            for index in range(len(batch)):
                yield from func(pa.table(batch.slice(index, 1))).to_batches()

    return map_batches(df, apply_per_row, schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each left group and its matching right group, which may be empty."""

    def apply_to_cogroup(left_group, right_group):
        return func(left_group, right_group) if len(left_group) else pa.table({})

    with shipping_own_code():
        return left.cogroup(right).applyInArrow(apply_to_cogroup, schema)


def look_up_values(
    df: DataFrame,
    get_keys: Callable[[pa.Table], np.ndarray],
    lookup_df: DataFrame,
    shards: int,
    num_tasks: int,
) -> DataFrame:
    """Look up the `value` in `lookup_df` for each key from `get_keys(row)`, defaulting to 0.

    `df` must have one row per shard. Each shard deduplicates its requests to avoid hot keys.
    """

    def build_requests(row: pa.Table) -> pa.Table:
        return partition_by_key_range(
            sorted_distinct(get_keys(row)), shards, sender=row["shard"][0].as_py()
        )

    def fetch_values(request: pa.Table, entries: pa.Table) -> pa.Table:
        indices = KeyIndex(unpack_column(entries, "key")).places(
            unpack_column(request, "key")
        )
        values = np.append(unpack_column(entries, "value", np.int64), 0)[indices]
        return request.set_column(
            1, "value", pack(values, get_row_offsets(request, "key"))
        )

    def merge(row: pa.Table, fetched: pa.Table) -> pa.Table:
        keys, order = sort_with_indices(get_keys(row))
        counts = np.diff(find_run_starts(keys), append=len(keys))
        values = np.empty_like(order)
        values[order] = np.repeat(
            unpack_column(fetched.sort_by("shard"), "value", np.int64), counts
        )
        return pack_row(shard=row["shard"][0].as_py(), value=values)

    requests = repartition_and_group(
        map_rows(df, build_requests, LOOKUP_REQUEST_SCHEMA), num_tasks, "shard"
    )
    lookup = repartition_and_group(lookup_df, num_tasks, "shard")
    schema = "shard long, value binary"
    responses = map_cogroups(requests, lookup, fetch_values, f"{schema}, sender long")
    by_sender = repartition_and_group(responses, num_tasks, "sender")
    return map_cogroups(
        repartition_and_group(df, num_tasks, "shard"), by_sender, merge, schema
    )
