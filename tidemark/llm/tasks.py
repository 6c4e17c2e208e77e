"""Helpers for running NumPy code in Spark tasks on chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StructType

from tidemark.shipping import shipping_own_code

Batches = Iterator[pa.RecordBatch]

TEXT_BYTES_PER_CHUNK = 1 << 20
_VALUES_PER_SEGMENT = 1 << 14
_TASKS_PER_GROUP = 1024


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` without requiring this package to be installed on the executors."""
    with shipping_own_code():
        return df.mapInArrow(function, schema)


def text_function(
    function: Callable[..., pa.Array],
    result: DataType | str,
    text: Column,
    *others: Column,
) -> Column:
    """Apply `function` as an Arrow UDF to `text` and any other columns, one chunk at a time."""

    def apply_in_chunks(texts, *arrays):
        return pa.concat_arrays(
            [
                function(*(array[chunk] for array in (texts, *arrays)))
                for chunk in chunk_texts(texts)
            ]
        )

    with shipping_own_code():
        return arrow_udf(apply_in_chunks, result)(text, *others)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        limit = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def chunk_texts(
    texts: pa.Array, max_bytes: int = TEXT_BYTES_PER_CHUNK
) -> Iterator[slice]:
    """Yield slices of whole texts, up to `max_bytes` each. An oversized text gets its own slice."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of `range(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def tree_aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `df` into a fixed-shape array, with `accumulate(total, batch)` adding each batch in place.

    Partition totals are split into segments and tree-aggregated over two shuffles. However many
    partitions there are, no task has to read all their totals and the driver collects only one copy.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        group = TaskContext.get().partitionId() // _TASKS_PER_GROUP
        for batch in batches:
            accumulate(total, batch)
        segments = np.split(
            total.ravel(), range(_VALUES_PER_SEGMENT, total.size, _VALUES_PER_SEGMENT)
        )
        yield from _segments_to_batches(dict(enumerate(segments)), group)

    schema = "slab long, numbers binary, group long"
    segments_df = map_batches(df, aggregate_partition, schema)
    for keys in (["slab", "group"], ["slab"]):
        segments_df = map_batches(segments_df.repartition(*keys), _sum_segments, schema)
    total = np.zeros(shape)
    for segment_id, values, _ in segments_df.collect():
        total.ravel()[segment_id * _VALUES_PER_SEGMENT :][:_VALUES_PER_SEGMENT] = (
            np.frombuffer(values)
        )
    return total


def _sum_segments(batches: Batches) -> Batches:
    totals = {}
    for batch in batches:
        for segment_id, values in zip(batch["slab"].to_pylist(), batch["numbers"]):
            totals[segment_id] = totals.get(segment_id, 0) + np.frombuffer(
                values.as_buffer()
            )
    yield from _segments_to_batches(totals, group=0)


def _segments_to_batches(segments: dict[int, np.ndarray], group: int) -> Batches:
    nonzero = {
        segment_id: values.tobytes()
        for segment_id, values in segments.items()
        if values.any()
    }
    if nonzero:
        columns = [list(nonzero), list(nonzero.values()), [group] * len(nonzero)]
        yield pa.record_batch(columns, ["slab", "numbers", "group"])
