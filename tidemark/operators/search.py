"""Per-row binary search over a bounded list of sorted values, without a shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tidemark.functions.json_write import LOSSLESS_JSON_OPTIONS, json_text


@dataclass(frozen=True)
class SortedValues:
    """Sorted values of any orderable type, stored as JSON for a lossless round trip to Spark."""

    texts: Sequence[str]
    data_type: DataType

    @classmethod
    def of_numbers(
        cls, numbers: Sequence[int | float], data_type: DataType
    ) -> SortedValues:
        """Create an instance from numbers already sorted in ascending order."""
        return cls([json.dumps(number) for number in numbers], data_type)

    @classmethod
    def collect(cls, df: DataFrame, at_most: int | None = None) -> SortedValues:
        """Collect a bounded single-column DataFrame, downsampling evenly if over `at_most` rows."""
        (field,) = df.schema
        stride = ceil(F.size("sorted") / at_most) if at_most else 1
        sampled = F.filter("sorted", lambda _, index: index % stride == 0)
        json_arrays = transform(sampled, lambda value: json_text(array(value)))
        sorted_df = df.agg(sort_array(collect_list(field.name)).alias("sorted"))
        return cls(
            [text[1:-1] for text in sorted_df.select(json_arrays).first()[0]],
            field.dataType,
        )

    def __len__(self) -> int:
        return len(self.texts)

    def at(self, index: Column) -> Column:
        """Return the value at a zero-based index, or null if the index is out of bounds."""
        return get(self._array(self.texts), index)

    def count_below(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add `output_col` with the number of sorted values less than `value`."""

        def get_pivot(stride: int, node_index: Column) -> Column:
            # Each level embeds only its own pivots, so every value appears once in the query plan.
            return get(self._array(self.texts[stride - 1 :: 2 * stride]), node_index)

        return _binary_search(df, value, len(self), get_pivot, output_col)

    def _array(self, texts: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(texts)}]"),
            ArrayType(self.data_type),
            LOSSLESS_JSON_OPTIONS,
        )


def count_below_in_array(
    df: DataFrame, value: Column, array_col: str, max_size: int, output_col: str
) -> DataFrame:
    """Replace the sorted `array_col` with `output_col`, the count of its elements below `value`."""
    return count_below_in_sequence(
        df, value, partial(get, array_col), max_size, output_col
    ).drop(array_col)


def count_below_in_sequence(
    df: DataFrame,
    value: Column,
    get_element: Callable[[Column], Column],
    max_size: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the number of elements below `value` in an ascending sequence.

    `get_element` takes a zero-based index and must return null past the end of the sequence.
    """

    def get_pivot(stride: int, node_index: Column) -> Column:
        return get_element(node_index * (2 * stride) + (stride - 1))

    return _binary_search(df, value, max_size, get_pivot, output_col)


def _binary_search(
    df: DataFrame,
    value: Column,
    size: int,
    get_pivot: Callable[[int, Column], Column],
    output_col: str,
) -> DataFrame:
    """Unroll a binary search into one projection per level.

    Unlike a loop in a higher-order function, the projections support code generation.
    `get_pivot(stride, n)` returns the value at index `2 * stride * n + stride - 1`.
    """
    zero = lit(0).cast("int" if size < 1 << 30 else "bigint")
    df = df.withColumns({"_sought": value, output_col: zero})
    for level in reversed(range(size.bit_length())):
        bit = when(
            get_pivot(1 << level, col(output_col)) < col("_sought"), 1
        ).otherwise(0)
        df = df.withColumn(output_col, 2 * col(output_col) + bit)
    # The explode is an optimizer barrier: it stops a downstream filter or join on the result from
    # inlining the projections, which would double the expression size at every level.
    return df.drop("_sought").withColumn(output_col, explode(array(output_col)))
