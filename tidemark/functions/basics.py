"""Small building blocks for column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    from_json,
    inline,
    lit,
    pmod,
    transform,
)
from pyspark.sql.types import ArrayType, StructType


def named(name: str) -> Column:
    """Return the top-level column with this exact name, quoted to allow dots and spaces."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, lit(True))


def matches(text: Column, pattern: str) -> Column:
    """Test for a full regex match. Unlike `$`, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row however often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def number_array(values: Sequence[int | float], element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without requiring a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(inline(from_json(lit(rows_json), ArrayType(schema))))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding down."""
    return truncating_divide(dividend - pmod(dividend, lit(divisor)), divisor)
