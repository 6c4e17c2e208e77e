"""Validate a table of stream definitions before running them.

Each definition has a `stream_id` and an `option_list` of `option_name` and `option_value` pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    min_by,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType

from tidemark.functions.basics import matches
from tidemark.functions.offset_text import dispatch_by_type_name, parse_offset
from tidemark.offsets import syntax
from tidemark.offsets.axes import DecimalAxis, get_axis_for_type
from tidemark.sources.options import (
    OFFSET_COLUMN,
    QUERY,
    RANGE,
    STARTING_OFFSET,
    TABLE,
    URL,
)


def option_value(name: str) -> Column:
    """Return an option's last non-null value, matching its name case-insensitively."""
    matching_options = F.filter(
        "option_list",
        lambda option: (lower(option["option_name"]) == name.lower())
        & option["option_value"].isNotNull(),
    )
    return try_element_at(matching_options, lit(-1))["option_value"]


def validate_definitions(
    definitions: DataFrame,
    catalog: DataFrame,
    offset_types: Sequence[str] | None = None,
) -> DataFrame:
    """Return each definition's `status` (its first validation error, or `ok`) and `offset_type`.

    `catalog` lists `table_name`, `column_no`, `column_name` and `data_type`. It does not cover
    query schemas, so query-based definitions are reported as `unchecked`. `offset_types` restricts
    the allowed offset column types, given as type names without precision.
    """
    names = (URL, TABLE, QUERY, OFFSET_COLUMN, RANGE, STARTING_OFFSET)
    options_df = definitions.select(
        "stream_id", *(option_value(name).alias(name) for name in names)
    )
    url, table, query, column, span, start = map(col, names)
    types_df = catalog.groupBy(
        "table_name", lower("column_name").alias("column_name")
    ).agg(min_by("data_type", "column_no").alias("data_type"))
    is_offset_column = (table == types_df["table_name"]) & (
        lower(column) == types_df["column_name"]
    )
    data_type = col("data_type")

    precheck_status = (
        when(url.isNull(), "no_url")
        .when(table.isNull() == query.isNull(), "bad_relation")
        .when(column.isNull(), "no_offset_column")
        .when(query.isNotNull(), "unchecked")
        .when(data_type.isNull(), "unknown_column")
    )
    is_supported = dispatch_by_type_name(
        data_type, lambda _: lit(1), lit(1)
    ).isNotNull()
    if offset_types is not None:
        is_supported &= substring_index(data_type, "(", 1).isin(list(offset_types))
    offset_status = (
        when(~is_supported, "unsupported_type")
        .when(span.isNotNull() & ~_is_valid_span(span, data_type), "bad_range")
        .when(start.isNotNull() & ~_is_start(start, data_type), "bad_start")
        .otherwise("ok")
    )
    return options_df.join(types_df, is_offset_column, "left").select(
        "stream_id",
        coalesce(precheck_status, offset_status).alias("status"),
        when(precheck_status.isNull(), data_type).alias("offset_type"),
    )


def _is_valid_span(text: Column, data_type: Column) -> Column:
    is_well_formed = dispatch_by_type_name(
        data_type,
        lambda axis: matches(text, axis.span_pattern),
        for_decimals=matches(text, DecimalAxis.span_pattern),
    )
    return is_well_formed & text.rlike(syntax.NONZERO_DIGIT)


def _is_start(text: Column, data_type: Column) -> Column:
    is_valid_offset = dispatch_by_type_name(
        data_type,
        lambda axis: parse_offset(text, axis).isNotNull(),
        for_decimals=parse_offset(text, get_axis_for_type(DoubleType())).isNotNull(),
    )
    return text.isin(syntax.EARLIEST, syntax.LATEST) | is_valid_offset
