"""Parse, validate and profile JSON payloads, and convert rows to a target schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    regexp_count,
    size,
    struct,
    substr,
    substring_index,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from tidemark.functions.basics import named
from tidemark.functions.json_outsized import with_oversized_fallback
from tidemark.functions.json_records import get_field_value, find_violations
from tidemark.functions.json_tree import (
    OBJECT_TYPE,
    TYPED_PATH_SEPARATOR,
    allow_duplicate_json_keys,
    list_typed_paths,
    wrap_with_sentinel,
    unwrap_sentinel,
)
from tidemark.functions.offset_text import format_offset
from tidemark.offsets.axes import get_axis_for_type
from tidemark.session import repartition_if_small

VARIANT_COLUMN = "tree"
RECORD_COLUMN = "record"
ERROR_COLUMN = "error"

_WRAPPED_COLUMN = "_sealed"
_MEMBERS_COLUMN = "_members"


def with_variant(df: DataFrame, payload_col: str) -> DataFrame:
    """Parse the payload into the variant `tree`; null unless it is exactly one valid JSON value."""
    return (
        _with_parsed_payload(df, payload_col)
        .withColumn(VARIANT_COLUMN, unwrap_sentinel(col(_WRAPPED_COLUMN)))
        .drop(_WRAPPED_COLUMN)
    )


def with_record(df: DataFrame, payload_col: str, schema: StructType) -> DataFrame:
    """Add either the typed `record` or an `error`: malformed, not_object or bad_fields."""
    members = col(_MEMBERS_COLUMN)
    parse_error = when(
        unwrap_sentinel(col(_WRAPPED_COLUMN)).isNull(), "malformed"
    ).otherwise("not_object")
    has_violations = size(find_violations(members, schema)) > 0
    error = when(members.isNull(), parse_error).when(has_violations, "bad_fields")
    record = struct(
        *(get_field_value(members, field).alias(field.name) for field in schema)
    )
    return (
        _with_members(df, payload_col)
        .withColumn(ERROR_COLUMN, error)
        .withColumn(RECORD_COLUMN, when(col(ERROR_COLUMN).isNull(), record))
        .drop(_WRAPPED_COLUMN, _MEMBERS_COLUMN)
    )


def list_violations(
    df: DataFrame, key: str, payload_col: str, schema: StructType
) -> DataFrame:
    """Return the key, `field` and `violation` for each schema violation in JSON object payloads."""
    violations = find_violations(col(_MEMBERS_COLUMN), schema)
    return _with_members(df, payload_col).select(named(key), inline(violations))


def profile_json_paths(df: DataFrame, key: str, payload_col: str) -> DataFrame:
    """Return `n_values`, `n_rows` and the `first` key per `path` and `kind` in valid payloads.

    Paths are deduplicated within each row, so counting rows does not require a shuffle by key.
    """
    opening_brackets = regexp_count(named(payload_col), lit(r"[\[{]"))
    typed_paths = col("_places")
    typed_path = col("_place")
    # Emit each row's paths twice: first every occurrence, then the distinct paths.
    exploded = posexplode(concat(typed_paths, array_distinct(typed_paths))).alias(
        "_index", "_place"
    )
    is_occurrence = col("_index") < col("_size")
    json_type = substring_index(typed_path, TYPED_PATH_SEPARATOR, 1)
    path = substr(typed_path, length(json_type) + 2)
    return (
        with_variant(df, payload_col)
        .select(
            named(key),
            list_typed_paths(col(VARIANT_COLUMN), opening_brackets).alias("_places"),
        )
        .select(named(key), typed_paths, size(typed_paths).alias("_size"))
        .select(named(key), "_size", exploded)
        .groupBy(typed_path)
        .agg(
            count_if(is_occurrence).alias("n_values"),
            count_if(~is_occurrence).alias("n_rows"),
            F.min(named(key)).alias("first"),
        )
        .select(
            path.alias("path"), json_type.alias("kind"), "n_values", "n_rows", "first"
        )
    )


def with_converted_record(
    df: DataFrame, schema: StructType, source_cols: Mapping[str, str]
) -> DataFrame:
    """Add either a `record` built from `source_cols` or the `error` of the first failing field.

    The error is null_required, overflow for a number outside the field's range, or invalid for any
    other value that cannot be cast to the field's type. Values never wrap around or get clamped.
    """
    values, errors = [], []
    for field in schema:
        source = named(source_cols[field.name])
        source_type = df.schema[source_cols[field.name]].dataType
        value = _convert_value(source, source_type, field.dataType)
        is_numeric = all(
            isinstance(t, NumericType) for t in (source_type, field.dataType)
        )
        values.append(value.alias(field.name))
        errors.append(
            when(source.isNull(), None if field.nullable else "null_required").when(
                value.isNull(), "overflow" if is_numeric else "invalid"
            )
        )
    validated_df = df.withColumn(ERROR_COLUMN, coalesce(*errors))
    return validated_df.withColumn(
        RECORD_COLUMN, when(col(ERROR_COLUMN).isNull(), struct(*values))
    )


def _convert_value(value: Column, source: DataType, target: DataType) -> Column:
    if isinstance(target, StringType) and isinstance(
        source, (DecimalType, TimestampType)
    ):
        # A cast would make the string depend on the session time zone or ANSI mode.
        return format_offset(value, get_axis_for_type(source))
    if isinstance(target, IntegralType) and isinstance(source, IntegralType):
        # Check the range first, since a failing try_cast incurs an exception per row.
        target_axis = get_axis_for_type(target)
        value = when(value.between(target_axis.lowest, target_axis.highest), value)
    return value.try_cast(target)


def _with_parsed_payload(df: DataFrame, payload_col: str) -> DataFrame:
    """Add the parsed payload as its own column, so repeated references do not reparse it."""
    allow_duplicate_json_keys(df.sparkSession)
    wrapped = wrap_with_sentinel(named(payload_col))
    parsed_df = repartition_if_small(df).withColumn(
        _WRAPPED_COLUMN, try_parse_json(wrapped)
    )
    return parsed_df.withColumn(
        _WRAPPED_COLUMN, with_oversized_fallback(col(_WRAPPED_COLUMN), wrapped)
    )


def _with_members(df: DataFrame, payload_col: str) -> DataFrame:
    return _with_parsed_payload(df, payload_col).withColumn(
        _MEMBERS_COLUMN, unwrap_sentinel(col(_WRAPPED_COLUMN), OBJECT_TYPE)
    )
