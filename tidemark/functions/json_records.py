"""Strict schema validation and field extraction for JSON objects.

Objects are validated against a Spark schema. Non-nullable fields are required, field names are
case-sensitive, unknown fields are violations, and values are never coerced: neither "3" nor 3.0 is
an integer. An `ANY_OBJECT` field accepts any object, and a `variant` field accepts any value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    is_variant_null,
    lit,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tidemark.errors import DefinitionError
from tidemark.functions.basics import let, matches
from tidemark.functions.json_tree import (
    as_string,
    as_array,
    is_integer_literal,
    is_object,
    get_json_type,
    as_map,
)
from tidemark.offsets import syntax

ANY_OBJECT = MapType(StringType(), VariantType())

# ISO 8601 patterns for the types that JSON encodes as strings.
_LOCAL_TIME = syntax.TIMESTAMP.replace(" ", "T")
_TEXT_PATTERNS = {
    DateType(): syntax.DATE,
    TimestampNTZType(): _LOCAL_TIME,
    TimestampType(): _LOCAL_TIME + r"(?:Z|[+-][0-9]{2}:[0-9]{2})",
}


def find_violations(members: Column, schema: StructType) -> Column:
    """Return a (`field`, `violation`) struct per violation: unknown, missing, null or wrong_type.

    `members` is the object as a map of variants. It is referenced many times, so prefer a
    precomputed column. The result is empty for a valid object, and null if `members` is null.
    """

    def build_violation(name: Column, violation: Column) -> Column:
        return struct(name.alias("field"), violation.alias("violation"))

    def validate_field(field: StructField) -> Column:
        def as_violation_array(violation: str) -> Column:
            return array(build_violation(lit(field.name), lit(violation)))

        node = try_element_at(members, lit(field.name))
        return (
            when(
                node.isNull(),
                array() if field.nullable else as_violation_array("missing"),
            )
            .when(
                is_variant_null(node),
                array() if field.nullable else as_violation_array("null"),
            )
            .when(matches_type(node, field.dataType), array())
            .otherwise(as_violation_array("wrong_type"))
        )

    unknown_fields = F.filter(map_keys(members), lambda name: ~name.isin(schema.names))
    unknown_violations = transform(
        unknown_fields, lambda name: build_violation(name, lit("unknown"))
    )
    return concat(*map(validate_field, schema), unknown_violations)


def matches_type(node: Column, data_type: DataType) -> Column:
    """Check whether a node other than JSON null matches `data_type`."""
    return coalesce(_matches_type(node, data_type), lit(False))


def get_field_value(members: Column, field: StructField) -> Column:
    """Return a validated field cast to its declared type, or null if it is missing or null."""
    return try_element_at(members, lit(field.name)).try_cast(
        field.dataType.simpleString()
    )


def _matches_type(node: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return let(
            as_map(node), lambda members: size(find_violations(members, data_type)) == 0
        )
    if isinstance(data_type, ArrayType):
        return _all_match_type(
            as_array(node), data_type.elementType, data_type.containsNull
        )
    if data_type == ANY_OBJECT:
        return is_object(node)
    if isinstance(data_type, MapType):
        values = map_values(as_map(node))
        return _all_match_type(values, data_type.valueType, data_type.valueContainsNull)
    if isinstance(data_type, VariantType):
        return lit(True)
    return _matches_json_format(node, data_type) & node.try_cast(data_type).isNotNull()


def _all_match_type(nodes: Column, data_type: DataType, nullable: bool) -> Column:
    return forall(
        nodes,
        lambda node: when(is_variant_null(node), nullable).otherwise(
            matches_type(node, data_type)
        ),
    )


def _matches_json_format(node: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return is_integer_literal(node)
    if isinstance(data_type, FractionalType):
        return get_json_type(node) == "number"
    if isinstance(data_type, (BooleanType, StringType)):
        return schema_of_variant(node) == data_type.typeName().upper()
    if data_type in _TEXT_PATTERNS:
        return matches(as_string(node), _TEXT_PATTERNS[data_type])
    raise DefinitionError(f"JSON has no strict form for {data_type.simpleString()}")
