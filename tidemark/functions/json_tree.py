"""Strict parsing and traversal of JSON as a tree of variants, without type coercion."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    lit,
    map_entries,
    schema_of_variant,
    size,
    str_to_map,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tidemark.session import ALLOW_DUPLICATE_KEYS_SETTING

logger = logging.getLogger(__name__)

OBJECT_TYPE = "map<string, variant>"
ARRAY_TYPE = "array<variant>"

# Separates the JSON type from the path in each `list_typed_paths` entry.
TYPED_PATH_SEPARATOR = " "

# Only an object can be cast to this type, and the cast copies none of its members.
_ANY_OBJECT = StructType()

# Maps scalar variant type names to JSON types. All other scalars are numbers.
_SCALAR_TYPE_NAMES = "STRING:string,BOOLEAN:boolean,VOID:null"

# Random, so producers cannot predict it and no payload contains it.
_END_SENTINEL = uuid.uuid4().hex


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate key instead of rejecting the document.

    This is only available as a session setting that is read at execution time, so it is left set.
    """
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_SETTING).lower() != "true":
        logger.warning(
            "setting %s, which also loosens parse_json", ALLOW_DUPLICATE_KEYS_SETTING
        )
        spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")


def wrap_with_sentinel(text: Column) -> Column:
    """Wrap JSON text in an array with a sentinel as its second element. See `unwrap_sentinel`.

    Spark stops parsing after the first value and ignores trailing content. The sentinel is parsed
    as the second element only if the text has no trailing content.
    """
    return concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))


def unwrap_sentinel(wrapped: Column, data_type: str = "variant") -> Column:
    """Return the wrapped value, or null unless the original text was exactly one JSON value."""
    has_sentinel = try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    return when(has_sentinel, try_variant_get(wrapped, "$[0]", data_type))


def get_node(tree: Column, path: str) -> Column:
    """Return the value at a path such as `$.origin.route[0]`, or SQL null if it is missing."""
    return try_variant_get(tree, path, "variant")


def get_json_type(node: Column) -> Column:
    """Return the JSON type (object, array, string, number, boolean, null); SQL null if missing."""
    scalar_type = try_element_at(
        str_to_map(lit(_SCALAR_TYPE_NAMES)), schema_of_variant(node)
    )
    return (
        when(is_object(node), "object")
        .when(node.try_cast(ArrayType(_ANY_OBJECT)).isNotNull(), "array")
        .when(node.isNotNull(), coalesce(scalar_type, lit("number")))
    )


def is_object(node: Column) -> Column:
    """Check whether the node is a JSON object, regardless of its members."""
    return node.try_cast(_ANY_OBJECT).isNotNull()


def is_integer_literal(node: Column) -> Column:
    """Check whether the node is a 64-bit integer written without a fraction or exponent."""
    return schema_of_variant(node) == "BIGINT"


def as_string(node: Column) -> Column:
    """Return the decoded value of a JSON string, or null for any other node."""
    return when(schema_of_variant(node) == "STRING", node.try_cast("string"))


def as_integer(node: Column) -> Column:
    """Return an integer literal as a bigint, or null for any other node."""
    return when(is_integer_literal(node), node.try_cast("bigint"))


def as_number(node: Column) -> Column:
    """Return a JSON number as a double, or null for any other node."""
    return when(get_json_type(node) == "number", node.try_cast("double"))


def as_map(node: Column) -> Column:
    """Return a JSON object as a map of keys to variants, or null for any other node."""
    return node.try_cast(OBJECT_TYPE)


def as_array(node: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other node."""
    return node.try_cast(ARRAY_TYPE)


def list_typed_paths(tree: Column, max_depth: Column) -> Column:
    """List a typed path such as `number $.route[].ms` per node, including containers and the root.

    The traversal is breadth-first within each row, so deeper nesting needs no extra table scan.
    `max_depth` must be at least the number of containers enclosing the deepest value.
    """

    def build_entry(path: Column, node: Column) -> Column:
        return struct(
            path.alias("path"), get_json_type(node).alias("kind"), node.alias("node")
        )

    def get_children(parent: Column) -> Column:
        path, node = parent["path"], parent["node"]
        members = transform(
            map_entries(as_map(node)),
            lambda member: build_entry(
                concat(path, lit("."), member["key"]), member["value"]
            ),
        )
        element_path = concat(path, lit("[]"))
        elements = transform(
            as_array(node), lambda element: build_entry(element_path, element)
        )
        return when(parent["kind"] == "object", members).otherwise(elements)

    def format_typed_path(entry: Column) -> Column:
        return concat(entry["kind"], lit(TYPED_PATH_SEPARATOR), entry["path"])

    def accumulate_paths(acc: Column) -> Column:
        return concat(acc["above"], transform(acc["level"], format_typed_path))

    def descend(acc: Column, _: Column) -> Column:
        containers = F.filter(
            acc["level"], lambda entry: entry["kind"].isin("object", "array")
        )
        next_level = flatten(transform(containers, get_children))
        next_acc = struct(
            next_level.alias("level"), accumulate_paths(acc).alias("above")
        )
        return when(size(acc["level"]) > 0, next_acc).otherwise(acc)

    initial_acc = struct(array(build_entry(lit("$"), tree)), array()).cast(
        "struct<level: array<struct<path: string, kind: string, node: variant>>, "
        "above: array<string>>"
    )
    levels = array_repeat(lit(0), max_depth)
    return when(
        tree.isNotNull(), aggregate(levels, initial_acc, descend, accumulate_paths)
    )
