"""Fallback parsing for the rare JSON strings that may exceed the limits of Spark's parser.

Spark rejects input beyond 1,000 nesting levels, 1,000 digits in a number, 50,000 characters in a
key or 20 million in a string. JSON itself has no such limits, so this input is reparsed in Python.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark.errors import PySparkValueError
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    pandas_udf,
    regexp_count,
    when,
)
from pyspark.sql.types import VariantType, VariantVal

from tidemark.shipping import shipping_own_code

# Spark traverses variants recursively. Deeper containers are validated, then replaced with null.
MAX_TREE_DEPTH = 1500

_MIN_PARSER_LIMIT = 1000
_MAX_FIELD_NAME_LENGTH = 50_000
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)


def with_oversized_fallback(parsed: Column, text: Column) -> Column:
    """Return `parsed`, falling back to Python for valid JSON that exceeds Spark's parser limits."""
    may_be_oversized = (octet_length(text) > _MIN_PARSER_LIMIT) & (
        (octet_length(text) > _MAX_FIELD_NAME_LENGTH)
        | (regexp_count(text, lit(r"[\[{]")) > _MIN_PARSER_LIMIT)
        | text.rlike(rf"(?<![-+.\deE])[-+.\deE]{{{_MIN_PARSER_LIMIT}}}")
    )
    with shipping_own_code():
        parse_udf = pandas_udf(_parse_all, VariantType())
        return coalesce(
            parsed, parse_udf(when(parsed.isNull() & may_be_oversized, text))
        )


def _parse_all(texts: pd.Series) -> pd.Series:
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * MAX_TREE_DEPTH))
    return texts.map(_parse, na_action="ignore")


def _parse(text: str) -> VariantVal | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"JSON has no {constant}")

    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) <= 38 else float(digits)

    decoder = json.JSONDecoder(parse_int=parse_integer, parse_constant=reject_constant)
    try:
        *_, root = map(decoder.decode, _split_by_depth(text))
        return VariantVal.parseJson(json.dumps(root))
    except (ValueError, PySparkValueError):
        return None


def _split_by_depth(text: str) -> list[str]:
    """Split JSON every `MAX_TREE_DEPTH` levels, root last, leaving null for extracted subtrees."""
    chunks = []
    chunk_stack = [[]]
    depth = 0
    cursor = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        depth -= token[0] in "]}"
        if depth > 0 and depth % MAX_TREE_DEPTH == 0:
            if token[0] in "[{":
                chunk_stack[-1] += [text[cursor : token.start()], " null "]
                chunk_stack.append([])
                cursor = token.start()
            elif token[0] in "]}":
                chunks.append("".join([*chunk_stack.pop(), text[cursor : token.end()]]))
                cursor = token.end()
        depth += token[0] in "[{"
    chunk_stack[-1].append(text[cursor:])
    return [*chunks, *map("".join, reversed(chunk_stack))]
