"""Reference implementation of the JSON jobs, parsing each payload with Python's json module."""

import json
import re
from datetime import date

INVALID = object()

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def kind(value):
    return (
        "invalid" if value is INVALID else _JSON_TYPE_NAMES.get(type(value), "number")
    )


def is_integer(value, bits):
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def parse_date(value):
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
            else None
        )
    except (TypeError, ValueError):
        return None


_REQUIRED_FIELDS = ("qty", "paid")
_FIELD_VALIDATORS = {
    "qty": lambda value: is_integer(value, 32),
    "paid": lambda value: type(value) is bool,
    "label": lambda value: type(value) is str,
    "due": lambda value: parse_date(value) is not None,
    "tags": lambda value: type(value) is list
    and all(type(tag) is str for tag in value),
    "origin": lambda value: type(value) is dict,
}


def find_violations(message):
    violations = [(name, "missing") for name in _REQUIRED_FIELDS if name not in message]
    for name, value in message.items():
        if name not in _FIELD_VALIDATORS:
            violations.append((name, "unknown"))
        elif value is None and name in _REQUIRED_FIELDS:
            violations.append((name, "null"))
        elif value is not None and not _FIELD_VALIDATORS[name](value):
            violations.append((name, "wrong_type"))
    return violations


def decode_message(value):
    """Validate a parsed message and return (error, qty, paid, label, due, tags)."""
    if type(value) is not dict:
        return ("malformed" if value is INVALID else "not_object", *[None] * 5)
    if find_violations(value):
        return ("bad_fields", *[None] * 5)
    optional_values = (
        value.get("label"),
        parse_date(value.get("due")),
        value.get("tags"),
    )
    return (None, value["qty"], value["paid"], *optional_values)


def at(value, *path):
    for segment in path:
        if type(segment) is str and type(value) is dict:
            value = value.get(segment)
        elif type(segment) is int and type(value) is list and segment < len(value):
            value = value[segment]
        else:
            return None
    return value


def walk(value, path="$"):
    yield path, kind(value)
    if type(value) is dict:
        for name, member in value.items():
            yield from walk(member, f"{path}.{name}")
    elif type(value) is list:
        for element in value:
            yield from walk(element, f"{path}[]")
