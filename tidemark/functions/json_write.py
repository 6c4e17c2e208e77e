"""Lossless JSON serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import to_json

# By default Spark drops null fields, truncates to milliseconds and uses the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def json_text(value: Column, pretty: bool = False) -> Column:
    """Serialize a struct, map or array to JSON, with null fields and ISO 8601 dates and times."""
    return to_json(value, {**LOSSLESS_JSON_OPTIONS, "pretty": str(pretty).lower()})
