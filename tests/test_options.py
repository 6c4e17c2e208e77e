"""Tests for parsing and validating stream options."""

import pytest

from tidemark import DefinitionError, TableStream
from tidemark.offsets.cursor import CursorConfig
from tidemark.sources.options import StreamOptions


def test_option_and_column_names_are_case_insensitive(spark, sample_path):
    options = {"PATH": sample_path, "offsetcolumn": "ID", "MaxTriggerOffsetRange": 5}
    stream = TableStream(spark, columns="LABEL, id", STARTINGOFFSET="2", **options)
    assert (stream.column, stream.schema.names) == ("id", ["label", "id"])
    assert stream.pace == CursorConfig(start=2, step=5)


def test_reader_receives_only_passthrough_options_with_case_preserved():
    # The credentials are made up for the test.
    reader_options = {
        "url": "jdbc:example://db",
        "user": "reader",
        "password": "none",
        "sslMode": "on",
    }
    stream_options = {
        "dbtable": "t",
        "offsetColumn": "id",
        "startingOffset": "latest",
        "numPartitions": 2,
    }
    assert (
        StreamOptions({**reader_options, **stream_options}).for_reader()
        == reader_options
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"offsetColumn": None}, "needs the option offsetColumn"),
        ({"offsetColumn": "absent"}, "no column 'absent'"),
        ({"offsetColumn": "label"}, "not string"),
        ({"path": None}, "exactly one of"),
        ({"path": None, "dbtable": "t", "query": "SELECT 1"}, "exactly one of"),
        ({"columns": "label"}, "no column 'id'"),
        ({"schema": "label string"}, "no column 'id'"),
        ({"schema": "id bigint, absent int"}, "no column 'absent'"),
        ({"schema": "id int"}, "declared as int but is bigint"),
        ({"startingOffset": "1.5"}, "not a value"),
        ({"offsetColumn": "tiny", "startingOffset": "128"}, "not a value"),
        ({"startingOffset": "1", "startAfter": "2"}, "not both"),
        ({"maxTriggerOffsetRange": "0"}, "positive whole number"),
        (
            {"offsetColumn": "day", "maxTriggerOffsetRange": "PT1H"},
            "positive ISO 8601 period",
        ),
        ({"offsetColumn": "instant", "safetyLag": "P1M"}, "positive ISO 8601 duration"),
        ({"numPartitions": "0"}, "numPartitions"),
    ],
)
def test_invalid_definition_fails_fast(spark, sample_path, options, message):
    with pytest.raises(DefinitionError, match=message):
        TableStream(spark, **{"path": sample_path, "offsetColumn": "id", **options})
