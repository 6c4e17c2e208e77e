"""Compare the JSON jobs with Python's parser on outbox data and edge-case payloads."""

import json
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, format_string, lit, replace, struct
from pyspark.sql.types import StructType

from tests import plain_json
from tests.support import create_df
from tidemark.functions.json_outsized import MAX_TREE_DEPTH
from tidemark.functions.json_write import json_text
from tidemark.jobs.payloads import reading, writing
from tidemark.operators.payloads import with_converted_record, with_record


def message(members):
    return f'{{"qty": 1, "paid": true, {members}}}'


def messages_with_field_values(name, *values):
    return [message(f'"{name}": {value}') for value in values]


# Synthetic payloads covering edge cases and deliberately malformed JSON.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \n",
        "null",
        "true",
        "-0",
        "1e999",
        '"text"',
        "[]",
        "{}",
        "[[1, [null]], {}]",
    ),
    *(
        "1,2",
        "1] x",
        "1} x",
        '1,"x',
        "[1",
        "{} {}",
        "{},",
        "01",
        "1.",
        "+1",
        "NaN",
        "[1,]",
        "tru",
    ),
    *(
        "{'qty': 1}",
        '{"a": 1 /* note */}',
        '"raw\ttab"',
        '"\\x"',
        "﻿{}",
        "{qty: 1}",
        "{}\f",
    ),
    f" \t{message('"label": " padded "')}\r\n",
    message('"qty": 2, "label": 5, "label": "last counts"'),
    message(
        '"q\\u0074y": null, "Qty": 1, " paid": 1, "": null, "trace.id": 1, "trace": {"id": 2}'
    ),
    *messages_with_field_values(
        "qty", "2147483648", "-2147483648", "1.0", "1e0", '"1"', "true"
    ),
    *messages_with_field_values("paid", "1", '"true"', "null", "false"),
    *messages_with_field_values(
        "due", '"2024-02-29"', '"2025-02-29"', '"2025-3-1"', "20250301"
    ),
    *(message(f'"due": "2025-03-01{suffix}"') for suffix in ("\\n", " ", "T00:00:00")),
    *messages_with_field_values(
        "tags", '["b", "", "a"]', "[null]", "[1]", '"a"', '{"0": "a"}'
    ),
    message('"label": "\\ud83d\\ude00 \\u0000 \\" ] } é \\/"'),
    message('"origin": []'),
    message(
        '"origin": {"site": 1, "site": "b", "rack": 9223372036854775807, "route": [{"ms": 3}]}'
    ),
    message(
        '"origin": {"site": ["a"], "rack": 9223372036854775808, "route": [{"ms": "3"}]}'
    ),
    message('"origin": {"rack": 1.0, "route": [{"ms": 1.25e-3}], "Site": "x"}'),
    message(
        '"origin": {"route": {"ms": 1}}, "origin": ' + '{"a": [' * 40 + "1" + "]}" * 40
    ),
    message(
        ", ".join(f'"{name}{n}": {n}' for n in range(20) for name in ("é", "😀", "￮"))
    ),
]


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def listed(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module", params=["outbox", "misleading"])
def outbox(request, billing_dir, tmp_path_factory):
    """Return the outbox table's directory and its (message ID, Python-parsed payload) pairs."""
    folder = billing_dir
    if request.param == "misleading":
        folder = str(tmp_path_factory.mktemp("outbox"))
        table = pa.table(
            {
                "message_id": range(len(EDGE_CASE_PAYLOADS)),
                "payload": EDGE_CASE_PAYLOADS,
            }
        )
        pq.write_table(table, f"{folder}/outbox_messages.parquet")
    rows = read_table(folder, "outbox_messages")
    return folder, sorted(
        (row["message_id"], plain_json.parse(row["payload"])) for row in rows
    )


def test_each_payload_is_loaded_or_quarantined(spark, outbox):
    folder, payloads = outbox
    expected = [(key, *plain_json.decode_message(value)) for key, value in payloads]
    assert listed(reading.stream_json_with_quarantine(spark, folder)) == expected


def test_all_field_violations_are_reported(spark, outbox):
    folder, payloads = outbox
    objects = [(key, value) for key, value in payloads if type(value) is dict]
    expected = [
        (key, *violation)
        for key, value in objects
        for violation in plain_json.find_violations(value)
    ]
    assert listed(reading.json_field_violations(spark, folder)) == sorted(expected)


def test_values_are_extracted_by_path_without_coercion(spark, outbox):
    def extract(value):
        def get_typed(json_type, *path):
            node = plain_json.at(value, *path)
            return node if plain_json.kind(node) == json_type else None

        rack = get_typed("number", "origin", "rack")
        tags = get_typed("array", "tags")
        return (
            plain_json.kind(value),
            get_typed("string", "origin", "site"),
            rack if plain_json.is_integer(rack, 64) else None,
            get_typed("number", "origin", "route", 0, "ms"),
            None if tags is None else len(tags),
            get_typed("string", "tags", 0),
        )

    folder, payloads = outbox
    assert listed(reading.json_tree_extract(spark, folder)) == [
        (k, *extract(v)) for k, v in payloads
    ]


def test_path_profile_counts_values_at_every_depth(spark, outbox):
    folder, payloads = outbox
    message_ids = defaultdict(list)
    for key, value in payloads:
        for path_and_type in (
            plain_json.walk(value) if value is not plain_json.INVALID else ()
        ):
            message_ids[path_and_type].append(key)
    expected = [
        (*path_and_type, len(ids), len(set(ids)), min(ids))
        for path_and_type, ids in message_ids.items()
    ]
    assert listed(reading.json_path_census(spark, folder)) == sorted(expected)


def test_strict_load_keeps_weekly_batches_before_first_invalid_payload(spark, data_dir):
    rows = [row for row in read_table(data_dir, "outbox_messages") if row["created_at"]]
    week_origin = min(row["created_at"] for row in rows) + timedelta(microseconds=1)
    weeks = [
        max(0, (row["created_at"] - week_origin) // timedelta(hours=168))
        for row in rows
    ]
    decoded = [
        plain_json.decode_message(plain_json.parse(row["payload"])) for row in rows
    ]
    first_failed_week = min(week for week, (error, *_) in zip(weeks, decoded) if error)
    expected = [
        (row["message_id"], *fields[1:])
        for row, week, fields in zip(rows, weeks, decoded)
        if week < first_failed_week
    ]
    assert expected and listed(
        reading.stream_json_strict_load(spark, data_dir)
    ) == sorted(expected)


def to_json_literal(value):
    if isinstance(value, Decimal):
        return f"{value:.2f}"
    if not isinstance(value, str):
        return json.dumps(value)
    escaped = (json.dumps(char, ensure_ascii=False)[1:-1] for char in value)
    return '"' + "".join(text[:2] + text[2:].upper() for text in escaped) + '"'


def test_rows_are_serialized_as_compact_json_with_all_fields(spark, data_dir):
    def build_expected(row):
        row["row_date"] = row["row_date"] and row["row_date"].isoformat()
        row["row_time"] = row["row_time"] and f"{row['row_time']:%Y-%m-%dT%H:%M:%S.%fZ}"
        names = (
            "row_id",
            "account_id",
            "row_date",
            "row_time",
            "amount",
            "kind",
            "note",
        )
        members = ",".join(f'"{name}":{to_json_literal(row[name])}' for name in names)
        return row["row_id"], "{" + members + "}"

    rows = read_table(data_dir, "source_rows")
    assert listed(writing.json_write_rows(spark, data_dir)) == sorted(
        map(build_expected, rows)
    )


def test_pretty_json_is_indented_by_two_spaces(spark, data_dir):
    def build_expected(row):
        outer = [
            f'  "{n}" : {to_json_literal(row[n])}'
            for n in ("version_id", "account_id", "is_deleted")
        ]
        inner = [
            f'    "{n}" : {to_json_literal(row[n])}'
            for n in ("tier", "credit_limit", "display_name")
        ]
        state = '  "state" : {\n' + ",\n".join(inner) + "\n  }"
        return row["version_id"], "{\n" + ",\n".join([*outer, state]) + "\n}"

    rows = read_table(data_dir, "account_versions")
    assert listed(writing.json_write_pretty(spark, data_dir)) == sorted(
        map(build_expected, rows)
    )


def test_nested_records_round_trip_with_strict_validation(sample):
    record_col = struct("id", array(struct("*")).alias("lines"))
    df = sample.filter("id <= 6").select(record_col.alias("sent"))
    json_df = df.withColumn("payload", json_text(col("sent")))
    parsed_df = with_record(json_df, "payload", df.schema["sent"].dataType)
    assert parsed_df.filter(col("record") == col("sent")).count() == 6

    renamed_df = json_df.withColumn(
        "payload", replace("payload", lit('"label"'), lit('"other"'))
    )
    errors_df = with_record(renamed_df, "payload", df.schema["sent"].dataType).select(
        "error"
    )
    assert errors_df.distinct().collect() == [("bad_fields",)]


def test_conversion_reports_first_field_error(spark):
    rows = [(1, "2025-03-01"), (None, "never"), (128, None), (-128, "never")]
    schema = StructType.fromDDL("count tinyint not null, day date")
    converted_df = with_converted_record(
        create_df(spark, "a int, b string", rows), schema, {"count": "a", "day": "b"}
    )
    assert [(row.record is None, row.error) for row in converted_df.collect()] == [
        (False, None),
        (True, "null_required"),
        (True, "overflow"),
        (True, "invalid"),
    ]


def test_valid_payloads_exceeding_spark_parser_limits_are_parsed(spark, tmp_path):
    # Synthetic oversized payloads; the last three are deliberately malformed.
    origins = [
        '{"a": ' + "[" * 1001 + "]" * 1001 + "}",
        '{"site": "x", "rack": ' + "7" * 1001 + "}",
        '{"' + "n" * 50_001 + '": 1, "rack": 2}',
        '{"b": ' + "[" * 20_000 + '"]"' + "]" * 20_000 + "}",
        '{"a": ' + "[" * 20_000 + "1,]" + "]" * 19_999 + "}",
        '{"a": ' + "[" * 20_000,
        '{"a": NaN, "rack": ' + "7" * 1001 + "}",
    ]
    messages = {
        "message_id": range(len(origins)),
        "payload": messages_with_field_values("origin", *origins),
    }
    pq.write_table(pa.table(messages), tmp_path / "outbox_messages.parquet")

    loaded_df = reading.stream_json_with_quarantine(spark, str(tmp_path))
    outcomes = [
        row[1:] for row in listed(loaded_df.select("message_id", "error", "qty"))
    ]
    assert outcomes == [(None, 1)] * 4 + [("malformed", None)] * 3
    extracted = [
        row[1:4] for row in listed(reading.json_tree_extract(spark, str(tmp_path)))
    ]
    assert extracted[1:5] == [
        ("object", "x", None),
        ("object", None, 2),
        ("object", None, None),
        ("invalid", None, None),
    ]
    path_counts = {
        row[:2]: row[2]
        for row in listed(reading.json_path_census(spark, str(tmp_path)))
    }
    assert (
        path_counts["$.qty", "number"],
        path_counts["$.origin.a" + "[]" * 1000, "array"],
    ) == (4, 1)


def test_deeply_nested_payloads_are_parsed_after_jit_warmup(spark):
    def count_by_error(origin, num_rows):
        df = spark.range(num_rows).select(
            format_string(message(origin), "id").alias("payload")
        )
        return listed(
            with_record(df, "payload", reading.MESSAGE_SCHEMA).groupBy("error").count()
        )

    # Synthetic payloads. The first set triggers JIT compilation of Spark's JSON traversal,
    # which increases its stack usage.
    assert count_by_error('"origin": {"a": [[{"b": [%d, "c"]}]]}', 20_000) == [
        (None, 20_000)
    ]
    for opening, closing in (("[", "]"), ('{"a": ', "}")):
        nested = opening * MAX_TREE_DEPTH + "%d" + closing * MAX_TREE_DEPTH
        assert count_by_error(f'"origin": {{"a": {nested}}}', 8) == [(None, 8)]
