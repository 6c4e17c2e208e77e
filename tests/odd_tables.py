"""Billing tables with synthetic edge cases that still satisfy the tables' constraints."""

from tests.support import connect_duckdb

_ONE_THIRD_PREDICATE = "hash({}, 'third') % 3 = 0"


def _inject_values(key, column, *replacements):
    """Build a SQL expression that injects each replacement value into about 5% of rows."""
    cases = " ".join(
        f"WHEN {bucket} THEN {value}" for bucket, value in enumerate(replacements)
    )
    return f"CASE hash({key}, '{column}') % 20 {cases} ELSE {column} END AS {column}"


def _hot(key, column, value):
    return f"if({_ONE_THIRD_PREDICATE.format(key)}, {value}, {column}) AS {column}"


_NON_FINITE_VALUES = ("'NaN'", "'Infinity'", "'-Infinity'", "NULL")
_SKEW_MUTATIONS = (
    _hot("row_id", "account_id", 7),
    _hot("row_id", "row_time", "'2025-03-12 00:00:00Z'"),
)

_TABLE_MUTATIONS = {
    "source_rows": (
        *_SKEW_MUTATIONS,
        _hot("row_id", "visible_at", "'2025-03-18 12:00:00Z'"),
        _inject_values("row_id", "score_float", *_NON_FINITE_VALUES),
        _inject_values(
            "row_id", "score_double", *_NON_FINITE_VALUES, "'-0.0'", "'0.0'"
        ),
        _inject_values("row_id", "score_decimal", "'-0.000000000000000000001'", "NULL"),
        _inject_values("row_id", "seq_byte", "'-128'", "NULL"),
        _inject_values("row_id", "seq_int", -32768, -32769, 32767),
        _inject_values("row_id", "amount", "'999999999999.99'", "'0'", "NULL"),
    ),
    "landed_rows": _SKEW_MUTATIONS,
    "account_versions": (
        _hot("version_id", "account_id", 7),
        _inject_values("version_id", "updated_at", "'2025-03-12 00:00:00Z'", "NULL"),
    ),
    "daily_postings": (_hot("visible_at", "posting_date", "'2024-01-31'"),),
    "outbox_messages": (
        _hot("message_id", "message_key", "''"),
        _hot("message_id", "row_id", "(SELECT min(row_id) FROM source_rows)"),
    ),
    "offset_log": (
        _inject_values(
            "stream_id, batch_no",
            "end_offset",
            "end_offset || chr(10)",
            "'1e39'",
            "'-128'",
        ),
        _inject_values(
            "stream_id, batch_no", "offset_column", "'kind'", "upper(offset_column)"
        ),
        _inject_values("stream_id, batch_no", "offset_type", "'string'"),
    ),
    "stream_configs": (
        _inject_values("stream_id", "option_list", "NULL", "[]", "[NULL]"),
    ),
    "events": (_inject_values("event_id", "ts", "NULL"),),
    "orders": (_inject_values("o_orderkey", "o_orderdate", "NULL"),),
    "customer": (_inject_values("c_custkey", "c_name", "NULL"),),
    "source_columns": (),
}
_TABLES_WITH_DUPLICATES = ("landed_rows", "daily_postings", "offset_log", "events")

# Each half of a table is distributed round-robin across this many files, so ties and duplicates
# land in different partitions while a batch can still use file skipping.
_NUM_FILES = 3


def write_edge_case_tables(billing_dir, folder):
    """Write the tables with skewed keys and timestamps, extreme values, nulls and duplicates."""
    with connect_duckdb(billing_dir) as connection:
        for table, mutations in _TABLE_MUTATIONS.items():
            replace_clause = f"REPLACE ({', '.join(mutations)})" if mutations else ""
            query = f"SELECT * {replace_clause} FROM {table}"
            if table in _TABLES_WITH_DUPLICATES:
                query += (
                    f" UNION ALL {query} WHERE {_ONE_THIRD_PREDICATE.format(table)}"
                )
            connection.execute(f"CREATE OR REPLACE TABLE changed AS {query}")
            (folder / f"{table}.parquet").mkdir()
            half_index_expr = "2 * rowid // (SELECT count(*) FROM changed)"
            for file_index in range(2 * _NUM_FILES):
                file_query = f"FROM changed WHERE {half_index_expr} * {_NUM_FILES} + rowid % {_NUM_FILES} = {file_index}"
                connection.execute(
                    f"COPY ({file_query}) TO '{folder}/{table}.parquet/{file_index}.parquet'"
                )
    return str(folder)
