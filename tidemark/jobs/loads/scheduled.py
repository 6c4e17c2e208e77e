"""Scheduled incremental loads, where each run resumes from the previous run's checkpoint."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import InjectedFailure
from tidemark.functions.basics import literal_table
from tidemark.jobs.billing import (
    MID_MARCH,
    as_of_predicate,
    create_table_stream,
    table_path,
    with_run_no,
)
from tidemark.sinks.files import BATCH_NO, BatchFolders
from tidemark.storage import generate_unique_path
from tidemark.streaming.drills import failing, tagged
from tidemark.streaming.sync import sync_tables

# As-of timestamps (UTC) of the ledger loads. The last run sees every row.
LEDGER_RUNS = ("2024-01-31 12:00:00", "2024-12-31 12:00:00", None)
CRASHING_RUN = 2

# Maps each synced table to its offset column.
SYNCED_TABLES = {
    "source_rows": "row_id",
    "account_versions": "updated_at",
    "daily_postings": "posting_date",
}


def incremental_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger in three runs of six-month ranges. A crash in run 2 adds no duplicates."""
    columns = ["account_id", "posting_date", "book", "amount"]
    stream_args = spark, data_dir, "daily_postings", "posting_date", columns
    streams = [
        create_table_stream(*stream_args, step="P6M", where=as_of_predicate(as_of))
        for as_of in LEDGER_RUNS
    ]
    base_dir = generate_unique_path(spark, "ledger")
    checkpoint_dir = f"{base_dir}/checkpoint"
    target = BatchFolders(spark, f"{base_dir}/rows", with_run_no(streams[0].schema))
    for run_no, stream in enumerate(streams, 1):
        sink = tagged(target, run_no=run_no)
        if run_no == CRASHING_RUN:
            with suppress(InjectedFailure):
                stream.catch_up(
                    failing(sink, lambda _: True, after_writing=True), checkpoint_dir
                )
        stream.catch_up(sink, checkpoint_dir)
    return target.read().drop(BATCH_NO)


def sync_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync three tables as of mid-March, then twice as of now, counting rows added per round."""
    base_dir = generate_unique_path(spark, "sync")
    table_configs = [
        {
            "name": table,
            "path": table_path(data_dir, table),
            "offsetColumn": offset_column,
        }
        for table, offset_column in SYNCED_TABLES.items()
    ]
    report_rows = []
    for round_no, as_of in enumerate((MID_MARCH, None, None), 1):
        definitions = [
            {**config, "where": as_of_predicate(as_of)} for config in table_configs
        ]
        results = sync_tables(spark, definitions, base_dir)
        report_rows += [
            (result.name, round_no, result.n_added, result.n_total)
            for result in results
        ]
    schema = "table_name string, round_no int, n_added bigint, n_total bigint"
    return literal_table(spark, report_rows, schema)
