"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, struct, when, xxhash64

from tidemark.functions.basics import named
from tidemark.session import is_small, temporary_settings
from tidemark.storage import ScratchFolder, materialize

# A key is hot if it has at least this many rows and at least 1 / MAX_HOT_KEYS of all rows.
MIN_HOT_ROWS = 100
MAX_HOT_KEYS = 50_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to the shared folder and let Spark clean up the upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


@contextmanager
def stored_meanwhile(
    rows: DataFrame, label: str, *split_by: str
) -> Iterator[DataFrame]:
    """Materialize `rows` like `store`, but delete the data when the context exits.

    The output is partitioned by `split_by`, so filters on those columns use partition pruning.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, label)
    try:
        with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(folder.uri, partitionBy=list(split_by) or None)
        yield spark.read.schema(rows.schema).parquet(folder.uri)
    finally:
        folder.discard()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `rows` is small and has fewer files than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if is_small(rows) and len(rows.inputFiles()) < cores
        else rows
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document key that tolerates null or duplicate ids. Duplicate rows share a key."""
    return struct(
        named(id_column).alias("id"), xxhash64(named(text_column)).alias("hash")
    )


def join_lookup_table(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_column: str,
    *,
    spread_by: Column,
) -> DataFrame:
    """Left join `lookup_df` on `key` (null-safe), adding the matched row as struct `output_column`.

    `lookup_df` must have one row per `key`, with the key's frequency in `rows` in column `n`. It is
    read three times, so it should be materialized. Its hot keys, at most `MAX_HOT_KEYS`, are
    broadcast. Rows matched by the broadcast need no match in the second join, so they are salted
    with `spread_by` to avoid sending all rows of a hot key to one task.
    """
    hot_key, hot_value, cold_key, cold_value, salt = (
        unique_column_name(rows, name)
        for name in ("hot_key", "hot", "cold_key", "cold", "salt")
    )
    total_rows = lookup_df.agg(F.sum("n")).first()[0] or 0
    is_hot = col("n") >= max(MIN_HOT_ROWS, total_rows / MAX_HOT_KEYS)
    payload = struct(*(named(name) for name in lookup_df.columns if name != "key"))
    hot_df = lookup_df.filter(is_hot).select(
        col("key").alias(hot_key), payload.alias(hot_value)
    )
    # Use a computed salt, because the optimizer would remove a constant from the join keys.
    salted_df = lookup_df.select(
        col("key").alias(cold_key),
        is_hot.cast("long").alias(salt),
        payload.alias(cold_value),
    )
    row_salt = when(col(hot_value).isNull(), 0).otherwise(xxhash64(spread_by))
    return (
        rows.join(broadcast(hot_df), key.eqNullSafe(col(hot_key)), "left")
        .join(
            salted_df, key.eqNullSafe(col(cold_key)) & (row_salt == col(salt)), "left"
        )
        .withColumn(output_column, coalesce(hot_value, cold_value))
        .drop(hot_key, hot_value, cold_key, cold_value, salt)
    )
