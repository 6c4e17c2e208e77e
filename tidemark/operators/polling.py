"""Analyze which rows timestamp-based polling would miss, based on their commit times.

Polls run at every multiple of an interval since the Unix epoch, so hourly polls fall on full UTC
hours. Each poll sees the rows committed at or before it, and tracks the maximum offset seen as its
high watermark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    inline,
    lit,
    max_by,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemark.functions.basics import floor_divide, named
from tidemark.offsets.axes import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    parse_duration_micros,
)
from tidemark.operators.joins import broadcast_if_few
from tidemark.operators.ordered import Max, aggregate_preceding
from tidemark.storage import materialize

# The rank error of an approximate percentile is at most the daily row count divided by this value.
PERCENTILE_ACCURACY = 5_000

_POLL = "_poll"
_HIGH_WATERMARK = "_mark"


def find_missed_rows(
    df: DataFrame, key: str, offset: str, committed: str, interval: str
) -> DataFrame:
    """Return the key, `first_poll`, `committed_end` and `reason` of each row that no poll reads."""
    interval_micros = parse_duration_micros(interval)
    polled_df = df.withColumn(_POLL, _first_poll(committed, interval_micros))
    offset_col = named(offset)
    watermark = col(_HIGH_WATERMARK)
    reason = (
        when(offset_col.isNull(), "null_offset")
        .when(offset_col == watermark, "tie")
        .when(offset_col < watermark, "below")
    )
    return (
        _with_high_watermark(polled_df, offset_col)
        .select(
            named(key),
            timestamp_micros(col(_POLL) * interval_micros).alias("first_poll"),
            watermark.alias("committed_end"),
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def count_losses_by_lag(
    df: DataFrame,
    offset: str,
    committed: str,
    interval: str,
    lag_seconds: Sequence[int],
) -> DataFrame:
    """Count the rows lost for each candidate safety lag, out of `n_rows` with a non-null offset."""
    offset_micros = unix_micros(named(offset))
    polled_df = df.filter(offset_micros.isNotNull())
    polled_df = polled_df.withColumn(
        _POLL, _first_poll(committed, parse_duration_micros(interval))
    )
    lateness = col(_HIGH_WATERMARK) - offset_micros
    loss_counts = [
        struct(
            lit(lag).cast("bigint").alias("lag_seconds"),
            count("*").alias("n_rows"),
            count_if(lateness >= lag * MICROS_PER_SECOND).alias("n_lost"),
        )
        for lag in lag_seconds
    ]
    return (
        _with_high_watermark(polled_df, offset_micros)
        .agg(array(*loss_counts).alias("losses"))
        .select(inline("losses"))
    )


def summarize_commit_delays(
    df: DataFrame, offset: str, committed: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Summarize the delay from row timestamp to commit, in microseconds, per UTC `commit_date`.

    `n` and `max_delay` are exact; each entry of `percentiles` adds an approximate column.
    """
    commit_time = unix_micros(named(committed))
    delay = commit_time - unix_micros(named(offset))
    commit_date = date_from_unix_date(
        floor_divide(commit_time, MICROS_PER_DAY).cast("int")
    )
    grouped_by_date = df.filter(delay.isNotNull()).groupBy(
        commit_date.alias("commit_date")
    )
    summary_df = grouped_by_date.agg(
        count("*").alias("n"),
        F.max(delay).alias("max_delay"),
        percentile_approx(delay, list(percentiles.values()), PERCENTILE_ACCURACY).alias(
            "found"
        ),
    )
    percentile_cols = {
        name: col("found")[index] for index, name in enumerate(percentiles)
    }
    return summary_df.withColumns(percentile_cols).drop("found")


def find_replica_drift(
    versions_df: DataFrame,
    key: str,
    version: str,
    offset: str,
    deleted: str,
    committed: str,
    interval: str,
) -> DataFrame:
    """Find the keys whose final state differs between a mutable table and its polling replica.

    `versions_df` holds every committed row version. The replica copies a row when its offset
    exceeds the high watermark, and never sees deletes. Returns the key, the final version on each
    side, and the `drift` type: missing, deleted or stale.
    """
    version_col = named(version)
    is_live = ~named(deleted)
    per_poll_df = versions_df.groupBy(
        named(key), _first_poll(committed, parse_duration_micros(interval)).alias(_POLL)
    ).agg(
        F.max(version_col).alias(version),
        max_by(named(offset), version_col).alias(offset),
        max_by(named(deleted), version_col).alias(deleted),
    )
    # Even a hot key has at most one row per poll at this point.
    latest_version = F.max(version_col).over(
        Window.partitionBy(named(key)).orderBy(_POLL)
    )
    visible_df = materialize(
        per_poll_df.withColumn("_is_held", version_col == latest_version).filter(
            "_is_held"
        ),
        "held-versions",
    )
    # The watermark never decreases, so a version skipped by its first poll is never copied.
    live_offset = when(is_live, named(offset))
    is_copied = coalesce(live_offset > col(_HIGH_WATERMARK), live_offset.isNotNull())
    replica = named(f"replica_{version}")
    source = named(f"source_{version}")
    drift = (
        when(replica.isNull(), "missing")
        .when(source.isNull(), "deleted")
        .otherwise("stale")
    )
    return (
        _with_high_watermark(visible_df, live_offset)
        .groupBy(named(key))
        .agg(
            F.max(when(is_copied, version_col)).alias(f"replica_{version}"),
            max_by(when(is_live, version_col), version_col).alias(f"source_{version}"),
        )
        .filter(~replica.eqNullSafe(source))
        .withColumn("drift", drift)
    )


def _first_poll(committed: str, interval_micros: int) -> Column:
    return -floor_divide(-unix_micros(named(committed)), interval_micros)


def _with_high_watermark(polled_df: DataFrame, offset: Column) -> DataFrame:
    """Add the high watermark: the maximum offset seen by all polls before the row's own."""
    polls_df = materialize(
        polled_df.groupBy(_POLL).agg(F.max(offset).alias("newest")), "polls"
    )
    watermarks_df = aggregate_preceding(
        polls_df, [_POLL], {_HIGH_WATERMARK: Max(col("newest"))}
    ).select(_POLL, _HIGH_WATERMARK)
    return polled_df.join(broadcast_if_few(watermarks_df, polls_df.count()), _POLL)
