"""Reconcile and repair a table copy that a stream loaded by a unique, increasing integer key.

The copy may contain any number of duplicates per key, so it is always aggregated map-side before a
shuffle. Source rows above the copy's maximum key are not expected yet and are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, first, lit, max_by, when

from tidemark.functions.basics import all_of, named
from tidemark.offsets.axes import get_column_axis
from tidemark.offsets.ranges import Bounds, OffsetRange
from tidemark.operators.ordered import Max, aggregate_preceding
from tidemark.plans.bounds import measure_bounds, range_for_batches, filter_by_range
from tidemark.plans.windows import WINDOW_NO, build_window_grid
from tidemark.storage import materialize


class CopyAudit:
    """Reconciles `copy` with `source` by `key`, using null-safe equality on `value_cols`."""

    def __init__(
        self, source: DataFrame, copy: DataFrame, key: str, value_cols: Sequence[str]
    ):
        self._key = key
        self._compared = list(value_cols)
        self._columns = [named(name) for name in (key, *value_cols)]
        self._copy = copy.select(*self._columns)
        self._copied = measure_bounds(copy, key)
        source = source.select(*self._columns)
        if self._copied is None:
            self._due = source.limit(0)
        else:
            self._due = filter_by_range(
                source, key, OffsetRange(None, self._copied.newest)
            )

    def by_window(self, num_windows: int, amount_col: str) -> DataFrame:
        """Return both sides' counts and sums per key window, and whether all rows match."""
        expected = measure_bounds(self._due, self._key) or self._copied
        bounds = expected and Bounds(
            min(expected.oldest, self._copied.oldest), self._copied.newest
        )
        axis = get_column_axis(self._copy.schema, self._key)
        grid = build_window_grid(axis, bounds, range_for_batches(bounds, num_windows))
        combined_df = self._due.withColumn("_is_copy", lit(False))
        combined_df = combined_df.unionByName(
            self._copy.withColumn("_is_copy", lit(True))
        )
        row_counts_df = combined_df.groupBy(*self._columns).agg(
            count_if(~col("_is_copy")).alias("_in_source"),
            count_if("_is_copy").alias("_in_copy"),
        )
        source_count = col("_in_source")
        copy_count = col("_in_copy")
        sum_type = self._copy.agg(F.sum(named(amount_col))).schema[0].dataType

        def weighted_sum(count: Column) -> Column:
            return F.sum(when(count > 0, named(amount_col) * count)).cast(sum_type)

        per_window = grid.assign(row_counts_df, self._key).groupBy(WINDOW_NO)
        return per_window.agg(
            F.sum(source_count).alias("source_n"),
            F.sum(copy_count).alias("copy_n"),
            weighted_sum(source_count).alias("source_sum"),
            weighted_sum(copy_count).alias("copy_sum"),
            bool_and(source_count == copy_count).alias("matches"),
        )

    def problems(self) -> DataFrame:
        """Return each missing, extra, changed or duplicate key with `problem` and `n_copies`."""
        copy_count = col("n_copies")
        problem = (
            when(copy_count == 0, "missing")
            .when(col("_in_source").isNull(), "extra")
            .when(~col("_agrees"), "changed")
            .when(copy_count > 1, "repeated")
        )
        diff_df = self._matched("full").select(
            named(self._key), problem.alias("problem"), copy_count
        )
        return diff_df.filter(col("problem").isNotNull())

    def repaired(self) -> DataFrame:
        """Return the corrected copy with an `action` per row: kept, inserted or rewritten."""
        copy_count = col("n_copies")
        action = (
            when(copy_count == 0, "inserted")
            .when((copy_count == 1) & col("_agrees"), "kept")
            .otherwise("rewritten")
        )
        return self._matched("left").select(*self._columns, action.alias("action"))

    def missing_ranges(self) -> DataFrame:
        """Return the fewest `(after, last]` ranges that cover exactly the missing rows.

        Missing rows are grouped by the nearest preceding key present in the copy. Each range
        includes its `first` missing key and row count `n`.
        """
        key = named(self._key)
        copied_df = self._copy.select(key).distinct().withColumn("_copied", key)
        keys_df = materialize(
            self._due.select(key).join(copied_df, self._key, "left"), "copied-keys"
        )
        return (
            aggregate_preceding(keys_df, [self._key], {"after": Max(col("_copied"))})
            .filter(col("_copied").isNull())
            .groupBy("after")
            .agg(
                F.min(key).alias("first"),
                F.max(key).alias("last"),
                F.count("*").alias("n"),
            )
        )

    def _matched(self, how: str) -> DataFrame:
        """Join source rows to per-key copy statistics, adding `n_copies` and `_agrees`.

        All copies match on a column when its min and max equal the source value and either all or
        none of them are null. This needs only one row per key, regardless of how many distinct
        versions exist.
        """
        agg_exprs, conditions = [], []
        for index, name in enumerate(self._compared):
            value = named(name)
            min_col, max_col, null_check_col = (
                f"_{stat}_{index}" for stat in ("min", "max", "alike")
            )
            agg_exprs += [
                F.min(value).alias(min_col),
                F.max(value).alias(max_col),
                F.count(value).isin(0, F.count("*")).alias(null_check_col),
            ]
            conditions += [
                value.eqNullSafe(col(min_col)),
                value.eqNullSafe(col(max_col)),
            ]
            conditions.append(col(null_check_col))
        stats_df = self._copy.groupBy(named(self._key)).agg(
            F.count("*").alias("n_copies"), *agg_exprs
        )
        joined_df = self._due.withColumn("_in_source", lit(True)).join(
            stats_df, self._key, how
        )
        return joined_df.withColumn("_agrees", all_of(conditions)).fillna(
            {"n_copies": 0}
        )


def deduplicate_writes(copy: DataFrame, key: str, written_at: str) -> DataFrame:
    """Return the latest record per key, with distinct-write (`n_writes`) and row (`n_copies`) counts.

    Rows with the same key and write time are assumed to be retries, and therefore identical.
    """
    value_cols = [name for name in copy.columns if name not in (key, written_at)]
    writes_df = copy.groupBy(named(key), named(written_at)).agg(
        F.count("*").alias("n_copies"),
        *(first(named(name)).alias(name) for name in value_cols),
    )
    latest_values = (
        max_by(named(name), named(written_at)).alias(name)
        for name in copy.columns
        if name != key
    )
    return writes_df.groupBy(named(key)).agg(
        *latest_values,
        F.count("*").alias("n_writes"),
        F.sum("n_copies").alias("n_copies"),
    )
