"""Mix corpus sources to target weights by upsampling and downsampling documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tidemark.errors import DefinitionError
from tidemark.functions.basics import named, number_array
from tidemark.llm.frames import join_lookup_table, unique_column_name, store
from tidemark.operators.ordered import Sum, aggregate_preceding

MAX_SAMPLING_RATE = 3.0


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_source_sizes(
    docs: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Return the total size (`source_size`) and document count (`n`) for each `source`.

    Null sources form their own group, null sizes count as 0, and duplicate rows are all counted.
    """
    sizes = docs.select(named(source_column), coalesce(size, lit(0))).toDF(
        "source", "size"
    )
    totals = F.sum("size").alias("source_size"), count("*").alias("n")
    return store(sizes.groupBy("source").agg(*totals), "sources")


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` column, assigned round-robin to sources in code point order, nulls last."""
    flagged = sources.withColumn("is_null", col("source").isNull())
    ranked = aggregate_preceding(flagged, ["is_null", "source"], {"rank": Sum(lit(1))})
    weight_index = (coalesce("rank", lit(0)) % len(weights)).cast("int")
    weight = get(number_array(weights, "double"), weight_index)
    return ranked.withColumn("weight", weight).drop("is_null", "rank")


def plan_mix(
    sources: DataFrame,
    *,
    budget: float | None = None,
    max_rate: float = MAX_SAMPLING_RATE,
) -> DataFrame:
    """Add a `target` size and sampling `rate` to sources that have `source_size` and `weight`.

    The budget defaults to the total size and is allocated in proportion to the weights. Each
    target is capped at `max_rate` times the source size, and the excess is redistributed until
    none remains or every source is capped. `rate` is the target divided by the size, or 0 for a
    source of size 0. Sources with a null or non-positive weight get a target of 0.
    """
    if max_rate <= 0 or (budget is not None and budget < 0):
        raise DefinitionError(
            "the largest rate must be positive, and the budget not negative"
        )
    weight = col("weight")
    size = col("source_size")
    sources = store(sources.withColumn("weight", greatest(weight, lit(0.0))), "weights")
    if budget is None:
        budget = sources.agg(F.sum(size)).first()[0] or 0
    cap = size * float(max_rate)
    target = least(cap, weight * _solve_allocation_per_weight(sources, cap, budget))
    rate = (
        when(size == 0, 0.0)
        .when(target == cap, float(max_rate))
        .otherwise(target / size)
    )
    return sources.withColumns({"target": target, "rate": rate})


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
    keep_skipped: bool = False,
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    Input columns are preserved. Adds a zero-based `copy_no` and the source's `source_size`,
    `target` and `rate`, overwriting columns with the same names. With `keep_skipped`, each
    unsampled document produces one row with a null `copy_no`.

    Sampling hashes the seed and the id, so it is deterministic regardless of partitioning. Rows
    with equal ids (including null) get the same random value. Sources not in the plan are skipped.
    """
    plan_col = unique_column_name(docs, "plan")
    rates = plan.select(
        col("source").alias("key"), "n", "source_size", "target", "rate"
    )
    joined = join_lookup_table(
        docs, named(source_column), rates, plan_col, spread_by=named(id_column)
    )
    rate = col(plan_col)["rate"]
    uniform = shiftrightunsigned(xxhash64(lit(seed), named(id_column)), 11) / float(
        1 << 53
    )
    copies = floor(rate) + (uniform < rate - floor(rate)).cast("long")
    copy_numbers = when(copies > 0, sequence(lit(0), copies.cast("int") - 1))
    explode = explode_outer if keep_skipped else F.explode
    return (
        joined.withColumn("copy_no", explode(copy_numbers))
        .withColumns(
            {name: col(plan_col)[name] for name in ("source_size", "target", "rate")}
        )
        .drop(plan_col)
    )


def _solve_allocation_per_weight(
    sources: DataFrame, cap: Column, budget: float
) -> float:
    """Increase the allocation per unit of weight until uncapped sources use up the budget."""
    allocation = 0.0
    while True:
        is_capped = cap <= col("weight") * allocation
        capped_size, active_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        candidate = (
            (budget - (capped_size or 0)) / active_weight
            if active_weight
            else allocation
        )
        if candidate <= allocation:
            return allocation
        allocation = candidate
