"""Test source mixing against a reference budget allocation and the expected sampling rates."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    collect_by_id,
    records,
    table,
    with_conflicting_columns,
)
from tidemark.llm.mixing import compute_source_sizes, mix_sources, plan_mix, word_count
from tidemark.llm.queries import mixed_sources, plan_source_mix

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    targets, remaining = {}, sum(sizes.values())
    while weights:
        shares = {
            source: remaining * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source for source in weights if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def test_mixed_sources_meet_target_sizes(spark, corpus_dir, documents):
    doc_sizes = {row["doc_id"]: len(row["text"].encode().split()) for row in documents}
    source_sizes = Counter()
    for row in documents:
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    targets = reference_targets(source_sizes)
    actual = collect_by_id(mixed_sources(spark, corpus_dir))
    assert actual.keys() == doc_sizes.keys()
    for doc_id, row in actual.items():
        assert (row["size"], row["source_size"]) == (
            doc_sizes[doc_id],
            source_sizes[row["source"]],
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        rate = row["target"] / row["source_size"]
        assert row["taken"] in (
            row["size"] * math.floor(rate),
            row["size"] * math.ceil(rate),
        )
    assert sum(row["taken"] for row in actual.values()) == pytest.approx(
        source_sizes.total(), rel=0.06
    )


def test_redistributes_excess_budget_across_edge_case_sources(spark):
    sizes = {"a": 5, "B": 4000, "": 330, "é": 0, "🙂": 450, "￿": 9, None: 700}
    rows = [
        (doc_id, "w\t" * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    rows += [(None, None, "a"), rows[0]]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).withColumn(
        "rate", lit("old")
    )
    plan = plan_source_mix(docs)
    targets = {
        source: row["target"] for source, row in collect_by_id(plan, "source").items()
    }
    assert targets == pytest.approx(reference_targets(sizes | {"a": 10}))
    mixed_rows = records(mix_sources(docs, plan))
    copy_counts = Counter(row["doc_id"] for row in mixed_rows)
    assert (copy_counts[0], copy_counts[None], copy_counts[3]) == (6, 3, 0)
    assert_conflicting_columns_unchanged(mixed_rows)


def test_sampling_matches_target_rate_regardless_of_partitioning(spark):
    source = when(col("id") % 3 == 0, "small").otherwise("large").alias("source")
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"), lit("w").alias("text"), source
    )
    source_sizes = compute_source_sizes(docs, word_count(col("text")))
    plan = plan_mix(source_sizes.withColumn("weight", lit(1.0)), budget=26_000)

    def count_copies(df, seed=0):
        return Counter(
            row["doc_id"] for row in records(mix_sources(df, plan, seed=seed))
        )

    copy_counts = count_copies(docs)
    small_source_counts = [copy_counts[doc_id] for doc_id in range(0, 30_000, 3)]
    assert set(small_source_counts) == {1, 2}
    assert sum(small_source_counts) == pytest.approx(13_000, rel=0.02)
    assert copy_counts.total() - sum(small_source_counts) == pytest.approx(
        13_000, rel=0.02
    )
    assert (
        copy_counts == count_copies(docs.repartition(5)) != count_copies(docs, seed=1)
    )
