"""Tests for utilities shared by the corpus operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.llm.support import records, reference_connected_components, table
from tidemark.llm.components import find_roots
from tidemark.llm.frames import join_lookup_table
from tidemark.llm.key_filter import KeyFilter
from tidemark.llm.tasks import chunk_by_size, tree_aggregate_array
from tidemark.llm.words import Words
from tidemark.session import temporary_settings


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abAB é東\0\t\n\x1c", max_size=60), max_size=6))
def test_tokenization_matches_whitespace_split(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [(text or "").encode().lower().split() for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts().tolist() == list(map(len, expected))
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == all_words
    hashes = words.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_chunk_by_size_covers_all_items_and_splits_at_limit():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in chunk_by_size(np.array([2, 3, 9, 1, 1, 4]), 5)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    key = when(col("id") % 3 > 0, col("id") % 2000)
    df = spark.range(6000).withColumn("key", key)
    counts_df = (
        df.groupBy("key").agg(count("*").alias("n")).filter("key is null or key < 1000")
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_settings):
        joined_df = join_lookup_table(
            df, col("key"), counts_df, "found", spread_by=col("id")
        )
        result = records(
            joined_df.select("key", "found.n", spark_partition_id().alias("task"))
        )
    assert len(result) == 6000
    for row in result:
        assert row["n"] == (
            2000 if row["key"] is None else 2 if row["key"] < 1000 else None
        )
    assert max(np.bincount([row["task"] for row in result])) < 1000


def test_tree_aggregate_sums_across_partitions(spark):
    def count_remainders(acc, batch):
        np.add.at(acc.ravel(), batch[0].to_numpy() % acc.size, 1)

    total = tree_aggregate_array(
        spark.range(120_000, numPartitions=5), count_remainders, (200, 200)
    )
    assert (total == 3).all()
    assert not tree_aggregate_array(spark.range(0), count_remainders, (3,)).any()


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    key_filter = KeyFilter.of(spark.createDataFrame(pa.table({"key": keys[:10_000]})))
    might_contain = key_filter.passes(keys.view(np.uint64))
    assert might_contain[:10_000].all()
    assert might_contain[10_000:].mean() < 0.02


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-5000, 5000), 420)
    edges = [
        *zip(nodes[:12], nodes[1:13]),
        *((nodes[20], leaf) for leaf in nodes[21:300]),
    ]
    edges += [
        *zip(nodes[300::2], nodes[301::2]),
        (nodes[15], nodes[15]),
        edges[0][::-1],
    ]
    rng.shuffle(edges)
    roots_df = find_roots(table(spark, "a long, b long", edges), links_per_task=8)
    expected = reference_connected_components(nodes, edges)
    assert sorted(map(tuple, roots_df.collect())) == sorted(
        (node, root) for node, root in expected.items() if root < node
    )
