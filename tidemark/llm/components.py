"""Distributed connected components for graphs that need not fit on a single machine.

Each task first contracts the edges in its partition into stars. These are then merged by
alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond").
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, when

from tidemark.llm.frames import join_lookup_table, store
from tidemark.llm.tasks import Batches, map_batches

EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Union-find over `range(size)`. `roots` maps each element to the minimum of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for every i."""
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` reachable from `node`, to a materialized table."""
    rooted_df = nodes_df.join(find_roots(edges_df), "node", "left")
    rooted_df = store(
        rooted_df.withColumn("root", coalesce("root", "node")), "rooted-nodes"
    )
    components_df = rooted_df.groupBy(col("root").alias("key")).agg(
        F.min("first_id").alias("first_id"), count("*").alias("n")
    )
    multi_node_df = store(components_df.filter("n > 1"), "components")
    return (
        join_lookup_table(
            rooted_df, col("root"), multi_node_df, "component", spread_by=col("node")
        )
        .withColumn("component_id", coalesce("component.first_id", "first_id"))
        .drop("root", "component")
    )


def find_roots(edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `edges_df` has two long columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    edges_df = edges_df.toDF("high", "low")
    while True:
        edges_df = store(edges_df, "links")
        coalesced_df = edges_df.coalesce(
            max(1, math.ceil(edges_df.count() / links_per_task))
        )
        contract = partial(_contract_to_stars, at_once=links_per_task)
        stars_df = store(
            map_batches(coalesced_df, contract, "high long, low long"), "stars"
        )
        neighbours_df = _aggregate_neighbours(stars_df)
        leaves_df = neighbours_df.filter("least < key")
        if leaves_df.filter("least < greatest").isEmpty():
            return leaves_df.select(
                col("key").alias("node"), col("least").alias("root")
            )
        edges_df = _small_star(
            store(_large_star(stars_df, neighbours_df), "large-stars")
        )


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return each node as `key`, with its `least` and `greatest` neighbour and its degree `n`."""
    symmetric_df = (
        edges_df.select("high", "low")
        .union(edges_df.select("low", "high"))
        .toDF("key", "other")
    )
    neighbours_df = symmetric_df.groupBy("key").agg(
        F.min("other").alias("least"),
        F.max("other").alias("greatest"),
        count("*").alias("n"),
    )
    return store(neighbours_df, "neighbourhoods")


def _large_star(edges_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_lookup_table(
        edges_df, col("low"), neighbours_df, "around", spread_by=col("high")
    )
    return joined_df.select(
        "high", least("low", "around.least").alias("low")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_lookup_table(
        edges_df,
        col("high"),
        _aggregate_neighbours(edges_df),
        "around",
        spread_by=col("low"),
    )
    min_neighbour = col("around.least")
    source_node = when(col("low") == min_neighbour, col("high")).otherwise(col("low"))
    return joined_df.select(
        source_node.alias("high"), min_neighbour.alias("low")
    ).distinct()


def _contract_to_stars(batches: Batches, at_once: int) -> Batches:
    edge_buffer = []
    for batch in batches:
        edge_buffer.append(
            np.stack([column.to_numpy() for column in batch.columns], axis=1)
        )
        if sum(map(len, edge_buffer)) >= at_once:
            yield _build_star_edges(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _build_star_edges(np.concatenate(edge_buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.link(node_indices[0::2], node_indices[1::2])
    roots = nodes[union_find.roots]
    return pa.record_batch({"high": nodes[roots < nodes], "low": roots[roots < nodes]})
