"""Test sharding against the optimal capacity computed by dynamic programming."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    create_docs_df,
    records,
    table,
)
from tests.support import check_concurrently
from tidemark.llm.queries import balanced_shards
from tidemark.llm.sharding import plan_shards, shard_documents


def optimal_capacity(sizes, shards):
    prefix_sums = np.array(list(accumulate(sizes, initial=0)))
    best = prefix_sums
    for _ in range(shards - 1):
        best = np.array(
            [
                np.maximum(best, end - prefix_sums)[prefix_sums <= end].min()
                for end in prefix_sums
            ]
        )
    return best[-1]


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_planned_capacity_is_optimal(spark):
    def check_case(case):
        seed, num_rows, shards, position_bound = case
        rng = random.Random(seed)
        sizes = [int(rng.paretovariate(0.9) * 10) for _ in range(num_rows)]
        rows = [
            (rng.randrange(-position_bound, position_bound), size) for size in sizes
        ]
        group_sizes = defaultdict(int)
        for position, size in rows:
            group_sizes[position] += size
        keys_df = table(spark, "position long, size long", rows)
        plan = plan_shards(keys_df, shards, listed_rows=2)
        assert plan.capacity == optimal_capacity(
            [group_sizes[key] for key in sorted(group_sizes)], shards
        )
        shard_sizes = np.bincount(
            np.searchsorted(plan.last_positions, [*group_sizes]),
            [*group_sizes.values()],
        )
        assert len(shard_sizes) <= shards and shard_sizes.max() == plan.capacity

    cases = [(0, 4000, 8, 2**63), (1, 400, 5, 60), (2, 3, 8, 2**40), (3, 50, 1, 9)]
    check_concurrently([*cases, (4, 300, 23, 999)], check_case)


def test_shards_are_balanced_by_byte_size(spark, corpus_dir, documents):
    texts = {row["doc_id"]: row["text"].encode() for row in documents}
    actual = records(balanced_shards(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    shard_by_text = {}
    for row in actual:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert shard_by_text.setdefault(text, row["shard"]) == row["shard"]
    shard_sizes = np.bincount(
        [row["shard"] for row in actual], [row["size"] for row in actual]
    )
    assert shard_sizes == pytest.approx([shard_sizes.mean()] * 8, rel=0.1)
    assert_slots_are_contiguous(actual)


def test_duplicates_share_a_shard_with_skewed_and_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "one")]
    rows += [
        (100 + n, "the same text" if n % 3 == 0 else f"text no. {n}")
        for n in range(3000)
    ]
    sharded_df = shard_documents(
        create_docs_df(spark, rows).selectExpr("*", "'old' AS Shard"), 8
    )
    actual = records(sharded_df)
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=str) == sorted(
        rows, key=str
    )
    for text in ("the same text", None):
        assert len({row["shard"] for row in actual if row["text"] == text}) == 1
    assert_slots_are_contiguous(actual)
    assert_conflicting_columns_unchanged(actual)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
