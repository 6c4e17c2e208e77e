"""Test SimHash grouping against an all-pairs comparison of reference fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    collect_by_id,
    create_docs_df,
    generate_text,
    records,
    reference_connected_components,
    table,
)
from tidemark.llm.queries import simhash_groups
from tidemark.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))
    ]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles if s], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, radius=4):
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(count):
    rng = random.Random(1)
    centroids = [rng.getrandbits(64) for _ in range(5)]
    bits_to_flip = (rng.sample(range(64), rng.randint(0, 7)) for _ in range(count))
    masks = (sum(1 << bit for bit in bits) for bits in bits_to_flip)
    return np.array(
        list({rng.choice(centroids) ^ mask for mask in masks}), np.uint64
    ).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 31])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = np.tile(generate_clustered_fingerprints(150), 2)
    bucket_ends = np.where(np.arange(len(fingerprints)) < 70, 70, len(fingerprints))
    actual = [
        pair
        for batch in find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(*batch)
    ]
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    close_pairs = np.argwhere(distances <= radius)
    assert sorted(actual) == [(i, j) for i, j in close_pairs if i < j < bucket_ends[i]]


@pytest.mark.parametrize("tile_size", [16, 4096])
def test_skewed_buckets_preserve_connected_components(spark, tile_size):
    fingerprints = generate_clustered_fingerprints(600).tolist()
    edges = link_fingerprints(
        table(spark, "node long", zip(fingerprints)), 4, tile_size
    ).collect()
    assert reference_connected_components(fingerprints, edges) == reference_groups(
        dict(zip(fingerprints, fingerprints))
    )


def test_simhash_groups_match_brute_force(spark, corpus_dir, documents):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in documents
    }
    groups = reference_groups(fingerprints)
    assert collect_by_id(simhash_groups(spark, corpus_dir)) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": groups[doc_id],
        }
        for doc_id, value in fingerprints.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 70_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, long_text + " and more"),
        (3, "one"),
    ]
    docs = create_docs_df(spark, [*rows, (None, "ONE"), (None, "nameless")])
    actual = [tuple(row.values()) for row in records(group_near_duplicates(docs))]
    components = [0, 0, 0, 3, 4, 5, 10, 10, 3, 3, None]
    expected = [
        (doc_id, reference_fingerprint(text), component)
        for (doc_id, text), component in zip(
            [*rows, (None, "one"), (None, "nameless")], components
        )
    ]
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ]
    assert sorted(actual_unsigned, key=str) == sorted(expected, key=str)

    deduped_rows = records(drop_near_duplicates(docs))
    assert sorted((row["doc_id"] for row in deduped_rows), key=str) == [
        0,
        10,
        3,
        4,
        5,
        None,
    ]
    assert_conflicting_columns_unchanged(deduped_rows)
