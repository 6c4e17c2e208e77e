"""Test embedding deduplication against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    records,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tidemark.llm.embedding_dedup import group_similar_vectors, compute_principal_axes

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("numbers_per_tile", [12 * 40, 1 << 18])
def test_groups_match_brute_force(spark, numbers_per_tile):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((40, 12)) * np.linspace(3, 0.5, 12)
    vectors = centroids[rng.integers(0, 40, 900)] + 0.6 * rng.standard_normal((900, 12))
    vectors[::3] = vectors[0]
    labels = (rng.random(900) < 0.2).astype(int)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    groups = reference_connected_components(range(900), np.argwhere(adjacency).tolist())

    vectors_df = table(
        spark, EMBEDDING_SCHEMA, zip(range(900), vectors.tolist(), labels.tolist())
    )
    result_df = group_similar_vectors(
        vectors_df, within="label", numbers_per_tile=numbers_per_tile
    )
    assert 50 < len(set(groups.values())) < 500
    assert collect_by_id(result_df, "vec_id") == {
        n: {
            "vec_id": n,
            "n_links": adjacency[n].sum(),
            "component_id": root,
            "kept": n == root,
        }
        for n, root in groups.items()
    }


def test_handles_edge_case_rows(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(2 * invalid_vectors)]
    expected = [(vec_id, 0, vec_id) for vec_id in range(12)]
    for row, n_links, component_id in [
        ((20, [1.0, 0.0], None), 0, 20),
        ((21, [1.0, 0.0], None), 0, 21),
        ((22, [1.0, 0.0], 0), 2, 22),
        ((23, [1e300, 0.0], 0), 2, 22),
        ((24, [1e-310, 0.0], 0), 2, 22),
        ((25, [1.0, 0.0, 0.0], 0), 0, 25),
        ((30, [1.0, 0.0], 1), 1, 30),
        ((31, make_unit_vector(0.93 + 1e-13), 1), 1, 30),
        ((40, [1.0, 0.0], 2), 0, 40),
        ((41, make_unit_vector(0.93 - 1e-13), 2), 0, 41),
        ((50, [0.0, -2.0], 3), 2, 50),
        ((50, [0.0, -2.0], 3), 2, 50),
        ((None, [0.0, -2.0], 3), 2, 50),
    ]:
        rows.append(row)
        expected.append((row[0], n_links, component_id))
    vectors_df = with_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows))
    actual = records(group_similar_vectors(vectors_df, within="label"))
    assert sorted((tuple(row.values())[:3] for row in actual), key=str) == sorted(
        expected, key=str
    )


def test_principal_axes_are_orthonormal_and_sorted_by_energy(spark):
    vectors = np.random.default_rng(1).standard_normal((500, 3)) * [0.2, 5, 1]
    axes = compute_principal_axes(
        table(spark, "vector array<double>", zip(vectors.tolist()))
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]
    assert np.allclose(axes.T @ axes, np.eye(3))
