"""Near-duplicate vector detection by exact cosine similarity, tiled along the principal axes.

Identical vectors are deduplicated first. The rest are ordered by their first principal coordinate
and split into tiles, and only tiles close enough to contain a similar pair are compared. Dot
products are accumulated a few leading dimensions at a time. The remaining dimensions contribute at
most the product of the two suffix norms, so most pairs are pruned early with no false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidemark.errors import DefinitionError
from tidemark.functions.basics import named, number_array, truncating_divide
from tidemark.llm.components import UnionFind, with_component_ids
from tidemark.llm.frames import join_lookup_table, store
from tidemark.llm.tasks import Batches, map_batches, tree_aggregate_array

MIN_COSINE = 0.93
ELEMENTS_PER_TILE = 1 << 18

_BANDS_PER_UNIT = 256
_NUM_STAGES = 4
_BLOCK_ROWS = 256
# Well above the floating-point error introduced by rotating the vectors.
_TOLERANCE = 1e-9


def group_similar_vectors(
    vectors_df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    min_cosine: float = MIN_COSINE,
    numbers_per_tile: int = ELEMENTS_PER_TILE,
) -> DataFrame:
    """Cluster similar vectors, returning only each row's id, `n_links`, `component_id` and `kept`.

    Two vectors are linked if they have the same dimension, the same non-null value in the `within`
    column (if given), and a double-precision cosine similarity of at least `min_cosine`.
    `n_links` is the number of other directly linked rows, `component_id` is the smallest id in the
    connected component, and `kept` is true if that is the row's own id.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Duplicate rows link to each other. `component_id` is null only if all of its ids are null.
    """
    if not 0 < min_cosine <= 1:
        raise DefinitionError(
            f"the cosine must be above 0 and at most 1, not {min_cosine}"
        )
    label = named(within) if within else lit(0)
    df = vectors_df.select(
        named(id_column), label, named(vector_column).cast("array<double>")
    )
    df = _with_dedup_keys(df.toDF("id", "label", "vector"))
    distinct_df = (
        df.filter(col("key").isNotNull())
        .groupBy("key", struct("label", size("vector")).alias("scope"), "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("n"))
        .withColumn("node", monotonically_increasing_id())
    )
    distinct_df = store(_rescale_vectors(distinct_df), "distinct-vectors")

    axes = compute_principal_axes(distinct_df.select("vector"))
    pairs_df = _build_tile_pairs(
        distinct_df, axes, min_cosine, max(1, numbers_per_tile // len(axes))
    )
    compare = partial(_compare_tiles, axes=axes, min_cosine=min_cosine)
    edges_df = store(
        map_batches(pairs_df, compare, "node long, root long, links long"), "tile-links"
    )

    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = with_component_ids(
        distinct_df.drop("scope", "vector"), edges_df.select("node", "root")
    )
    n_links = coalesce("links", lit(0)) + col("n") - 1
    nodes_df = nodes_df.join(degrees_df, "node", "left").withColumn("n_links", n_links)
    linked_df = store(
        nodes_df.filter("n_links > 0").drop("node", "first_id", "links"), "labels"
    )
    df = join_lookup_table(
        df.select("id", coalesce("key", _hash_pair(col("id"))).alias("key")),
        col("key"),
        linked_df,
        "found",
        spread_by=col("id"),
    )
    component_id = coalesce("found.component_id", "id")
    return df.select(
        col("id").alias(id_column),
        coalesce("found.n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def compute_principal_axes(vectors_df: DataFrame) -> np.ndarray:
    """Return the normalised vectors' principal axes as orthonormal columns, by decreasing energy.

    The vectors are not centred, so the rotation preserves cosine similarity.
    """
    width = vectors_df.agg(F.max(size(vectors_df[0]))).first()[0] or 1

    def add_moments(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = _as_matrix(batch[0], width)
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        acc += unit_vectors.T @ unit_vectors

    _, axes = np.linalg.eigh(
        tree_aggregate_array(vectors_df, add_moments, (width, width))
    )
    return np.ascontiguousarray(axes[:, ::-1])


def _hash_pair(*values: Column) -> Column:
    return struct(
        xxhash64(*values).alias("low"), xxhash64(lit(1), *values).alias("high")
    )


def _with_dedup_keys(df: DataFrame) -> DataFrame:
    """Add `key`: a 128-bit hash of the label and vector, or null if the vector cannot be linked."""
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists("vector", lambda x: x != 0)
    key = _hash_pair(col("label"), col("vector"))
    return df.withColumn("key", when(is_valid & col("label").isNotNull(), key))


def _rescale_vectors(df: DataFrame) -> DataFrame:
    """Scale each vector by a power of two (exact) to avoid overflow or underflow when squaring."""
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    df = df.withColumn("scale", F.pow(2.0, least(floor(log2(max_abs)), lit(1023))))
    rescaled = transform("vector", lambda x: x / col("scale"))
    return df.withColumn("vector", rescaled).drop("scale")


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: coalesce(a * b, lit(0.0)))
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _build_tile_pairs(
    distinct_df: DataFrame, axes: np.ndarray, min_cosine: float, tile_size: int
) -> DataFrame:
    """Pair each tile (`members`) with each later tile in range (`others`), and null for itself.

    The first coordinate is bucketed into a few hundred bands. Cumulative band counts position each
    vector within its scope without a full sort, and spread a skewed band across many tiles.
    """
    vector = col("vector")
    projection = _dot(vector, number_array(axes[:, 0].tolist(), "double"))
    band = floor(projection / sqrt(_dot(vector, vector)) * _BANDS_PER_UNIT)
    banded_df = distinct_df.select("node", "n", "scope", "vector", band.alias("band"))

    band_radius = math.ceil(
        (math.sqrt(2 - 2 * min_cosine + _TOLERANCE)) * _BANDS_PER_UNIT
    )
    band_window = Window.partitionBy("scope").orderBy("band")
    radius_window = band_window.rangeBetween(Window.unboundedPreceding, band_radius)
    key = struct("scope", "band")
    bands_df = banded_df.groupBy("scope", "band").agg(count("*").alias("n"))
    bands_df = bands_df.select(
        key.alias("key"),
        "n",
        (F.sum("n").over(band_window) - col("n")).alias("first_place"),
        truncating_divide(F.sum("n").over(radius_window) - 1, tile_size).alias(
            "last_tile"
        ),
    )
    joined_df = join_lookup_table(
        banded_df, key, store(bands_df, "bands"), "own", spread_by=col("node")
    )
    position = col("own.first_place") + pmod(xxhash64("node"), col("own.n"))
    tiles_df = joined_df.groupBy(
        "scope", truncating_divide(position, tile_size).alias("tile")
    ).agg(
        collect_list(struct("node", "n", "vector")).alias("members"),
        F.max("own.last_tile").alias("last_tile"),
    )
    tiles_df = store(tiles_df, "tiles")
    right_df = tiles_df.select("scope", "tile", "members").toDF(
        "scope", "partner", "others"
    )
    right_members = when(col("tile") < col("partner"), col("others"))
    return (
        tiles_df.withColumn("partner", explode(sequence("tile", "last_tile")))
        .join(right_df, ["scope", "partner"])
        .select("members", right_members.alias("others"))
    )


@dataclass(frozen=True)
class _Tile:
    """A tile of vectors, with rotated coordinates (`stages`) and suffix norms (`rests`) by stage."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    stages: list[np.ndarray]
    rests: list[np.ndarray]

    @classmethod
    def of(cls, members: pa.StructArray, axes: np.ndarray) -> _Tile:
        nodes, row_counts, list_array = members.flatten()
        vectors = _as_matrix(list_array, len(axes))
        norms = np.linalg.norm(vectors, axis=1)
        rotated = vectors @ axes / norms[:, None]
        stops = [
            math.ceil(len(axes) * stage / _NUM_STAGES)
            for stage in range(1, _NUM_STAGES + 1)
        ]
        suffix_norms = [np.linalg.norm(rotated[:, stop:], axis=1) for stop in stops]
        stages = np.split(rotated, stops[:-1], axis=1)
        return cls(
            nodes.to_numpy(),
            row_counts.to_numpy(),
            vectors,
            norms,
            stages,
            suffix_norms,
        )

    def blocks(self) -> list[np.ndarray]:
        return np.array_split(
            np.arange(len(self.nodes)), math.ceil(len(self.nodes) / _BLOCK_ROWS)
        )


def _as_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, zero-padded to `width`."""
    matrix = np.zeros((len(list_array), width))
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten()
    )
    return matrix


def _compare_tiles(batches: Batches, axes: np.ndarray, min_cosine: float) -> Batches:
    for batch in batches:
        for left_members, right_members in zip(batch["members"], batch["others"]):
            left = _Tile.of(left_members.values, axes)
            right = (
                _Tile.of(right_members.values, axes) if right_members.is_valid else left
            )
            yield _summarise_edges(left, right, min_cosine)


def _summarise_edges(left: _Tile, right: _Tile, min_cosine: float) -> pa.RecordBatch:
    """Return one row per linked vector (not per edge) with its spanning-forest root and degree."""
    nodes = left.nodes if right is left else np.concatenate([left.nodes, right.nodes])
    right_offset = len(nodes) - len(right.nodes)
    forest = UnionFind(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    right_blocks = right.blocks()
    for block_idx, rows in enumerate(left.blocks()):
        for columns in right_blocks[block_idx if right is left else 0 :]:
            left_idx, right_idx = _find_similar_pairs(
                left, rows, right, columns, min_cosine
            )
            np.add.at(degrees, left_idx, right.copies[right_idx])
            np.add.at(degrees, right_idx + right_offset, left.copies[left_idx])
            forest.link(left_idx, right_idx + right_offset)
    summary = {"node": nodes, "root": nodes[forest.roots], "links": degrees}
    return pa.record_batch(
        {name: values[degrees > 0] for name, values in summary.items()}
    )


def _find_similar_pairs(
    left: _Tile, rows: np.ndarray, right: _Tile, columns: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    cosines = np.zeros((len(rows), len(columns)))
    for stage in range(_NUM_STAGES):
        cosines += left.stages[stage][rows] @ right.stages[stage][columns].T
        upper_bound = cosines + np.outer(
            left.rests[stage][rows], right.rests[stage][columns]
        )
        is_candidate = upper_bound >= min_cosine - _TOLERANCE
        if right is left:
            is_candidate &= rows[:, None] < columns
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            return rows, columns
        candidate_idx = np.ix_(row_mask, column_mask)
        cosines = cosines[candidate_idx]
        is_candidate = is_candidate[candidate_idx]

    # Recheck pairs within rounding error of the threshold using the unrotated vectors.
    for row, column in np.argwhere(is_candidate & (cosines < min_cosine + _TOLERANCE)):
        left_idx, right_idx = rows[row], columns[column]
        dot = math.fsum(left.vectors[left_idx] * right.vectors[right_idx])
        is_candidate[row, column] = (
            dot / (left.norms[left_idx] * right.norms[right_idx]) >= min_cosine
        )
    row, column = np.nonzero(is_candidate)
    return rows[row], columns[column]
