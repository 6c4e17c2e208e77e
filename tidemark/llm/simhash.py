"""Near-duplicate detection using SimHash and bit-sliced Hamming distance.

Fingerprints are deduplicated first, so a group of exact duplicates costs one row. They are then
bucketed to find candidate pairs: two fingerprints within the Hamming radius differ in at most
`radius` bands (Manku et al., "Detecting Near-Duplicates for Web Crawling"). Each bucket is stored
as 64 bit planes, so one machine word operation compares against 64 fingerprints at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tidemark.errors import DefinitionError
from tidemark.functions.basics import named, number_array
from tidemark.llm.components import UnionFind, with_component_ids
from tidemark.llm.frames import (
    document_key,
    join_lookup_table,
    unique_column_name,
    repartition_if_small,
    store,
)
from tidemark.llm.tasks import (
    Batches,
    map_batches,
    indices_within_groups,
    chunk_by_size,
    text_function,
)

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42

# Larger buckets are split into tiles of about this size, and each tile pair is compared separately.
TILE_SIZE = 4096

_MAX_MATCHING_BANDS = 4
_BLOCKS_PER_CHUNK = 1 << 14
_SHINGLES_PER_CHUNK = 1 << 16
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint as a long: the bits set in over half its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words
    forms a single shingle. A text that is null or has no words gets fingerprint 0.
    """
    if shingle_words < 1:
        raise DefinitionError("a shingle needs at least one word")
    return text_function(
        partial(_compute_fingerprints, width=shingle_words), "long", text
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of each row, dropping other columns.

    Fingerprints within Hamming distance `radius` are linked, and `component_id` is the smallest
    id in the row's connected component. Texts without words are linked like any other. Duplicate
    rows are preserved. `component_id` is null only if every id in the component is null.
    """
    groups = _find_duplicate_groups(docs, id_column, text_column, shingle_words, radius)
    return groups.select(
        col("document.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Keep the document with the smallest id in each group from `group_near_duplicates`.

    All columns are preserved and duplicate rows are reduced to one. Distinct texts that share
    their group's smallest id are all kept.
    """
    groups = _find_duplicate_groups(docs, id_column, text_column, shingle_words, radius)
    canonical = groups.filter(col("document.id").eqNullSafe(col("component_id")))
    # Plain non-null join keys let the join and the window share one shuffle of the texts.
    *keys, row_num_col = (
        unique_column_name(docs, name) for name in ("id_hash", "text_hash", "repeat_no")
    )
    hashes = xxhash64(named(id_column)), xxhash64(named(text_column))
    canonical_keys = canonical.select(xxhash64("document.id"), "document.hash").toDF(
        *keys
    )
    return (
        docs.withColumns(dict(zip(keys, hashes)))
        .join(canonical_keys, keys, "left_semi")
        .withColumn(
            row_num_col, row_number().over(Window.partitionBy(*keys).orderBy(*keys))
        )
        .filter(col(row_num_col) == 1)
        .drop(*keys, row_num_col)
    )


def link_fingerprints(
    distinct_df: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `radius`.

    `distinct_df` must be a materialized, single-column table of distinct fingerprints. Each bucket
    emits a spanning forest, which avoids emitting every pair in a dense cluster.
    """
    if not 0 <= radius < 64:
        raise DefinitionError(f"the radius must be between 0 and 63 bits, not {radius}")
    masks = number_array(
        _build_bucket_masks(distinct_df.count(), radius, tile_size), "long"
    )
    masked = distinct_df.toDF("fingerprint").withColumn("mask", explode(masks))
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = masked.select("fingerprint", bucket.alias("bucket"))

    bucket_sizes = entries.groupBy(col("bucket").alias("key")).agg(
        F.count("*").alias("n")
    )
    oversized = store(bucket_sizes.filter(col("n") > tile_size), "crowded-buckets")
    entries = join_lookup_table(
        entries, col("bucket"), oversized, "crowd", spread_by=col("fingerprint")
    )
    num_tiles = coalesce(ceil(col("crowd.n") / tile_size), lit(1))
    tile = pmod(xxhash64("fingerprint"), num_tiles)
    other_tile = col("other_tile")
    cell = xxhash64("bucket", least(tile, other_tile), greatest(tile, other_tile))
    cells = (
        entries.withColumn("other_tile", explode(sequence(lit(0), num_tiles - 1)))
        .select(cell.alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
    )
    return map_batches(
        cells, partial(_link_cells, radius=radius), "node long, root long"
    )


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs i < j < stops[i] within the Hamming radius, in bounded chunks."""
    planes = _to_bit_planes(fingerprints)
    rows = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_blocks = (rows + 1) // 64
    block_counts = (stops[rows] - 1) // 64 - first_blocks + 1
    for chunk in chunk_by_size(block_counts, _BLOCKS_PER_CHUNK):
        counts = block_counts[chunk]
        row = np.repeat(rows[chunk], counts)
        block = np.repeat(first_blocks[chunk], counts) + indices_within_groups(counts)
        lanes = _LOW_BIT_MASKS[np.clip(stops[row] - 64 * block, 0, 64)]
        lanes &= ~_LOW_BIT_MASKS[np.clip(row + 1 - 64 * block, 0, 64)]
        matches, lanes = _find_lanes_within_radius(
            planes, fingerprints[row], block, lanes, radius
        )
        set_bits = np.flatnonzero(
            np.unpackbits(lanes.view(np.uint8), bitorder="little")
        )
        yield row[matches[set_bits // 64]], 64 * block[
            matches[set_bits // 64]
        ] + set_bits % 64


def _find_duplicate_groups(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int, radius: int
) -> DataFrame:
    texts = docs.select(document_key(id_column, text_column), named(text_column))
    texts = repartition_if_small(texts.toDF("document", "text"))
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = store(texts.select("document", fingerprint), "fingerprints")
    nodes = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min("document.id").alias("first_id"), F.count("*").alias("n")
    )
    nodes = store(nodes, "distinct-fingerprints")
    labels = with_component_ids(nodes, link_fingerprints(nodes.select("node"), radius))
    labels = store(
        labels.select(col("node").alias("key"), "n", "component_id"), "labels"
    )
    joined = join_lookup_table(
        fingerprints, col("fingerprint"), labels, "found", spread_by=col("document")
    )
    return joined.select("document", "fingerprint", "found.component_id")


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None) for offset in range(min(width, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
        )
        votes, num_shingles = np.zeros(64, np.int64), 0
        while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
            votes += (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(chunk)
        majority_bits[row] = 2 * votes > num_shingles
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _build_bucket_masks(
    num_fingerprints: int, radius: int, tile_size: int
) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius match under at least one.

    Larger inputs use more and wider masks to keep buckets small. The matching pairs are the same.
    """
    for matching_bands in range(1, min(_MAX_MATCHING_BANDS, 64 - radius) + 1):
        num_bands = radius + matching_bands
        if num_fingerprints >> (64 * matching_bands // num_bands) <= tile_size // 4:
            break
    band_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    masks = [sum(subset) for subset in combinations(band_masks, matching_bands)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_cells(batches: Batches, radius: int) -> Batches:
    """Yield edges per cell, buffering each batch's last cell since it may continue in the next."""
    cells = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([cells, batch["cell"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        tail_start = np.searchsorted(cells, cells[-1])
        yield _build_spanning_forest(
            cells[:tail_start], fingerprints[:tail_start], radius
        )
        cells = cells[tail_start:]
        fingerprints = fingerprints[tail_start:]
    yield _build_spanning_forest(cells, fingerprints, radius)


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    forest = UnionFind(len(cells))
    for left, right in find_close_pairs(
        fingerprints, np.searchsorted(cells, cells, "right"), radius
    ):
        forest.link(left, right)
    roots = fingerprints[forest.roots]
    is_non_root = roots != fingerprints
    return pa.record_batch(
        {"node": fingerprints[is_non_root], "root": roots[is_non_root]}
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit j of `planes[b, k]` is bit b of `fingerprints[64 * k + j]`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.packbits(bits.T.ravel(), bitorder="little").view(np.uint64)
    return planes.reshape(64, len(padded) // 64)


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the fingerprints in its block selected by the `lanes` bit mask.

    Returns the indices of probes that have matches, and the masks of their matching lanes.

    `counter[d]` holds bit d of 64 Hamming distances. The counter is initialized so that it
    overflows when a distance exceeds the radius, which clears that lane from the mask.
    """
    digits = max(radius.bit_length(), 1)
    initial = (1 << digits) - 1 - radius
    counter = [
        lanes if initial >> digit & 1 else np.zeros_like(lanes)
        for digit in range(digits)
    ]
    probe_indices = np.arange(len(lanes))

    def get_mismatch_mask(bit: int) -> np.ndarray:
        return planes[bit][blocks] ^ (-(probes >> bit & 1)).view(np.uint64)

    for bit in range(0, 64, 2):
        # A carry-save adder consumes two bit planes at a time and propagates a single carry.
        first = get_mismatch_mask(bit)
        second = get_mismatch_mask(bit + 1)
        partial_sum = counter[0] ^ first
        counter[0], carry = partial_sum ^ second, (counter[0] & first) | (
            partial_sum & second
        )
        for digit in range(1, digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            active = np.flatnonzero(lanes)
            probe_indices, probes, blocks, lanes, *counter = (
                array[active]
                for array in (probe_indices, probes, blocks, lanes, *counter)
            )
            if not len(active):
                break
    return probe_indices, lanes
