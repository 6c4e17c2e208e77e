"""Substring deduplication: remove text seen earlier in the corpus by hashing lines or paragraphs.

Each unit is normalised to lower-case words and hashed. Digests are grouped across the corpus, the
first occurrence is kept, and the duplicates are removed at their original offsets.

Line hashing misses passages pasted into the middle of a line, so word windows selected by content
(winnowing, Schleimer et al.) are deduplicated as additional units. A text too short for winnowing
is treated as a single window.

Duplicates are rare, so the first pass shuffles only 64-bit hashes. The second pass computes 128-bit
digests and offsets for the units whose hash occurred more than once. If the occurrences of a window
have different surrounding words, a passage boundary is nearby, so the neighbouring windows that
winnowing skipped are compared too.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    getbit,
    lit,
    shiftleft,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tidemark.errors import DefinitionError
from tidemark.functions.basics import named
from tidemark.llm.frames import (
    document_key,
    join_lookup_table,
    unique_column_name,
    repartition_if_small,
    store,
)
from tidemark.llm.key_filter import KeyFilter
from tidemark.llm.tasks import Batches, map_batches, text_function, chunk_texts
from tidemark.llm.words import GOLDEN_GAMMA, Words, mix64

_SIDES = {"before": -1, "after": 1}
_SPANS_TYPE = "array<struct<start: long, end: long>>"

# Each unit is packed into one long for collection: a 31-bit start, a 31-bit end and two flags.
_START_BIT = 33
_END_BIT = 2
_SHORT_BIT = 1
_FIRST_BIT = 0
_OFFSET_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting text into the units compared during deduplication.

    Every line that contains words is a unit. With `paragraphs`, each run of such lines is a unit
    instead. Units shorter than `min_words`, such as headings and greetings, often repeat without
    being copied. They are removed like any other duplicate, but reported separately.

    A repeated passage of at least `passage_words` words is detected at any position, using windows
    of `window_words` words, and removed in full. Set `passage_words` to None to disable windows.
    """

    paragraphs: bool = False
    min_words: int = 20
    passage_words: int | None = 50
    window_words: int = 40

    def __post_init__(self):
        max_window_words = self.passage_words or self.window_words
        if self.min_words < 1 or not 0 < self.window_words <= max_window_words:
            raise DefinitionError(
                "units need words, and a window must fit into a passage"
            )

    @property
    def reach(self) -> int:
        """Maximum number of words a passage can extend beyond its outermost selected window."""
        return (self.passage_words or self.window_words) - self.window_words


def find_repeated_units(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: UnitConfig = UnitConfig(),
) -> DataFrame:
    """Return every occurrence of each unit that is duplicated within or across documents.

    The output columns are `document` (see `document_key`), the unit's `digest`, `start` and `end`
    (zero-based character offsets, end exclusive), `is_short` (under `min_words`) and `is_first`.
    Occurrences are ordered by id, nulls last, and then by offset. Different texts with the same id
    are ordered by their hashes. Duplicate rows count once.
    """
    texts = docs.select(document_key(id_column, text_column), named(text_column))
    texts = repartition_if_small(texts.toDF("document", "text"))
    hash_units = partial(_compute_unit_hashes, rules=rules)
    hashes = map_batches(
        texts.select("text"), hash_units, "sum long, before long, after long"
    )
    context_differs = [(F.min(side) < F.max(side)).alias(side) for side in _SIDES]
    hashes = hashes.groupBy("sum").agg(count("*").alias("n"), *context_differs)
    repeated_hashes = store(hashes.filter("n > 1").drop("n"), "unit-sums")
    candidate_filter = KeyFilter.of(repeated_hashes)
    boundary_filters = {
        direction: KeyFilter.of(repeated_hashes.filter(col(side)))
        for side, direction in _SIDES.items()
    }

    fields = StructType.fromDDL("digest binary, start long, end long, is_short boolean")
    locate = partial(
        _locate_units, rules=rules, wanted=candidate_filter, at_ends=boundary_filters
    )
    units = map_batches(texts, locate, StructType([texts.schema["document"], *fields]))
    rank = struct(col("document.id").isNull().alias("is_null"), "document", "start")
    units = store(units, "units").withColumn("rank", rank)
    groups = units.groupBy(col("digest").alias("key")).agg(
        F.min("rank").alias("first"), F.max("rank").alias("last"), count("*").alias("n")
    )
    repeated = store(groups.filter("first < last").drop("last"), "repeated-units")
    return (
        join_lookup_table(
            units, col("digest"), repeated, "group", spread_by=col("rank")
        )
        .filter(col("group").isNotNull())
        .select(
            *units.columns[:-1], (col("rank") == col("group.first")).alias("is_first")
        )
    )


def remove_repeated_text(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: UnitConfig = UnitConfig(),
) -> DataFrame:
    """Remove all but the first occurrence of each unit from the text, keeping every row.

    Four columns are added or replaced. For units of at least `min_words` words, `removed_spans`
    holds the removed spans as offsets into the original text, and `n_repeated` counts the units
    that also occur elsewhere, whether removed or not. For shorter units, `short_spans` holds any
    additional removed spans and `n_short_repeated` is the corresponding count.

    Spans never overlap, and a line is removed with its line break. Null and empty texts are
    unchanged, a text may become empty, and duplicate rows get the same result.
    """
    units = find_repeated_units(
        docs, id_column=id_column, text_column=text_column, rules=rules
    )
    key_col, units_col, result_col = (
        unique_column_name(docs, prefix) for prefix in ("document", "found", "cut")
    )
    doc_units = units.groupBy(col("document").alias(key_col)).agg(
        collect_set(_encode_unit_as_long()).alias(units_col)
    )
    doc_units = store(doc_units, "document-units")
    n_short = array_size(
        F.filter(units_col, lambda unit: getbit(unit, lit(_SHORT_BIT)) == 1)
    )
    duplicates = F.filter(units_col, lambda unit: getbit(unit, lit(_FIRST_BIT)) == 0)
    text = named(text_column)
    result_type = (
        f"struct<text: string, spans: {_SPANS_TYPE}, short_spans: {_SPANS_TYPE}>"
    )
    output_columns = {
        text_column: coalesce(col(result_col)["text"], text),
        "removed_spans": col(result_col)["spans"],
        "n_repeated": coalesce(array_size(units_col) - n_short, lit(0)),
        "short_spans": col(result_col)["short_spans"],
        "n_short_repeated": coalesce(n_short, lit(0)),
    }
    return (
        docs.join(
            doc_units, document_key(id_column, text_column) == col(key_col), "left"
        )
        .withColumn(
            result_col,
            text_function(
                _cut, result_type, when(size(duplicates) > 0, text), duplicates
            ),
        )
        .withColumns(output_columns)
        .drop(key_col, units_col, result_col)
    )


def _encode_unit_as_long() -> Column:
    bits = {
        "start": _START_BIT,
        "end": _END_BIT,
        "is_short": _SHORT_BIT,
        "is_first": _FIRST_BIT,
    }
    return sum(shiftleft(col(name).cast("long"), bit) for name, bit in bits.items())


class _Units(NamedTuple):
    """Each unit's hash (the mixed sum of its word hashes) and its word and byte bounds."""

    sums: np.ndarray
    words: np.ndarray
    bytes: np.ndarray


def _prefix_sums(hashes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])


def _extract_units(
    words: Words, prefix_sums: np.ndarray, window_starts: np.ndarray, rules: UnitConfig
) -> _Units:
    """Build units from lines, the windows at `window_starts`, and texts shorter than a passage."""
    word_bounds, byte_bounds = _find_line_bounds(words, rules)
    if rules.passage_words:
        short_texts = np.flatnonzero(
            (words.counts() > 0) & (words.counts() < rules.passage_words)
        )
        windows = window_starts[:, None] + [0, rules.window_words]
        windows = np.concatenate([windows, words.firsts[short_texts[:, None] + [0, 1]]])
        # Drop windows that coincide with a line, which would count as duplicates of themselves.
        line_stops = np.zeros(len(words), np.int64)
        line_stops[word_bounds[:, 0]] = word_bounds[:, 1]
        windows = windows[line_stops[windows[:, 0]] != windows[:, 1]]
        spans = np.stack(
            [words.starts[windows[:, 0]], words.ends[windows[:, 1] - 1]], axis=1
        )
        word_bounds = np.concatenate([word_bounds, windows])
        byte_bounds = np.concatenate([byte_bounds, spans])
    return _Units(
        mix64(prefix_sums[word_bounds[:, 1]] - prefix_sums[word_bounds[:, 0]]),
        word_bounds,
        byte_bounds,
    )


def _find_line_bounds(words: Words, rules: UnitConfig) -> tuple[np.ndarray, np.ndarray]:
    line_starts = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")) + 1
    first_words = np.searchsorted(words.starts, line_starts)
    if rules.paragraphs:
        is_paragraph_start = (np.diff(first_words, prepend=0) == 0) | np.isin(
            line_starts, words.text_starts
        )
        line_starts = line_starts[is_paragraph_start]
        first_words = first_words[is_paragraph_start]
    bounds = np.flatnonzero(np.diff(first_words))[:, None] + [0, 1]
    byte_bounds = line_starts[bounds]
    # Exclude the newline that separates two texts, as it belongs to neither.
    byte_bounds[:, 1] -= np.isin(byte_bounds[:, 1], words.text_starts)
    return first_words[bounds], byte_bounds


def _winnow(words: Words, prefix_sums: np.ndarray, rules: UnitConfig) -> np.ndarray:
    """Return the starts of each passage's minimum-hash window and each text's first and last."""
    if not rules.passage_words or len(words) < rules.passage_words:
        return np.empty(0, np.int64)
    window_hashes = (
        prefix_sums[rules.window_words :] - prefix_sums[: -rules.window_words]
    )
    min_offsets = sliding_window_view(
        window_hashes, rules.passage_words - rules.window_words + 1
    ).argmin(1)
    text_indices = words.owners()
    passage_starts = np.flatnonzero(
        text_indices[: len(min_offsets)] == text_indices[rules.passage_words - 1 :]
    )
    long_texts = np.flatnonzero(words.counts() >= rules.passage_words)
    is_selected = np.zeros(len(window_hashes), bool)
    is_selected[passage_starts + min_offsets[passage_starts]] = True
    is_selected[words.firsts[long_texts]] = is_selected[
        words.firsts[long_texts + 1] - rules.window_words
    ] = True
    return np.flatnonzero(is_selected)


def _find_text_bounds(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    next_text_indices = np.searchsorted(words.firsts, word_indices, "right")
    return words.firsts[next_text_indices - 1], words.firsts[next_text_indices]


def _hash_contexts(
    words: Words,
    hashes: np.ndarray,
    bounds: np.ndarray,
    direction: int,
    rules: UnitConfig,
) -> np.ndarray:
    """Hash the same-text context on one side of each window. Units of other lengths get 0."""
    starts, stops = bounds.T
    text_starts, text_stops = _find_text_bounds(words, starts)
    contexts = np.zeros(len(bounds), np.uint64)
    for distance in range(1, rules.reach + 2):
        indices = (starts if direction < 0 else stops - 1) + direction * distance
        in_bounds = (text_starts <= indices) & (indices < text_stops)
        contexts = (
            contexts * GOLDEN_GAMMA + hashes.take(indices, mode="clip") * in_bounds
        )
    return contexts * (stops - starts == rules.window_words)


def _find_neighbour_windows(
    words: Words, window_starts: np.ndarray, direction: int, rules: UnitConfig
) -> np.ndarray:
    """Return window starts up to `rules.reach` words away in `direction`, within the same text."""
    text_starts, text_stops = _find_text_bounds(words, window_starts)
    shifted = window_starts + direction * np.arange(1, rules.reach + 1)[:, None]
    return shifted.clip(text_starts, text_stops - rules.window_words).ravel()


def _compute_unit_hashes(batches: Batches, rules: UnitConfig) -> Batches:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            words = Words.normalised(batch["text"][chunk])
            hashes = words.hashes()
            prefix_sums = _prefix_sums(hashes)
            units = _extract_units(
                words, prefix_sums, _winnow(words, prefix_sums, rules), rules
            )
            contexts = [
                _hash_contexts(words, hashes, units.words, direction, rules)
                for direction in _SIDES.values()
            ]
            columns = [column.view(np.int64) for column in (units.sums, *contexts)]
            yield pa.record_batch(columns, ["sum", *_SIDES])


def _locate_units(
    batches: Batches,
    rules: UnitConfig,
    wanted: KeyFilter,
    at_ends: dict[int, KeyFilter],
) -> Batches:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            words = Words.normalised(batch["text"][chunk])
            hashes = words.hashes()
            prefix_sums = _prefix_sums(hashes)
            window_starts = _winnow(words, prefix_sums, rules)
            window_hashes = mix64(
                prefix_sums[window_starts + rules.window_words]
                - prefix_sums[window_starts]
            )
            is_repeated = wanted.passes(window_hashes)
            boundary_starts = {
                direction: window_starts[is_repeated & key_filter.passes(window_hashes)]
                for direction, key_filter in at_ends.items()
            }
            neighbour_starts = np.concatenate(
                [
                    _find_neighbour_windows(
                        words, boundary_starts[direction], direction, rules
                    )
                    for direction in boundary_starts
                ]
            )
            units = _extract_units(
                words, prefix_sums, np.union1d(window_starts, neighbour_starts), rules
            )
            lengths = np.diff(units.words)[:, 0]
            is_neighbour = (lengths == rules.window_words) & np.isin(
                units.words[:, 0], neighbour_starts
            )
            is_candidate = wanted.passes(units.sums) | is_neighbour
            bounds, spans = (
                units.words[is_candidate].tolist(),
                units.bytes[is_candidate],
            )
            digests = [
                xxhash.xxh3_128_digest(hashes[first:stop]) for first, stop in bounds
            ]
            text_indices = np.searchsorted(words.text_starts, spans[:, 0], "right") - 1
            start, end = words.character_offsets(spans.T, text_indices)
            columns = {
                "document": batch["document"][chunk].take(text_indices),
                "digest": pa.array(digests, pa.binary()),
                "start": start,
                "end": end,
                "is_short": lengths[is_candidate] < rules.min_words,
            }
            yield pa.record_batch(columns)


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals into a flat, sorted array of start/end pairs."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = ends[:-1] < starts[1:]
    return np.stack([starts[is_gap[:-1]], ends[is_gap[1:]]], axis=1).ravel()


def _cut(texts: pa.Array, units: pa.Array) -> pa.Array:
    # Use global offsets, with a gap after each text, to merge the spans of all texts in one call.
    text_offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    )
    shifts = np.repeat(
        text_offsets[:-1], pc.list_value_length(units).fill_null(0).to_numpy()
    )
    encoded = units.flatten().to_numpy()
    starts, ends = (
        shifts + (encoded >> bit & _OFFSET_MASK) for bit in (_START_BIT, _END_BIT)
    )
    is_long = (encoded >> _SHORT_BIT & 1) == 0
    bounds = _merge_intervals(starts, ends)
    long_bounds = _merge_intervals(starts[is_long], ends[is_long])

    def to_local_offsets(global_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_splits = np.searchsorted(global_offsets, text_offsets)
        return row_splits, global_offsets - np.repeat(
            text_offsets[:-1], np.diff(row_splits)
        )

    def build_spans(global_offsets: np.ndarray) -> pa.Array:
        row_splits, offsets = to_local_offsets(global_offsets)
        pairs = pa.StructArray.from_arrays(
            [offsets[0::2], offsets[1::2]], ["start", "end"]
        )
        return pa.ListArray.from_arrays(pa.array(row_splits // 2, pa.int32()), pairs)

    row_splits, offsets = (array.tolist() for array in to_local_offsets(bounds))
    deduped_texts = [
        text
        and "".join(text[a:b] for a, b in batched([0, *offsets[first:stop], None], 2))
        for text, (first, stop) in zip(texts.to_pylist(), pairwise(row_splits))
    ]
    # The merged spans contain the long spans, so the bounds they don't share delimit the short ones.
    short_bounds = np.setxor1d(bounds, long_bounds, assume_unique=True)
    columns = [
        pa.array(deduped_texts, pa.string()),
        build_spans(long_bounds),
        build_spans(short_bounds),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "spans", "short_spans"])
