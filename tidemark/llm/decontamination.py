"""Detect benchmark contamination in a corpus, including edited or paraphrased items.

Candidates are found by cosine similarity between corpus and benchmark passages in a latent
semantic space. Each is verified using the word-level longest common subsequence (LCS) of the
surrounding text and the full item, with a separate threshold if the item's answer is also present.
Matching one full passage of a long item also counts as a leak.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tidemark.functions.basics import empty_table, named, union_all
from tidemark.llm.frames import (
    document_key,
    unique_column_name,
    repartition_if_small,
    store,
)
from tidemark.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    TermWeights,
    fit_latent_space,
    fit_term_weights,
)
from tidemark.llm.tasks import Batches, map_batches, chunk_texts
from tidemark.llm.words import Words
from tidemark.operators.joins import broadcast_if_few

_EVIDENCE_FIELDS = {
    "cosine": DoubleType(),
    "overlap": DoubleType(),
    "has_answer": BooleanType(),
    "start_word": LongType(),
    "stop_word": LongType(),
}
_COSINES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds and search settings for leak detection.

    `overlap` is the fraction of an item's words that appear, in order, in a span of twice the
    item's length. A leak requires `min_overlap`, or `min_overlap_with_answer` if the answer is also
    present. Regardless of overlap, a span is also a leak if it contains `PASSAGE_WORDS` consecutive
    words of the item, in order and close together. Items with fewer than `min_item_words` words are
    too short to indicate contamination and are ignored.

    A benchmark larger than `benchmark_bytes_per_pass` is searched in chunks of about that size.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_item_words: int = 6
    closing_words: int = 3
    rank: int = 128
    power_iterations: int = 0
    benchmark_bytes_per_pass: int = 1 << 19


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair.

    `benchmark_df` has `item_id`, `text` and optionally `answer`. If an item has no answer, its last
    words are used instead, as in a cloze test. The result has `document` (see `document_key`),
    `item_id`, the highest `cosine`, `overlap`, `has_answer`, and the bounds of the matched span.

    Case and ASCII punctuation are ignored. Null and empty texts on either side never match.
    Duplicate rows count once, and ties between spans are broken by earliest position.
    """
    texts_df = docs_df.select(document_key(id_column, text_column), named(text_column))
    texts_df = repartition_if_small(texts_df.toDF("document", "text"))
    answer = col("answer") if "answer" in benchmark_df.columns else lit(None)
    items_df = benchmark_df.select(
        "item_id", "text", answer.cast("string").alias("answer")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws("", "text", "answer")))).first()[0]
        or 0
    )
    num_passes = math.ceil(total_bytes / rules.benchmark_bytes_per_pass)

    evidence_fields = [StructField(*field) for field in _EVIDENCE_FIELDS.items()]
    schema = StructType(
        [texts_df.schema["document"], items_df.schema["item_id"], *evidence_fields]
    )
    leak_dfs = [empty_table(docs_df.sparkSession, schema)]
    corpus_df = texts_df.select("text")
    weights = fit_term_weights(corpus_df)
    for pass_idx in range(num_passes):
        part = items_df.filter(
            pmod(xxhash64(*items_df.columns), lit(num_passes)) == pass_idx
        ).toArrow()
        is_long_enough = Words.normalised(part["text"]).counts() >= max(
            rules.min_item_words, 1
        )
        if is_long_enough.any():
            detector = _build_detector(
                corpus_df, part.filter(is_long_enough), weights, rules
            )
            matches_df = map_batches(
                texts_df, partial(_search_batches, search=detector), schema
            )
            leak_dfs.append(store(matches_df, "leaks"))
    return union_all(leak_dfs).distinct()


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop documents flagged by `find_leaks` and return the remaining rows unchanged."""
    leaks_df = find_leaks(
        docs_df, benchmark_df, id_column=id_column, text_column=text_column, rules=rules
    )
    key_column = unique_column_name(docs_df, "leaky")
    join_condition = document_key(id_column, text_column) == col(key_column)
    keys_df = leaks_df.select(col("document").alias(key_column))
    return docs_df.join(
        broadcast_if_few(keys_df, keys_df.count()), join_condition, "left_anti"
    )


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm with one bit per element of `first`."""
    position_masks = defaultdict(int)
    for position, element in enumerate(first):
        position_masks[element] |= 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for match_mask in filter(None, map(position_masks.get, second)):
        new_matches = unmatched & match_mask
        unmatched = (unmatched + new_matches | unmatched - new_matches) & full_mask
    return len(first) - unmatched.bit_count()


@dataclass(frozen=True)
class _LeakDetector:
    """Leak detector for a subset of benchmark items.

    `directions` holds each item passage's unit-length embedding, and `floors` its cosine threshold.
    """

    item_ids: pa.Array
    items: Passages
    answers: list[np.ndarray]
    space: LatentSpace
    directions: np.ndarray
    floors: np.ndarray
    rules: LeakDetectionConfig

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text index, item index and evidence fields for each leak."""
        passages = Passages.of(texts)
        candidates = defaultdict(list)
        for text_passage, item_passage, cosine in self._candidates(
            self.space.embed(passages)
        ):
            text_idx = passages.owners[text_passage]
            item_idx = self.items.owners[item_passage]
            text_offset = passages.starts[text_passage] - passages.firsts[text_idx]
            item_offset = self.items.starts[item_passage] - self.items.firsts[item_idx]
            candidates[int(text_idx), int(item_idx)].append(
                ((int(text_offset), int(item_offset)), float(cosine))
            )
        for (text_idx, item_idx), pair_candidates in candidates.items():
            offsets, cosines = zip(*pair_candidates)
            words = passages.hashes[
                passages.firsts[text_idx] : passages.firsts[text_idx + 1]
            ]
            if spans := list(self._confirmed_stretches(words, item_idx, offsets)):
                yield text_idx, item_idx, max(cosines), *max(
                    spans, key=lambda span: span[:2]
                )

    def _candidates(self, embeddings: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield the text and item passage indices and cosine of each pair meeting its threshold.

        A passage's embedding norm is an upper bound on its cosines, which prunes most of a corpus.
        """
        candidate_rows = np.flatnonzero(
            np.einsum("ij,ij->i", embeddings, embeddings) > self.floors.min() ** 2
        )
        chunk_size = max(1, _COSINES_PER_STEP // len(self.floors))
        for start in range(0, len(candidate_rows), chunk_size):
            rows = candidate_rows[start : start + chunk_size]
            cosines = embeddings[rows] @ self.directions.T
            row_indices, col_indices = np.divmod(
                np.flatnonzero(cosines >= self.floors), len(self.floors)
            )
            yield from zip(
                rows[row_indices], col_indices, cosines[row_indices, col_indices]
            )

    def _confirmed_stretches(
        self, words: np.ndarray, item_idx: int, offsets: Sequence[tuple[int, int]]
    ) -> Iterator[tuple[float, bool, int, int]]:
        """Yield verified spans starting within about one passage of the item's estimated start."""
        item_words = self.items.hashes[
            self.items.firsts[item_idx] : self.items.firsts[item_idx + 1]
        ].tolist()
        answer = self.answers[item_idx]
        stride = math.ceil(len(item_words) / 2)
        starts = {
            start
            for estimated_start in {
                text_offset - item_offset for text_offset, item_offset in offsets
            }
            for start in range(
                max(0, estimated_start - PASSAGE_WORDS) // stride * stride,
                max(1, estimated_start + PASSAGE_WORDS),
                stride,
            )
        }
        for start in sorted(starts):
            stop = min(start + 2 * len(item_words), len(words))
            span_words = words[start:stop].tolist()
            lcs_length = common_subsequence_length(item_words, span_words)
            overlap = lcs_length / len(item_words)
            has_answer = answer.tobytes() in words[start : stop + len(answer)].tobytes()
            threshold = (
                self.rules.min_overlap_with_answer
                if has_answer
                else self.rules.min_overlap
            )
            passage_matches = (
                _contains_passage(
                    _get_context_window(span_words, text_offset - start),
                    _get_context_window(item_words, item_offset),
                )
                for text_offset, item_offset in offsets
            )
            if overlap >= threshold or (
                lcs_length >= PASSAGE_WORDS and any(passage_matches)
            ):
                yield overlap, has_answer, start, stop


def _get_context_window(words: list[int], start: int) -> list[int]:
    """Return the passage at `start` with up to `PASSAGE_WORDS` words of context on each side."""
    return words[max(0, start - PASSAGE_WORDS) : max(0, start + 2 * PASSAGE_WORDS)]


def _contains_passage(words: list[int], item_words: list[int]) -> bool:
    """Check if any n-gram of length `PASSAGE_WORDS` in `item_words` is a subsequence of `words`."""
    return common_subsequence_length(item_words, words) >= PASSAGE_WORDS and any(
        common_subsequence_length(item_words[start : start + PASSAGE_WORDS], words)
        == PASSAGE_WORDS
        for start in range(len(item_words) - PASSAGE_WORDS + 1)
    )


def _build_detector(
    corpus_df: DataFrame,
    part: pa.Table,
    weights: TermWeights,
    rules: LeakDetectionConfig,
) -> _LeakDetector:
    part = part.sort_by("text")
    item_passages = Passages.of(part["text"])
    space = fit_latent_space(
        corpus_df, item_passages, weights, rules.rank, rules.power_iterations
    )
    embeddings = (
        space.embed(item_passages) * weights.weigh(item_passages.counts)[1][:, None]
    )
    norms = np.maximum(np.linalg.norm(embeddings, axis=1), np.finfo(np.float32).tiny)
    # A low-norm passage contributes little to the corpus passage containing it, so lower its threshold.
    thresholds = rules.min_cosine * np.minimum(norms / weights.typical_norm, 1)
    unit_embeddings = embeddings / norms[:, None]

    answer_words = Words.normalised(part["answer"])
    answers = [
        answer if len(answer) else words[-rules.closing_words :]
        for answer, words in zip(
            np.split(answer_words.hashes(), answer_words.firsts[1:-1]),
            np.split(item_passages.hashes, item_passages.firsts[1:-1]),
        )
    ]
    float32_arrays = unit_embeddings.astype(np.float32), thresholds.astype(np.float32)
    return _LeakDetector(
        part["item_id"].combine_chunks(),
        item_passages,
        answers,
        space,
        *float32_arrays,
        rules,
    )


def _search_batches(batches: Batches, search: _LeakDetector) -> Batches:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            if leaks := list(search.leaks(batch["text"][chunk])):
                text_indices, item_indices, *evidence = map(pa.array, zip(*leaks))
                ids = batch["document"][chunk].take(text_indices), search.item_ids.take(
                    item_indices
                )
                yield pa.record_batch(
                    [*ids, *evidence], ["document", "item_id", *_EVIDENCE_FIELDS]
                )
