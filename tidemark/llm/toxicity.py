"""Toxicity scoring for deobfuscated text.

Texts are deobfuscated and then scored with a noisy-OR model: each cue (a word or word prefix) has
an independent probability of making the text toxic. One strong cue is therefore enough to flag a
text of any length, and a long text without cues scores no higher than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    xxhash64,
)

from tidemark.functions.basics import named
from tidemark.llm.deobfuscation import CharacterModel, fit_character_model
from tidemark.llm.frames import repartition_if_small, store
from tidemark.llm.tasks import text_function
from tidemark.llm.words import GOLDEN_GAMMA, NOT_ALPHANUMERIC, Words
from tidemark.operators.joins import broadcast_if_few

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 50_000
MAX_CANDIDATES = 20_000

_PREFIX_BYTES = range(4, 9)
_FILTER_BITS = 20
_FITTING_STEPS = 200
_PENALTY_PER_CUE = 0.1
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, sorted cue hashes with their probabilities, and the base probability."""

    characters: CharacterModel
    cues: np.ndarray
    chances: np.ndarray
    base_chance: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate each text and return the probability that it is toxic."""
        text_idx, cue_idx = _find_cues(self.characters.restore(texts), self.cues)
        log_nontoxic = np.bincount(
            text_idx, np.log1p(-self.chances[cue_idx]), len(texts)
        )
        return pa.array(1 - (1 - self.base_chance) * np.exp(log_nontoxic))


def deobfuscate_text(text: Column, char_model: CharacterModel) -> Column:
    """Lowercase and deobfuscate the text. Null becomes an empty string."""
    return text_function(char_model.restore, "string", text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that the text is toxic, or the base probability if null or empty."""
    return text_function(model.score, "double", text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the character model on all texts and learn the cues from the labelled ones.

    `labels` contains the id and a label, where 1 means toxic. Training uses at most
    `max_training_rows` labels, sampled by id hash. Null labels and ids are ignored. Labels, rows
    and texts are deduplicated, and count as toxic if any duplicate is. Without toxic examples, no
    cues are learned.

    Features are counted in Spark. Only the top `MAX_CANDIDATES` features and their occurrences in
    the toxic examples are collected to the driver.
    """
    texts = docs.select(named(id_column), coalesce(named(text_column), lit("")))
    texts = repartition_if_small(texts.toDF("id", "text"))
    char_model = fit_character_model(texts.select("text"))

    targets = labels.select(named(id_column), named(label_column).cast("int") == 1)
    targets = (
        targets.toDF("id", "toxic")
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = targets.orderBy(xxhash64("id"), "id").limit(max_training_rows)
    examples = (
        texts.join(broadcast_if_few(sample, max_training_rows), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    restored = deobfuscate_text(col("text"), char_model)
    examples = store(examples.withColumn("text", restored), "toxicity-examples")
    return ToxicityModel(char_model, *_learn_cues(examples))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold, unmodified."""
    return docs.filter(toxicity_score(named(text_column), model) < threshold)


def _learn_cues(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Count all features in Spark, then fit a noisy-OR model on the most predictive ones."""
    total, toxic_total = examples.agg(count("*"), count_if("toxic")).first()
    toxic_rate = toxic_total / (total + 1)
    features = text_function(_extract_distinct_features, "array<long>", col("text"))
    precision = col("toxic") / col("n")
    candidates = (
        examples.select("toxic", explode_outer(features).alias("feature"))
        .groupBy("feature")
        .agg(count_if("toxic").alias("toxic"), count("*").alias("n"))
        .filter(col("feature").isNotNull() & (col("toxic") > 1))
        .filter(precision > toxic_rate + (1 - toxic_rate) / 4)
        .orderBy((col("toxic") * precision).desc(), "feature")
        .limit(MAX_CANDIDATES)
        .toArrow()
    )
    hashes = candidates["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    cues, toxic, n = hashes[order], *(
        candidates[name].to_numpy()[order] for name in ("toxic", "n")
    )

    cue_idx_col = text_function(
        partial(_get_cue_indices, cues=cues), "array<int>", col("text")
    )
    matches = examples.filter("toxic").select(cue_idx_col).toArrow()[0].combine_chunks()
    text_idx = matches.value_parent_indices().to_numpy()
    cue_idx = matches.flatten().to_numpy()
    em_probs, base_prob = _fit_noisy_or(text_idx, cue_idx, n, toxic_total, total)
    # True cues co-occur, so EM splits the weight among them even though each is sufficient alone.
    # Use the marginal probability for any cue that explains more than one example.
    marginal_probs = toxic / (n + 1)
    probs = np.where(
        em_probs * n >= 1.5, marginal_probs, np.minimum(em_probs, marginal_probs)
    )
    return cues[probs >= _MIN_PROBABILITY], probs[probs >= _MIN_PROBABILITY], base_prob


def _fit_noisy_or(
    text_idx: np.ndarray,
    cue_idx: np.ndarray,
    n: np.ndarray,
    toxic_total: int,
    total: int,
) -> tuple[np.ndarray, float]:
    """Estimate the noisy-OR cue and base probabilities by expectation-maximization (EM).

    Cue `cue_idx[i]` occurs in toxic example `text_idx[i]`, and `n` holds each cue's document
    frequency over all examples. A small per-cue penalty shrinks the probability of words that only
    co-occur with true cues in a few near-duplicates towards zero.
    """
    probs, base_prob = np.full(len(n), 0.1), 0.1
    for _ in range(_FITTING_STEPS):
        log_nontoxic = np.bincount(text_idx, np.log1p(-probs)[cue_idx], toxic_total)
        weights = -1 / np.expm1(log_nontoxic + np.log1p(-base_prob))
        probs = (
            probs
            * np.bincount(cue_idx, weights[text_idx], len(n))
            / (n + _PENALTY_PER_CUE)
        )
        base_prob = (base_prob * weights.sum() + 0.5) / (total + 2)
    return probs, float(base_prob)


def _extract_features(restored: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for all words and for their 4- to 8-byte prefixes."""
    words = Words.of(restored, NOT_ALPHANUMERIC)
    text_idx, prefixes = words.owners(), words.heads()
    yield text_idx, words.hashes()
    for length in _PREFIX_BYTES:
        long_enough = np.flatnonzero(prefixes >> 8 * (length - 1))
        text_idx = text_idx[long_enough]
        prefixes = prefixes[long_enough]
        yield text_idx, (prefixes & (1 << 8 * length) - 1) * GOLDEN_GAMMA


def _extract_distinct_features(restored: pa.Array) -> pa.Array:
    text_idx, hashes = map(np.concatenate, zip(*_extract_features(restored)))
    unique_hashes, feature_idx = np.unique(hashes, return_inverse=True)
    text_idx, feature_idx = _deduplicate_pairs(text_idx, feature_idx)
    return _to_list_array(
        text_idx, unique_hashes[feature_idx].view(np.int64), len(restored)
    )


def _find_cues(restored: pa.Array, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and cue indices of all matches, sorted and deduplicated."""
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[cues >> 64 - _FILTER_BITS] = True
    matches = []
    for text_idx, hashes in _extract_features(restored):
        candidates = np.flatnonzero(
            prefilter[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        cue_idx = np.searchsorted(cues[:-1], hashes[candidates])
        is_cue = cues[cue_idx] == hashes[candidates]
        matches.append((text_idx[candidates[is_cue]], cue_idx[is_cue]))
    return _deduplicate_pairs(*map(np.concatenate, zip(*matches)))


def _get_cue_indices(restored: pa.Array, cues: np.ndarray) -> pa.Array:
    text_idx, cue_idx = _find_cues(restored, cues)
    return _to_list_array(text_idx, cue_idx.astype(np.int32), len(restored))


def _deduplicate_pairs(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_idx << 32 | values)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _to_list_array(
    text_idx: np.ndarray, values: np.ndarray, num_texts: int
) -> pa.Array:
    offsets = np.searchsorted(text_idx, np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
