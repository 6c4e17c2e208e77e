"""Text deobfuscation with a noisy-channel model.

Words can be obfuscated with homoglyphs ("1d10t"), separators ("i d i o t") or repetition
("idiooot"). Each span with one of these patterns is expanded into a lattice of candidates. Viterbi
decoding selects the candidate that minimises the sum of the obfuscation (channel) cost and the
cost under a character language model of the corpus. All costs are in nats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.tasks import tree_aggregate_array, chunk_texts

# Maps each leetspeak character to the letters it commonly replaces.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "il",
    "|": "il",
}
SEPARATORS = " .-_*"

SUBSTITUTION_COST = 1.5
LITERAL_HOMOGLYPH_COST = 5.0
DOUBLING_COST = 4.0
ELONGATION_COST = 0.5
SPLITTING_COST = 3.0
SPELLED_OUT_GAP_COST = 1.5

# Symbol encoding: 0 for a word boundary, 1 to 26 for a to z, and five buckets for other letters.
_SYMBOL_BITS = 5
_NGRAM_ORDER = 4
_CONTEXT_MASK = (1 << _SYMBOL_BITS * (_NGRAM_ORDER - 1)) - 1
_MAX_CODE_POINT = 0xFFFF

Arc = tuple[str, float]


def _encode_character(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return (
        27 + ord(character) % 5
        if character.isalpha() and ord(character) < _MAX_CODE_POINT
        else 0
    )


_CHARACTERS = [chr(code_point) for code_point in range(_MAX_CODE_POINT + 1)]
_SYMBOLS = np.array(
    [_encode_character(character) for character in _CHARACTERS], np.uint8
)
_IS_HOMOGLYPH = np.array([character in HOMOGLYPHS for character in _CHARACTERS])
_IS_SEPARATOR = np.array([character in SEPARATORS for character in _CHARACTERS])


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model: the cost of a letter or word end given the previous three letters."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build a model from `count_letters` counts, smoothed by Witten-Bell interpolation."""
        probabilities = 1 / len(counts)
        for order in range(1, _NGRAM_ORDER + 1):
            ngram_counts = counts.sum(axis=tuple(range(_NGRAM_ORDER - order)))
            num_distinct = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            total = ngram_counts.sum(axis=-1, keepdims=True)
            probabilities = (ngram_counts + num_distinct * probabilities) / (
                total + num_distinct
            )
        return cls(-np.log(probabilities).astype(np.float32).ravel())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase and deobfuscate the texts. Nulls become empty strings."""
        lowered = _lowercase_texts(texts)
        offsets = np.cumsum([1, *(len(text) + 1 for text in lowered)])
        starts, ends = _find_candidate_spans(_to_code_points(lowered))
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        spans = np.stack(
            [text_ids, starts - offsets[text_ids], ends - offsets[text_ids]], axis=1
        )
        decode = cache(self.decode)
        for text_id, text_spans in groupby(spans.tolist(), key=lambda span: span[0]):
            text, parts, prev_end = lowered[text_id], [], 0
            for _, start, end in text_spans:
                parts += [text[prev_end:start], decode(text[start:end])]
                prev_end = end
            lowered[text_id] = "".join([*parts, text[prev_end:]])
        return pa.array(lowered, pa.string())

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a lowercase span, using the Viterbi algorithm."""
        costs = memoryview(self.costs)
        # Maps each context to its lowest cost and path, stored as a linked list in reverse order.
        states = {0: (0.0, None)}
        for arcs in [*build_lattice(span), [(" ", 0.0)]]:
            next_states = {}
            for candidate, channel_cost in arcs:
                symbols = [_encode_character(character) for character in candidate]
                for context, (cost, path) in states.items():
                    cost += channel_cost
                    for symbol in symbols:
                        if ngram := context << _SYMBOL_BITS | symbol:
                            cost += costs[ngram]
                        context = ngram & _CONTEXT_MASK if symbol else 0
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = cost, (candidate, path)
            states = next_states
        decoded, path = [], states[0][1][1]
        while path:
            candidate, path = path
            decoded.append(candidate)
        return "".join(reversed(decoded))


def fit_character_model(texts_df: DataFrame) -> CharacterModel:
    """Fit a model on all words in a text column. With no words, the model is uniform."""
    counts = tree_aggregate_array(
        texts_df, count_letters, (1 << _SYMBOL_BITS,) * _NGRAM_ORDER
    )
    return CharacterModel.from_counts(counts)


def build_lattice(span: str) -> Iterator[list[Arc]]:
    """Yield the candidate decodings and their channel costs for each segment of the span."""
    num_separators = sum(map(span.count, SEPARATORS))
    is_spelled_out = num_separators > 1 and 3 * num_separators >= len(span)
    for character, run in groupby(span):
        length = len(list(run))
        if character in SEPARATORS:
            keep_cost, drop_cost = (
                (SPELLED_OUT_GAP_COST, 0.0) if is_spelled_out else (0.0, SPLITTING_COST)
            )
            yield [(character * length, keep_cost), ("", drop_cost)]
            continue
        literal_cost = LITERAL_HOMOGLYPH_COST if character in HOMOGLYPHS else 0.0
        substitutions = [
            (letter, SUBSTITUTION_COST) for letter in HOMOGLYPHS.get(character, "")
        ]
        yield [(character, literal_cost), *substitutions]
        if length > 1:
            repeat_cost = DOUBLING_COST if length == 2 else ELONGATION_COST
            yield [(character, literal_cost), *substitutions, ("", repeat_cost)]
        if length > 2:
            yield [(character * (length - 2), literal_cost), ("", ELONGATION_COST)]


def count_letters(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add the first column's within-word character n-grams, including word ends, to `counts`."""
    for chunk in chunk_texts(batch[0]):
        symbols = _SYMBOLS.take(
            _to_code_points(_lowercase_texts(batch[0][chunk])), mode="clip"
        )
        ngrams, in_word = symbols.astype(np.int32), True
        for lag in range(1, _NGRAM_ORDER):
            prev_symbols = np.roll(symbols, lag) * in_word
            ngrams |= prev_symbols.astype(np.int32) << _SYMBOL_BITS * lag
            in_word = prev_symbols > 0
        np.add.at(counts.ravel(), ngrams[ngrams > 0], 1.0)


def _lowercase_texts(texts: pa.Array) -> list[str]:
    return pc.utf8_lower(texts).fill_null("").to_pylist()


def _to_code_points(texts: list[str]) -> np.ndarray:
    """Concatenate the texts into one code point array, with a newline before and after each."""
    return np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)


def _find_candidate_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of words with homoglyphs, separators, or tripled or spaced-out letters."""

    def lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, offset)

    def lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, -offset)

    indexes = np.minimum(code_points, _MAX_CODE_POINT).astype(np.intp)
    is_letter = _SYMBOLS[indexes] > 0
    is_homoglyph = _IS_HOMOGLYPH[indexes]
    is_sep = _IS_SEPARATOR[indexes]
    # Treat a trailing "!" as punctuation rather than a homoglyph.
    is_exclamation = code_points == ord("!")
    is_homoglyph &= ~is_exclamation | lead((is_letter | is_homoglyph) & ~is_exclamation)
    is_word_char = is_letter | is_homoglyph
    is_isolated = is_word_char & ~lag(is_word_char) & ~lead(is_word_char)
    is_gap = is_sep & lag(is_isolated) & lead(is_isolated)
    is_inner_sep = is_gap & (lag(is_gap, 2) | lead(is_gap, 2))
    is_inner_sep |= (
        is_sep & (code_points != ord(" ")) & lag(is_word_char) & lead(is_word_char)
    )

    is_elongated = (
        is_letter
        & (code_points == lag(code_points))
        & (code_points == lead(code_points))
    )
    is_candidate = is_elongated | (
        (is_homoglyph | is_inner_sep) & (lag(is_letter) | lead(is_letter))
    )
    in_word = is_word_char | is_inner_sep
    boundaries = np.flatnonzero(in_word != lag(in_word))
    end_indexes = np.unique(
        np.searchsorted(boundaries, np.flatnonzero(is_candidate), "right")
    )
    return boundaries[end_indexes - 1], boundaries[end_indexes]
