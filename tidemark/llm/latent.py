"""TF-IDF vectors for overlapping passages, and latent semantic analysis by randomised SVD."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tidemark.llm.tasks import indices_within_groups, tree_aggregate_array, chunk_texts
from tidemark.llm.words import Words

PASSAGE_WORDS = 32
PASSAGE_STRIDE = 16

# Words are hashed to term ids of this many bits. An extra zero-weight term pads short passages.
_TERM_BITS = 20
_PADDING_TERM = 1 << _TERM_BITS

_OVERSAMPLING = 8
_RETAINED_ENERGY_RATIO = 0.9
_SUBLINEAR_TF = 1 + np.log(
    np.maximum(np.arange(PASSAGE_WORDS + 1, dtype=np.float32), 1)
)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        lengths = np.bincount(self.rows, minlength=self.shape[0])
        row_offsets = np.cumsum(lengths) - lengths
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            entries = row_offsets[rows, None] + np.arange(length)
            product[rows] = (
                self.values[entries][:, None] @ dense[self.columns[entries]]
            )[:, 0]
        return product

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Return `A.T @ A @ dense`, where `A` is this matrix."""
        order = np.argsort(self.columns)
        transposed = self.columns[order], self.rows[order], self.values[order]
        return SparseMatrix(*transposed, self.shape[::-1]) @ (self @ dense)


@dataclass(frozen=True)
class Passages:
    """Overlapping sliding windows that cover each text, with term counts per window.

    Passage p belongs to text `owners[p]` and starts at offset `starts[p]` in `hashes`. The words of
    text t start at offset `firsts[t]`.
    """

    hashes: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    counts: SparseMatrix

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        """Split each text into passages, the last aligned to its end. Skip texts with no words."""
        words = Words.normalised(texts)
        hashes, lengths = words.hashes(), words.counts()
        max_start = np.maximum(lengths - PASSAGE_WORDS, 0)
        num_passages = (lengths > 0) - (-max_start // PASSAGE_STRIDE)
        text_ids = np.repeat(np.arange(len(texts)), num_passages)
        offsets = np.minimum(
            indices_within_groups(num_passages) * PASSAGE_STRIDE, max_start[text_ids]
        )
        starts = words.firsts[text_ids] + offsets

        terms = np.pad((hashes >> 64 - _TERM_BITS).astype(np.int32), (0, PASSAGE_WORDS))
        windows = sliding_window_view(terms, PASSAGE_WORDS)[starts]
        windows[np.arange(PASSAGE_WORDS) >= lengths[text_ids, None]] = _PADDING_TERM
        windows.sort(axis=1)
        is_run_start = np.ones(windows.shape, bool)
        is_run_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=windows.size)
        shape = len(starts), _PADDING_TERM + 1
        matrix = SparseMatrix(
            run_starts // PASSAGE_WORDS, windows.ravel()[run_starts], counts, shape
        )
        return cls(hashes, words.firsts, text_ids, starts, matrix)


@dataclass(frozen=True)
class TermWeights:
    """Per-term IDF weights over a corpus's passages, and the typical TF-IDF norm of a passage."""

    idf: np.ndarray
    typical_norm: float

    def weigh(self, counts: SparseMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return the TF-IDF value of each entry and the L2 norm of each row."""
        values = self.idf.take(counts.columns) * _SUBLINEAR_TF[counts.values]
        return values, np.sqrt(
            np.bincount(counts.rows, values * values, counts.shape[0])
        )

    def unit_vectors(self, counts: SparseMatrix, terms: np.ndarray) -> SparseMatrix:
        """L2-normalise the TF-IDF rows, then select the columns for the sorted `terms`."""
        values, norms = self.weigh(counts)
        term_to_column = np.full(counts.shape[1], -1, np.int32)
        term_to_column[terms] = np.arange(len(terms))
        columns = term_to_column.take(counts.columns)
        selected = np.flatnonzero(columns >= 0)
        rows = counts.rows[selected]
        columns = columns[selected]
        scaled = (values[selected] / norms[rows]).astype(np.float32)
        return SparseMatrix(rows, columns, scaled, (len(norms), len(terms)))


@dataclass(frozen=True)
class LatentSpace:
    """The leading right singular vectors of a TF-IDF matrix, with one row per term in `terms`."""

    weights: TermWeights
    terms: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Project the passages' normalised TF-IDF vectors into the latent space."""
        return self.weights.unit_vectors(passages.counts, self.terms) @ self.basis


def fit_term_weights(texts_df: DataFrame) -> TermWeights:
    """Fit IDF weights on all passages of a text column."""

    def count_passages(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunk_texts(batch[0]):
            counts = Passages.of(batch[0][chunk]).counts
            np.add.at(acc, counts.columns, 1.0)
            acc[-1] += counts.shape[0]

    totals = tree_aggregate_array(texts_df, count_passages, (_PADDING_TERM + 2,))
    doc_freq, num_passages = totals[:-1], totals[-1]
    idf = 1 + np.log((1 + num_passages) / (1 + doc_freq))
    idf[_PADDING_TERM] = 0
    mean_square = doc_freq @ idf**2 / num_passages if num_passages else 1
    return TermWeights(idf.astype(np.float32), float(np.sqrt(mean_square)))


def fit_latent_space(
    corpus_df: DataFrame,
    queries: Passages,
    weights: TermWeights,
    rank: int,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Factorise the stacked TF-IDF matrix of the corpus passages and the query passages.

    Both sets get the same total weight. Otherwise the factors would capture only the corpus's
    common words and nothing that distinguishes a query passage. Columns are limited to the terms
    that carry the query passages' weight, since no other terms can contribute to a match.

    In each pass, tasks multiply their passages' Gram matrix by a thin, initially random matrix.
    The factors are derived from the last product using the Nystroem form of the randomised SVD
    (Halko et al., "Finding Structure with Randomness"), so a single pass is enough.
    """
    terms = _select_informative_terms(queries.counts, weights)
    query_vectors = weights.unit_vectors(queries.counts, terms)
    shape = len(terms), min(rank + _OVERSAMPLING, len(terms))
    sketch = np.random.default_rng(seed).standard_normal(shape)
    for _ in range(power_iterations + 1):
        probe = np.linalg.qr(sketch).Q.astype(np.float32)
        sketch = _mean_gram_product(corpus_df, weights, terms, probe)
        sketch += query_vectors.gram_times(probe) / query_vectors.shape[0]
    eigenvalues, eigenvectors = np.linalg.eigh(probe.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    gram_factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    basis, singular_values, _ = np.linalg.svd(gram_factor, full_matrices=False)
    basis = np.ascontiguousarray(basis[:, :rank], np.float32)
    return LatentSpace(weights, terms, basis, singular_values[:rank])


def _select_informative_terms(counts: SparseMatrix, weights: TermWeights) -> np.ndarray:
    """Select each passage's rarest terms, covering `_RETAINED_ENERGY_RATIO` of its squared norm."""
    values, norms = weights.weigh(counts)
    order = np.lexsort((-weights.idf[counts.columns], counts.rows))
    energy_ratios = (values / norms[counts.rows])[order] ** 2
    # Each row's ratios sum to 1, so subtracting the row index gives a per-row cumulative sum.
    preceding_energy = np.cumsum(energy_ratios) - energy_ratios - counts.rows
    return np.unique(counts.columns[order][preceding_energy < _RETAINED_ENERGY_RATIO])


def _mean_gram_product(
    corpus_df: DataFrame, weights: TermWeights, terms: np.ndarray, probe: np.ndarray
) -> np.ndarray:
    def add_product(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunk_texts(batch[0]):
            vectors = weights.unit_vectors(Passages.of(batch[0][chunk]).counts, terms)
            acc[:-1] += vectors.gram_times(probe).ravel()
            acc[-1] += vectors.shape[0]

    totals = tree_aggregate_array(corpus_df, add_product, (probe.size + 1,))
    return totals[:-1].reshape(probe.shape) / max(totals[-1], 1)
