"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as ordered word offsets into a shared buffer.

    `data` holds the UTF-8 texts, with a newline before and after each. Text t starts at byte
    `text_starts[t]` and contains words `firsts[t]` to `firsts[t + 1] - 1`. Word w is
    `data[starts[w]:ends[w]]`.
    """

    data: bytes
    text_starts: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
        """Split texts on `separators` and lowercase ASCII letters. Null texts have no words."""
        parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"\n".join([b"", *parts, b" " * 8]).lower()
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = np.cumsum([1, *(len(part) + 1 for part in parts)])
        return cls(
            data, text_starts, np.searchsorted(starts, text_starts), starts, ends
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Apply Unicode lowercasing and split on non-alphanumeric ASCII characters."""
        return cls.of(pc.utf8_lower(texts), NOT_ALPHANUMERIC)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        masks = _BYTE_PREFIX_MASKS[np.minimum(self.ends - self.starts, 8)]
        return self._eight_bytes()[self.starts] & masks

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads() + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_idx = np.flatnonzero(lengths > 8)
        hashes[long_idx] = mix64(
            hashes[long_idx] ^ self._eight_bytes()[self.ends[long_idx] - 8]
        )
        xxhash_idx = long_idx[lengths[long_idx] > 16]
        spans = zip(self.starts[xxhash_idx].tolist(), self.ends[xxhash_idx].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans
        )
        hashes[xxhash_idx] = np.fromiter(digests, np.uint64)
        return hashes

    def character_offsets(
        self, byte_offsets: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to character offsets within the corresponding texts."""
        continuation_idx = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        bases = self.text_starts - np.searchsorted(continuation_idx, self.text_starts)
        return (
            byte_offsets
            - np.searchsorted(continuation_idx, byte_offsets)
            - bases[text_idx]
        )

    def _eight_bytes(self) -> np.ndarray:
        """Return a sliding-window view of `data` with one uint64 per byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
