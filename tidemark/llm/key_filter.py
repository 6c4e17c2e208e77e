"""A Bloom filter that lets tasks drop join keys with no possible match before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
)

BITS_PER_KEY = 16
MAX_ADDRESS_BITS = 28

# Spark's bitmap aggregate builds pages of 2 ** 15 bits.
_PAGE_ADDRESS_BITS = 15


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter capped at 32 MiB. False positives are possible, false negatives are not.

    An undersized filter has a higher false positive rate, which only affects performance.
    """

    bits: np.ndarray
    address_bits: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeyFilter:
        """Build from a materialized 64-bit hash column, addressing by each hash's high and low bits."""
        required_bits = (keys_df.count() * BITS_PER_KEY).bit_length()
        address_bits = min(max(required_bits, _PAGE_ADDRESS_BITS), MAX_ADDRESS_BITS)
        key = keys_df[0]
        addresses = shiftrightunsigned(key, 64 - address_bits), pmod(
            key, lit(1 << address_bits)
        )
        page_bits = 1 << _PAGE_ADDRESS_BITS
        pages_df = (
            keys_df.select(explode(array(*addresses)).alias("address"))
            .groupBy(shiftright("address", _PAGE_ADDRESS_BITS))
            .agg(bitmap_construct_agg(col("address") % page_bits))
        )
        bits = np.zeros(((1 << address_bits) // page_bits, page_bits // 8), np.uint8)
        for page_idx, page in pages_df.collect():
            bits[page_idx] = np.frombuffer(page, np.uint8)
        return cls(bits.ravel(), address_bits)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned keys that might be in the filter."""
        high = (keys >> (64 - self.address_bits)).view(np.int64)
        low = keys.view(np.int64) & ((1 << self.address_bits) - 1)
        return (self._bit(high) & self._bit(low)).view(bool)

    def _bit(self, addresses: np.ndarray) -> np.ndarray:
        return (self.bits[addresses >> 3] >> (addresses.astype(np.uint8) & 7)) & 1
