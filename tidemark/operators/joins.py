"""Join utilities that handle key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tidemark.functions.basics import named
from tidemark.operators.ordered import Last, aggregate_preceding

# Tens of megabytes for rows with a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000
KEY_BITMAP_WORDS = 1 << 20

HOT_KEY_SHARE = 0.02


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return all keys in over `HOT_KEY_SHARE` of rows: at most 50, including false positives."""
    keys_df = rows.select(named(key).alias("key")).dropna()
    return keys_df.freqItems(["key"], HOT_KEY_SHARE).first()[0]


def broadcast_if_few(rows: DataFrame, at_most: int) -> DataFrame:
    """Broadcast narrow rows to avoid a shuffle if their maximum count is within the limit."""
    return broadcast(rows) if at_most <= MAX_BROADCAST_ROWS else rows


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter `table` to the keys in `rows`, allowing false positives, without shuffling `table`.

    Each key sets one bit in a single-hash Bloom filter. Only nonzero words are broadcast, at most
    `KEY_BITMAP_WORDS` regardless of key count. The false positive rate is about 1 in 67 for a
    million keys.
    """

    def hash_to_word_and_bit(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        bit = call_function(
            "shiftleft", lit(1).cast("long"), pmod(hashed, 64).cast("int")
        )
        return pmod(shiftright(hashed, 6), KEY_BITMAP_WORDS), bit

    word, bit = hash_to_word_and_bit(named(key).try_cast(table.schema[key].dataType))
    bitmap_df = rows.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    word, bit = hash_to_word_and_bit(named(key))
    might_match = (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0)
    return table.join(broadcast(bitmap_df), might_match, "left_semi")


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    version_order: Sequence[str],
    output: str,
) -> DataFrame:
    """Add an `output` struct with the latest version of each row's key at or before its time.

    `version_order` lists the version time column followed by any tie-breakers. The struct is
    null if no version qualifies; null keys and times never match.

    Rows and versions are unioned and sorted, then versions are forward-filled. The cost scales with
    the sum of the input sizes rather than the product that a range join incurs on a hot key.
    """
    version_time, *tie_breakers = version_order
    tie_aliases = [f"_tie_{index}" for index in range(len(tie_breakers))]
    changes_df = versions.filter(
        named(key).isNotNull() & named(version_time).isNotNull()
    ).select(
        named(key),
        named(version_time).alias(time),
        lit(False).alias("_is_row"),
        *(named(name).alias(alias) for name, alias in zip(tie_breakers, tie_aliases)),
        struct(*map(named, versions.columns)).alias("_version"),
    )
    tagged_df = rows.withColumn("_is_row", lit(True))
    timeline_df = tagged_df.unionByName(changes_df, allowMissingColumns=True)
    filled_df = aggregate_preceding(
        timeline_df,
        [key, time, "_is_row", *tie_aliases],
        {"_nearest": Last(col("_version"))},
    )
    preceding_version = col("_nearest")
    as_of_version = when(preceding_version[key] == named(key), preceding_version)
    return filled_df.filter("_is_row").select(
        *map(named, rows.columns), as_of_version.alias(output)
    )
