"""Bloom filter pruning, so that only the candidate rows of a large table are shuffled.

The relevant keys go into a bounded-size Bloom filter, which is broadcast. It has no false negatives
but can have false positives, so the candidates must still go through an exact step. The filter
saturates at about twenty million keys: more rows are then shuffled, but the result is the same.

The table is read several times and should be a plain scan. Null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.sizes import (
    is_broadcast_enabled,
    fits_broadcast,
    is_large_input,
)
from quayside.sources.scratch import stage

# The filter stores one row per non-empty 64-bit word, and each key sets three bits in one word.
FILTER_WORDS = 1 << 20
BIT_SHIFTS = (40, 46, 52)


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and ``df`` is large enough to justify a filter."""
    return is_broadcast_enabled(df) and is_large_input(df)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches on the columns of ``keys_df``."""
    key_cols = [
        F.col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns
    ]
    word_index, mask = _place(F.xxhash64(*key_cols))
    bloom_filter = F.broadcast(
        stage(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_anti"), df.join(
        bloom_filter, might_contain, "left_semi"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows with no match in ``keys_df`` before a join that would shuffle ``df``."""
    if fits_broadcast(keys_df) or not should_use_bloom_filter(df):
        return df
    return split_by_keys(df, keys_df)[1]


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    counts = df.groupBy(*key).agg(F.count("*").alias("_rows"))
    return counts.filter(F.col("_rows") > 1).select(*key)


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is known to be unique and possible duplicates."""
    if not should_use_bloom_filter(df):
        return df.filter(F.lit(False)), df
    return split_by_keys(df, find_duplicate_keys(df, key))


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], deduplicate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate with ``deduplicate_fn``, which must not change values in rows with a unique key."""
    if not should_use_bloom_filter(df):
        return deduplicate_fn(df)
    unique_df, candidates_df = split_duplicate_candidates(df, key)
    deduplicated_df = deduplicate_fn(candidates_df)
    return unique_df.drop(
        *set(unique_df.columns) - set(deduplicated_df.columns)
    ).unionByName(deduplicated_df)


def _place(fingerprint: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key's hash."""
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            one,
            F.shiftright(fingerprint, shift).bitwiseAND(63).cast("int"),
        )
        for shift in BIT_SHIFTS
    )
    return F.pmod(fingerprint, F.lit(FILTER_WORDS)), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
