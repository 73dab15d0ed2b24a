"""Convert texts to trigrams of token ids for the language model.

Tokens are case-sensitive words and runs of punctuation. The vocabulary is unbounded: a token's id
is its 63-bit hash or, for frequent tokens, a small integer that compresses better. The third and
later consecutive occurrences of a token map to ``STUTTER``, which is excluded from training.
Otherwise an n-gram model would score a common word highly no matter how often it is repeated.

N-grams are stored as matrix columns. For trigrams the rows are the middle, first and last token,
so sorting groups trigrams by context and keeps contexts with the same suffix adjacent.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    offsets_to_row_indices,
    pack,
    row_sums,
    find_run_offsets,
    unpack,
)
from quayside.llm.staging import checkpoint_to_storage
from quayside.llm.words import WORDS_AND_PUNCTUATION, split_words
from quayside.llm.workers import map_batches

MIDDLE, FIRST, LAST = range(3)
# BOUNDARY means start-of-text in a context and end-of-text as the predicted token.
BOUNDARY, STUTTER, FIRST_WORD = range(3)
FIRST_HASH = 1 << 18
SHORT_IDS = FIRST_HASH - FIRST_WORD
# Enough bits to index the tokens or contexts of one block or shard.
PLACE_BITS = 31
_HEADER = struct.Struct("<BQ")


@dataclass(frozen=True)
class Codebook:
    """Maps the sorted ``hashes`` of frequent tokens to short ``ids``, purely to save space."""

    hashes: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, texts_df: DataFrame, max_short_ids: int) -> Codebook:
        """Build a codebook of the ``max_short_ids`` most frequent tokens seen more than once."""
        if not 0 <= max_short_ids <= SHORT_IDS:
            raise ValueError(f"there are up to {SHORT_IDS} short ids")

        def count_tokens(batch: pa.RecordBatch) -> dict:
            tokens = split_words(batch["text"], WORDS_AND_PUNCTUATION, lower=False)
            return {
                "hash": _hash_tokens(tokens.vocabulary),
                "count": np.bincount(tokens.ids),
            }

        counts_df = map_batches(texts_df, count_tokens, "hash long, count long")
        totals_df = counts_df.groupBy("hash").agg(F.sum("count").alias("count"))
        frequent_df = totals_df.filter(F.col("count") > 1).orderBy(
            F.desc("count"), "hash"
        )
        sort_spec = [("count", "descending"), ("hash", "ascending")]
        hashes = (
            checkpoint_to_storage(frequent_df.limit(max_short_ids))
            .toArrow()
            .sort_by(sort_spec)["hash"]
            .to_numpy()
        )
        ranks = np.argsort(hashes).astype(np.int32)
        return cls(hashes[ranks], FIRST_WORD + ranks)

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of every token and the index of the text it belongs to."""
        tokens = split_words(texts, WORDS_AND_PUNCTUATION, lower=False)
        ids = _hash_tokens(tokens.vocabulary)
        if len(self.hashes):
            positions = np.minimum(self.hashes.searchsorted(ids), len(self.hashes) - 1)
            ids = np.where(self.hashes[positions] == ids, self.ids[positions], ids)
        ids = ids[tokens.ids]
        text_indices = offsets_to_row_indices(tokens.offsets)
        is_repeat = (tokens.ids[1:] == tokens.ids[:-1]) & (
            text_indices[1:] == text_indices[:-1]
        )
        ids[2:][is_repeat[1:] & is_repeat[:-1]] = STUTTER
        return ids, text_indices

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all trigrams and the index of the text each belongs to.

        There is one trigram per token, plus an end-of-text trigram for each text that has tokens.
        """
        ids, text_indices = self.token_ids(texts)
        ends = np.flatnonzero(np.diff(text_indices, append=-1)) + 1
        last = np.insert(ids, ends, BOUNDARY)
        text_indices = np.insert(text_indices, ends, text_indices[ends - 1])
        middle = np.roll(last, 1)
        first = np.where(middle == BOUNDARY, BOUNDARY, np.roll(middle, 1))
        return np.stack([middle, first, last]), text_indices


def _hash_tokens(words: pa.Array) -> np.ndarray:
    token_bytes = words.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
    )
    return np.maximum(hashes.view(np.int64) & np.iinfo(np.int64).max, FIRST_HASH)


def _dictionary_encode(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams with hashes replaced by order-preserving codes, and the sorted hashes."""
    is_hash = ngrams >= FIRST_HASH
    encoded = ngrams.astype(np.int32)
    hashes, indices = np.unique(ngrams[is_hash], return_inverse=True)
    encoded[is_hash] = FIRST_HASH + indices
    return encoded, hashes


def sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return an integer sort key for each n-gram that preserves lexicographic order."""
    (keys, *remaining_rows), hashes = _dictionary_encode(ngrams)
    keys = keys.astype(np.int64)
    token_bits = (FIRST_HASH + len(hashes)).bit_length()
    for tokens in remaining_rows:
        if keys.max(initial=0) >> (63 - token_bits):
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << token_bits | tokens
    return keys


def count_ngrams(
    ngrams: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order, with the count or total weight of each."""
    keys = sort_keys(ngrams)
    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    del keys
    counts = (
        np.diff(run_offsets)
        if weights is None
        else row_sums(weights[order], run_offsets)
    )
    order = order[run_offsets[:-1]]
    del run_offsets
    return ngrams.take(order, axis=1), counts


def pack_ngrams(ngrams: np.ndarray, *columns: np.ndarray) -> bytes:
    """Compress sorted n-grams and extra non-negative integer columns for a shuffle.

    Hashes are dictionary-encoded, so each is stored once. An id is delta-encoded when all ids
    before it in the n-gram match those of the previous n-gram.
    """
    encoded, hashes = _dictionary_encode(ngrams)
    deltas = np.diff(encoded, prepend=np.int32(0))
    prefix_changed = np.logical_or.accumulate(deltas[:-1] != 0)
    packed = pack(
        encoded[0], *np.where(prefix_changed, encoded[1:], deltas[1:]), *columns
    )
    return (
        _HEADER.pack(len(ngrams), len(hashes)) + hashes.astype("<i8").tobytes() + packed
    )


def unpack_ngrams(packed: bytes) -> tuple[np.ndarray, ...]:
    """Decode the output of ``pack_ngrams`` into the original n-grams and extra columns."""
    ngram_size, num_hashes = _HEADER.unpack_from(packed)
    hashes = np.frombuffer(packed, "<i8", num_hashes, _HEADER.size)
    ngrams, columns = np.split(
        unpack(packed[_HEADER.size + hashes.nbytes :]), [ngram_size]
    )
    prefix_changed = np.zeros(ngrams.shape[1], bool)
    for previous_row, deltas in zip(ngrams, ngrams[1:]):
        prefix_changed |= np.diff(previous_row, prepend=0) != 0
        running_sums = np.cumsum(deltas)
        deltas[:] = running_sums - np.maximum.accumulate(
            (running_sums - deltas) * prefix_changed
        )
    is_hash = ngrams >= FIRST_HASH
    ngrams[is_hash] = hashes[ngrams[is_hash] - FIRST_HASH]
    return ngrams, *columns
