"""Extract each document's word shingles and order them globally by ascending frequency.

Shingles are counted across the corpus by their 63-bit hashes. Most occur in only one set and
cannot contribute to an intersection, so only their count is kept. The rest are mapped to ids that
increase with frequency.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from quayside.llm import documents
from quayside.llm.arrays import (
    list_array,
    lengths_to_offsets,
    pack,
    concat_ranges,
    row_sums,
    find_run_offsets,
    mix64,
    unpack,
)
from quayside.llm.exchange import scatter_gather
from quayside.llm.words import NON_WHITESPACE, split_words

# Bytes of text per counting shard, which corresponds to about a million shingles.
SHARD_TEXT_BYTES = 8 << 20
# The high bits of a shingle id store its log-scaled frequency.
FREQUENCY_SHIFT = 56
STEPS_PER_DOUBLING = 3


def rank_shingles(
    docs: DataFrame,
    words: int,
    threshold: Fraction,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return ``doc``, ``node``, ``size`` and ``shared`` for each row.

    ``node`` is the 128-bit fingerprint of the row's shingle set and ``size`` is its cardinality.
    ``shared`` holds the ids, in ascending order, of the shingles that also occur elsewhere. It is
    empty if there are too few to reach ``threshold`` similarity with any other set, or if the row
    is a duplicate whose set is listed in another row.
    """
    shards = max(1, math.ceil(documents.count_text_bytes(docs) / shard_text_bytes))
    return scatter_gather(
        docs.select(documents.document_key(), documents.text()),
        partial(_build_requests, words=words, shards=shards),
        partial(_handle_requests, shards=shards),
        partial(_merge_responses, threshold=threshold),
        f"{documents.DOC_KEY_SCHEMA}, node binary, size long, shared array<long>",
        np.ones(shards, int),
    )


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than ``words`` produces a single shingle.
    """
    tokens = split_words(texts, NON_WHITESPACE)
    vocab_hashes = map(xxhash.xxh3_64_intdigest, tokens.vocabulary.to_pylist())
    hashes = np.fromiter(vocab_hashes, np.uint64).view(np.int64)[tokens.ids]
    # Zero-pad each text so that shingles never span two texts and short texts still fill one.
    padded = np.insert(hashes, np.repeat(tokens.offsets[1:], words), 0)
    shingles = padded[:-words]
    for offset in range(1, words):
        shingles = mix64(shingles) + padded[offset : offset - words]
    shingles = mix64(shingles) & np.iinfo(np.int64).max

    lengths = np.diff(tokens.offsets)
    starts = tokens.offsets[:-1] + words * np.arange(len(texts))
    ends = starts + np.maximum(lengths - words + 1, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [
        doc_shingles[find_run_offsets(doc_shingles)[:-1]]
        for doc_shingles in sorted_shingles
    ]


@dataclass(frozen=True)
class _BlockContext:
    """State needed to map shard responses back to the rows of a block.

    Each shingle is requested once per block, tagged with a holder id that identifies the rows
    containing it. The first holder ids are the block's row indices. Each later id refers to the
    group of rows that share one shingle.
    """

    docs: pa.Array
    nodes: list[bytes]
    sizes: np.ndarray
    holder_sizes: np.ndarray
    holder_rows: np.ndarray


def _build_requests(
    batch: pa.RecordBatch, words: int, shards: int
) -> tuple[dict[int, bytes], _BlockContext]:
    sets = shingle_sets(batch["text"], words)
    sizes = np.array([len(doc_shingles) for doc_shingles in sets])
    fingerprints = [xxhash.xxh3_128_digest(doc_shingles) for doc_shingles in sets]
    distinct_rows = list(
        {fingerprint: row for row, fingerprint in enumerate(fingerprints)}.values()
    )
    shingles = np.concatenate([sets[row] for row in distinct_rows])
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = np.repeat(distinct_rows, sizes[distinct_rows])[order]

    run_offsets = find_run_offsets(shingles)
    keys = shingles[run_offsets[:-1]]
    holder_ids = rows[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    shared_indices = np.flatnonzero(counts > 1)
    holder_ids[shared_indices] = len(sets) + np.arange(len(shared_indices))
    block = _BlockContext(
        batch["doc"],
        fingerprints,
        sizes,
        np.r_[np.ones(len(sets)), counts[shared_indices]].astype(np.int32),
        np.r_[
            np.arange(len(sets)),
            rows[concat_ranges(run_offsets[shared_indices], counts[shared_indices])],
        ].astype(np.uint16),
    )
    shard_ids = (keys >> 32) * shards >> 31
    shard_offsets = find_run_offsets(shard_ids).tolist()
    requests = {
        int(shard_ids[start]): pack(
            keys[start:end], holder_ids[start:end], counts[start:end]
        )
        for start, end in zip(shard_offsets, shard_offsets[1:])
    }
    return requests, block


def _handle_requests(
    shard: int, stored: list[bytes], requests: list[bytes], shards: int
) -> list[bytes]:
    """For each request, return the ids and holder ids of its shingles found in multiple sets."""
    payloads = [unpack(request) for request in requests]
    request_offsets = lengths_to_offsets(
        [payload.shape[1] for payload in payloads]
    ).tolist()
    keys, holder_ids, counts = np.concatenate(payloads, axis=1)
    del payloads
    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    frequencies = row_sums(counts[order], run_offsets)
    shared_indices = np.flatnonzero(frequencies > 1)
    frequency_buckets = np.ceil(
        STEPS_PER_DOUBLING * np.log2(frequencies[shared_indices])
    ).astype(np.int64)
    shared_ids = (
        frequency_buckets << FREQUENCY_SHIFT
        | np.arange(len(shared_indices)) * shards + shard
    )
    run_lengths = np.diff(run_offsets)[shared_indices]
    ids = np.zeros(len(keys), np.int64)
    ids[order[concat_ranges(run_offsets[shared_indices], run_lengths)]] = np.repeat(
        shared_ids, run_lengths
    )

    responses = []
    for start, end in zip(request_offsets, request_offsets[1:]):
        indices = start + np.flatnonzero(ids[start:end])
        indices = indices[np.argsort(ids[indices])]
        responses.append(pack(ids[indices], holder_ids[indices]))
    return responses


def _merge_responses(
    block: _BlockContext, answers: list[bytes], threshold: Fraction
) -> dict:
    ids, holder_ids = np.concatenate(
        [np.empty((2, 0), np.int64), *map(unpack, answers)], axis=1
    )
    sizes = block.holder_sizes[holder_ids]
    rows = block.holder_rows[
        concat_ranges(lengths_to_offsets(block.holder_sizes)[holder_ids], sizes)
    ]
    counts = np.bincount(rows, minlength=len(block.sizes))
    is_candidate = counts * threshold.denominator >= block.sizes * threshold.numerator
    ids = np.repeat(ids, sizes)[is_candidate[rows]]
    rows = rows[is_candidate[rows]]
    order = np.argsort(ids)
    order = order[np.argsort(rows[order], kind="stable")]
    shared_ids = list_array(ids[order], lengths_to_offsets(counts * is_candidate))
    return {
        "doc": block.docs,
        "node": block.nodes,
        "size": block.sizes,
        "shared": shared_ids,
    }
