"""Tests that language model and tokenizer tasks avoid unnecessary sorts, copies and memory use."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from quayside.llm import exchange, kneser_ney, tokens, trigrams, workers


def test_computes_trigram_sort_keys_without_full_sort():
    ngrams = np.random.default_rng(0).integers(0, trigrams.FIRST_HASH, (3, 1_000))
    ngrams[:, :10] <<= 40
    with patch.object(np, "unique", wraps=np.unique) as unique_spy:
        keys = trigrams.sort_keys(ngrams)
    assert np.array_equal(np.argsort(keys), np.lexsort(ngrams[::-1]))
    assert sum(len(call.args[0]) for call in unique_spy.call_args_list) <= 30


def test_shard_loading_has_bounded_peak_memory():
    ngrams, counts = trigrams.count_ngrams(
        np.random.default_rng(0).integers(0, 500, (3, 300_000))
    )
    shard_payloads = [trigrams.pack_ngrams(ngrams, counts)]
    smoothing = kneser_ney._SmoothingParams(
        {3: np.array(kneser_ney.FALLBACK_DISCOUNTS)}, 1, 1e-6
    )
    tracemalloc.start()
    kneser_ney._handle_requests(
        0,
        shard_payloads,
        [trigrams.pack_ngrams(ngrams[:, :5], np.arange(5))],
        smoothing,
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 80 * len(counts)


def test_message_filtering_does_not_copy_payloads():
    payloads = [bytes([i]) * 1_000_000 for i in range(3)]
    messages = pa.table({"block": [7, 8, 9], "kind": [0, 1, 0], "payload": payloads})
    tracemalloc.start()
    actual = exchange._filter_messages_by_kind(messages, 0)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == ([7, 9], payloads[::2]) and peak < 500_000


def test_merging_trigram_counts_has_bounded_peak_memory():
    blocks = np.random.default_rng(0).integers(0, 500, (10, 3, 30_000))
    payloads = [trigrams.pack_ngrams(*trigrams.count_ngrams(block)) for block in blocks]
    partial_counts = pa.table({"shard": [0] * len(payloads), "payload": payloads})
    layout = kneser_ney._ShardLayout.balancing(blocks[0], 1)
    tracemalloc.start()
    merged = kneser_ney._merge_trigrams(layout, partial_counts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert trigrams.unpack_ngrams(merged["payload"][0])[1].sum() == 300_000
    assert peak < 100 * 300_000


def test_slices_batches_by_size_at_row_boundaries():
    half_slice = "x" * (tokens.SLICE_BYTES // 2)
    texts = [half_slice, None, half_slice, half_slice * 5, "", half_slice]
    batch = pa.record_batch({"text": texts})
    slices = [
        part["text"].to_pylist()
        for part in tokens._slice_batches([batch, batch.slice(0, 0)])
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:]]


def test_arrow_shares_system_allocator_with_numpy_in_workers(spark):
    def get_allocator_name(_):
        return {"name": [pa.default_memory_pool().backend_name]}

    assert (
        workers.map_batches(spark.range(1), get_allocator_name, "name string")
        .first()
        .name
        == "system"
    )
