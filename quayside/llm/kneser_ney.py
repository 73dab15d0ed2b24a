"""A sharded trigram language model with interpolated modified Kneser-Ney smoothing.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). No words or counts are pruned, and an out-of-vocabulary word gets only a uniform share of
the discounted unigram mass. Counts are sharded by the last token of their context, so the trigrams
and bigrams needed for a probability are co-located. A frequent token's trigrams are spread across
several shards, and its bigrams are replicated to each. Each shard also stores the unigrams for the
tokens in its bigrams.

This layout lets a text be scored in a single join. A token's probability is its unigram probability
times the lift from its context, and the lift depends on the unigram only if the bigram was seen.
The unigram probability itself is applied at the next trigram, where the token is in the middle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import documents
from quayside.llm.arrays import (
    groups,
    offsets_to_row_indices,
    pack,
    concat_ranges,
    find_run_offsets,
    count_by_key,
    unpack,
)
from quayside.llm.exchange import scatter_gather
from quayside.llm.staging import checkpoint_to_storage
from quayside.llm.trigrams import (
    BOUNDARY,
    FIRST,
    LAST,
    MIDDLE,
    PLACE_BITS,
    SHORT_IDS,
    STUTTER,
    Codebook,
    pack_ngrams,
    sort_keys,
    count_ngrams,
    unpack_ngrams,
)
from quayside.llm.workers import map_batches, map_groups
from quayside.operators.joins import union_all
from quayside.sources.scratch import create_scratch_folder, scratch_scope

# Target bytes of training text per shard, and of scored text per trigram lookup task.
SHARD_TEXT_BYTES = 8 << 20
LANE_TEXT_BYTES = 64 << 20
# Score a large corpus in parts so that only one part's requests are on disk at a time.
SCORING_PARTS = 3
# Tokens are assigned to shards by the low bits of their ids.
SLOT_MASK = (1 << 15) - 1
# Bytes of text sampled per task for load balancing. Does not affect results.
SAMPLE_TEXT_BYTES = 128 << 10
SAMPLE_STRIDE = 7
MAX_SAMPLE_TRIGRAMS = 2_000_000
# Discounts for counts of 1, 2 and 3+, used when the text is too small or regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Surprisal is summed in fixed point so that the result does not depend on summation order.
FIXED_POINT_SCALE = 1 << 20
# Possible next tokens outside the training vocabulary: an unseen token and ``STUTTER``.
UNLEARNT_TOKENS = 2
COUNTS_SCHEMA = "shard int, order int, payload binary, summary array<long>"


@dataclass(frozen=True)
class _ShardLayout:
    """Maps each token slot to the range of shards that store contexts ending in its tokens."""

    shards: int
    first: np.ndarray
    width: np.ndarray

    @classmethod
    def balancing(cls, sample: np.ndarray, shards: int) -> _ShardLayout:
        load = np.bincount(sample[MIDDLE] & SLOT_MASK, minlength=SLOT_MASK + 1)
        load = load * shards / (load.sum() + 1)
        starts = (np.cumsum(load) - load).astype(np.int64)
        return cls(
            shards, starts, np.clip(np.rint(load).astype(np.int64), 1, shards - starts)
        )

    def range_of(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.first[tokens & SLOT_MASK], self.width[tokens & SLOT_MASK]

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        first_shard, n_shards = self.range_of(trigrams[MIDDLE])
        return first_shard + trigrams[FIRST] % n_shards


@dataclass(frozen=True)
class _NgramTable:
    """A lookup table for one shard's bigrams or trigrams, keyed by shard-local token ids.

    Unseen keys map to index -1, which selects the last entry of each value array. Local ids
    preserve global id order, so ``grams`` and ``contexts`` are sorted and need no hash table.
    """

    grams: np.ndarray
    kept: np.ndarray
    contexts: np.ndarray
    passed_on: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray
    ) -> _NgramTable:
        contexts = _context_keys(ngrams)
        offsets = find_run_offsets(contexts)
        contexts = contexts[offsets[:-1]]
        probs, backoff_weights = _compute_interpolation_weights(
            counts, offsets, discounts
        )
        return cls(
            offsets_to_row_indices(offsets) << PLACE_BITS | ngrams[-1],
            probs,
            contexts,
            backoff_weights,
        )

    def probability(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        context_indices = _lookup_sorted(self.contexts, _context_keys(ngrams))
        ngram_indices = _lookup_sorted(
            self.grams, context_indices << PLACE_BITS | ngrams[-1]
        )
        return (
            self.kept[ngram_indices]
            + self.passed_on[context_indices] * lower_order_probs
        )


def _compute_interpolation_weights(
    counts: np.ndarray, offsets: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted probability of each n-gram and the backoff weight of each context.

    Both arrays end with a default entry for unseen keys.
    """
    ngram_discounts = discounts[np.minimum(counts, 3) - 1]
    totals = np.add.reduceat(counts, offsets[:-1], dtype=np.int64)
    backoff_weights = np.append(
        np.add.reduceat(ngram_discounts, offsets[:-1]) / totals, 1.0
    )
    probs = np.subtract(counts, ngram_discounts, out=ngram_discounts)
    probs /= totals.repeat(np.diff(offsets))
    return np.append(probs, 0.0), backoff_weights


def _lookup_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or -1 if it is missing.

    ``sorted_keys`` must be non-empty. Consecutive duplicate keys are looked up only once.
    """
    offsets = find_run_offsets(keys)
    keys = keys[offsets[:-1]]
    indices = np.minimum(sorted_keys.searchsorted(keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1).repeat(np.diff(offsets))


def _context_keys(ngrams: np.ndarray) -> np.ndarray:
    middle = ngrams[MIDDLE].astype(np.int64, copy=False)
    return middle << PLACE_BITS | ngrams[FIRST] if len(ngrams) == 3 else middle


@dataclass(frozen=True)
class _SmoothingParams:
    """Global parameters: discounts, the total unigram count and the unseen-token probability."""

    discounts: dict[int, np.ndarray]
    total: int
    floor: float

    @classmethod
    def of(cls, counts: DataFrame) -> _SmoothingParams:
        sums = [F.sum(F.col("summary")[i]) for i in range(6)]
        summaries = dict.fromkeys((1, 2, 3), [0] * 6)
        summaries.update(counts.groupBy("order").agg(F.array(*sums)).collect())
        discounts = {
            order: estimate_discounts(summary[:4])
            for order, summary in summaries.items()
        }
        n1, n2, _, _, vocab_size, total = summaries[1]
        backoff_mass = (
            discounts[1] @ (n1, n2, vocab_size - n1 - n2) / total if total else 1.0
        )
        return cls(discounts, total, backoff_mass / (vocab_size + UNLEARNT_TOKENS))

    def kept_by_unigrams(self, counts: np.ndarray) -> np.ndarray:
        return (counts - self.discounts[1][np.minimum(counts, 3) - 1]) / self.total


def estimate_discounts(count_freqs: Sequence[int]) -> np.ndarray:
    """Estimate the three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if min(count_freqs) > 0:
        ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        discounts = [
            n - (n + 1) * ratio * count_freqs[n] / count_freqs[n - 1] for n in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return np.array(discounts)
    return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. Its counts remain in shared storage until the scratch scope exits."""

    codebook: Codebook
    layout: _ShardLayout
    counts: DataFrame
    smoothing: _SmoothingParams

    def perplexities(
        self, docs: DataFrame, lane_text_bytes: int = LANE_TEXT_BYTES
    ) -> DataFrame:
        """Return ``tag`` (a column of any type), ``n_tokens`` and ``perplexity`` for each row.

        The end-of-text token is also scored. Perplexity is null for a text without tokens.
        """
        rows = docs.select("tag", documents.sanitized_text())
        total_bytes = documents.count_text_bytes(docs)
        n_tasks = max(self.layout.shards, math.ceil(total_bytes / lane_text_bytes))
        sample = _sample_contexts(rows, self.codebook, total_bytes, n_tasks)
        load = (
            np.bincount(self.layout.shard_of(sample), minlength=self.layout.shards) + 1
        )
        n_parts = min(SCORING_PARTS, total_bytes // lane_text_bytes + 1)
        tasks_per_shard = np.maximum(
            np.ceil(load / load.sum() * total_bytes / n_parts / lane_text_bytes), 1
        )
        tag_type = rows.schema["tag"].dataType.simpleString()

        def score_part(part: int) -> DataFrame:
            return scatter_gather(
                rows.where(F.pmod(F.xxhash64("tag"), F.lit(n_parts)) == part),
                partial(_build_requests, codebook=self.codebook, layout=self.layout),
                partial(_handle_requests, smoothing=self.smoothing),
                _merge_responses,
                f"tag {tag_type}, n_tokens long, perplexity double",
                tasks_per_shard.astype(int),
                self.counts,
            )

        return union_all(
            [checkpoint_to_storage(score_part(part)) for part in range(n_parts)]
        )


def train(
    corpus: DataFrame,
    short_ids: int = SHORT_IDS,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> KneserNeyModel:
    """Train a model on all trigrams in the deduplicated ``text`` column of ``corpus``.

    Neither ``short_ids`` nor ``shard_text_bytes`` affects the results.
    """
    folders = {order: create_scratch_folder(corpus.sparkSession) for order in (1, 2, 3)}
    with scratch_scope():
        texts = checkpoint_to_storage(
            corpus.select(documents.sanitized_text()).distinct()
        )
        codebook = Codebook.of(texts, short_ids)
        total_bytes = documents.count_text_bytes(texts)
        shards = max(1, math.ceil(total_bytes / shard_text_bytes))
        layout = _ShardLayout.balancing(
            _sample_contexts(texts, codebook, total_bytes, shards), shards
        )
        count_fn = partial(_count_block, codebook=codebook, layout=layout)
        parts, tables = map_batches(texts, count_fn, "shard int, payload binary"), []
        for order, merge_fn in (
            (3, _merge_trigrams),
            (2, _merge_bigrams),
            (1, _merge_unigrams),
        ):
            merged = map_groups(
                parts, ["shard"], partial(merge_fn, layout), COUNTS_SCHEMA
            )
            merged = checkpoint_to_storage(merged, folders[order])
            tables.append(merged.where(F.col("order") == order))
            parts = merged.where(F.col("order") < order)
    counts = union_all(tables)
    return KneserNeyModel(
        codebook, layout, counts.select("shard", "payload"), _SmoothingParams.of(counts)
    )


def _sample_contexts(
    texts: DataFrame, codebook: Codebook, total_bytes: int, n_tasks: int
) -> np.ndarray:
    """Sample a bounded number of contexts for balancing load across ``n_tasks`` tasks."""
    if n_tasks == 1:
        return np.empty((2, 0), np.int64)

    def downsample(batch: pa.RecordBatch) -> dict:
        trigrams = codebook.trigrams(batch["text"])[0][:, ::SAMPLE_STRIDE]
        return {"middle": trigrams[MIDDLE], "first": trigrams[FIRST]}

    sample_bytes = min(n_tasks * SAMPLE_TEXT_BYTES, MAX_SAMPLE_TRIGRAMS * SAMPLE_STRIDE)
    sample = texts.select("text").sample(
        fraction=min(1.0, sample_bytes / (total_bytes + 1)), seed=0
    )
    contexts = map_batches(sample, downsample, "middle long, first long").limit(
        MAX_SAMPLE_TRIGRAMS
    )
    return np.stack([column.to_numpy() for column in contexts.toArrow().columns])


def _count_block(
    batch: pa.RecordBatch, codebook: Codebook, layout: _ShardLayout
) -> dict:
    trigrams, _ = codebook.trigrams(batch["text"])
    trigrams, counts = count_ngrams(
        trigrams.compress(trigrams[LAST] != STUTTER, axis=1)
    )
    payloads = dict(_pack_by_shard(layout.shard_of(trigrams), trigrams, counts))
    return {"shard": list(payloads), "payload": list(payloads.values())}


def _pack_by_shard(
    shards: np.ndarray, ngrams: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    for shard, indices in groups(shards):
        yield shard, pack_ngrams(
            ngrams.take(indices, axis=1), *(col[indices] for col in columns)
        )


def _unpack_and_concat(parts: pa.Table) -> list[np.ndarray]:
    unpacked = [unpack_ngrams(payload.as_py()) for payload in parts["payload"]]
    return [np.concatenate(column, axis=-1) for column in zip(*unpacked)]


def _summarize_counts(counts: np.ndarray) -> np.ndarray:
    """Return the counts of counts for 1 to 4, the number of n-grams and the sum of their counts."""
    return np.r_[
        np.bincount(np.minimum(counts, 5), minlength=6)[1:5], len(counts), counts.sum()
    ]


def _build_merge_output(
    shard: int,
    order: int,
    stored: bytes,
    summary: np.ndarray,
    outgoing: dict[int, bytes],
) -> dict:
    return {
        "shard": [shard, *outgoing],
        "order": [order] + [order - 1] * len(outgoing),
        "payload": [stored, *outgoing.values()],
        "summary": [summary] + [None] * len(outgoing),
    }


def _merge_trigrams(layout: _ShardLayout, parts: pa.Table) -> dict:
    """Merge a shard's trigram counts and emit partial continuation counts to the bigram shards."""
    trigrams, counts = count_ngrams(*_unpack_and_concat(parts))
    stored = pack_ngrams(trigrams, counts)
    summary = _summarize_counts(counts)
    bigrams = trigrams[[MIDDLE, LAST]]
    del trigrams, counts
    bigrams, continuation_counts = count_ngrams(bigrams)
    first_shard, n_shards = layout.range_of(bigrams[MIDDLE])
    bigrams = bigrams.repeat(n_shards, axis=1)
    continuation_counts = continuation_counts.repeat(n_shards)
    outgoing = _pack_by_shard(
        concat_ranges(first_shard, n_shards), bigrams, continuation_counts
    )
    return _build_merge_output(
        parts["shard"][0].as_py(), 3, stored, summary, dict(outgoing)
    )


def _merge_bigrams(layout: _ShardLayout, parts: pa.Table) -> dict:
    """Merge a shard's bigram counts and emit partial continuation counts for their tokens.

    A replicated bigram contributes to the statistics only on its first shard.
    """
    shard = parts["shard"][0].as_py()
    bigrams, counts = count_ngrams(*_unpack_and_concat(parts))
    is_primary = layout.range_of(bigrams[MIDDLE])[0] == shard
    tokens, continuation_counts = count_by_key(
        bigrams.ravel(), np.r_[np.zeros_like(is_primary), is_primary]
    )
    outgoing = _pack_by_shard(
        tokens % layout.shards,
        tokens[None],
        continuation_counts,
        np.full(len(tokens), shard),
    )
    stored = pack_ngrams(bigrams, counts)
    return _build_merge_output(
        shard, 2, stored, _summarize_counts(counts[is_primary]), dict(outgoing)
    )


def _merge_unigrams(layout: _ShardLayout, parts: pa.Table) -> dict:
    """Sum each token's continuation counts and send the total to the shards that reference it."""
    (tokens,), continuation_counts, source_shards = _unpack_and_concat(parts)
    order = np.argsort(tokens)
    tokens = tokens[order]
    source_shards = source_shards[order]
    _, counts = count_by_key(tokens, continuation_counts[order])
    payloads = dict(
        _pack_by_shard(
            source_shards,
            tokens[None],
            counts[offsets_to_row_indices(find_run_offsets(tokens))],
        )
    )
    return {
        "shard": list(payloads),
        "order": [1] * len(payloads),
        "payload": list(payloads.values()),
        "summary": [_summarize_counts(counts[counts > 0])]
        + [None] * (len(payloads) - 1),
    }


def _build_requests(
    batch: pa.RecordBatch, codebook: Codebook, layout: _ShardLayout
) -> tuple[dict, tuple]:
    trigrams, rows = codebook.trigrams(batch["text"])
    notes = batch["tag"], np.bincount(rows, minlength=len(batch))
    order = np.argsort(sort_keys(trigrams))
    trigrams = trigrams.take(order, axis=1)
    return dict(_pack_by_shard(layout.shard_of(trigrams), trigrams, rows[order])), notes


def _to_local_ids(ngrams: np.ndarray, vocab: pd.Index) -> np.ndarray:
    return vocab.get_indexer(ngrams.ravel()).reshape(ngrams.shape)


def _unpack_with_local_ids(payload: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a payload into distinct token ids, n-grams as indices into those ids, and counts."""
    ngrams, counts = unpack_ngrams(payload)
    indices, ids = pd.factorize(ngrams.ravel(), size_hint=len(counts) // 4 + 1)
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return ids, indices.astype(np.int32).reshape(ngrams.shape), counts


def _load_shard(
    stored: list[bytes], smoothing: _SmoothingParams
) -> tuple[pd.Index, np.ndarray, dict[int, _NgramTable]]:
    """Load a shard's vocabulary, unigram probabilities and higher-order n-gram tables.

    The last unigram probability is for unseen tokens.
    """
    unpacked = [_unpack_with_local_ids(payload) for payload in stored]
    vocab = pd.Index(
        count_by_key(np.concatenate([[BOUNDARY], *(ids for ids, _, _ in unpacked)]))[0]
    )
    unigram_probs = np.full(len(vocab) + 1, smoothing.floor)
    tables = {}
    while unpacked:
        ids, ngrams, counts = unpacked.pop()
        ngrams = vocab.get_indexer(ids).astype(np.int32)[ngrams]
        if len(ngrams) == 1:
            unigram_probs[ngrams[0, counts > 0]] += smoothing.kept_by_unigrams(
                counts[counts > 0]
            )
        else:
            tables[len(ngrams)] = _NgramTable.of(
                ngrams, counts, smoothing.discounts[len(ngrams)]
            )
    return vocab, unigram_probs, tables


def _handle_requests(
    shard: int, stored: list[bytes], requests: list[bytes], smoothing: _SmoothingParams
) -> list[bytes]:
    """Return this shard's per-row surprisal for each request, as positive and negative parts."""
    vocab, unigram_probs, tables = _load_shard(stored, smoothing)
    responses = []
    for request in requests:
        trigrams, rows = unpack_ngrams(request)
        trigrams = _to_local_ids(trigrams, vocab)
        probs = base_probs = unigram_probs[trigrams[LAST]]
        for order, ngrams in ((2, trigrams[[MIDDLE, LAST]]), (3, trigrams)):
            if order in tables:
                probs = tables[order].probability(ngrams, probs)
        factor = probs / base_probs * unigram_probs[trigrams[MIDDLE]]
        surprisal = np.bincount(
            rows, np.rint(-np.log(factor) * FIXED_POINT_SCALE)
        ).astype(np.int64)
        deltas = surprisal[surprisal != 0]
        responses.append(
            pack(
                np.flatnonzero(surprisal), np.maximum(deltas, 0), np.maximum(-deltas, 0)
            )
        )
    return responses


def _merge_responses(notes: tuple, answers: list[bytes]) -> dict:
    tags, n_predictions = notes
    surprisal = np.zeros(len(tags), np.int64)
    for rows, positive, negative in map(unpack, answers):
        surprisal[rows] += positive - negative
    perplexity = np.exp(surprisal / FIXED_POINT_SCALE / np.maximum(n_predictions, 1))
    return {
        "tag": tags,
        "n_tokens": np.maximum(n_predictions - 1, 0),
        "perplexity": pa.array(perplexity, mask=n_predictions == 0),
    }
