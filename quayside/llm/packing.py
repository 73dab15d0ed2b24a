"""Best-fit-decreasing packing of tokenised documents into fixed-length training sequences.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, and their segments are packed like documents. Each task packs pools with
a bounded number of tokens, which leaves very little padding and avoids a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quayside.llm import documents
from quayside.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from quayside.llm.bpe import Tokenizer
from quayside.llm.tokens import broadcast_tokenizer
from quayside.llm.workers import map_partitions

SEQUENCE_LENGTH = 2_048
POOL_TOKENS = 8 << 20
OUTPUT_BATCH_TOKENS = 1 << 20
END_OF_TEXT = "<|endoftext|>"
SEQUENCES_SCHEMA = (
    "sequence_id long, length int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


def pack_documents(
    docs: DataFrame,
    length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_of_text: str = END_OF_TEXT,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack documents into one row per sequence of ``length`` token ids, padded after ``n_tokens``.

    ``input_ids`` and ``position_ids`` are matrix rows of little-endian unsigned integers, 16-bit
    where the values fit and 32-bit otherwise; decode them with ``as_matrix``. Positions restart at
    0 for each segment and are 0 in the padding. Segment i spans ``cu_seqlens[i]`` up to
    ``cu_seqlens[i + 1]`` and holds the tokens of ``doc_ids[i]`` starting at ``doc_offsets[i]``.

    Every document ends with the special token ``end_of_text``, which is also the padding token. A
    null or empty text produces only that token, and long texts are split without losing tokens.
    Segments of equal length are placed in input order. Duplicate rows are each packed, null ids
    are preserved, and other columns are ignored. Empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    eos_token_id = tokenizer.value.special.get(end_of_text.encode())
    if eos_token_id is None or length < 1:
        raise ValueError(
            f"packing needs a positive length and the special token {end_of_text}"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_token_pools(
            batches, tokenizer.value, eos_token_id, pool_tokens
        ):
            for sequences in _pack_pool(*pool, length, eos_token_id):
                num_sequences = len(sequences["n_tokens"])
                yield sequences | {"sequence_id": next_id + np.arange(num_sequences)}
                next_id += num_sequences

    return map_partitions(
        docs.select(documents.doc_id(), documents.sanitized_text()),
        pack_partition,
        SEQUENCES_SCHEMA,
    )


def write_packed(docs: DataFrame, path: str, **options) -> DataFrame:
    """Write the output of ``pack_documents`` to a new Parquet folder and read it back."""
    sequences_df = pack_documents(docs, **options)
    sequences_df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return docs.sparkSession.read.schema(sequences_df.schema).parquet(path)


def as_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode stored ``input_ids`` or ``position_ids`` into a matrix with one row per sequence."""
    if not len(sequences):
        return np.empty((0, 0), "<u2")
    data, _ = flatten_bytes(sequences[column].combine_chunks())
    shape = len(sequences), sequences["length"][0].as_py()
    return data.view(f"<u{len(data) // (shape[0] * shape[1])}").reshape(shape)


class FreeSpaceTree:
    """Segment tree that indexes open sequences by their remaining free space.

    Leaf r holds r if some sequence has exactly that much free space, and each internal node holds
    the maximum of its children, so finding the best fit takes O(log length) steps.
    """

    def __init__(self, length: int) -> None:
        self.first_leaf = 1 << length.bit_length()
        self.tree = [0] * (2 * self.first_leaf)
        self.waiting: list[list[int]] = [[] for _ in range(length + 1)]

    def offer(self, sequence_id: int, free_space: int) -> None:
        """Register a sequence with ``free_space`` tokens of remaining capacity."""
        self.waiting[free_space].append(sequence_id)
        self._refresh(free_space)

    def take(self, required_space: int) -> tuple[int, int] | None:
        """Remove the best-fit sequence and return its id and free space, or None if none fits."""
        if self.tree[1] < required_space:
            return None
        node = 1
        while node < self.first_leaf:
            node = 2 * node + (self.tree[2 * node] < required_space)
        free_space = node - self.first_leaf
        sequence_id = self.waiting[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self.first_leaf + free_space
        value = free_space if self.waiting[free_space] else 0
        while node and self.tree[node] != value:
            self.tree[node] = value
            node, value = node // 2, max(value, self.tree[node ^ 1])


def pack_best_fit(sizes: Sequence[int], length: int) -> list[int]:
    """Assign each segment in order to the fullest sequence it fits, and return the sequence ids."""
    tree = FreeSpaceTree(length)
    num_sequences = 0
    assignments = []
    for size in sizes:
        sequence_id, free_space = tree.take(size) or (num_sequences, length)
        num_sequences += sequence_id == num_sequences
        tree.offer(sequence_id, free_space - size)
        assignments.append(sequence_id)
    return assignments


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    eos_token_id: int,
    pool_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, token counts and tokens in pools of up to ``pool_tokens`` plus a batch."""
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_counts, tokens = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_counts),
            np.concatenate(tokens),
        )

    for batch in batches:
        encoded = tokenizer.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        tokens = np.insert(encoded.values.to_numpy(), offsets[1:], eos_token_id)
        # Copy the ids so they do not keep the batch's texts in memory.
        buffer.append(
            (pa.concat_arrays([batch["doc_id"]]), np.diff(offsets) + 1, tokens)
        )
        if sum(len(batch_tokens) for _, _, batch_tokens in buffer) >= pool_tokens:
            yield flush()
    if buffer:
        yield flush()


def _pack_pool(
    doc_ids: pa.Array,
    token_counts: np.ndarray,
    tokens: np.ndarray,
    length: int,
    pad_token_id: int,
) -> Iterator[dict]:
    segment_counts = -(-token_counts // length)
    doc_indices = np.repeat(np.arange(len(token_counts)), segment_counts)
    doc_offsets = concat_ranges(np.zeros_like(segment_counts), segment_counts) * length
    segment_sizes = np.minimum(token_counts[doc_indices] - doc_offsets, length)

    largest_first = np.argsort(-segment_sizes, kind="stable")
    sequence_ids = np.array(
        pack_best_fit(segment_sizes[largest_first].tolist(), length)
    )
    segment_order = largest_first[np.argsort(sequence_ids, kind="stable")]
    pool_offsets = lengths_to_offsets(token_counts)[doc_indices] + doc_offsets
    sequence_bounds = find_run_offsets(np.sort(sequence_ids))
    batch_size = max(1, OUTPUT_BATCH_TOKENS // length)
    for batch_start in range(0, len(sequence_bounds) - 1, batch_size):
        batch_bounds = sequence_bounds[batch_start : batch_start + batch_size + 1]
        segment_indices = segment_order[batch_bounds[0] : batch_bounds[-1]]
        batch_bounds = batch_bounds - batch_bounds[0]
        batch_tokens = tokens[
            concat_ranges(pool_offsets[segment_indices], segment_sizes[segment_indices])
        ]
        yield _build_sequence_matrices(
            batch_tokens,
            segment_sizes[segment_indices],
            batch_bounds,
            length,
            pad_token_id,
        ) | {
            "doc_ids": list_array(
                doc_ids.take(doc_indices[segment_indices]), batch_bounds
            ),
            "doc_offsets": list_array(doc_offsets[segment_indices], batch_bounds),
        }


def _build_sequence_matrices(
    tokens: np.ndarray,
    segment_sizes: np.ndarray,
    sequence_bounds: np.ndarray,
    length: int,
    pad_token_id: int,
) -> dict:
    """Build padded matrices from segments, grouped into sequences by ``sequence_bounds``."""
    token_offsets = lengths_to_offsets(segment_sizes)
    n_tokens = np.diff(token_offsets[sequence_bounds])
    token_mask = np.arange(length) < n_tokens[:, None]
    input_ids = np.full(token_mask.shape, pad_token_id, tokens.dtype.newbyteorder("<"))
    input_ids[token_mask] = tokens
    position_ids = np.zeros(token_mask.shape, "<u2" if length <= 1 << 16 else "<u4")
    position_ids[token_mask] = concat_ranges(
        np.zeros_like(segment_sizes), segment_sizes
    )
    boundary_counts = np.diff(sequence_bounds) + 1
    cu_seqlens = token_offsets[
        concat_ranges(sequence_bounds[:-1], boundary_counts)
    ] - np.repeat(token_offsets[sequence_bounds[:-1]], boundary_counts)
    row_offsets = np.arange(len(sequence_bounds)) * length
    return {
        "length": np.full(len(n_tokens), length),
        "n_tokens": n_tokens,
        "input_ids": binary_array(input_ids.ravel(), row_offsets),
        "position_ids": binary_array(position_ids.ravel(), row_offsets),
        "cu_seqlens": list_array(cu_seqlens, lengths_to_offsets(boundary_counts)),
    }
