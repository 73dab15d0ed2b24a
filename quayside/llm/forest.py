"""An LSH forest for approximate nearest neighbour search over one shard of vectors.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
Each tree hashes a vector to one sign bit per random hyperplane. The smaller the angle between two
vectors, the longer the common prefix of their hashes tends to be. A tree is stored as a sorted
array of hashes, so every prefix maps to a contiguous range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quayside.llm.arrays import concat_ranges

HASH_BITS = 48
QUERY_BATCH_SIZE = 1_024


class HashPrefixForest:
    """An LSH forest stored in one sorted array, with each hash prefixed by its tree index."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self.size = len(vectors)
        shape = trees, vectors.shape[1], HASH_BITS
        self.planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        hashes = self._hash(vectors)
        order = np.argsort(hashes, axis=1)
        self.strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self.rows = order.astype(np.int32).ravel()

    def candidates(self, queries: np.ndarray, per_tree: int) -> Iterator[np.ndarray]:
        """Yield, for each query, the distinct row indices with the longest matching hash prefixes.

        The search starts at the longest match in each tree, then shortens the prefix one bit at a
        time across all trees until half of them return at least ``per_tree`` rows. Requiring half
        prevents a cluster of duplicates in a few trees from ending the search early.
        """
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            hashes = self._hash(queries[start : start + QUERY_BATCH_SIZE])
            for starts, ends in zip(*self._matching_ranges(hashes, per_tree)):
                is_candidate = np.zeros(self.size, bool)
                is_candidate[self.rows[concat_ranges(starts, ends - starts)]] = True
                yield np.flatnonzero(is_candidate)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hashes of the vectors, with one row per tree."""
        vectors = vectors.astype(np.float32)
        hashes = np.zeros((len(self.planes), len(vectors), 8), np.uint8)
        for tree, planes in enumerate(self.planes):
            bits = np.packbits((vectors @ planes > 0).ravel())
            hashes[tree, :, : HASH_BITS // 8] = bits.reshape(len(vectors), -1)
        return (
            hashes.view("<i8")[:, :, 0]
            | np.arange(len(self.planes))[:, None] << HASH_BITS
        )

    def _matching_ranges(
        self, hashes: np.ndarray, per_tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each query's candidate range in each tree."""
        starts = self.strings.searchsorted(hashes)
        ends = starts.copy()
        next_depth = self._longest_match_beside(hashes, starts, ends)
        active = np.ones(hashes.shape[1], bool)
        for depth in range(next_depth.max(), -1, -1):
            to_expand = np.nonzero(active & (next_depth >= depth))
            query_hashes = hashes[to_expand]
            suffix_mask = (1 << HASH_BITS - depth) - 1
            starts[to_expand] = low = self.strings.searchsorted(
                query_hashes & ~suffix_mask
            )
            ends[to_expand] = high = self.strings.searchsorted(
                query_hashes | suffix_mask, "right"
            )
            next_depth[to_expand] = self._longest_match_beside(query_hashes, low, high)
            active &= (ends - starts >= min(per_tree, self.size)).mean(axis=0) < 0.5
            if not active.any():
                break
        return starts.T, ends.T

    def _longest_match_beside(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each hash's longest prefix match length in its tree, outside its current range."""
        neighbours = (
            self.strings.take(index, mode="clip") for index in (starts - 1, ends)
        )
        min_xor = np.minimum(*(hashes ^ neighbour for neighbour in neighbours))
        return np.maximum(HASH_BITS - np.frexp(min_xor)[1], 0)
