"""Exact top-k search over sparse vectors with a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Examples
are split into blocks by ID, and each term's posting list stores its maximum weight per block.
This gives an upper bound on a block's scores without reading its postings. Blocks are scored in
descending order of upper bound, until no remaining block can reach the k-th best score.
"""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import concat_ranges, find_run_offsets

EXAMPLES_PER_BLOCK = 64
INITIAL_BATCH_BLOCKS = 4
# Round scores so that sums differing only in floating-point summation order compare equal.
DECIMALS = 12


class BlockMaxIndex:
    """Block-max inverted index built from parallel arrays of postings. Weights must be positive."""

    def __init__(
        self, example_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        order = np.lexsort([example_ids, terms])
        self.examples = example_ids[order]
        self.weights = weights[order]
        terms = terms[order]
        block_ids = self.examples // EXAMPLES_PER_BLOCK
        self.blocks = int(block_ids.max(initial=0)) + 1
        # An entry is the contiguous range of one term's postings within one block.
        self.entry_offsets = find_run_offsets(
            terms.astype(np.int64) * self.blocks + block_ids
        )
        entry_starts = self.entry_offsets[:-1]
        self.entry_terms = terms[entry_starts]
        self.entry_blocks = block_ids[entry_starts]
        self.entry_maxima = np.maximum.reduceat(self.weights, entry_starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the ``k`` examples with the largest positive dot product.

        Results are sorted by descending score, with ties broken by the lower ID.
        """
        low, high = (
            self.entry_terms.searchsorted(terms, side) for side in ("left", "right")
        )
        entries = concat_ranges(low, high - low)
        query_weights = weights.repeat(high - low)
        block_ids = self.entry_blocks[entries]
        bounds = np.bincount(
            block_ids, query_weights * self.entry_maxima[entries], self.blocks
        )
        pending = np.flatnonzero(bounds)
        pending = pending[np.argsort(-bounds[pending])]

        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = INITIAL_BATCH_BLOCKS
        while len(pending):
            in_batch = np.zeros(self.blocks, bool)
            in_batch[pending[:batch_size]] = True
            entry_mask = in_batch[block_ids]
            batch_ids, batch_scores = self._score(
                entries[entry_mask], query_weights[entry_mask]
            )
            ids = np.concatenate([ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top = np.lexsort([ids, -scores])[:k]
            ids = ids[top]
            scores = scores[top]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(ids) == k:
                pending = pending[bounds[pending].round(DECIMALS) >= scores[-1]]
        return ids, scores

    def _score(
        self, entries: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.entry_offsets[entries]
        lengths = self.entry_offsets[entries + 1] - starts
        postings = concat_ranges(starts, lengths)
        example_ids, inverse_indices = np.unique(
            self.examples[postings], return_inverse=True
        )
        products = self.weights[postings] * query_weights.repeat(lengths)
        return example_ids, np.bincount(inverse_indices, products).round(DECIMALS)
