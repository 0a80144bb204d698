"""Exact top-k search by dot product in a block-max inverted index."""

import numpy as np

from canvass.llm.arrays import ranges, row_offsets, run_starts


class BlockMaxIndex:
    """Inverted index of sparse non-negative vectors, in blocks of consecutive zero-based IDs.

    Each term's posting list is split at block boundaries into *segments* that store their maximum
    weight. These give an upper bound on a query's score in a block without reading its postings.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 32,
    ):
        order = np.lexsort((vector_ids, terms))
        terms = terms[order]
        blocks = vector_ids[order] // block_size
        self._block_size = block_size
        self._block_count = int(blocks.max(initial=0)) + 1
        self._slots = vector_ids[order] % block_size
        self._weights = weights[order]
        self._starts = run_starts(terms.astype(np.int64) * self._block_count + blocks)
        self._lengths = np.diff(self._starts, append=len(terms))
        self._blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._term_offsets = row_offsets(terms[self._starts], term_count)
        self.blocks_read = 0

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top `k` vectors with positive scores.

        Ties are broken by lowest ID. Blocks are read in descending order of upper bound, doubling
        the batch size at each step, until all remaining bounds are below the k-th best score.
        """
        starts = self._term_offsets[terms]
        counts = self._term_offsets[terms + 1] - starts
        segments = ranges(starts, counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments], self._block_count
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = k
        while len(pending_blocks):
            batch_blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_ids, batch_scores = self._score(
                batch_blocks, blocks, segments, query_weights
            )
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_indices = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return top_ids, scores

    def _score(
        self,
        batch_blocks: np.ndarray,
        blocks: np.ndarray,
        segments: np.ndarray,
        query_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and exact scores of vectors in `batch_blocks` that match a query term."""
        self.blocks_read += len(batch_blocks)
        block_to_position = np.full(self._block_count, -1)
        block_to_position[batch_blocks] = np.arange(len(batch_blocks))
        positions = block_to_position[blocks]
        in_batch = positions >= 0
        lengths = self._lengths[segments[in_batch]]
        postings = ranges(self._starts[segments[in_batch]], lengths)
        score_indices = (
            np.repeat(positions[in_batch] * self._block_size, lengths)
            + self._slots[postings]
        )
        scores = np.bincount(
            score_indices,
            np.repeat(query_weights[in_batch], lengths) * self._weights[postings],
        )
        hit_indices = np.flatnonzero(scores)
        block_positions, slots = np.divmod(hit_indices, self._block_size)
        return (
            batch_blocks[block_positions] * self._block_size + slots,
            scores[hit_indices],
        )
