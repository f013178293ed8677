"""Exact k-NN search over sparse, non-negative vectors using a block-max inverted index (Ding and Suel, 2011).

Example ids are partitioned into fixed-size blocks. Each term's posting list is split into one segment per
block, and each segment stores its maximum weight. These maxima give an upper bound on cosine similarity
within a block, so blocks are scored in descending bound order until none can change the current top k.
"""

import numpy as np

from tendertrace.llm.arrays import ranges

BLOCK_SIZE = 64


class BlockMaxIndex:
    """Block-max inverted index built from parallel arrays with one entry per (example, term) pair."""

    def __init__(
        self,
        examples: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = BLOCK_SIZE,
    ):
        order = np.lexsort((examples, terms))
        self._block_size = block_size
        self._n_blocks = examples.max(initial=0) // block_size + 1
        blocks, self._slots = np.divmod(examples[order], block_size)
        self._weights = weights[order]

        segment_keys, self._piece_start, self._piece_size = np.unique(
            terms[order] * self._n_blocks + blocks,
            return_index=True,
            return_counts=True,
        )
        segment_terms, self._piece_block = np.divmod(segment_keys, self._n_blocks)
        self._piece_max = np.maximum.reduceat(self._weights, self._piece_start)
        self._first_piece = np.searchsorted(segment_terms, np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` examples with positive similarity.

        Results are sorted by descending similarity, with ties broken by ascending id.
        """
        n_segments = self._first_piece[terms + 1] - self._first_piece[terms]
        segments = ranges(self._first_piece[terms], n_segments)
        query_weights = np.repeat(weights, n_segments)
        blocks = self._piece_block[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._piece_max[segments], self._n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        examples = np.zeros(0, np.int64)
        similarities = np.zeros(0)
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            candidates, scores = self._score(batch, blocks, segments, query_weights)
            examples = np.append(examples, candidates)
            similarities = np.append(similarities, scores)
            top_k = np.lexsort((examples, -similarities))[:k]
            examples = examples[top_k]
            similarities = similarities[top_k]
            if len(top_k) == k:
                pending = pending[upper_bounds[pending] >= similarities[-1]]
        return examples, similarities

    def _score(
        self,
        batch: np.ndarray,
        blocks: np.ndarray,
        segments: np.ndarray,
        query_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and cosine similarities of examples in a batch of blocks that share a term with the query."""
        batch_index = np.full(self._n_blocks, -1)
        batch_index[batch] = np.arange(len(batch))
        selected = np.flatnonzero(batch_index[blocks] >= 0)
        n_postings = self._piece_size[segments[selected]]
        postings = ranges(self._piece_start[segments[selected]], n_postings)
        score_indices = (
            np.repeat(batch_index[blocks[selected]] * self._block_size, n_postings)
            + self._slots[postings]
        )
        scores = np.bincount(
            score_indices,
            np.repeat(query_weights[selected], n_postings) * self._weights[postings],
        )
        nonzero = np.flatnonzero(scores)
        return (
            batch[nonzero // self._block_size] * self._block_size
            + nonzero % self._block_size,
            scores[nonzero],
        )
