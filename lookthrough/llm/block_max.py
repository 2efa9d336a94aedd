"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Vectors are split into blocks, and each term's posting list stores its maximum weight per block
(Ding and Suel, 2011). These maxima give an upper bound on the score of any vector in a block.
Blocks are scanned in descending order of bound until none can improve the current top k.

*Common* terms have a high maximum in nearly every block, so summing their maxima prunes nothing.
They are bounded jointly instead, with one matrix multiplication per query batch. The bounds allow
for its rounding error, and the remaining candidates are rescored in full precision.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from lookthrough.llm.hashing import find_runs

BLOCK_SIZE = 32
INITIAL_BLOCK_COUNT = 16
# These three settings trade speed against memory and do not affect the results.
COMMON_TERM_FRACTION = 1 / 32
MAX_COMMON_TERMS = 256
QUERIES_PER_BATCH = 128

Query = tuple[np.ndarray, np.ndarray]
Neighbours = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index over ``(vector_id, term_id, weight)`` postings with positive weights."""

    def __init__(
        self,
        vector_ids: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        terms: int,
    ):
        self._blocks = int(vector_ids.max(initial=0)) // BLOCK_SIZE + 1
        num_vectors = self._blocks * BLOCK_SIZE
        order = np.lexsort((term_ids, vector_ids))
        self._own_term = term_ids[order]
        self._own_weight = weights[order]
        self._first_own = np.searchsorted(vector_ids[order], np.arange(num_vectors + 1))

        doc_freqs = np.bincount(term_ids, minlength=terms)
        top_terms = np.argsort(-doc_freqs, kind="stable")[:MAX_COMMON_TERMS]
        common_terms = top_terms[
            doc_freqs[top_terms] >= COMMON_TERM_FRACTION * num_vectors
        ]
        self._row = np.full(terms, -1)
        self._row[common_terms] = np.arange(len(common_terms))
        is_common = self._row[term_ids] >= 0
        block, offset = np.divmod(vector_ids[is_common], BLOCK_SIZE)
        self._common = np.zeros((len(common_terms), num_vectors), np.float32)
        self._common[self._row[term_ids[is_common]], offset * self._blocks + block] = (
            weights[is_common]
        )

        vector_ids = vector_ids[~is_common]
        term_ids = term_ids[~is_common]
        weights = weights[~is_common]
        order = np.lexsort((vector_ids, term_ids))
        self._vector = vector_ids[order]
        self._weight = weights[order]
        # A segment is the part of a posting list that falls within one block.
        segment_keys = (
            term_ids[order].astype(np.int64) * self._blocks + self._vector // BLOCK_SIZE
        )
        self._start, self._length = find_runs(segment_keys)
        segment_terms, self._block = np.divmod(segment_keys[self._start], self._blocks)
        self._maximum = np.maximum.reduceat(self._weight, self._start)
        self._first_segment = np.searchsorted(segment_terms, np.arange(terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> Neighbours:
        """Return the ids and scores of the ``k`` vectors with the highest positive dot product.

        Ties are broken by lowest vector id.
        """
        return next(self.nearest_to_each([(terms, weights)], k))

    def nearest_to_each(self, queries: Sequence[Query], k: int) -> Iterator[Neighbours]:
        """Yield ``nearest`` for each ``(terms, weights)``. Batching does not affect the results."""
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            batch = queries[start : start + QUERIES_PER_BATCH]
            # Non-common terms map to the extra last column, which is discarded.
            query_matrix = np.zeros((len(batch), len(self._common) + 1), np.float32)
            for query_row, (terms, weights) in zip(query_matrix, batch):
                query_row[self._row[terms]] = weights
            batch_scores = (query_matrix[:, :-1] @ self._common).reshape(
                len(batch), BLOCK_SIZE, self._blocks
            )
            for common_scores, (terms, weights) in zip(batch_scores, batch):
                yield self._search(terms, weights, common_scores, k)

    def _search(
        self, terms: np.ndarray, weights: np.ndarray, common_scores: np.ndarray, k: int
    ) -> Neighbours:
        """Find one query's top ``k``, given its common-term scores indexed by offset and block."""
        # Allow over twice the relative error of a float32 sum of this many positive products.
        slack = 1 + (len(terms) + 4) * float(np.finfo(np.float32).eps)
        starts = self._first_segment[terms]
        lengths = self._first_segment[terms + 1] - starts
        segments = _concat_ranges(starts, lengths)
        query_weights = np.repeat(weights, lengths)
        blocks = self._block[segments]
        block_maxima = np.bincount(
            blocks, query_weights * self._maximum[segments], self._blocks
        )
        upper_bounds = (block_maxima + common_scores.max(axis=0)) * slack
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = INITIAL_BLOCK_COUNT
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            estimates = common_scores.T[batch].astype(float).ravel()
            if len(segments):
                slots = np.full(self._blocks, -1)
                slots[batch] = np.arange(len(batch))
                in_batch = slots[blocks] >= 0
                sizes = self._length[segments[in_batch]]
                postings = _concat_ranges(self._start[segments[in_batch]], sizes)
                block, offset = np.divmod(self._vector[postings], BLOCK_SIZE)
                products = (
                    np.repeat(query_weights[in_batch], sizes) * self._weight[postings]
                )
                estimates += np.bincount(
                    slots[block] * BLOCK_SIZE + offset, products, len(estimates)
                )
            cutoff = np.sort(estimates)[-k:][0] / slack
            slot, offset = np.divmod(
                np.flatnonzero(estimates * slack > cutoff), BLOCK_SIZE
            )
            candidates = batch[slot] * BLOCK_SIZE + offset

            top_ids = np.concatenate([top_ids, candidates])
            scores = np.concatenate(
                [scores, self._products(terms, weights, candidates)]
            )
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[order], scores[order]
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, vector_ids: np.ndarray
    ) -> np.ndarray:
        """Compute query dot products, summing in term order so that equal vectors tie exactly."""
        query = np.zeros(len(self._row))
        query[terms] = weights
        starts = self._first_own[vector_ids]
        sizes = self._first_own[vector_ids + 1] - starts
        postings = _concat_ranges(starts, sizes)
        products = query[self._own_term[postings]] * self._own_weight[postings]
        return np.bincount(
            np.repeat(np.arange(len(vector_ids)), sizes), products, len(vector_ids)
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
