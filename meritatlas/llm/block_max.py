"""Exact cosine nearest-neighbor search over sparse vectors, using a block-max inverted index (Ding and Suel, 2011).

Indexed vectors are split into blocks, and each term stores its maximum weight per block. This gives an upper bound on
a query's cosine similarity to any vector in a block. A query scans blocks in descending order of that bound and stops
once it falls below the score of the k-th nearest neighbor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from meritatlas.llm.texts import lengths_to_offsets, concat_ranges

BLOCK = 64
# Round similarities to this many decimal places so that equal scores tie regardless of summation order.
DECIMALS = 12


class SparseRows(NamedTuple):
    """Unit vectors in CSR format, with positive ``weights`` for their ``terms`` and row offsets in ``bounds``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class BlockMaxIndex(NamedTuple):
    """Concatenated posting lists, one per block and term. Vector i counts as ``copies[i]`` neighbors."""

    copies: np.ndarray
    maxima: np.ndarray
    bounds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector ids and cosine similarities of each query's ``k`` nearest neighbors, best first.

        Ties go to the lower vector id. Ids are padded with -1 when duplicates already account for ``k`` neighbors or
        too few vectors share a term with the query.
        """
        n = len(queries.bounds) - 1
        row_ids = queries.owners()
        max_scores = np.array(
            [
                np.bincount(row_ids, queries.weights * maxs[queries.terms], n)
                for maxs in self.maxima
            ]
        )
        top_ids = np.full((n, k), -1)
        top_scores = np.zeros((n, k))
        active, thresholds = np.arange(n), np.zeros(n)
        for next_blocks in np.argsort(-max_scores, axis=0):
            active = active[
                max_scores[next_blocks[active], active] + 10**-DECIMALS
                >= thresholds[active]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            vector_ids = np.hstack(
                [top_ids[active], blocks[:, None] * BLOCK + np.arange(BLOCK)]
            )
            scores = np.hstack(
                [top_scores[active], self._cosines(queries, active, blocks)]
            )
            top_k = np.lexsort((vector_ids, -scores))[:, :k]
            vector_ids = np.take_along_axis(vector_ids, top_k, 1)
            scores = np.take_along_axis(scores, top_k, 1)
            counts = np.where(vector_ids < 0, 0, self.copies[vector_ids])
            cumulative_counts = counts.cumsum(axis=1)
            in_top_k = cumulative_counts - counts < k
            top_ids[active], top_scores[active] = (
                np.where(in_top_k, vector_ids, -1),
                scores * in_top_k,
            )
            thresholds[active] = (scores * (cumulative_counts >= k)).max(axis=1)
        return top_ids, top_scores

    def _cosines(
        self, queries: SparseRows, rows: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of each selected query row to every vector in its corresponding block."""
        n_terms = np.diff(queries.bounds)[rows]
        entries = concat_ranges(queries.bounds[rows], n_terms)
        row_ids = np.repeat(np.arange(len(rows)), n_terms)
        list_ids = blocks[row_ids] * self.maxima.shape[1] + queries.terms[entries]
        sizes = self.bounds[list_ids + 1] - self.bounds[list_ids]
        postings = concat_ranges(self.bounds[list_ids], sizes)
        products = np.repeat(queries.weights[entries], sizes) * self.weights[postings]
        scores = np.bincount(
            np.repeat(row_ids, sizes) * BLOCK + self.slots[postings],
            products,
            len(rows) * BLOCK,
        )
        return scores.reshape(-1, BLOCK).round(DECIMALS)


def build_index(
    vectors: SparseRows, copies: np.ndarray, vocab_size: int
) -> BlockMaxIndex:
    """Build a block-max index over ``vocab_size`` terms. Queries skip more blocks when similar vectors are adjacent."""
    n_blocks, (block_ids, slots) = -(-len(copies) // BLOCK), np.divmod(
        vectors.owners(), BLOCK
    )
    list_ids = block_ids * vocab_size + vectors.terms
    maxima = np.zeros(n_blocks * vocab_size)
    order = np.argsort(list_ids, kind="stable")
    np.maximum.at(maxima, list_ids, vectors.weights)
    offsets = lengths_to_offsets(np.bincount(list_ids, minlength=n_blocks * vocab_size))
    return BlockMaxIndex(
        copies,
        maxima.reshape(n_blocks, vocab_size),
        offsets,
        slots[order],
        vectors.weights[order],
    )
