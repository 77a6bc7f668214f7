"""Exact top-k inner product search using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from typing import NamedTuple

import numpy as np

from hostsieve.llm.batches import find_run_starts

BLOCK_SIZE = 64
# Scores are rounded to this many decimal places so that ties do not depend on summation order.
DIGITS = 9

_INITIAL_BLOCKS_TO_SCAN = 4


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the ranges defined by `starts` and `sizes`."""
    indexes = (starts - sizes.cumsum() + sizes).repeat(sizes)
    indexes += np.arange(len(indexes))
    return indexes


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and vector, with the offset and maximum weight of each term's blocks.

    A cell is a (term, block) pair. Only non-empty cells are stored, so the index size is
    proportional to the size of the vectors, regardless of the number of terms.
    """

    terms: np.ndarray
    first_cells: np.ndarray
    cell_blocks: np.ndarray
    cell_maxima: np.ndarray
    cell_starts: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int,
    ) -> "BlockMaxIndex":
        """Index positive weights by vector id and term. Blocks of similar vectors prune best."""
        order = np.lexsort((vectors, terms))
        vectors = vectors[order].astype(np.int64)
        terms = terms[order]
        weights = weights[order]
        cell_starts = find_run_starts(terms, vectors // block_size)
        first_cells = find_run_starts(terms[cell_starts])
        return cls(
            terms[cell_starts[first_cells]],
            np.append(first_cells, len(cell_starts)),
            vectors[cell_starts] // block_size,
            np.maximum.reduceat(weights, cell_starts),
            np.append(cell_starts, len(weights)),
            vectors,
            weights,
        )

    def search(
        self, term_idx: np.ndarray, weights: np.ndarray, k: int, min_score: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` vectors scoring at least `min_score`, with ties, and their scores.

        `term_idx` holds the positions of the query terms in `terms`. Blocks are scanned in
        descending order of upper bound, in growing batches, until no remaining bound reaches the
        k-th best score.
        """
        n_cells = self.first_cells[term_idx + 1] - self.first_cells[term_idx]
        cells = concat_ranges(self.first_cells[term_idx], n_cells)
        weights = weights.repeat(n_cells)
        blocks = self.cell_blocks.take(cells)
        bounds = np.bincount(blocks, self.cell_maxima.take(cells) * weights)
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        n_to_scan = _INITIAL_BLOCKS_TO_SCAN
        candidates = np.empty(0, np.int64)
        scores = np.empty(0)
        while len(pending := pending[bounds[pending] >= min_score - 10.0**-DIGITS]):
            block_mask = np.zeros(len(bounds), bool)
            block_mask[pending[:n_to_scan]] = True
            selected = block_mask.take(blocks).nonzero()[0]
            batch_scores = self._scores(cells.take(selected), weights.take(selected))
            matched = batch_scores.nonzero()[0]
            candidates = np.concatenate([candidates, matched])
            scores = np.concatenate([scores, batch_scores[matched].round(DIGITS)])
            if len(scores) >= k:
                min_score = max(min_score, np.partition(scores, -k)[-k])
            pending = pending[n_to_scan:]
            n_to_scan = 4 * n_to_scan
        return candidates[scores >= min_score], scores[scores >= min_score]

    def _scores(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the posting weights of `cells` by vector, scaled by each cell's query weight."""
        starts = self.cell_starts.take(cells)
        sizes = self.cell_starts[1:].take(cells) - starts
        postings = concat_ranges(starts, sizes)
        products = weights.repeat(sizes)
        products *= self.weights.take(postings)
        return np.bincount(self.vectors.take(postings), products)
