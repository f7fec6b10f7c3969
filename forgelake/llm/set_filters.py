"""Candidate filtering and verification for a Jaccard similarity join within a single task."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import Broadcast

from forgelake.llm.arrays import Ragged, hash_to_bucket, splitmix64, split_by_weight

# A token's rank is its frequency level, followed by this many hash bits.
RANK_BITS = 56
# Tokens shared by more than 1 / DENSE_SHARE of all pairs are counted by matrix multiplication.
DENSE_SHARE = 256
DENSE_COLUMNS = 1024
SPARSE_PAIR_BATCH_SIZE = 1 << 20
MIN_PREFIX_MATCHES = 3


@dataclass(frozen=True)
class JaccardFilters:
    """Size and prefix filters for finding sets with a Jaccard similarity of at least `threshold`.

    Under any global token ordering, similar sets share a token in their prefixes. Each ordering
    here puts rare tokens first, based on `levels`, and breaks ties with a different hash. Sets
    that overlap only by chance or through a common passage rarely pass under every ordering.

    The first ordering's prefix is extended by the fraction `slack` of the set size, so that similar
    sets share several prefix tokens (see `witnesses`). A few frequent tokens can then be skipped.
    """

    threshold: Fraction
    n_orders: int
    slack: float
    levels: Broadcast

    def are_similar(self, overlap, size, other_size):
        """Return whether sets with this overlap meet the threshold. Accepts arrays or columns."""
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with a similar set, and so that set's minimum size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def witnesses(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum first-prefix overlap with a similar set of equal or greater size."""
        target_matches = MIN_PREFIX_MATCHES + (sizes * self.slack).astype(np.int64)
        return np.minimum(target_matches, self.least_shared(sizes))

    def prefixes(self, sets: Ragged, order: int) -> Ragged:
        """Return the sorted ranks of each set's prefix tokens under the given ordering."""
        levels, sizes = self.levels.value, sets.sizes
        level = levels[
            hash_to_bucket(sets.values, len(levels).bit_length() - 1)
        ].astype(np.uint64)
        ranks = sets.with_values(
            level << RANK_BITS | splitmix64(sets.values, order) >> (64 - RANK_BITS)
        )
        min_matches = np.minimum(sizes, 1) if order else self.witnesses(sizes)
        return ranks.sorted().heads(sizes - self.least_shared(sizes) + min_matches)

    def links(self, left: Ragged, right: Ragged) -> np.ndarray:
        """Return a boolean matrix marking the similar pairs of left and right sets."""
        sizes = left.sizes[:, None], right.sizes[None, :]
        candidates = self.are_similar(np.minimum(*sizes), *sizes)
        for order in range(self.n_orders):
            candidates &= (
                compute_overlap_matrix(
                    self.prefixes(left, order), self.prefixes(right, order)
                )
                > 0
            )
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        left, right = left.take(rows), right.take(columns)
        verified = self.are_similar(
            compute_overlap_matrix(left, right), left.sizes[:, None], right.sizes
        )
        candidates[np.ix_(rows, columns)] &= verified
        return candidates


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Map hashed counts to log2 levels: 0 within hash collision noise, plus 1 for each doubling."""
    median, p84 = np.quantile(counts, [0.5, 0.84])
    excess = (counts - median) / (2 * max(p84 - median, 1))
    return np.log2(np.maximum(excess, 1, out=excess), out=excess).astype(np.uint8)


def compute_overlap_matrix(left: Ragged, right: Ragged) -> np.ndarray:
    """Return a matrix of intersection sizes for every pair of left and right sets."""
    codes, tokens = pd.factorize(np.concatenate([left.values, right.values]))
    sides = list(zip((left, right), np.split(codes, [len(left.values)])))
    # Build an inverted index for each side, mapping each token to the sets that contain it.
    left_index, right_index = (
        Ragged.of_sizes(
            sets.rows[np.argsort(side_codes)],
            np.bincount(side_codes, minlength=len(tokens)),
        )
        for sets, side_codes in sides
    )
    n_pairs = left_index.sizes * right_index.sizes
    overlap = np.zeros((len(left), len(right)), np.int64)
    is_dense = n_pairs * DENSE_SHARE > overlap.size

    dense_tokens = np.flatnonzero(is_dense)
    for start in range(0, len(dense_tokens), DENSE_COLUMNS):
        batch = dense_tokens[start : start + DENSE_COLUMNS]
        left_matrix = _build_incidence_matrix(left_index.take(batch), len(left))
        overlap += (
            left_matrix.T @ _build_incidence_matrix(right_index.take(batch), len(right))
        ).astype(np.int32)

    sparse_tokens = np.flatnonzero(~is_dense & (n_pairs > 0))
    for batch_slice in split_by_weight(n_pairs[sparse_tokens], SPARSE_PAIR_BATCH_SIZE):
        left_postings = left_index.take(sparse_tokens[batch_slice])
        right_postings = right_index.take(
            sparse_tokens[batch_slice][left_postings.rows]
        )
        flat_indices = (
            left_postings.values[right_postings.rows] * len(right)
            + right_postings.values
        )
        np.add.at(overlap.reshape(-1), flat_indices, 1)
    return overlap


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the smallest node in each one's connected component."""
    nodes, edges = np.unique(np.stack([sources, targets]), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def _build_incidence_matrix(postings: Ragged, n_sets: int) -> np.ndarray:
    matrix = np.zeros((len(postings), n_sets), np.float32)
    matrix[postings.rows, postings.values] = 1
    return matrix
