"""Word shingle sets: construction, MinHash signatures, and exact Jaccard clustering of a bounded group."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from queixario.llm.batches.arrays import (
    counts_to_offsets,
    ragged_indices,
    mix64,
    iter_rows,
    find_run_offsets,
    hash_windows,
)
from queixario.llm.batches.texts import Texts

# Shingles in more sets than this are counted with a matrix product; the rest are counted pairwise.
_RARE_SHINGLE_THRESHOLD = 16
_COLUMNS_PER_PRODUCT = 2048


def build_shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each ASCII-lowercased text as a ragged array.

    A text with fewer than `length` words has one shingle, and a text with no words has none.
    """
    words = Texts.of(column).ascii_lower().words()
    padding = length - 1
    padded_hashes = np.zeros(len(words) + padding * len(column), np.uint64)
    padded_hashes[np.arange(len(words)) + padding * words.owners] = words.hashes()
    counts = np.maximum(words.counts - padding, words.counts > 0)
    row_ids, positions = ragged_indices(counts)
    (hashes,) = hash_windows(
        padded_hashes, words.bounds[row_ids] + padding * row_ids + positions, length
    )

    offsets = counts_to_offsets(counts)
    for row_hashes in iter_rows(hashes, offsets):
        row_hashes.sort()
    distinct_indices = find_run_offsets(hashes, row_ids)[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a fingerprint of two 64-bit values per set. Equal sets have equal fingerprints."""
    fingerprints = np.zeros((len(offsets) - 1, 2), np.uint64)
    non_empty = np.flatnonzero(np.diff(offsets))
    fingerprints[non_empty] = np.column_stack(
        [
            np.add.reduceat(terms, offsets[non_empty])
            for terms in (hashes, mix64(hashes))
        ]
    )
    return fingerprints


def compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each set's MinHash signature. The fraction of matching values estimates Jaccard similarity."""
    signatures = np.zeros((len(offsets) - 1, num_permutations), np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    shingles = (hashes >> 32).astype(np.uint32)
    permuted = np.empty_like(shingles)
    for i, multiplier in enumerate(
        mix64(np.arange(num_permutations)).astype(np.uint32) | 1
    ):
        signatures[non_empty, i] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), offsets[non_empty]
        )
    return signatures


def cluster_by_jaccard(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Link sets with Jaccard similarity >= `threshold`; label each with the lowest index in its connected component."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets, sizes)
    adjacency = intersections * (
        threshold.denominator + threshold.numerator
    ) >= threshold.numerator * (sizes[:, None] + sizes)
    cluster_ids = np.arange(len(sets))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier], cluster_ids[frontier] = False, root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return cluster_ids


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes as a symmetric matrix with a zero diagonal."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    doc_freqs = np.diff(find_run_offsets(shingles))
    intersections = np.zeros((len(sets), len(sets)), np.int64)

    is_rare = (doc_freqs > 1) & (doc_freqs <= _RARE_SHINGLE_THRESHOLD)
    rare_shingles = shingles[np.repeat(is_rare, doc_freqs)]
    rare_set_ids = set_ids[np.repeat(is_rare, doc_freqs)]
    for lag in range(1, doc_freqs[is_rare].max(initial=0)):
        matches = np.flatnonzero(rare_shingles[lag:] == rare_shingles[:-lag])
        np.add.at(
            intersections.ravel(),
            rare_set_ids[matches] * len(sets) + rare_set_ids[matches + lag],
            1,
        )
    intersections += intersections.T

    is_common = doc_freqs > _RARE_SHINGLE_THRESHOLD
    columns = ragged_indices(doc_freqs[is_common])[0]
    rows = set_ids[np.repeat(is_common, doc_freqs)]
    for block in iter_rows(
        np.arange(len(rows)), find_run_offsets(columns // _COLUMNS_PER_PRODUCT)
    ):
        block_columns = columns[block] % _COLUMNS_PER_PRODUCT
        incidence = np.zeros((len(sets), block_columns[-1] + 1), np.float32)
        incidence[rows[block], block_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, 0)
    return intersections
