"""NumPy helpers for ragged arrays, stored as flat values plus offsets (each row's start, then the final end)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, window_size: int, variants: int = 1
) -> np.ndarray:
    """Hash the `window_size` items at each start index. Returns `variants` rows of independent hashes."""
    state = np.repeat(mix64(np.arange(variants))[:, None], len(starts), axis=1)
    for offset in range(window_size):
        state ^= hashes[offset:][starts]
        state *= _MIX_MULTIPLIER_1
        state ^= state >> 29
    return state


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within that row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - counts_to_offsets(counts)[row_indices],
    )


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def group_indices(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group indices by non-negative integer label into a ragged array, one row per label in ascending order."""
    downcast_labels = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(downcast_labels, kind="stable")
    return order, find_run_offsets(downcast_labels[order])


def iter_rows(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start:end]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    )


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag which of `size` positions fall within a span. Spans may overlap, but starts and ends must be sorted."""
    starts = np.maximum(starts, np.concatenate([[0], ends])[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating null lists as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialise each row to a binary value, which Spark transfers much faster than a list."""
    byte_offsets = (offsets * values.itemsize * math.prod(values.shape[1:])).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(column: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Deserialise a `to_binary_array` column into the concatenated values of all its rows."""
    column = column.cast(pa.binary())
    _, offsets, values = column.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(values[start:end], dtype)
