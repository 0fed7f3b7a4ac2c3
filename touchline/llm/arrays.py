"""Ragged and sparse array helpers for executor-side code. Segment `i` of a flat array is `bounds[i]:bounds[i + 1]`."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_PAIR_BATCH_SIZE = 1 << 16
_GATHER_BATCH_SIZE = 1 << 17


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def split_segments(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Split `values` into one view per segment."""
    offsets = bounds.tolist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def segment_sums(integers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.insert(np.cumsum(integers), 0, 0)[bounds])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def find(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_values`, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(keys.shape, -1)
    indices = np.searchsorted(sorted_values, keys)
    return np.where(sorted_values.take(indices, mode="clip") == keys, indices, -1)


def chunks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most `max_size`. An oversized item gets its own."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_pair_batches(
    items: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each item with every integer in its range, yielding the pairs in bounded batches."""
    for batch in chunks(lengths, _PAIR_BATCH_SIZE):
        yield np.repeat(items[batch], lengths[batch]), concat_ranges(
            starts[batch], lengths[batch]
        )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> SparseMatrix:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.shape[1])), kind="stable"
        )
        return SparseMatrix(
            self.columns[order], self.rows[order], self.values[order], self.shape[::-1]
        )

    def row_norms(self) -> np.ndarray:
        return np.sqrt(
            np.bincount(self.rows, self.values * self.values, self.shape[0])
        ).astype(np.float32)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Rows with a similar number of non-zeros are padded and batched together."""
        product = np.zeros((self.shape[0], dense.shape[1]), np.float32)
        bounds = np.searchsorted(self.rows, np.arange(self.shape[0] + 1))
        lengths = np.diff(bounds)
        alignment = 1 << np.maximum(np.frexp(lengths)[1] - 3, 0)
        padded_widths = -(-lengths // alignment) * alignment
        for width in np.unique(padded_widths[padded_widths > 0]):
            row_idx = np.flatnonzero(padded_widths == width)
            entry_idx = bounds[row_idx, None] + np.arange(width)
            values = self.values.take(entry_idx, mode="clip") * (
                entry_idx < bounds[row_idx + 1, None]
            )
            columns = self.columns.take(entry_idx, mode="clip")
            batch_size = max(1, _GATHER_BATCH_SIZE // max(1, width * dense.shape[1]))
            for start in range(0, len(row_idx), batch_size):
                batch = slice(start, start + batch_size)
                product[row_idx[batch]] = (
                    values[batch, None] @ dense.take(columns[batch], axis=0)
                )[:, 0]
        return product
