"""NumPy utilities for processing a batch of rows within a task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of `2 ** bits` buckets."""
    return (hashes >> (64 - bits)).view(np.int64)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each weighing under `limit` excluding its last item."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    return [
        slice(*bounds)
        for bounds in pairwise(find_run_boundaries(prefix_sums // limit).tolist())
    ]


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def heads(self, sizes: np.ndarray) -> "Ragged":
        """Return the first `sizes[i]` values of each row `i`."""
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[:-1], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted(self) -> "Ragged":
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.with_values(values)

    def tallied(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        values = self.sorted().values
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        return Ragged(
            values[starts[:-1]], np.searchsorted(starts, self.offsets)
        ), np.diff(starts)

    def distinct(self) -> "Ragged":
        return self.tallied()[0]

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), self.values.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals
