"""Array helpers for the work inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Ragged(NamedTuple):
    """Rows of different lengths, laid end to end."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """Where each row starts, and where the last one ends."""
        return lengths_to_offsets(self.lengths)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Each row as a view."""
        offsets = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def total(self, amounts: np.ndarray) -> np.ndarray:
        """Add up, row by row, a whole number for each value."""
        return np.diff(lengths_to_offsets(amounts)[self.offsets])

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the marked values."""
        return Ragged(self.values[keep], self.total(keep))

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in the given order."""
        lengths = self.lengths[rows]
        return Ragged(self.values[concat_ranges(self.offsets[rows], lengths)], lengths)

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value by the whole row of `table` that it numbers."""
        pieces = table.take(self.values)
        return Ragged(pieces.values, self.total(pieces.lengths))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Prefix sums, starting with 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Consecutive numbers from each start, laid end to end."""
    numbers = np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths)
    numbers += np.arange(len(numbers))
    return numbers


def concat_rows(parts: list[Ragged]) -> Ragged:
    """The rows of all parts, one part after the other."""
    return Ragged(*map(np.concatenate, zip(*parts)))


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """The permutation that undoes `order`."""
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def run_starts(values: np.ndarray) -> np.ndarray:
    """Mark each value that differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sum_by_group(groups: np.ndarray, amounts: np.ndarray, size: int) -> np.ndarray:
    """Add up whole numbers by group number."""
    return np.bincount(groups, amounts, size).astype(np.int64)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Map 64-bit numbers one to one onto evenly spread ones."""
    mixed = numbers.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def to_ragged_bytes(strings: pa.Array) -> Ragged:
    """The bytes of each value of a string or binary array without nulls."""
    if len(strings) == 0:
        return Ragged(np.zeros(0, np.uint8), np.zeros(0, np.int64))
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
    )


def to_binary_array(rows: Ragged) -> pa.Array:
    """The memory of each row as one binary value."""
    values = np.ascontiguousarray(rows.values)
    buffers = [None, pa.py_buffer(rows.offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows.lengths), buffers)
