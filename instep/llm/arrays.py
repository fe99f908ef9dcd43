"""Ragged arrays backed by flat NumPy arrays, with hashing utilities."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split values into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: str = "u1") -> "Ragged":
        """View the bytes of an Arrow string or binary array as rows of ``dtype`` values."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sum(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row. Empty rows sum to 0."""
        totals = np.zeros(
            (len(self), *weights.shape[1:]),
            np.float64 if weights.dtype.kind == "f" else np.int64,
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values in each row with a boolean mask, keeping all rows."""
        return Ragged.of_lengths(self.values[mask], self.sum(mask))

    def concatenate(self, parts: pa.Array) -> "Ragged":
        """Treat each row as indices into ``parts`` and concatenate the bytes of the selected elements."""
        selected = Ragged.of_bytes(parts.take(self.values))
        return Ragged(selected.values, selected.offsets[self.offsets])

    def as_binaries(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )

    def as_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def window_hashes(rows: Ragged, window_size: int) -> Ragged:
    """Hash every sliding window in each row. A non-empty row shorter than ``window_size`` counts as one window."""
    values = rows.values.astype(np.uint64, copy=False)
    lengths = rows.lengths
    starts, ends = rows.offsets[:-1], rows.offsets[1:]
    hashes = mix64(values)
    is_window_start = np.ones(len(values), bool)
    for shift in range(1, window_size):
        short_row_starts = starts[(lengths > 0) & (lengths <= shift)]
        short_row_hashes = hashes[short_row_starts]
        hashes[:-shift] = mix64(hashes[:-shift] ^ values[shift:])
        hashes[short_row_starts] = short_row_hashes
        is_window_start[ends[lengths > shift] - shift] = False
    return Ragged(hashes, rows.offsets).where(is_window_start)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def count_values_per_row(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct values in each row and their counts. Values are truncated to their lowest 36 bits."""
    bits = 36
    keys = np.sort(rows.owners << bits | rows.values.astype(np.int64) & (1 << bits) - 1)
    run_starts = np.flatnonzero(run_start_mask(keys))
    offsets = np.searchsorted(run_starts, rows.offsets)
    return Ragged(keys[run_starts] & (1 << bits) - 1, offsets), np.diff(
        run_starts, append=len(keys)
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
