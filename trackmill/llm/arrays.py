"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first always does."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``; a heavier item is a slice of its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The values, cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The length of each list; a null list is empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


class Parts(NamedTuple):
    """The parts of several texts, in order: part ``i`` is ``distinct[codes[i]]`` and lies in text ``rows[i]``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Parts":
        encoded = lists.flatten().dictionary_encode()
        rows = np.repeat(np.arange(len(lists)), list_lengths(lists))
        return cls(
            rows, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        )

    def where(self, wanted: pa.BooleanArray) -> "Parts":
        """Only the parts whose distinct value is ``wanted``."""
        kept = wanted.to_numpy(zero_copy_only=False)[self.codes]
        return Parts(self.rows[kept], self.codes[kept], self.distinct)
