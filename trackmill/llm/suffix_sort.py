"""Hash-based suffix sorting within a bucket, and selection of the anchors (minimizers) used as bucket keys.

Prefix sums of a polynomial hash give the hash of any substring in constant time. A binary search over those hashes
finds the longest common prefix (LCP) of two suffixes, so each merge sort comparison takes logarithmic time. Every
step is vectorized over all pairs.
"""

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trackmill.llm.arrays import mark_run_starts

# The base must be odd to be invertible modulo 2**64. This one is 2**64 divided by the golden ratio.
DEFAULT_HASH_BASE = 0x9E3779B97F4A7C15

_POSITION_MASK = np.uint64(2**26 - 1)
_COMPARE_BATCH_BYTES = 1 << 20

Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))


class HashedText:
    """A byte buffer with the prefix sums of its polynomial hash modulo 2**64."""

    def __init__(self, content: bytes, base: int = DEFAULT_HASH_BASE):
        self.data = np.frombuffer(content, np.uint8)
        size = len(content)
        bits = max(size.bit_length(), 18)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.data * _powers(base, bits)[1 : size + 1], out=self._sums[1:])
        self._inverses = _powers(pow(base, -1, 2**64), bits)

    def rolling_hashes(self, length: int) -> np.ndarray:
        """Return the hash of every substring of the given length."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        return hashes

    def hashed_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return each suffix pair's LCP length in bytes, capped at ``limit``. Hash collisions can inflate it."""
        sums = self._sums
        left_scale, right_scale = self._inverses[left], self._inverses[right]
        delta = sums[left] * left_scale - sums[right] * right_scale
        mismatches = np.flatnonzero(
            sums[left + limit] * left_scale - sums[right + limit] * right_scale != delta
        )
        left, right, left_scale, right_scale, delta, high = (
            values[mismatches]
            for values in (left, right, left_scale, right_scale, delta, limit)
        )
        matched = np.zeros_like(high)
        for bit in reversed(range(int(high.max(initial=0)).bit_length())):
            probe = np.minimum(matched + (1 << bit), high)
            matched += (
                sums[left + probe] * left_scale - sums[right + probe] * right_scale
                == delta
            ) * (1 << bit)
        lcp = limit.copy()
        lcp[mismatches] = matched
        return lcp

    def exact_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return each suffix pair's exact LCP length, capped at ``limit``, by comparing bytes in linear time."""
        width = int(limit.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        lcp = np.empty_like(limit)
        batch_size = max(1, _COMPARE_BATCH_BYTES // width)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            is_mismatch = windows[left[batch]] != windows[right[batch]]
            is_mismatch[:, -1] = True
            lcp[batch] = is_mismatch.argmax(axis=1)
        return np.minimum(lcp, limit)

    def compare(
        self,
        lcp_func: Extension,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray,
    ) -> np.ndarray:
        """Compare ``limit`` bytes at ``left`` and ``right``: negative if less, zero if equal, positive if greater."""
        offset = np.minimum(lcp_func(left, right, limit), limit - 1)
        return self.data[left + offset].astype(np.int16) - self.data[right + offset]


def _merge_sort(
    text: HashedText,
    lcp_func: Extension,
    starts: np.ndarray,
    limits: np.ndarray,
    index_in_group: np.ndarray,
) -> np.ndarray:
    """Sort each contiguous group with a bottom-up merge sort. ``index_in_group`` is zero-based."""
    order = np.arange(len(starts))
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        width = 1 << level
        in_right_run = index_in_group & width != 0
        right = np.flatnonzero(in_right_run)
        left_start = right - (index_in_group[right] & (2 * width - 1))
        suffixes = starts[order]
        # Binary search for each right-run element's rank in the left run, then fill the gaps from the left run.
        low = np.zeros_like(right)
        high = np.full_like(right, width)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            current = right[active]
            is_less = (
                text.compare(
                    lcp_func,
                    suffixes[current],
                    suffixes[left_start[active] + mid],
                    limits[current],
                )
                < 0
            )
            high[active[is_less]] = mid[is_less]
            low[active[~is_less]] = mid[~is_less] + 1
        # Ranks only decrease after a hash collision. Force them to be monotonic so each element gets a unique slot.
        ranks = np.maximum.accumulate(left_start + low) - left_start
        merged = np.full_like(order, -1)
        merged[right - width + ranks] = order[right]
        merged[merged < 0] = order[~in_right_run]
        order = merged
    return order


class SuffixArray(NamedTuple):
    """The sort ``order`` of a set of suffixes. ``repeats`` flags each sorted suffix that equals its predecessor."""

    order: np.ndarray
    repeats: np.ndarray

    def repeated(self) -> np.ndarray:
        """Return the indices of all suffixes that have a duplicate."""
        return np.sort(self.order[self.repeats | np.roll(self.repeats, -1)])

    def distinct(self) -> np.ndarray:
        """Return one index per distinct suffix."""
        return np.sort(self.order[~self.repeats])


def sort_suffixes(
    text: HashedText, starts: np.ndarray, limits: np.ndarray, groups: np.ndarray
) -> SuffixArray:
    """Sort the suffixes at ``starts`` by group, by limit, and then by their first ``limit`` bytes.

    Adjacent suffixes in the result are compared byte by byte to verify the order and every duplicate. If a hash
    collision produced the wrong order, the sort is retried with exact comparisons.
    """
    group_order = np.lexsort((limits, groups))
    starts = starts[group_order]
    limits = limits[group_order]
    is_group_start = mark_run_starts(groups[group_order]) | mark_run_starts(limits)
    indices = np.arange(len(starts))
    index_in_group = indices - np.maximum.accumulate(indices * is_group_start)
    right = np.flatnonzero(index_in_group)
    for lcp_func in (text.hashed_extension, text.exact_extension):
        order = _merge_sort(text, lcp_func, starts, limits, index_in_group)
        comparisons = text.compare(
            text.exact_extension,
            starts[order[right - 1]],
            starts[order[right]],
            limits[right],
        )
        if (comparisons <= 0).all():
            break
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[right] = comparisons == 0
    return SuffixArray(group_order[order], is_duplicate)


class WindowRuns(NamedTuple):
    """Runs of ``count`` consecutive windows from ``start`` that share an anchor at ``start + lead`` (hash ``key``)."""

    segment: np.ndarray
    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    key: np.ndarray


def group_windows_by_anchor(
    text: HashedText, offsets: np.ndarray, window_size: int, anchor_size: int
) -> WindowRuns:
    """Group the sliding windows of the segments delimited by ``offsets`` by their anchor (minimizer).

    A window's anchor is its leftmost substring of length ``anchor_size`` with the minimum hash. It depends only on
    the window's bytes, so identical windows have the same anchor at the same offset, and adjacent windows usually
    share one. Every segment must be at least ``window_size`` bytes long.
    """
    hashes = text.rolling_hashes(anchor_size)
    minimizers = hashes & ~_POSITION_MASK
    minimizers |= np.arange(len(hashes), dtype=np.uint64)
    span = 1
    num_candidates = window_size - anchor_size + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    stops = offsets[1:] - window_size + 1
    is_boundary = np.append(mark_run_starts(minimizers), True)
    is_boundary[offsets[:-1]] = is_boundary[stops] = True
    bounds = np.flatnonzero(is_boundary)
    segment = np.searchsorted(offsets, bounds[:-1], "right") - 1
    valid = bounds[:-1] < stops[segment]
    start = bounds[:-1][valid]
    position = (minimizers[start] & _POSITION_MASK).astype(np.int64)
    return WindowRuns(
        segment[valid],
        start,
        np.diff(bounds)[valid],
        position - start,
        hashes[position].view(np.int64),
    )
