"""A suffix array over one shard's words, with binary search vectorised across queries."""

from __future__ import annotations

import numpy as np

from caseline.llm.arrays import is_in_multi_row_run, is_run_start

# Maximum number of symbols compared in one step, summed over all queries.
_COMPARISON_BATCH_SIZE = 1 << 20


class SuffixArray:
    """Suffix array over non-negative ``symbols``. The last symbol must be a unique sentinel."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest matching prefix length for each ``query[start : start + length]``."""
        return self._search(query, starts, lengths, past_equal=False)[1]

    def occurrences(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query slice, return the range of ``order`` whose suffixes start with it."""
        low, _ = self._search(query, starts, lengths, past_equal=False)
        high, _ = self._search(query, starts, lengths, past_equal=True)
        return low, high

    def _search(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each slice's insertion point in ``order`` and its maximum LCP with a neighbour.

        LCP is the length of the longest common prefix. As in Manber and Myers, each comparison
        skips the prefix that the slice shares with both current bounds.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        lcp_low = np.zeros_like(low)
        lcp_high = np.zeros_like(low)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            start = starts[active]
            length = lengths[active]
            suffix = self.order[middle]
            min_lcp = np.minimum(lcp_low[active], lcp_high[active])
            lcp = self._extend(query, start, suffix, min_lcp, length)
            query_symbols = query.take(start + lcp, mode="clip")
            suffix_symbols = self.symbols.take(suffix + lcp, mode="clip")
            go_right = np.where(
                lcp == length, past_equal, query_symbols > suffix_symbols
            )
            low[active[go_right]], lcp_low[active[go_right]] = (
                middle[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], lcp_high[active[~go_right]] = (
                middle[~go_right],
                lcp[~go_right],
            )
        return low, np.maximum(lcp_low, lcp_high)

    def _extend(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        suffixes: np.ndarray,
        lcp: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Extend ``lcp`` in place to the first mismatch or limit, in blocks of doubling width."""
        active, width = np.flatnonzero(lcp < limits), 1
        while len(active):
            offsets = lcp[active, None] + np.arange(width)
            query_symbols = query.take(starts[active, None] + offsets, mode="clip")
            suffix_symbols = self.symbols.take(
                suffixes[active, None] + offsets, mode="clip"
            )
            is_match = (query_symbols == suffix_symbols) & (
                offsets < limits[active, None]
            )
            n_matched = np.where(is_match.all(axis=1), width, is_match.argmin(axis=1))
            lcp[active] += n_matched
            active = active[n_matched == width]
            width = min(2 * width, _COMPARISON_BATCH_SIZE // (len(active) + 1) + 1)
        return lcp


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane)."""
    size = len(symbols)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    positions = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    depth = 1
    while len(positions):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_first = is_run_start(keys[key_order])
        order[positions] = suffixes
        rank[suffixes] = np.maximum.accumulate(positions * is_first)
        is_tied = is_in_multi_row_run(is_first)
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return order
