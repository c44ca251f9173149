"""Suffix array over one shard of words, with vectorised multi-pattern search."""

from collections.abc import Iterator

import numpy as np

from wardflow.llm.words import spans

# Sentinel that occurs in no shard. It terminates each pattern and marks out-of-vocabulary words.
NOT_FOUND = -1


class SuffixArray:
    """All suffixes of a symbol sequence in sorted order. The last symbol must be unique."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols.astype(np.int64)
        self.order = _sort_suffixes(self.symbols)

    def maximal_matches(
        self, patterns: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Return `(start, shard_pos, length)` for each match not extendable in either direction.

        Searches for the suffix of `patterns` at each offset in `starts`, keeping matches at least
        as long as the corresponding entry of `min_lengths`.
        """
        results = [np.empty((0, 3), np.int64)]
        for length, start, low, high in self._ending_ranges(
            patterns, starts, min_lengths
        ):
            range_idx, ranks = spans(low, high)
            start = start[range_idx]
            shard_pos = self.order[ranks]
            matches = np.column_stack(
                [start, shard_pos, np.full(len(shard_pos), length)]
            )
            results.append(matches[patterns[start - 1] != self.symbols[shard_pos - 1]])
        return np.concatenate(results)

    def _ending_ranges(
        self, patterns: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Narrow each pattern's suffix range symbol by symbol, yielding ranges whose match ends."""
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        depth = 0
        while len(starts):
            targets = patterns[starts + depth]
            match_low = self._first_from(targets, low, high, depth)
            match_high = self._first_from(targets + 1, match_low, high, depth)
            if (meets_min_length := min_lengths <= depth).any():
                yield depth, starts[meets_min_length], low[meets_min_length], match_low[
                    meets_min_length
                ]
                yield depth, starts[meets_min_length], match_high[
                    meets_min_length
                ], high[meets_min_length]
            active = match_low < match_high
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = match_low[active]
            high = match_high[active]
            depth += 1

    def _first_from(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose symbol at `depth` is >= target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    depth = min(63 // bits_per_symbol, size)
    keys = symbols.copy()
    for offset in range(1, depth):
        keys <<= bits_per_symbol
        keys[:-offset] |= symbols[offset:]
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    unsorted_idx = np.arange(size)
    while len(unsorted_idx):
        key_order = np.argsort(keys)
        suffixes = order[unsorted_idx][key_order]
        keys = keys[key_order]
        order[unsorted_idx] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(
            np.where(is_boundary[:-1], unsorted_idx, 0)
        )
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        unsorted_idx = unsorted_idx[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth *= 2
    return order
