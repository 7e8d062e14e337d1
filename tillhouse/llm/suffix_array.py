"""Suffix array and longest-previous-factor (LPF) array for one shard of a corpus's suffixes.

A suffix's longest previous match is with one of two neighbours in suffix order: the nearest suffix on each side
that starts at a smaller position (Crochemore and Ilie, 2008).
"""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The suffixes of `data` that begin at `starts`, sorted by their first `depth` symbols.

    Every suffix must have at least `depth` symbols. Symbols are bytes or non-negative integers that fit in an int32.
    """

    def __init__(
        self, data: bytes | np.ndarray, starts: np.ndarray, depth: int
    ) -> None:
        self._depth = depth
        symbols = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        ranks, length = symbols.astype(np.int32), 1
        self._ranks = {length: ranks}
        while length < depth:
            step = min(length, depth - length)
            ranks = _pair_ranks(ranks[:-step], ranks[step:])
            length = length + step
            self._ranks[length] = ranks
        self.positions = starts[np.argsort(ranks[starts], kind="stable")]

    def longest_previous_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (capped at `depth`) and start of each suffix's longest previous match, in suffix order."""
        left = _previous_smaller_indices(self.positions)
        right = _previous_smaller_indices(self.positions[::-1])[::-1]
        left_lcp = self._common_prefixes(left)
        right_lcp = self._common_prefixes(right)
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp >= right_lcp, left, right
        )

    def _common_prefixes(self, other_starts: np.ndarray) -> np.ndarray:
        """Return each suffix's common prefix length with the suffix at `other_starts`, or 0 where that is negative."""
        full_ranks = self._ranks[self._depth]
        lengths = np.where(
            (other_starts >= 0)
            & (full_ranks[self.positions] == full_ranks[other_starts]),
            self._depth,
            0,
        )
        unresolved = np.flatnonzero((other_starts >= 0) & (lengths == 0))
        starts = self.positions[unresolved]
        other_starts = other_starts[unresolved]
        lcp = np.zeros(len(unresolved), np.int64)
        for length, ranks in reversed(self._ranks.items()):
            offsets = np.minimum(lcp, self._depth - length)
            lcp = np.where(
                ranks[starts + offsets] == ranks[other_starts + offsets],
                offsets + length,
                lcp,
            )
        lengths[unresolved] = lcp
        return lengths


def _pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the dense rank of each pair of ranks (one step of prefix doubling)."""
    pairs = first.astype(np.int64) * (int(second.max()) + 1) + second
    index_bits = len(pairs).bit_length()
    if int(pairs.max()).bit_length() + index_bits > 63:
        return np.unique(pairs, return_inverse=True)[1].astype(np.int32)
    # Packing the index into the low bits and sorting the values is several times faster than argsort.
    packed = np.sort(pairs << index_bits | np.arange(len(pairs)))
    ranks = np.empty(len(pairs), np.int32)
    ranks[packed & ((1 << index_bits) - 1)] = np.cumsum(
        np.diff(packed >> index_bits, prepend=0) != 0
    )
    return ranks


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the nearest preceding smaller value for each element, or -1 if none. Values must be distinct."""
    padded = np.concatenate([[-1], values]).astype(np.int32)
    # Sparse table: level k holds the minimum of the 2 ** k values ending at each index.
    minima = [padded]
    while (span := 1 << (len(minima) - 1)) < len(padded):
        minima.append(
            np.concatenate(
                [minima[-1][:span], np.minimum(minima[-1][span:], minima[-1][:-span])]
            )
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(minima))):
        indices -= (minima[level][indices] > padded[1:]) * (1 << level)
    return padded[indices]
