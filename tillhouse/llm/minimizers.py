"""Shard fixed-length text windows by minimizer, co-locating identical windows and keeping adjacent ones together.

A window's minimizer is the minimum hash of the shorter k-grams it contains (Roberts et al., 2004). It depends only on
the window's bytes and rarely changes as the window slides, so a text splits into a few overlapping segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import TextBatch, sliding_uint64_view, enumerate_runs, mix64

_WINDOW_BATCH_SIZE = 1 << 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class HashedTextBatch(NamedTuple):
    """Texts in the `TextBatch` layout, with one uint64 hash per higher-level symbol instead of raw bytes."""

    data: np.ndarray
    offsets: np.ndarray


class MinimizerRuns(NamedTuple):
    """Runs of windows sharing a minimizer, each with its text index, start offset in that text and window count."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    minimizers: np.ndarray


def cut_pieces(
    texts: TextBatch | HashedTextBatch, window: int, gram: int, seed: int
) -> Iterator[MinimizerRuns]:
    """Assign each window of each text to exactly one segment of at most `window` windows.

    Runs are also split where their minimizer first recurs, so a segment with a unique minimizer has no duplicate
    windows. Identical texts are split identically regardless of their position in the batch; otherwise a duplicated
    row would match itself.
    """
    for block_start, block_end in _iter_window_blocks(texts, window):
        hashes = _gram_hashes(
            texts.data[block_start : block_end + window - 1], gram, seed
        )
        minimizers = _sliding_minimum(hashes, window - gram + 1)

        text_ends = texts.offsets[
            np.searchsorted(texts.offsets, block_start) : np.searchsorted(
                texts.offsets, block_end + window
            )
        ]
        change_points = (
            block_start + 1 + np.flatnonzero(minimizers[1:] != minimizers[:-1])
        )
        boundaries = np.unique(
            np.clip(
                np.concatenate(
                    [
                        [block_start, block_end],
                        change_points,
                        text_ends,
                        text_ends - window + 1,
                    ]
                ),
                block_start,
                block_end,
            )
        )
        recurrences = np.append(
            block_start
            + 1
            + np.flatnonzero(hashes[window - gram + 1 :] == minimizers[:-1]),
            block_end,
        )
        boundaries = np.union1d(
            boundaries,
            recurrences[np.searchsorted(recurrences, boundaries[:-1], side="right")],
        )
        text_indices = np.searchsorted(texts.offsets, boundaries[:-1], side="right") - 1
        run_lengths = np.where(
            boundaries[:-1] + window <= texts.offsets[text_indices + 1],
            np.diff(boundaries),
            0,
        )

        run_indices, segment_indices = enumerate_runs(-(-run_lengths // window))
        starts = boundaries[run_indices] + segment_indices * window
        window_counts = np.minimum(
            run_lengths[run_indices] - segment_indices * window, window
        )
        yield MinimizerRuns(
            text_indices[run_indices],
            starts - texts.offsets[text_indices[run_indices]],
            window_counts,
            minimizers[starts - block_start].view(np.int64),
        )


def recut_pieces(
    texts: TextBatch | HashedTextBatch, window: int, gram: int, anchor: int, seed: int
) -> Iterator[MinimizerRuns]:
    """Assign each window to exactly one segment using mod-minimizers (Groot Koerkamp and Pibiri, 2024).

    Intended for long k-grams, whose standard minimizer would change twice as often. Each window selects the k-gram
    starting a whole number of strides before its minimum-hash k-gram of `anchor` symbols. A segment produced by
    `cut_pieces` with that shorter k-gram and seed 0 therefore splits into full-stride segments, except at its ends.
    No segment contains duplicate windows.
    """
    stride = window - gram + 1
    for block_start, block_end in _iter_window_blocks(texts, window):
        data = texts.data[block_start : block_end + window - 1]
        anchor_hashes = _gram_hashes(data, anchor, seed=0)
        indexed_hashes = anchor_hashes & ~_LOW_32_MASK | np.arange(
            len(anchor_hashes), dtype=np.uint64
        )
        min_positions = (
            _sliding_minimum(indexed_hashes, window - anchor + 1) & _LOW_32_MASK
        ).view(np.int64)

        text_indices = (
            np.searchsorted(
                texts.offsets, np.arange(block_start, block_end), side="right"
            )
            - 1
        )
        starts = np.flatnonzero(
            np.arange(block_start, block_end) + window
            <= texts.offsets[text_indices + 1]
        )
        kgram_starts = starts + (min_positions[starts] - starts) % stride
        run_starts = np.flatnonzero(np.diff(kgram_starts, prepend=-1))
        text_indices = text_indices[starts[run_starts]]
        window_counts = np.diff(run_starts, append=len(starts))
        minimizers = _gram_hashes(data, gram, seed)[kgram_starts[run_starts]].view(
            np.int64
        )
        yield MinimizerRuns(
            text_indices,
            block_start + starts[run_starts] - texts.offsets[text_indices],
            window_counts,
            minimizers,
        )


def _iter_window_blocks(
    texts: TextBatch | HashedTextBatch, window: int
) -> Iterator[tuple[int, int]]:
    """Iterate over ranges of windows to hash together. Each starts at a text's start or a whole number of blocks in."""
    text_indices, block_indices = enumerate_runs(
        -(-np.diff(texts.offsets) // _WINDOW_BATCH_SIZE)
    )
    candidate_starts = texts.offsets[text_indices] + block_indices * _WINDOW_BATCH_SIZE
    end = len(texts.data) - window + 1
    is_first_in_bucket = np.diff(candidate_starts // _WINDOW_BATCH_SIZE, prepend=-1) > 0
    return pairwise(
        [*candidate_starts[is_first_in_bucket & (candidate_starts < end)].tolist(), end]
    )


def _gram_hashes(data: bytes | np.ndarray, gram: int, seed: int) -> np.ndarray:
    """Hash the `gram` symbols starting at each position by iteratively combining the hashes of shorter k-grams."""
    length = 1
    if isinstance(data, bytes):
        length = min(gram, 8)
        data = sliding_uint64_view(data)[: len(data) - length + 1] << np.uint64(
            64 - 8 * length
        )
    hashes = mix64(data + np.uint64(seed))
    while length < gram:
        step = min(length, gram - length)
        combined = hashes[:-step] * _GOLDEN_RATIO
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, length = combined, length + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
