"""Recompression (Jeż, 2015): parse text so identical passages get identical symbols, except near their boundaries.

Each round replaces every run of a repeated symbol with a new symbol, then partitions the symbols into left
and right sets and replaces every left-right pair. A symbol's name is a hash of its parts, and one bit of that
hash determines its side. Names and sides are therefore consistent across tasks without any coordination.

Each symbol also tracks its *context*: the words its creation depends on. If the context lies inside a
window, the symbol is *interior* to that window and appears in every copy of the window in any document.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np

from rostersift.llm.arrays import combine

# An anchor's high bits hold the symbol length, so longer symbols rank higher. The low bits combine its name with
# the sum of its context's word hashes, so a common phrase in different contexts is not a false positive.
_LENGTH_BITS = 6
# Number of windows parsed per batch. Batching keeps the arrays in the CPU cache regardless of text length.
_WINDOW_BATCH_SIZE = 2**16


class _Symbols(NamedTuple):
    """Parallel arrays of symbols with their word spans, ``[start, end)``, and context ranges, ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> _Symbols:
        return self._make(column[indices] for column in self)

    def depend(self, symbols: np.ndarray, dependencies: np.ndarray) -> None:
        """Extend the context at each index in ``symbols`` to cover that of the matching index in ``dependencies``."""
        np.minimum.at(self.low, symbols, self.low[dependencies])
        np.maximum.at(self.high, symbols, self.high[dependencies])


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return an anchor identifying the longest interior symbol of each sliding window over ``word_hashes``.

    The anchor depends only on the words in the window. Single words are also symbols, so every
    window has an anchor.
    """
    batch_starts = range(0, max(len(word_hashes) - window + 1, 1), _WINDOW_BATCH_SIZE)
    return np.concatenate(
        [
            _compute_batch_anchors(
                word_hashes[start : start + _WINDOW_BATCH_SIZE + window - 1], window
            )
            for start in batch_starts
        ]
    )


def _compute_batch_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    # Pad each end by one element so that every real symbol has two neighbours.
    padded = np.pad(word_hashes, 1)
    positions = np.arange(len(padded), dtype=np.int32)
    symbols = _Symbols(
        padded.copy(), positions, positions + 1, positions.copy(), positions + 1
    )
    # Sparse table: row k holds the best anchor candidate for each range of 2**k consecutive windows.
    candidates = np.zeros((window.bit_length(), len(padded)), np.uint64)
    update_candidates = partial(
        _update_anchor_candidates, candidates, np.cumsum(np.pad(padded, (1, 0))), window
    )
    update_candidates(symbols)
    # Each round pairs about half of the symbols, so after these rounds the average symbol is as long as a window.
    for side_bit in range(math.ceil(math.log(window, 4 / 3))):
        symbols, runs = _replace_runs(symbols, padded)
        symbols, pairs = _replace_pairs(symbols, side_bit)
        update_candidates(runs)
        update_candidates(pairs)

    for level in range(len(candidates) - 1, 0, -1):
        parent_row = candidates[level]
        child_row = candidates[level - 1]
        half = 2 ** (level - 1)
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    return candidates[0, 1:-window].astype(np.int64)


def _replace_runs(
    symbols: _Symbols, word_hashes: np.ndarray
) -> tuple[_Symbols, _Symbols]:
    """Collapse each run into one symbol. Return the updated sequence and the new symbols."""
    # One adjacent word usually proves that a neighbouring symbol differs; otherwise depend on its full context.
    first = word_hashes[symbols.start]
    last = word_hashes[symbols.end - 1]
    next_matches = np.flatnonzero(first[:-1] == first[1:])
    prev_matches = np.flatnonzero(last[:-1] == last[1:]) + 1
    symbols.depend(
        np.concatenate([next_matches, prev_matches]),
        np.concatenate([next_matches + 1, prev_matches - 1]),
    )
    np.minimum(symbols.low, symbols.start - 1, out=symbols.low)
    np.maximum(symbols.high, symbols.end + 1, out=symbols.high)

    is_repeat = np.concatenate(
        [[False], symbols.name[1:] == symbols.name[:-1], [False]]
    )
    run_starts, run_ends = (
        np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2).T
    )
    symbols.depend(
        np.repeat(run_starts, run_ends - run_starts), np.flatnonzero(is_repeat)
    )
    symbols.name[run_starts] = combine(
        symbols.name[run_starts], (run_ends - run_starts).astype(np.uint64)
    )
    symbols.end[run_starts] = symbols.end[run_ends]
    return symbols.take(np.flatnonzero(~is_repeat[:-1])), symbols.take(run_starts)


def _replace_pairs(symbols: _Symbols, side_bit: int) -> tuple[_Symbols, _Symbols]:
    """Merge each adjacent left-right pair into one symbol. Return the updated sequence and the new symbols."""
    is_left = (symbols.name & np.uint64(1 << side_bit)) != 0
    neighbours = np.arange(-1, len(is_left) - 1) + 2 * is_left
    np.minimum(symbols.low, symbols.low.take(neighbours, mode="clip"), out=symbols.low)
    np.maximum(
        symbols.high, symbols.high.take(neighbours, mode="clip"), out=symbols.high
    )

    is_pair_end = np.concatenate([[False], is_left[:-1] > is_left[1:]])
    pair_starts = np.flatnonzero(is_pair_end) - 1
    symbols.name[pair_starts] = combine(
        symbols.name[pair_starts], symbols.name[pair_starts + 1]
    )
    symbols.end[pair_starts] = symbols.end[pair_starts + 1]
    return symbols.take(np.flatnonzero(~is_pair_end)), symbols.take(pair_starts)


def _update_anchor_candidates(
    offers: np.ndarray, word_sums: np.ndarray, window: int, symbols: _Symbols
) -> None:
    """Record each symbol as a candidate for the windows containing its context, using two power-of-two ranges."""
    first_window = np.maximum(symbols.high - window, 0)
    last_window = symbols.low
    interior = np.flatnonzero(first_window <= last_window)
    first_window = first_window[interior]
    last_window = last_window[interior]
    length = np.minimum(
        symbols.end[interior] - symbols.start[interior], 2**_LENGTH_BITS - 1
    ).astype(np.uint64)
    context_hash = (
        word_sums.take(symbols.high[interior], mode="clip") - word_sums[last_window]
    )
    anchor = (
        length << (64 - _LENGTH_BITS)
        | (symbols.name[interior] + context_hash) >> _LENGTH_BITS
    )
    level = np.log2(np.arange(1, window + 1)).astype(np.int64)[
        last_window - first_window
    ]
    row_offset = level * offers.shape[1]
    np.maximum.at(offers.ravel(), row_offset + first_window, anchor)
    np.maximum.at(offers.ravel(), row_offset + last_window + 1 - (1 << level), anchor)
