"""Locally consistent parsing of word sequences by recompression (Jeż, 2016).

Each round replaces runs of the same symbol, then left-right symbol pairs, with new symbols. A new
symbol is identified by a hash of its parts, and rehashing that value classifies it as left or
right. Symbol hashes are therefore consistent across tasks without a shared dictionary.

Identical passages produce identical symbols except near their boundaries. To bound that effect,
each symbol tracks its context: the word span that determines it regardless of the surrounding text.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillwatch.llm.words import Words, combine_hashes, mix64

# Each round shortens a sequence by about a quarter. Once the average symbol exceeds this fraction
# of a window, its context rarely fits inside the window.
_TOP_SYMBOL_SHARE = 1 / 8
_INDEX_BITS = np.uint64(34)
_LEVEL_BITS = np.uint64(6)


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes (`names`), first word indices and contexts (`low:high`)."""

    names: np.ndarray
    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(values[indices] for values in self))


def group_windows_by_anchor(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows of `width` words that share an anchor.

    A window's anchor is the highest-level symbol whose context it contains, with ties broken by
    hash and then by leftmost position. This depends only on the window's words, so identical
    windows have identical anchors. Returns each group's anchor hash (combined with the hash of its
    context), first window and window count.
    """
    num_rounds = max(0, round(math.log(width * _TOP_SYMBOL_SHARE, 4 / 3)))
    levels = list(recompress(words.names, num_rounds))
    symbols = Symbols(*map(np.concatenate, zip(*levels, strict=True)))
    heights = np.repeat(
        np.arange(len(levels), dtype=np.uint64), [len(s.names) for s in levels]
    )
    index_mask = (np.uint64(1) << _INDEX_BITS) - np.uint64(1)
    priorities = (
        heights << (np.uint64(64) - _LEVEL_BITS)
        | (symbols.names >> _LEVEL_BITS) & ~index_mask
        | index_mask - np.arange(len(heights), dtype=np.uint64)
    )
    max_priorities = _range_maxima(
        len(words), np.maximum(symbols.highs - width, 0), symbols.lows, priorities
    )

    windows = words.window_starts(width)
    anchor_indices = (index_mask - (max_priorities[windows] & index_mask)).astype(
        np.int64
    )
    group_starts = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
    anchors = symbols.take(anchor_indices[group_starts])
    anchor_hashes = combine_hashes(
        anchors.names, words.name_spans(anchors.lows, anchors.highs)
    )
    return (
        anchor_hashes,
        windows[group_starts],
        np.diff(group_starts, append=len(windows)),
    )


def recompress(word_hashes: np.ndarray, num_rounds: int) -> Iterator[Symbols]:
    """Yield the words as symbols, then the symbols created by each compression step."""
    positions = np.arange(len(word_hashes))
    sequence = Symbols(word_hashes, positions, positions, positions + 1)
    yield sequence
    for round_index in range(num_rounds if len(word_hashes) else 0):
        sequence, runs = _compress_runs(sequence, word_hashes)
        yield runs
        sequence, pairs = _compress_pairs(sequence, round_index)
        yield pairs


def _compress_runs(
    sequence: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Collapse each maximal run of one symbol; return the new sequence and the new symbols."""
    hashes, starts, lows, highs = sequence
    ends = np.append(starts[1:], len(word_hashes))
    # One word past a symbol is usually enough to prove that its neighbour differs. Otherwise the
    # context must include the neighbour's full context.
    required_lows = starts - 1
    required_highs = ends + 1
    ambiguous = np.flatnonzero(word_hashes[ends[:-1] - 1] == word_hashes[ends[1:] - 1])
    required_lows[ambiguous + 1] = lows[ambiguous]
    ambiguous = np.flatnonzero(word_hashes[starts[:-1]] == word_hashes[starts[1:]])
    required_highs[ambiguous] = highs[ambiguous + 1]

    run_starts = np.flatnonzero(np.insert(hashes[1:] != hashes[:-1], 0, True))
    lengths = np.diff(run_starts, append=len(hashes))
    merged = Symbols(
        hashes[run_starts],
        starts[run_starts],
        np.minimum.reduceat(np.minimum(lows, required_lows), run_starts),
        np.maximum.reduceat(np.maximum(highs, required_highs), run_starts),
    )
    runs = np.flatnonzero(lengths > 1)
    merged.names[runs] = combine_hashes(
        merged.names[runs], lengths[runs].astype(np.uint64)
    )
    return merged, merged.take(runs)


def _compress_pairs(sequence: Symbols, round_index: int) -> tuple[Symbols, Symbols]:
    """Merge each adjacent left-right symbol pair; return the new sequence and the new symbols."""
    hashes, starts, lows, highs = (values.copy() for values in sequence)
    is_left = mix64(hashes + np.uint64(round_index)).view(np.int64) < 0
    # Merged or not, a symbol depends on its potential partner, so extend its context to cover it.
    np.maximum(highs[:-1], sequence.highs[1:], out=highs[:-1], where=is_left[:-1])
    np.minimum(lows[1:], sequence.lows[:-1], out=lows[1:], where=~is_left[1:])

    pairs = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    hashes[pairs] = combine_hashes(hashes[pairs], hashes[pairs + 1])
    lows[pairs] = lows[pairs + 1]
    updated = Symbols(hashes, starts, lows, highs)
    return updated.take(np.delete(np.arange(len(hashes)), pairs + 1)), updated.take(
        pairs
    )


def _range_maxima(
    size: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return, for each of `size` positions, the maximum value whose inclusive range covers it.

    Uses a reverse sparse table: each range is covered by two blocks of the same power-of-two size,
    and each block propagates its maximum to its two halves.
    """
    lengths = ends - starts + 1
    maxima = np.zeros(size, np.uint64)
    for power in reversed(range(int(lengths.max(initial=0)).bit_length())):
        block_size = 1 << power
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        range_indices = np.flatnonzero(lengths >> power == 1)
        np.maximum.at(maxima, starts[range_indices], values[range_indices])
        np.maximum.at(
            maxima, ends[range_indices] - block_size + 1, values[range_indices]
        )
    return maxima
