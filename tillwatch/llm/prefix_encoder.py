"""Vectorized byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that its bytes encode to the same two tokens. Each prefix of a piece therefore has exactly one valid
last token: the suffix token that is compatible with the last token of the preceding prefix. An
automaton finds the suffix tokens of each prefix, and backtracking through the stored last tokens
yields the encoding without applying any merges.
"""

import math
from collections.abc import Mapping
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd

from tillwatch.llm.vocabularies import MergeVocabulary

_ABSENT = -1
# Prefixes up to this length are vectorized across pieces. The few longer ones use a scalar loop.
_MAX_VECTORIZED_BYTES = 256
_PAIR_CACHE_SIZE = 50_000
_MIN_SIZE_FOR_HASHING = 500


class PrefixEncoder:
    """BPE encoder for one vocabulary. Its lookup tables are built once and sent to the workers."""

    def __init__(self, vocabulary: MergeVocabulary):
        self._lengths = np.array([len(token) for token in vocabulary.tokens])
        self._pair_ranks = _PairTable(
            {pair: rank for rank, (pair, _) in enumerate(vocabulary.merges)}
        )
        # Rank, left token and right token of the BPE merge that produces each token.
        self._ranks, self._heads, self._tails = np.full(
            (3, len(self._lengths)), _ABSENT
        )

        is_reachable = np.isin(np.arange(len(self._lengths)), vocabulary.byte_ids)
        heads, tails, merged = np.array(
            [(*pair, token) for pair, token in vocabulary.merges]
        ).T
        for length in np.unique(self._lengths[merged]):
            parts_reachable = is_reachable[heads] & is_reachable[tails]
            ranks = np.flatnonzero((self._lengths[merged] == length) & parts_reachable)
            ranks = ranks[~self._merge_across(heads[ranks], tails[ranks])]
            new_tokens = merged[ranks]
            self._heads[new_tokens], self._tails[new_tokens] = (
                heads[ranks],
                tails[ranks],
            )
            self._ranks[new_tokens], is_reachable[new_tokens] = ranks, True
        reachable = np.flatnonzero(is_reachable).tolist()
        self._suffixes = _SuffixAutomaton(
            {vocabulary.tokens[token]: token for token in reachable}
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each piece `data[offsets[i]:offsets[i + 1]]`; return token ids and offsets."""
        starts = np.repeat(offsets[:-1], np.diff(offsets))
        last_tokens = self._suffixes.longest(data, starts)
        self._settle(last_tokens, offsets)

        # Backtrack by pointer doubling. Pointers that leave a piece go to the sentinel `len(data)`.
        prev_ends = np.arange(len(data)) - self._lengths[last_tokens]
        pointers = np.append(
            np.where(prev_ends < starts, len(data), prev_ends), len(data)
        )
        is_end = np.zeros(len(pointers), bool)
        frontier = offsets[1:] - 1
        while (frontier < len(data)).any():
            is_end[frontier] = True
            frontier = pointers[is_end]
            pointers = pointers[pointers]
        ends = np.flatnonzero(is_end[:-1])
        return last_tokens[ends], np.searchsorted(ends, offsets)

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the bytes of each token pair encode to the same two tokens."""
        return (self._pair_ranks.get(left, right) == _ABSENT) & ~self._merge_across(
            left, right
        )

    def _settle(self, last_tokens: np.ndarray, offsets: np.ndarray) -> None:
        """Replace each prefix's longest match with its compatible one, in place, left to right."""
        lengths = self._lengths
        suffix_links = self._suffixes.shorter
        starts, sizes = offsets[:-1], np.diff(offsets)
        for position in range(1, min(sizes.max(initial=0), _MAX_VECTORIZED_BYTES)):
            ends = starts[sizes > position] + position
            while len(ends := ends[lengths[last_tokens[ends]] <= position]):
                tokens = last_tokens[ends]
                ends = ends[
                    ~self.are_compatible(last_tokens[ends - lengths[tokens]], tokens)
                ]
                last_tokens[ends] = suffix_links[last_tokens[ends]]

        for piece in np.flatnonzero(sizes > _MAX_VECTORIZED_BYTES):
            self._long_pieces.settle(
                last_tokens[starts[piece] : offsets[piece + 1]].data
            )

    @cached_property
    def _long_pieces(self) -> "_LongPieces":
        token_merges = np.column_stack([self._ranks, self._heads, self._tails]).tolist()
        lengths = self._lengths.tolist()
        suffix_links = self._suffixes.shorter.tolist()
        return _LongPieces(
            lengths, suffix_links, token_merges, self._pair_ranks.to_dict()
        )

    def _merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE would merge across each pair's boundary before both tokens are built.

        Merges at the boundary are undone in reverse order. On equal rank, the left one is earlier.
        """
        crosses_boundary = np.zeros(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            left_ranks = self._ranks[left]
            right_ranks = self._ranks[right]
            undo_left = left_ranks > right_ranks
            max_ranks = np.maximum(left_ranks - 1, right_ranks)
            active = np.flatnonzero(max_ranks >= 0)
            left = np.where(undo_left, self._tails[left], left)[active]
            right = np.where(undo_left, right, self._heads[right])[active]
            pair_indices = pair_indices[active]
            ranks = self._pair_ranks.get(left, right)
            crosses_boundary[
                pair_indices[(ranks != _ABSENT) & (ranks <= max_ranks[active])]
            ] = True
        return crosses_boundary


class _LongPieces:
    """Scalar fallback for long pieces, which avoids the overhead of single-element arrays."""

    def __init__(
        self,
        lengths: list[int],
        suffix_links: list[int],
        token_merges: list[list[int]],
        pair_ranks: Mapping[tuple[int, int], int],
    ):
        self._lengths = lengths
        self._shorter = suffix_links
        self._origins = token_merges
        self._pair_ranks = pair_ranks
        self._fit = lru_cache(_PAIR_CACHE_SIZE)(self._are_compatible)

    def settle(self, last_tokens: memoryview) -> None:
        """Resolve one piece's last tokens in place, resuming where the vectorized pass stopped."""
        lengths = self._lengths
        suffix_links = self._shorter
        compatible = self._fit
        for end in range(_MAX_VECTORIZED_BYTES, len(last_tokens)):
            token = last_tokens[end]
            while lengths[token] <= end and not compatible(
                last_tokens[end - lengths[token]], token
            ):
                token = suffix_links[token]
            last_tokens[end] = token

    def _are_compatible(self, left: int, right: int) -> bool:
        max_rank = math.inf
        while max_rank >= 0:
            if 0 <= self._pair_ranks.get((left, right), _ABSENT) <= max_rank:
                return False
            (left_rank, _, tail), (right_rank, head, _) = (
                self._origins[left],
                self._origins[right],
            )
            left, right = (tail, right) if left_rank > right_rank else (left, head)
            max_rank = max(left_rank - 1, right_rank)
        return True


class _SuffixAutomaton:
    """Automaton that scans a string backwards to find the tokens that are suffixes of it.

    Each state is a token suffix. `shorter` links each match to the next shorter one.
    """

    def __init__(self, ids: Mapping[bytes, int]):
        suffixes = {token[offset:] for token in ids for offset in range(len(token) + 1)}
        states = {suffix: state for state, suffix in enumerate(sorted(suffixes))}
        self._moves = _PairTable(
            {(states[s[1:]], s[0]): state for s, state in states.items() if s}
        )
        self._first_states = np.array([states[bytes([byte])] for byte in range(256)])
        self._accepted = np.array([ids.get(suffix, _ABSENT) for suffix in states])
        self.shorter = np.full(max(ids.values()) + 1, _ABSENT)
        for token, token_id in ids.items():
            proper_suffixes = (token[offset:] for offset in range(1, len(token)))
            self.shorter[token_id] = next(
                (ids[s] for s in proper_suffixes if s in ids), _ABSENT
            )

    def longest(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the longest token that ends at each byte i and lies within `data[starts[i]:]`."""
        ends = np.arange(len(data))
        states = self._first_states[data]
        bytes_read = 1
        tokens = self._accepted[states]
        while len(ends):
            active = np.flatnonzero(ends - bytes_read >= starts[ends])
            ends = ends[active]
            states = self._moves.get(states[active], data[ends - bytes_read])
            active = np.flatnonzero(states != _ABSENT)
            ends = ends[active]
            states = states[active]
            bytes_read = bytes_read + 1
            matches = self._accepted[states]
            tokens[ends] = np.where(matches == _ABSENT, tokens[ends], matches)
        return tokens


class _PairTable:
    """Map from pairs of small integers to integers, with vectorized lookup."""

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        pairs, values = zip(*sorted(entries.items()), strict=True)
        self._keys = np.array(
            [*(left << 32 | right for left, right in pairs), 2**63 - 1]
        )
        self._index = pd.Index(self._keys)
        self._values = np.array([*values, _ABSENT])

    def to_dict(self) -> dict[tuple[int, int], int]:
        pairs = (divmod(key, 1 << 32) for key in self._keys[:-1].tolist())
        return dict(zip(pairs, self._values[:-1].tolist(), strict=True))

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        if len(keys) >= _MIN_SIZE_FOR_HASHING:
            return self._values[self._index.get_indexer(keys)]
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._values[indices], _ABSENT)
