"""Flat word arrays for a chunk of texts, and 64-bit hashes of word spans."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIXERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIXERS[1])
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(first * np.uint64(_GOLDEN_GAMMA) + second)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def coverage_mask(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of length `size` that is true within any range [start, start + width)."""
    deltas = np.bincount(starts, minlength=size + 1)
    deltas -= np.bincount(starts + width, minlength=size + 1)
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace. Text i spans `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        prefix_counts = np.concatenate([[0], np.cumsum(is_word)])
        return cls(
            tokens.values.filter(is_word), prefix_counts[tokens.offsets.to_numpy()]
        )

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @cached_property
    def names(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        vocab = self.encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return self.each(np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64))

    def each(self, vocab_values: np.ndarray) -> np.ndarray:
        """Expand one value per `encoded.dictionary` entry into one value per word."""
        return vocab_values[self.encoded.indices.to_numpy()]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.offsets]
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def name_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent polynomial hash of each word span `starts[i]:ends[i]`."""
        prefix_sums, inverse_powers = self._prefix_hashes
        return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]

    @cached_property
    def _prefix_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_GOLDEN_GAMMA, pow(_GOLDEN_GAMMA, -1, 2**64))
        )
        return np.insert(np.cumsum(self.names * powers), 0, 0), inverse_powers
