"""Vectorized pre-tokenization: split batches of text into the pieces that BPE merges within.

Produces the same splits as `vocabularies.SPLIT_PATTERN` by comparing adjacent characters.
"""

import re
import sys
from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LOOKAHEAD = 3


class PreTokenizer:
    """Split texts into pieces. Every occurrence of a special token becomes its own piece."""

    def __init__(self, special_tokens: Collection[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = _character_classes()

    def split(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the pieces of each text as UTF-8 bytes."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        special_spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(text_offsets[:-1], texts, strict=True)
            for match in self._specials.finditer(text)
        ]
        boundaries = np.append(text_offsets, np.array(special_spans, np.int64))
        is_start = self._piece_starts(
            _code_points(joined + "\0" * _LOOKAHEAD), boundaries
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        starts = np.flatnonzero(is_start[: len(joined) + 1])
        utf8_bytes = np.frombuffer(joined.encode() + b"\0", np.uint8)
        byte_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[starts].astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)]
        pieces = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
        return pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), pieces)

    def _piece_starts(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the code points that start a piece. No rule crosses `boundaries`."""
        char_classes = self._kinds[code_points]
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[boundaries] = True
        # Split off the last character of a whitespace run; if it is a space, it joins the next piece.
        is_whitespace_end = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:]
        )
        is_start = is_boundary.copy()
        is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_start[:-1] |= is_whitespace_end

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Regex engines disagree on letters recently added to Unicode, so those are classified to match
    the `tokenizers` library.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    ambiguous_chars = []
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
            ambiguous_chars += re.findall(r"[^\w\s]", match[0])
    probe = "!".join(["", *ambiguous_chars, ""])
    for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(probe):
        if end - start > 1:
            char_classes[_code_points(probe[start:end])] = _OTHER
    return char_classes
