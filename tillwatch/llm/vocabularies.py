"""Readers for byte-level BPE tokenizer vocabulary files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import tiktoken

# Pre-tokenization regex that byte-level tokenizers use to split text before applying merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def read_ranks(path: str | Path) -> tiktoken.Encoding:
    """Load an encoding from a tiktoken rank file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        Path(path).name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass(frozen=True)
class MergeVocabulary:
    """Token bytes indexed by id, and ordered merge rules as ((left id, right id), merged id)."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[tuple[int, int], int]]
    special_ids: dict[str, int]

    @classmethod
    def read(cls, path: str | Path) -> "MergeVocabulary":
        """Read a `tokenizers` JSON file. Raises `ValueError` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_byte_level_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = [b""] * (max([*vocab.values(), *special_ids.values()]) + 1)
        for text, token_id in (vocab | special_ids).items():
            is_byte_encoded = all(char in alphabet for char in text)
            tokens[token_id] = (
                bytes(map(alphabet.get, text)) if is_byte_encoded else text.encode()
            )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [
            ((vocab[left], vocab[right]), vocab[left + right]) for left, right in pairs
        ]
        return cls(tokens, [vocab[char] for char in alphabet], merges, special_ids)


def _is_byte_level_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and not spec["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used in byte-level BPE files.

    Visible Latin-1 bytes map to themselves; the rest are assigned code points in order from U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
