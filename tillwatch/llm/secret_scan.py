"""Secret detection using credential patterns and a characters-per-token randomness test.

A BPE vocabulary encodes words and identifiers at three or more characters per token, but random
strings at only one or two. Digests and generated identifiers are equally random but not secret, so
they are excluded before the test. Words next to a key, as in a path, would mask it by raising the
average, so the parts of a candidate are also tested without those words.

Each text is scanned independently, without a shuffle. Only the vocabulary is broadcast.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from tillwatch.llm.rows import text_or_empty
from tillwatch.llm.tasks import make_chunked_udf, broadcast_with_code

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
MAX_CHARS_PER_TOKEN = 1.8
MIN_LENGTH = 12

# Patterns for credential assignments, access key ids and long hexadecimal strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"
_MIN_ASSIGNED_VALUE_LENGTH = 12

# Allowlist of formats that look random but are not secret.
_KNOWN_PUBLIC = re.compile(
    r"""
    [0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}                   # UUID
    | sha(1|256|384|512)-[A-Za-z0-9+/]+=*                       # subresource integrity digest
    | (?<![A-Za-z0-9])(
        [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56}              # MD5, SHA-1, SHA-224
        | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128}           # SHA-256, SHA-384, SHA-512
        | 0x[0-9a-f]+                                           # address or constant
        | (?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})                     # ULID
        | (?-i:Qm[1-9A-HJ-NP-Za-km-z]{44})                      # IPFS content id
        | (?-i:[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,})            # IBAN
        | [0-9]+(T[0-9]+Z?)?                                    # number, date or time stamp
    )(?![A-Za-z0-9])
    """,
    re.VERBOSE | re.IGNORECASE | re.ASCII,
)
_DIGEST_NAME = r"\b(md5|sha-?\d+|h1|checksum|digest|etag|commit|integrity)(sum)?\W{1,4}"
_DIGEST_LABEL = re.compile(rf"{_DIGEST_NAME}\Z", re.IGNORECASE | re.ASCII)
_PUBLIC = re.compile(
    rf"{_KNOWN_PUBLIC.pattern}|{_DIGEST_NAME}[a-z0-9]+", _KNOWN_PUBLIC.flags
)
_MAX_DIGEST_LABEL_LENGTH = 16
# Uppercase and non-English words also tokenize poorly, but unlike random strings are pronounceable.
_UNPRONOUNCEABLE = re.compile(r"[0-9]|[a-z][A-Z]|(?i:[b-df-hj-np-tv-xz]{6})", re.ASCII)
# Compound words also have long consonant clusters, and short ones are indistinguishable from keys.
_SHORT_PLAIN_WORD = re.compile(r"[A-Za-z][a-z]{,14}")
_MIN_DISTINCT_CHARACTERS = 8
_PART = re.compile(r"[A-Za-z0-9]+")
_MIN_WORD_LENGTH = 3

_FINDING = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def scan_secrets(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Add a `secrets` array of each finding's `kind`, `start` and exclusive `end` in code points.

    The kinds 'assign', 'access' and 'hex' are the leftmost non-overlapping matches of their
    patterns. The kind 'random' is a run of at least `min_length` key characters that is not
    contained in such a match and averages at most `max_chars_per_token`. If a run exceeds that
    ratio, the test is applied to each segment between its words, and then, if the segment is not
    random, to each part delimited by '+', '/', '_' or '-'. Findings are sorted by start, then kind.

    Null and empty texts have no findings. Ids and duplicate rows do not affect the result.
    """
    scanner = broadcast_with_code(
        docs.sparkSession, SecretScanner(encoding, max_chars_per_token, min_length)
    )
    scan_udf = make_chunked_udf(
        lambda texts: scanner.value.scan(texts), pa.list_(_FINDING)
    )
    return docs.withColumn("secrets", scan_udf(text_or_empty()))


@dataclass(frozen=True)
class SecretScanner:
    """Scanner that `scan_secrets` applies to each batch of texts."""

    encoding: tiktoken.Encoding
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN
    min_length: int = MIN_LENGTH

    @cached_property
    def _patterns(self) -> dict[str, re.Pattern]:
        patterns = (
            _ASSIGNMENT,
            _ACCESS_KEY,
            _HEX,
            rf"[A-Za-z0-9+/_-]{{{self.min_length},}}=*",
        )
        return {
            kind: re.compile(p, re.ASCII)
            for kind, p in zip(KINDS, patterns, strict=True)
        }

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        findings = [[] for _ in range(len(texts))]
        for kind, pattern in self._patterns.items():
            # Prefilter with Arrow's regex engine, which rules out most texts much faster than `re`.
            matching_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern.pattern)
            )
            for row in matching_rows.to_pylist():
                matches = pattern.finditer(texts[row].as_py())
                if kind == "assign":
                    matches = (
                        m for m in matches if len(m[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
                    )
                elif kind == "random":
                    runs = _matches_outside_spans(matches, findings[row])
                    matches = _matches_outside_spans(
                        (m for run in runs for m in self._keys(run)), findings[row]
                    )
                findings[row] += [(kind, *match.span()) for match in matches]
        return [sorted(spans, key=lambda span: span[1]) for spans in findings]

    def _keys(self, run: re.Match) -> Iterator[re.Match]:
        """Yield the whole run if it is random, otherwise its random substrings."""
        if not _UNPRONOUNCEABLE.search(run[0]) or _is_labelled_digest(run):
            return
        if self._is_random(run):
            yield run
            return
        masked = _PUBLIC.sub(lambda match: " " * len(match[0]), run[0])
        for is_word, group in groupby(_PART.finditer(masked), self._is_word):
            if not is_word:
                parts = list(group)
                if segment := self._key_between(run, parts[0], parts[-1]):
                    yield segment
                else:
                    yield from filter(
                        None, (self._key_between(run, part, part) for part in parts)
                    )

    def _key_between(
        self, run: re.Match, first: re.Match, last: re.Match
    ) -> re.Match | None:
        """Return a match for parts `first` to `last` plus any padding, or None if not random."""
        start = run.start() + first.start()
        end = run.start() + last.end()
        if run.string.startswith("=", end):
            end = run.end()
        candidate = self._patterns["random"].fullmatch(run.string, start, end)
        return candidate if candidate and self._is_random(candidate) else None

    def _is_word(self, part: re.Match) -> bool:
        if len(part[0]) < _MIN_WORD_LENGTH or _UNPRONOUNCEABLE.search(part[0]):
            return False
        return len(part[0]) > self.max_chars_per_token * len(
            self.encoding.encode_ordinary(part[0])
        )

    def _is_random(self, candidate: re.Match) -> bool:
        remainder = _PUBLIC.sub("", candidate[0])
        parts = _PART.findall(remainder)
        alnum_chars = "".join(parts)
        if (
            len(remainder) < self.min_length
            or len(set(alnum_chars)) < _MIN_DISTINCT_CHARACTERS
        ):
            return False
        if not _UNPRONOUNCEABLE.search(remainder) or _SHORT_PLAIN_WORD.fullmatch(
            remainder
        ):
            return False
        num_tokens = sum(len(self.encoding.encode_ordinary(part)) for part in parts)
        return len(alnum_chars) <= self.max_chars_per_token * num_tokens


def _is_labelled_digest(candidate: re.Match) -> bool:
    text, start = candidate.string, candidate.start()
    return bool(
        _DIGEST_LABEL.search(text, max(0, start - _MAX_DIGEST_LABEL_LENGTH), start)
    )


def _matches_outside_spans(
    matches: Iterator[re.Match], spans: list[tuple[str, int, int]]
) -> Iterator[re.Match]:
    """Yield the matches that are not fully contained in any of the spans."""
    pending = sorted(((start, end) for _, start, end in spans), reverse=True)
    max_end = 0
    for match in matches:
        while pending and pending[-1][0] <= match.start():
            max_end = max(max_end, pending.pop()[1])
        if match.end() > max_end:
            yield match
