"""Per-text statistics and the feature vector used to compare texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.tasks import make_chunked_udf
from tillwatch.llm.words import Words, combine_hashes, coverage_mask

REPEAT_WINDOW = 5
SHORT_WORD = 3

# Character classes to count, keyed by output field name.
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_letters": r"[\pL\pM]",
    "n_capitals": r"\p{Lu}",
    "n_punctuation": r"\pP",
}
_COUNTS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_short_words",
    *_CHARACTER_PATTERNS,
)
_STATISTICS = pa.struct([(name, pa.int64()) for name in _COUNTS])

# To stabilize variance, proportions use an arcsine square root transform and ratios use a log. The
# number is a floor on the feature's standard deviation, roughly that of ordinary prose.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.03),
    "letters": ("asin(sqrt(n_letters / word_chars))", 0.08),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.05),
    "punctuation": ("asin(sqrt(n_punctuation / word_chars))", 0.05),
    "short_words": ("asin(sqrt(n_short_words / n_words))", 0.08),
    "variety": ("ln(1 + n_distinct_words) / ln(1 + n_words)", 0.04),
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the words of `text`, split on ASCII whitespace.

    `word_chars` counts their code points. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line. `n_repeat_words` counts the words in 5-word windows that occur more than once.
    `n_short_words` counts purely alphabetic words of up to three letters. A null text has no words.
    """
    return make_chunked_udf(_compute_statistics, _STATISTICS)(text)


def feature_vector() -> Column:
    """Build the `FEATURES` array from the count columns. The text must have at least one word."""
    return F.array(*(F.expr(formula) for formula, _ in FEATURES.values()))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    vocab = words.encoded.dictionary
    lengths = pc.utf8_length(vocab)
    vocab_stats = {
        "word_chars": lengths,
        "n_short_words": pc.and_(
            pc.less_equal(lengths, SHORT_WORD), pc.utf8_is_alpha(vocab)
        ),
    }
    counts = {
        name: words.totals(words.each(values.to_numpy(zero_copy_only=False)))
        for name, values in vocab_stats.items()
    }
    counts |= {
        name: words.totals(words.each(n))
        for name, n in _count_character_classes(vocab).items()
    }
    text_word_keys = np.sort(
        words.owners * len(vocab) + words.encoded.indices.to_numpy()
    )
    counts |= {
        "n_words": words.counts,
        "n_distinct_words": words.totals(np.diff(text_word_keys, prepend=-1) > 0),
        "n_repeat_words": words.totals(_in_repeated_window(words)),
        "n_dup_lines": [
            _count_duplicate_lines(data) for data in texts.cast(pa.binary()).to_pylist()
        ],
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in _COUNTS], fields=list(_STATISTICS)
    )


def _count_character_classes(words: pa.Array) -> dict[str, np.ndarray]:
    """Count `_CHARACTER_PATTERNS` matches per word, classifying each distinct character once."""
    code_points = np.frombuffer(
        "".join(words.to_numpy(False)).encode("utf-32-le"), np.uint32
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    alphabet = pa.array(map(chr, distinct_code_points), pa.string())
    alphabet_indices = np.searchsorted(distinct_code_points, code_points)
    word_ends = np.cumsum(pc.utf8_length(words).to_numpy()) - 1
    counts = {}
    for name, pattern in _CHARACTER_PATTERNS.items():
        is_match = pc.match_substring_regex(alphabet, pattern).to_numpy(
            zero_copy_only=False
        )
        counts[name] = np.diff(
            np.cumsum(is_match[alphabet_indices])[word_ends], prepend=0
        )
    return counts


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    text_indices = words.owners[starts].astype(np.uint64)
    hashes = combine_hashes(
        text_indices, words.name_spans(starts, starts + REPEAT_WINDOW)
    )
    sorted_hashes = np.sort(hashes)
    repeated_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    is_repeated = pc.is_in(hashes, pa.array(repeated_hashes)).to_numpy(
        zero_copy_only=False
    )
    return coverage_mask(len(words), starts[is_repeated], REPEAT_WINDOW)


def _count_duplicate_lines(data: bytes | None) -> int:
    lines = [line for line in (data or b"").split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))
