"""Detect license notices by diagonal voting, using only built-in Spark functions.

Word k-grams are hashed and joined to the template positions with the same hash. Each hit votes for
a diagonal: its position in the text minus its position in the template. An exact copy puts all
votes on one diagonal, while each inserted or deleted word shifts later hits to an adjacent one.
Nearby diagonals are merged into a band, whose span is then verified against the template's words.

Only hits are shuffled, not the document text.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.license_texts import TEMPLATES, Template
from tillwatch.llm.rows import (
    row_key,
    materialize_and_clean_shuffle,
    text_or_empty,
    join_derived_columns,
)
from tillwatch.session import create_small_dataframe

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Caps the size of the broadcast templates, at several times the length of all well-known licenses.
MAX_TEMPLATE_WORDS = 2_000_000


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Add the columns `licenses` (verified spans in text order) and `n_words`.

    Each span has `first_word` and `end_word` (zero-based, end exclusive), `template` (an index into
    `templates`), `label` and `score`. The score is the number of matched template words divided by
    the template or span length, whichever is greater. Matching is case-insensitive for ASCII only.
    Diagonals are merged if they are at most `max_drift` words apart and the template's `min_score`
    allows that gap.

    Null or empty text has no words and no spans. Rows with a null or duplicate id, and duplicate
    rows, each receive the spans for their own text.
    """
    templates_df = _build_template_index(docs_df.sparkSession, templates, k, max_drift)
    spans_df = _verify_matches(
        _merge_adjacent_diagonals(_count_diagonal_hits(docs_df, templates_df, k)),
        templates_df,
        k,
    )
    doc_spans_df = spans_df.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return join_derived_columns(
        docs_df.withColumn("n_words", F.size(_extract_words()).cast("long")),
        row_key(),
        materialize_and_clean_shuffle(doc_spans_df),
        lambda row: {"licenses": F.coalesce(row["spans"], F.array())},
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def _join_and_lowercase(words: Column) -> Column:
    return F.translate(
        F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase
    )


def _explode_ngrams(df: DataFrame, k: int) -> DataFrame:
    """Explode `words` into one row per k-gram with `start`, `gram` and a case-insensitive `hash`."""
    last_start = F.size("words") - k
    starts_df = df.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    ngram = [F.col("words")[F.col("start") + offset] for offset in range(k)]
    ngram_hash = F.xxhash64(*(F.lower(word) for word in ngram))
    return starts_df.withColumns({"gram": F.array(*ngram), "hash": ngram_hash}).drop(
        "words"
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], k: int, max_drift: int
) -> DataFrame:
    rows = []
    for template_id, (label, text, min_score) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text)
        if len(words) < k:
            raise ValueError(f"The template {text!r} has fewer than {k} words.")
        drift = min(max_drift, int(len(words) / min_score) - len(words))
        rows.append((template_id, label, float(min_score), drift, words))
    if sum(len(row[-1]) for row in rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} template words at a time."
        )
    schema = (
        "template int, label string, min_score double, drift int, words array<string>"
    )
    return create_small_dataframe(spark, rows, schema)


def _count_diagonal_hits(
    docs_df: DataFrame, templates_df: DataFrame, k: int
) -> DataFrame:
    """Collect the k-gram `hits` for each document, template and diagonal."""
    template_ngrams_df = _explode_ngrams(templates_df, k).select(
        "hash", "template", "drift", F.col("start").alias("place")
    )
    doc_ngrams_df = _explode_ngrams(
        docs_df.select(row_key().alias("key"), _extract_words().alias("words")), k
    )
    return (
        doc_ngrams_df.join(F.broadcast(template_ngrams_df), "hash")
        .groupBy(
            "key",
            "template",
            "drift",
            (F.col("start") - F.col("place")).alias("diagonal"),
        )
        .agg(F.collect_set(F.struct("start", "place", "gram")).alias("hits"))
    )


def _merge_adjacent_diagonals(diagonals_df: DataFrame) -> DataFrame:
    """Merge consecutive diagonals within the template's drift into bands, combining their `hits`."""
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "drift"
    )
    return (
        diagonals_df.withColumn("opens_band", is_band_start)
        .withColumn("band", F.count_if("opens_band").over(diagonal_window))
        .groupBy("key", "template", "band")
        .agg(F.flatten(F.collect_list("hits")).alias("hits"))
    )


def _verify_matches(bands_df: DataFrame, templates_df: DataFrame, k: int) -> DataFrame:
    """Verify each hit against the template's words and keep the spans that reach `min_score`."""

    def matches_template(hit: Column) -> Column:
        return _join_and_lowercase(hit["gram"]) == _join_and_lowercase(
            F.slice("words", hit["place"] + 1, k)
        )

    def get_template_positions(hit: Column) -> Column:
        return F.sequence(hit["place"], hit["place"] + k - 1)

    first_word = F.array_min("hits.start")
    end_word = F.array_max("hits.start") + k
    matched_word_count = F.size(
        F.array_distinct(F.flatten(F.transform("hits", get_template_positions)))
    )
    span = F.struct(
        first_word.cast("long").alias("first_word"),
        end_word.cast("long").alias("end_word"),
        "template",
        "label",
        (matched_word_count / F.greatest(F.size("words"), end_word - first_word)).alias(
            "score"
        ),
    )
    return (
        bands_df.join(F.broadcast(templates_df), "template")
        .withColumn("hits", F.filter("hits", matches_template))
        .withColumn("span", span)
        .filter("span.score >= min_score")
    )
