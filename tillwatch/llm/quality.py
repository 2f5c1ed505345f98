"""Quality filtering with two fixed rules and outlier detection per language and source.

Each text is mapped to a feature vector of transformed statistics. A robust location and covariance
estimate is fitted per language and source, and texts with a large Mahalanobis distance are
rejected. Texts are scanned once; fitting uses only the narrow table of statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.covariance import fit_mcd, robust_distance
from tillwatch.llm.rows import (
    row_key,
    unused_column_name,
    materialize_and_clean_shuffle,
    text_or_empty,
    join_derived_columns,
)
from tillwatch.llm.text_statistics import FEATURES, feature_vector, text_statistics
from tillwatch.sources.scratch import scratch_scope

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_DISTANCE = 7.0
MIN_POPULATION = 50

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_QUALITY_COLUMNS = (*BASE_COUNTS, "base_failed", "kept", "distance")


def assess_quality(
    docs: DataFrame,
    max_distance: float = MAX_DISTANCE,
    min_population: int = MIN_POPULATION,
) -> DataFrame:
    """Add the `BASE_COUNTS`, `base_failed`, `kept` and `distance` columns to the documents.

    A text fails the base rules if it has fewer than 10 words (including null and empty texts) or
    over 20% of its words are in repeated windows; its distance is then null. Other texts are kept
    if their distance is at most `max_distance`.

    Estimates are fitted on the deduplicated texts that pass the base rules. A source with fewer
    than `min_population` such texts falls back to its language, and a language with too few falls
    back to the whole corpus. A null `lang` or `source` is treated as empty. Null and duplicate ids
    do not affect the result, and duplicate rows each get the same result.
    """
    results = _compute_quality_results(docs, max_distance, min_population)
    return join_derived_columns(
        docs,
        _key(),
        results,
        lambda row: {name: row[name] for name in _QUALITY_COLUMNS},
    )


def filter_by_quality(
    docs: DataFrame,
    max_distance: float = MAX_DISTANCE,
    min_population: int = MIN_POPULATION,
) -> DataFrame:
    """Return the rows of `docs` that `assess_quality` marks as `kept`."""
    kept_col = unused_column_name(docs, "kept")
    results = _compute_quality_results(docs, max_distance, min_population)
    flagged = join_derived_columns(
        docs, _key(), results, lambda row: {kept_col: row["kept"]}
    )
    return flagged.filter(kept_col).drop(kept_col)


def _key() -> Column:
    return row_key("doc_id", "text", "lang", "source")


def _compute_quality_results(
    docs: DataFrame, max_distance: float, min_population: int
) -> DataFrame:
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    language = text_or_empty("lang")
    source = text_or_empty("source")
    population_keys = F.array(
        F.xxhash64(language, source), F.xxhash64(language), F.lit(0)
    )
    with scratch_scope(docs.sparkSession) as retain:
        raw_stats = docs.select(
            _key().alias("key"),
            population_keys.alias("widening"),
            text_statistics("text").alias("counts"),
        )
        stats = materialize_and_clean_shuffle(
            raw_stats.select("key", "widening", "counts.*").distinct()
        )
        stats = stats.withColumn("base_failed", F.expr(base_failed)).withColumn(
            "x", F.when(~F.col("base_failed"), feature_vector())
        )
        features = materialize_and_clean_shuffle(
            stats.filter("NOT base_failed").select("widening", "x").distinct()
        )
        populations = materialize_and_clean_shuffle(
            _choose_populations(features, min_population)
        )
        samples = features.select(F.explode("widening").alias("population"), "x")
        samples = materialize_and_clean_shuffle(
            samples.join(
                materialize_and_clean_shuffle(
                    populations.select("population").distinct()
                ),
                "population",
            )
        )
        estimates = fit_mcd(samples, [floor for _, floor in FEATURES.values()])

        scored = stats.join(
            materialize_and_clean_shuffle(populations.join(estimates, "population")),
            "widening",
            "left",
        )
        scored = scored.withColumn(
            "distance", F.round(robust_distance(len(FEATURES)), 6)
        )
        is_inlier = F.coalesce(F.col("distance") <= max_distance, F.lit(False))
        return retain(
            materialize_and_clean_shuffle(
                scored.withColumn("kept", is_inlier).select("key", *_QUALITY_COLUMNS)
            )
        )


def _choose_populations(features: DataFrame, min_population: int) -> DataFrame:
    """Select each `widening`'s first large enough population: source, language, or else corpus."""
    source_counts = materialize_and_clean_shuffle(features.groupBy("widening").count())
    levels = source_counts.select(
        "*", F.posexplode("widening").alias("level", "population")
    )
    sizes = materialize_and_clean_shuffle(
        levels.groupBy("population").agg(F.sum("count").alias("size"))
    )
    is_corpus_level = F.col("level") == F.size("widening") - 1
    return (
        levels.join(sizes, "population")
        .filter((F.col("size") >= min_population) | is_corpus_level)
        .groupBy("widening")
        .agg(F.min_by("population", "level").alias("population"))
    )
