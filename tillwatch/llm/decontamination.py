"""Detect exact and edited copies of benchmark items in training documents using seeded alignment.

The items' rare word n-grams are the seeds. Every corpus n-gram is joined against them, a candidate
passage is extracted around each hit, and Smith-Waterman alignment scores it. An item too short for
an n-gram uses its whole word sequence as its seed.

An n-gram is rare if its probability under the corpus's unigram frequencies is low. Its observed
count would be misleading: the more often an item has leaked, the more frequent its n-grams are.

Seeds are broadcast in blocks sized by row count, so a frequent seed does not create a hot key, and
the candidate passages are the only text that is shuffled.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.alignment import MATCH_SCORE, Alignment, align
from tillwatch.llm.rows import (
    row_key,
    unused_column_name,
    materialize_and_clean_shuffle,
    text_or_empty,
    join_derived_columns,
)
from tillwatch.llm.tasks import make_chunked_udf
from tillwatch.sources.scratch import scratch_scope

# An n-gram is common if its probability per corpus position or its item count exceeds these limits.
_MAX_SEED_PROBABILITY = 1e-7
_MAX_ITEMS_PER_SEED = 8

# Snap passage bounds to this grid so that hits from the same copy deduplicate to one passage.
_GRID_WORDS = 16

# Scripts written without spaces. Syllabic: Han, kana, Bopomofo and Yi. Alphabetic: Thai, Lao,
# Burmese, Khmer, Tai, Balinese and Javanese.
_SYLLABIC_RANGES = (
    r"\u3005-\u312f\u31a0-\u31ff\u3400-\ua4cf\uf900-\ufaff\uff66-\uff9f"
    r"\x{1aff0}-\x{1b16f}\x{20000}-\x{3ffff}"
)
_ALPHABETIC_RANGES = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u1b7f\ua980-\uaadf"
)
_WORD_PATTERN = rf"[0-9a-z[\p{{L}}\p{{N}}&&[^{_SYLLABIC_RANGES}{_ALPHABETIC_RANGES}]]]+|[\p{{L}}\p{{N}}]"

# Approximate number of characters in these scripts equivalent to one space-delimited word.
_CHARS_PER_WORD = {_SYLLABIC_RANGES: 2, _ALPHABETIC_RANGES: 3}

_ALIGNMENT_TYPE = pa.struct([(name, pa.int64()) for name in Alignment._fields])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_share: float = 0.5,
    min_words: int = 8,
    enough_words: int = 13,
    block_seeds: int = 2_000_000,
) -> DataFrame:
    """Add `leaks`, the best match of each `benchmark` item (`item_id`, `text`) found in the text.

    Each leak has a `score` (1 for an exact match of the whole item), an `item_id`, and a span from
    `first_word` to `end_word` (zero-based, end exclusive). Leaks are sorted by descending score.
    Words are lowercased runs of letters and digits, or single characters in scripts without spaces.
    Each aligned word counts 1 and each edit subtracts 0.5. A match must reach `min_share` of the
    item's word count and at least `min_words`, or cover all of a shorter item. The threshold is
    capped at `enough_words`, or the equivalent character count in scripts without spaces.
    `block_seeds` limits the size of each broadcast and does not affect the result.

    Items with fewer than `seed_words` words require an exact match. Items and texts that are null
    or have no words never match. Null and duplicate ids do not affect matching; duplicate rows each
    get their leaks.
    """
    length = F.size("words")
    with scratch_scope(docs.sparkSession) as keep:
        items = benchmark.select(
            row_key("item_id").alias("item"),
            "item_id",
            _hash_words(),
            _tokens_per_word(),
        )
        items = materialize_and_clean_shuffle(items.distinct())
        short_items = items.filter(length.between(1, seed_words - 1))
        seeds = {
            seed_words: materialize_and_clean_shuffle(
                _select_rare_seeds(docs, items, seed_words)
            )
        }
        for (n,) in short_items.select(length).distinct().collect():
            seeds[n] = _build_whole_item_seeds(short_items, n)
        hits = (
            _extract_candidate_passages(docs, block, n)
            for n in seeds
            for block in _split_seeds_into_blocks(seeds[n], block_seeds)
        )
        passages = reduce(DataFrame.unionByName, hits).distinct()

        max_required_words = enough_words * F.col("stretch")
        required_words = F.least(
            F.greatest(min_share * length, F.lit(min_words)), max_required_words
        )
        items_with_threshold = items.withColumn(
            "needed", MATCH_SCORE * F.least(required_words, length)
        )
        leaks = keep(
            materialize_and_clean_shuffle(
                _select_best_leaks(passages.join(items_with_threshold, "item"))
            )
        )
    return join_derived_columns(
        docs,
        row_key(),
        leaks,
        lambda row: {"leaks": F.coalesce(row["leaks"], F.array())},
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of `docs` with no leaks. `options` are passed to `find_contamination`."""
    temp_col = unused_column_name(docs, "leaks")
    with_leaks = find_contamination(
        docs.withColumnRenamed("leaks", temp_col), benchmark, **options
    )
    return with_leaks.filter(F.size("leaks") == 0).drop("leaks").toDF(*docs.columns)


def _hash_words() -> Column:
    """Return an array column with the hash of each word in the text."""
    return F.transform(_extract_words(), lambda word: F.xxhash64(word)).alias("words")


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _tokens_per_word() -> Column:
    """Estimate how many of the text's tokens are equivalent to one space-delimited word."""

    def word_weight(word: Column) -> Column:
        script_weights = (
            F.when(word.rlike(f"[{char_ranges}]"), 1 / n)
            for char_ranges, n in _CHARS_PER_WORD.items()
        )
        return F.coalesce(*script_weights, F.lit(1.0))

    total_weight = F.aggregate(
        _extract_words(), F.lit(0.0), lambda acc, word: acc + word_weight(word)
    )
    return F.try_divide(F.size(_extract_words()), total_weight).alias("stretch")


def _explode_ngrams(df: DataFrame, n: int) -> DataFrame:
    """Explode `words` into one row per n-gram, with its `start` index and its hash `gram`."""
    last_start = F.size("words") - n
    exploded = df.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    ngram_words = (F.col("words")[F.col("start") + offset] for offset in range(n))
    return exploded.withColumn("gram", F.xxhash64(*ngram_words))


def _select_rare_seeds(docs: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Select each item's rare n-grams (at least the rarer half), with their position `place`."""
    words = docs.select(F.explode(_extract_words()).alias("word"))
    word_counts = materialize_and_clean_shuffle(
        words.groupBy(F.xxhash64("word").alias("word")).count()
    )
    total_words = word_counts.agg(F.sum("count")).first()[0] or 1

    ngram_words = _explode_ngrams(items, n).select(
        "item",
        "gram",
        F.col("start").alias("place"),
        F.size("words").alias("length"),
        F.explode(F.slice("words", F.col("start") + 1, n)).alias("word"),
    )
    log_prob = F.log(F.col("count") / total_words).cast("decimal(12, 6)")
    candidates = materialize_and_clean_shuffle(
        ngram_words.join(word_counts, "word")
        .groupBy("item", "gram", "place", "length")
        .agg(F.sum(log_prob).alias("log_chance"), F.count("*").alias("known_words"))
        .filter(F.col("known_words") == n)
    )
    item_counts = materialize_and_clean_shuffle(
        candidates.groupBy("gram").agg(F.count_distinct("item").alias("items"))
    )
    is_shared = F.col("items") > _MAX_ITEMS_PER_SEED
    rank = F.percent_rank().over(
        Window.partitionBy("item").orderBy("items", "log_chance")
    )
    is_rare = (F.col("log_chance") <= math.log(_MAX_SEED_PROBABILITY)) & ~is_shared
    ranked = candidates.join(item_counts, "gram").withColumn("rank", rank)
    return ranked.filter(is_rare | (F.col("rank") <= 0.5)).select(
        "gram", "item", "place", "length"
    )


def _build_whole_item_seeds(items: DataFrame, n: int) -> DataFrame:
    """Build a single seed for each item of exactly `n` words."""
    ngrams = _explode_ngrams(items.filter(F.size("words") == n), n)
    return ngrams.select(
        "gram", "item", F.col("start").alias("place"), F.lit(n).alias("length")
    )


def _split_seeds_into_blocks(seeds: DataFrame, block_size: int) -> list[DataFrame]:
    """Split the seeds by hash into one or more blocks of up to roughly `block_size` rows."""
    num_blocks = max(1, math.ceil(seeds.count() / block_size))
    block_id = F.pmod(F.xxhash64("item", "place"), num_blocks)
    return [seeds.filter(block_id == i) for i in range(num_blocks)]


def _extract_candidate_passages(docs: DataFrame, seeds: DataFrame, n: int) -> DataFrame:
    """Extract the item's expected span for each seed hit, padded by half its length on each side."""
    hits = _explode_ngrams(docs.select(row_key().alias("key"), _hash_words()), n).join(
        F.broadcast(seeds), "gram"
    )
    diagonal = F.floor((F.col("start") - F.col("place")) / _GRID_WORDS) * _GRID_WORDS
    padding = F.ceil(F.col("length") / 2)
    offset = F.greatest(diagonal - padding, F.lit(0)).cast("int")
    end = (diagonal + _GRID_WORDS + F.col("length") + padding).cast("int")
    passage = F.slice("words", offset + 1, end - offset)
    return hits.select("key", "item", offset.alias("offset"), passage.alias("passage"))


def _select_best_leaks(candidates: DataFrame) -> DataFrame:
    """Select the best match per document and item among passages scoring at least `needed`."""
    align_udf = make_chunked_udf(_align_all, _ALIGNMENT_TYPE).asNondeterministic()
    aligned = candidates.withColumn("best", align_udf("passage", "words", "needed"))
    leak = F.struct(
        (F.col("best.score") / (MATCH_SCORE * F.size("words"))).alias("score"),
        "item_id",
        (F.col("offset") + F.col("best.first")).alias("first_word"),
        (F.col("offset") + F.col("best.end")).alias("end_word"),
    )
    return (
        aligned.filter("best.score >= needed")
        .groupBy("key", "item")
        .agg(F.max(leak).alias("leak"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("leak"), asc=False).alias("leaks"))
    )


def _align_all(
    passages: pa.Array, items: pa.Array, needed: pa.Array
) -> list[Alignment]:
    """Align each pair, skipping those with too few shared words to reach the `needed` score."""
    alignments = []
    for passage, item, min_score in zip(
        passages, items, needed.to_pylist(), strict=True
    ):
        passage = np.asarray(passage.values)
        item = np.asarray(item.values)
        num_shared_words = sum(map(set(passage.tolist()).__contains__, item.tolist()))
        is_below_threshold = MATCH_SCORE * num_shared_words < min_score
        alignments.append(
            Alignment(0, 0, 0) if is_below_threshold else align(item, passage)
        )
    return alignments
