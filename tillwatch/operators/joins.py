"""Lookup joins for fact tables whose join keys may be heavily skewed."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.scratch import materialize

MAX_BROADCAST_SETTING = "spark.tillwatch.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 16 * 2**20
_GENERATE_NODE_PATTERN = re.compile(r"^[\s:+-]*Generate ", re.MULTILINE)
# Bits in the `mark_possible_matches` bitmap. A million keys give a 6% false positive rate.
_HASHES = 2**24


def join_static_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that does not grow with the data, broadcasting it if it fits."""
    max_bytes = fact_df.sparkSession.conf.get(
        MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
    )
    if _fits_size_limit(lookup_df, int(max_bytes)):
        return _join(fact_df, F.broadcast(lookup_df), keys, "left", nulls_match=False)
    return attach(fact_df, lookup_df, keys)


def attach(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `lookup_df`, with at most a few rows per key, onto `fact_df`, whose columns come first.

    The lookup may grow with the data, so Spark picks the join strategy. Unless it is known to be
    small, it is materialized first. This gives Spark accurate size statistics. It also makes both
    sides of a shuffle join plain shuffles, the only plan shape in which adaptive query execution
    splits a skewed key across tasks; it skips joins that read directly from an aggregate.
    """
    broadcast_threshold = fact_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if not _is_materialized(lookup_df) and not _fits_size_limit(
        lookup_df, broadcast_threshold
    ):
        lookup_df = materialize(lookup_df)
    return _join(fact_df, lookup_df, keys, how, nulls_match)


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns for use with `mark_possible_matches`."""
    return F.xxhash64(*keys)


def mark_possible_matches(
    fact_df: DataFrame, keys: Sequence[str], hashes: DataFrame, name: str
) -> DataFrame:
    """Add column `name`, true where the `key_hash` is in `hashes`, with some false positives.

    The hashes are broadcast as a bitmap (a single-hash Bloom filter) whose size is bounded
    regardless of their count. Unmarked rows can therefore skip the shuffle of an exact comparison.
    """

    def add_bit_position(df: DataFrame, hash_col: Column) -> DataFrame:
        return df.withColumns(
            {
                "_word": F.pmod(hash_col, _HASHES // 64),
                "_bit": F.shiftrightunsigned(hash_col, 58),
            }
        )

    bitmask_agg = F.expr("bit_or(shiftleft(1L, int(_bit))) AS _bits")
    bitmap_df = materialize(
        add_bit_position(hashes, hashes[0]).groupBy("_word").agg(bitmask_agg)
    )
    joined_df = _join(
        add_bit_position(fact_df, key_hash(keys)),
        F.broadcast(bitmap_df),
        ["_word"],
        "left",
        False,
    )
    is_bit_set = F.expr("getbit(coalesce(_bits, 0L), int(_bit)) = 1")
    return joined_df.withColumn(name, is_bit_set).drop("_word", "_bit", "_bits")


def join_selective_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join a lookup table that matches few fact rows.

    If the lookup is large, the fact rows are prefiltered to avoid shuffling all of them. The join
    keys must have the same types on both sides.
    """
    if not _fits_size_limit(
        lookup_df, fact_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        marked_df = mark_possible_matches(
            fact_df, keys, lookup_df.select(key_hash(keys)), "_possible"
        )
        fact_df = marked_df.filter("_possible").drop("_possible")
    return attach(fact_df, lookup_df, keys, "inner")


def _join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    )
    return joined_df.drop(*key_aliases.values())


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether Spark's size estimate is reliable and within `max_bytes`.

    The estimate ignores exploded rows, so plans with a Generate node never qualify.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.stats().sizeInBytes() <= max_bytes
        and not _GENERATE_NODE_PATTERN.search(plan.toString())
    )


def _is_materialized(df: DataFrame) -> bool:
    return df._jdf.queryExecution().optimizedPlan().children().isEmpty()
