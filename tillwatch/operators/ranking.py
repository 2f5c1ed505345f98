"""Deduplication, top-N per group and global row indexing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_static_lookup
from tillwatch.sources.scratch import checkpoint, materialize

_PRESELECTION_BUCKETS = 256


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group sorted by `order_by`; null keys compare as equal.

    Spark also applies a row number limit before the shuffle, so each input partition shuffles only
    one row per key, however many duplicates it has.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_row_locations(scan_df: DataFrame) -> DataFrame:
    """Add each row's file path (`_file`) and index within that file (`_row`) to a Parquet scan."""
    return scan_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )


def first_per_group_by_bitmap(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate wide rows like `first_per_group`, shuffling only the columns needed for ranking.

    `df` must have the columns added by `with_row_locations`. Duplicates are recorded in a deletion
    bitmap, which is broadcast if it is small enough.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    indexed_df = df.selectExpr(
        "*", "_row DIV 4096 AS _run", "tinyint(_row DIV 64 % 64) AS _word"
    )
    deletion_bitmap = (
        indexed_df.withColumn("_place", row_number)
        .filter("_place > 1")
        .groupBy("_file", "_run", "_word")
        .agg(F.expr("bit_or(shiftleft(1L, int(_row % 64))) AS _bits"))
        .groupBy("_file", "_run")
        .agg(F.expr("map_from_entries(collect_list(struct(_word, _bits))) AS _lost"))
    )
    return (
        join_static_lookup(indexed_df, materialize(deletion_bitmap), ["_file", "_run"])
        .filter(
            "getbit(coalesce(try_element_at(_lost, _word), 0L), int(_row % 64)) = 0"
        )
        .drop("_file", "_row", "_run", "_word", "_lost")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreak_col: str,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's `limit` rows with the highest `value_col`, ranked from 1 in `rank_col`.

    Ties go to the lowest `tiebreak_col`, which must be unique. Each input partition shuffles only
    its own top rows, and those are first ranked within buckets, so the task that ranks a group
    receives a bounded number of rows regardless of the partition count.
    """

    def select_top_rows(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(value_col), tiebreak_col
        )
        return candidates.withColumn(rank_col, F.row_number().over(rank_window)).filter(
            F.col(rank_col) <= limit
        )

    bucketed_df = df.withColumn("_heat", F.spark_partition_id() % _PRESELECTION_BUCKETS)
    return select_top_rows(
        select_top_rows(bucketed_df, *keys, "_heat").drop("_heat"), *keys
    )


def sorted_with_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Sort `df` in one shuffle and add a 0-based row index as its first column."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    # IDs are consecutive within a partition, so one offset per partition closes the gaps.
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    preceding_rows = 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    index = F.expr(
        f"_id + array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return sorted_df.select(index.alias(index_col), "*").drop("_part", "_id")
