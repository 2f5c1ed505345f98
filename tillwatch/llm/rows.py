"""Helpers for building row keys and joining corpus-level results back to documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.session import temporary_setting
from tillwatch.sources.scratch import materialize

MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return F.coalesce(column, F.lit(""))


def row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build an (`id`, `digest`) struct to key and order rows, even with null or duplicate ids."""
    return F.struct(
        F.coalesce(F.col(id_column).cast("long"), F.lit(MAX_ID)).alias("id"),
        F.xxhash64(
            *(text_or_empty(name) for name in content_columns or ["text"])
        ).alias("digest"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` to the shared directory and delete its intermediate shuffle files."""
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, True):
        return materialize(df, compression="zstd")


def join_derived_columns(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `df` to the materialized `results` and add the columns from `derive_columns`.

    `results` must have at most one row per `key`. `derive_columns` receives the matching row as a
    struct, or null if there is none. Both sides are plain scans, so Spark can choose a broadcast
    join from their stored size, and otherwise split skewed keys.
    """
    key_col = unused_column_name(df, "key")
    result_col = unused_column_name(df, "found")
    lookup = results.select(
        F.col("key").alias(key_col), F.struct("*").alias(result_col)
    )
    joined = df.withColumn(key_col, join_key).join(lookup, key_col, "left")
    return joined.withColumns(dict(derive_columns(F.col(result_col)))).drop(
        key_col, result_col
    )
