"""Versioned job outputs that a rerun replaces atomically.

An output is a directory of numbered versions, and readers use the latest complete one. A new
version becomes current only after its write succeeds: readers never see partial output, a failed
run leaves the last good version in place, and nothing in a caller's directory is ever deleted.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.csv_files import write_csv
from tillwatch.sources.filesystem import is_complete, list_names, mark_complete
from tillwatch.sources.scratch import scratch_folder


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, or a scratch directory for callers that only need the job's DataFrame."""
    return out_dir or scratch_folder(spark)


@contextmanager
def publish_new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the directory for a new version, which becomes current if the block succeeds."""
    latest_version = max(
        (int(name[1:]) for name in _list_versions(spark, path)), default=0
    )
    version_dir = f"{path}/v{latest_version + 1:06d}"
    yield version_dir
    mark_complete(spark, version_dir)


def current_version(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete version, or `path` itself if unversioned."""
    versions = _list_versions(spark, path)
    if not versions:
        return path
    for name in reversed(versions):
        if is_complete(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    raise FileNotFoundError(f"No run has finished writing {path}.")


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the output at `path` has at least one complete version."""
    return any(
        is_complete(spark, f"{path}/{name}")
        for name in reversed(_list_versions(spark, path))
    )


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish `df` as a new Parquet version of the output at `path`, and read it back."""
    with publish_new_version(df.sparkSession, path) as version_dir:
        df.write.parquet(
            version_dir, partitionBy=list(partition_by), compression="zstd"
        )
    published = df.sparkSession.read.schema(df.schema).parquet(version_dir)
    return published.select(df.columns) if partition_by else published


def publish_csv(df: DataFrame, path: str, gzip: bool = False) -> str:
    """Publish `df` as a new CSV version of the output at `path`, and return its directory."""
    with publish_new_version(df.sparkSession, path) as version_dir:
        write_csv(df, version_dir, gzip=gzip)
    return version_dir


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current version of a Parquet output, or an unversioned Parquet file or directory."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current_version(spark, path))


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return list_names(spark, path, "v" + "[0-9]" * 6)
