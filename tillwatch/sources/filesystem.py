"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """List sorted names matching the glob `pattern` in `directory`; empty if it does not exist."""
    filesystem, glob_path = resolve(spark, f"{directory}/{pattern}")
    return sorted(
        entry.getPath().getName() for entry in filesystem.globStatus(glob_path) or []
    )


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` contains the `_SUCCESS` marker of a successful write."""
    filesystem, marker = resolve(spark, f"{directory}/{_SUCCESS_MARKER}")
    return filesystem.exists(marker)


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Create the `_SUCCESS` marker in `directory` if it does not already exist."""
    filesystem, marker = resolve(spark, f"{directory}/{_SUCCESS_MARKER}")
    filesystem.createNewFile(marker)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename the directory `source` to `target`, which must not already exist."""
    filesystem, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not rename {source} to {target}.")
