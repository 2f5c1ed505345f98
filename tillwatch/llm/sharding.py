"""Uniform random shuffle into shards of exact sizes (Gustedt, 2003).

Under a uniform permutation, the row counts sent from each partition to each target follow a
multivariate hypergeometric distribution, so that matrix is sampled first. Each partition then
assigns its rows to targets with a local permutation, the rows are shuffled, and each target
permutes the rows it receives.

The full matrix is never materialized. It is sampled by recursively bisecting the partition range,
with a seed per split, so a task can derive its own matrix row from the partition sizes alone. Each
shard is split into several targets so that even a few large shards use the whole cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.rows import materialize_and_clean_shuffle
from tillwatch.llm.tasks import broadcast_with_code
from tillwatch.session import shuffle_partitions
from tillwatch.sources.outputs import publish_table

# Number of low bits that `monotonically_increasing_id` uses for a row's offset in its partition.
_ROW_OFFSET_BITS = 33
_TARGETS_PER_TASK = 8


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 42) -> DataFrame:
    """Randomly assign each row a zero-based `shard` and a contiguous position in it, `slot`.

    Shard sizes differ by at most one row, larger shards first; with too few rows the last shards
    are empty. Column values are ignored, so nulls, ties and duplicates get no special handling. The
    result is deterministic for a given seed and input partitioning. Rows are materialized once with
    their positions so that a retried task produces the same assignment.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark, df = df.sparkSession, df.drop("shard", "slot")
    fields = [f"field_{i}" for i in range(len(df.columns))]
    indexed = materialize_and_clean_shuffle(
        df.toDF(*fields).withColumn("origin", F.monotonically_increasing_id())
    )

    row_counts = dict(
        indexed.groupBy(F.shiftright("origin", _ROW_OFFSET_BITS)).count().collect()
    )
    source_sizes = np.array(
        [row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)]
    )
    targets_per_shard = math.ceil(
        max(len(source_sizes), _TARGETS_PER_TASK * shuffle_partitions(spark))
        / num_shards
    )
    target_sizes = np.array(
        [
            even_split(size, targets_per_shard)
            for size in even_split(source_sizes.sum(), num_shards)
        ]
    )
    matrix = broadcast_with_code(
        spark, CommunicationMatrix(source_sizes, target_sizes.ravel(), seed)
    )

    @F.arrow_udf("shard int, first_slot long")
    def assign_targets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = matrix.value.targets.reshape(num_shards, targets_per_shard)
        first_slots = (np.cumsum(sizes, axis=1) - sizes).ravel()
        for target_ids in matrix.value.deal(row_ids.to_numpy() for row_ids in batches):
            columns = [
                (target_ids // targets_per_shard).astype(np.int32),
                first_slots[target_ids],
            ]
            yield pa.StructArray.from_arrays(columns, ["shard", "first_slot"])

    assigned = indexed.withColumn("target", assign_targets("origin")).select(
        *fields, "origin", "target.*"
    )
    window = Window.partitionBy("shard", "first_slot").orderBy(
        F.xxhash64(F.lit(seed), "origin")
    )
    slot = F.col("first_slot") + F.row_number().over(window) - 1
    return assigned.select(*fields, "shard", slot).toDF(*df.columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Publish `shuffle_into_shards` output partitioned by shard, with each file sorted by slot."""
    return publish_table(sharded.sortWithinPartitions("shard", "slot"), path, ["shard"])


def even_split(total: int, num_parts: int) -> np.ndarray:
    """Return `num_parts` sizes that sum to `total` and differ by at most one."""
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


@dataclass(frozen=True)
class CommunicationMatrix:
    """Random count matrix with row sums `sources` and column sums `targets`."""

    sources: np.ndarray
    targets: np.ndarray
    seed: int

    def row(self, partition_id: int) -> np.ndarray:
        """Return the number of rows that the given partition sends to each target."""
        low = 0
        high = len(self.sources)
        counts = self.targets
        while high - low > 1:
            middle = (low + high) // 2
            lower_counts = sample_multivariate_hypergeometric(
                self._generator(low, high), counts, self.sources[low:middle].sum()
            )
            if partition_id < middle:
                high, counts = middle, lower_counts
            else:
                low, counts = middle, counts - lower_counts
        return counts

    def deal(self, batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each row's target, given batches of `monotonically_increasing_id` values."""
        current_partition, permutation = None, None
        for row_ids in batches:
            partitions, offsets = np.divmod(row_ids, 1 << _ROW_OFFSET_BITS)
            target_ids = np.empty(len(row_ids), np.int64)
            for partition in np.unique(partitions).tolist():
                if partition != current_partition:
                    current_partition = partition
                    sorted_targets = np.repeat(
                        np.arange(len(self.targets)), self.row(partition)
                    )
                    permutation = self._generator(partition, partition + 1).permutation(
                        sorted_targets
                    )
                target_ids[partitions == partition] = permutation[
                    offsets[partitions == partition]
                ]
            yield target_ids

    def _generator(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, low, high])


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, sizes: np.ndarray, num_draws: int
) -> np.ndarray:
    """Sample `num_draws` items without replacement and return the count per group of `sizes`.

    NumPy's sampler is limited to a billion items. This takes a Bernoulli sample of roughly the
    right size instead, then randomly adds or removes individual items to reach the exact size.
    """
    counts = rng.binomial(sizes, num_draws / max(sizes.sum(), 1))
    surplus = int(counts.sum() - num_draws)
    if not surplus:
        return counts
    cumulative_sizes = np.cumsum(counts if surplus > 0 else sizes - counts)
    sampled_indices = rng.choice(cumulative_sizes[-1], abs(surplus), replace=False)
    groups = np.searchsorted(cumulative_sizes, sampled_indices, side="right")
    return counts - np.sign(surplus) * np.bincount(groups, minlength=len(sizes))
