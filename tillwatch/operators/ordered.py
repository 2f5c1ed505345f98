"""Running aggregates over ordered groups of any size.

A window function processes each group in one task, and Spark never splits a skewed one. Here only
groups that fit in a task use a plain window. Oversized groups are range-partitioned into
consecutive slices on the full sort key, which stays balanced even when all their rows share one
timestamp. Each slice gets its own window, and a table with one row per slice supplies the
aggregates of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.joins import attach
from tillwatch.session import concurrent_tasks
from tillwatch.sources.scratch import materialize

SLICE = "_slice"
MAX_GROUP_ROWS_SETTING = "spark.tillwatch.maxGroupRows"

_DEFAULT_MAX_GROUP_ROWS = 1_000_000
# Below this fraction of the row limit, slicing a group costs more than the skew it removes.
_SLICING_THRESHOLD = 0.05
# Expected number of rows sampled from the smallest group worth slicing when estimating sizes.
_SAMPLED_ROWS = 200
# Slices are hash-partitioned across tasks, which only balances with more slices than tasks.
_SLICES_PER_TASK = 2


def max_group_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per key that a single task processes."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate from a group's first row to the current row, with mergeable partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[str, str], Column]
    frame_end: int = Window.currentRow

    def before_this_row(self) -> RunningAggregate:
        """Return the same aggregate excluding the current row; null for a group's first row."""
        return replace(self, frame_end=-1)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a cumulative sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(F.col(a) + F.col(b), a, b)
    )


def position() -> RunningAggregate:
    """Return the 1-based row number within the group. Unlike `row_number`, it can exceed 2^31."""
    return running_sum(F.lit(1))


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame split into groups that fit in one task and oversized groups, if any.

    Null keys form their own group. `order` is ascending with nulls first and must have no ties.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sized_like: DataFrame | None = None,
        costly: bool = False,
    ) -> OrderedGroups:
        """Split off the groups that exceed the row limit or one core's share of all rows.

        Group sizes are estimated from a sample of `df`, or of `sized_like`, a cheaper DataFrame
        with a similar key distribution. The estimates only select a group's execution path, and
        both paths give the same results. Splitting reads `df` three times, so set `costly` to
        materialize it first if it is expensive to recompute.
        """
        max_rows = max_group_rows(df.sparkSession)
        num_tasks = concurrent_tasks(df.sparkSession)
        min_rows_to_slice = max_rows * _SLICING_THRESHOLD
        fraction = min(1.0, _SAMPLED_ROWS / min_rows_to_slice)
        sample_df = (
            (df if sized_like is None else sized_like)
            .select(*keys)
            .sample(fraction, seed=0)
        )
        group_sizes = sample_df.groupBy(*keys).agg(
            F.expr(f"count(*) / {fraction}D AS _rows")
        )
        largest_group_rows, total_rows = group_sizes.selectExpr(
            "max(_rows)", "sum(_rows)"
        ).first()
        skew_threshold = min(
            max_rows, max(min_rows_to_slice, (total_rows or 0) / num_tasks)
        )
        if (largest_group_rows or 0) <= skew_threshold:
            return cls(tuple(keys), tuple(order_by), df)

        hot_keys = materialize(group_sizes.filter(F.col("_rows") > skew_threshold))
        hot_row_count = hot_keys.agg(F.sum("_rows")).first()[0] or 0
        source_df = materialize(df) if costly else df
        return cls(
            tuple(keys),
            tuple(order_by),
            ordinary=attach(source_df, hot_keys, keys, "left_anti", nulls_match=True),
            oversized=attach(source_df, hot_keys, keys, "left_semi", nulls_match=True),
            slices=_slice_count(df.sparkSession, hot_row_count),
        )

    def running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate."""
        return self.each(
            lambda df: _add_group_running_aggregates(
                df, self.keys, self.order, aggregates
            ),
            lambda df: add_sliced_running_aggregates(
                self.in_slices(df), self.keys, self.order, aggregates
            ),
        )

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        return self.each(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> OrderedGroups:
        return self.each(lambda df: df.drop(*columns))

    def each(
        self,
        ordinary_fn: Callable[[DataFrame], DataFrame],
        oversized_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> OrderedGroups:
        """Transform the ordinary and oversized groups; `oversized_fn` defaults to `ordinary_fn`."""
        transform_oversized = oversized_fn or ordinary_fn
        return replace(
            self,
            ordinary=ordinary_fn(self.ordinary),
            oversized=(
                None if self.oversized is None else transform_oversized(self.oversized)
            ),
        )

    def in_slices(self, oversized_df: DataFrame) -> DataFrame:
        """Range-partition the oversized groups and add `SLICE`, unless an earlier step did so."""
        if SLICE in oversized_df.columns:
            return oversized_df
        return range_partition_into_slices(
            oversized_df, [*self.keys, *self.order], self.slices
        )

    def rows(self) -> DataFrame:
        """Union the ordinary and oversized groups back into one DataFrame."""
        if self.oversized is None:
            return self.ordinary
        return self.ordinary.unionByName(self.oversized.drop(SLICE))


def range_partition_into_slices(
    df: DataFrame,
    order_by: Sequence[Column | str],
    num_slices: int,
    slice_col: str = SLICE,
) -> DataFrame:
    """Range-partition `df` into slices of roughly equal size and add the slice ID as `slice_col`.

    The result is materialized because Spark resamples range bounds whenever it replans the shuffle.
    """
    sliced_df = df.repartitionByRange(num_slices, *order_by).withColumn(
        slice_col, F.spark_partition_id()
    )
    return materialize(sliced_df)


def add_global_running_aggregates(
    df: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over a global ordering of `df`, which should be materialized."""
    sliced_df = range_partition_into_slices(
        df, order_by, _slice_count(df.sparkSession, df.count())
    )
    return add_sliced_running_aggregates(sliced_df, (), order_by, aggregates).drop(
        SLICE
    )


def add_sliced_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates to groups that span multiple slices.

    `sliced_df` must be sliced on `keys` and `order_by` by `range_partition_into_slices`.
    """
    slice_keys = [*keys, SLICE]
    carry_specs = {f"_carried_{name}": spec for name, spec in aggregates.items()}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in carry_specs.items()
            )
        )
        .withColumns(
            {
                name: spec.aggregate(name).over(preceding_window)
                for name, spec in carry_specs.items()
            }
        )
    )
    partial_df = _add_group_running_aggregates(
        sliced_df, slice_keys, order_by, aggregates
    )
    merged_cols = {
        name: spec.merge(f"_carried_{name}", name) for name, spec in aggregates.items()
    }
    joined_df = attach(partial_df, materialize(carry_df), slice_keys, nulls_match=True)
    return joined_df.withColumns(merged_cols).drop(*carry_specs)


def _add_group_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: spec.aggregate(spec.value).over(
                group_window.rowsBetween(Window.unboundedPreceding, spec.frame_end)
            )
            for name, spec in aggregates.items()
        }
    )


def _slice_count(spark: SparkSession, row_count: float) -> int:
    return max(
        _SLICES_PER_TASK * concurrent_tasks(spark),
        math.ceil(row_count / max_group_rows(spark)),
    )
