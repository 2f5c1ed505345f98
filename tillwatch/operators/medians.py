"""Per-group and running medians that never load an oversized group into a single task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.joins import attach
from tillwatch.operators.ordered import (
    SLICE,
    OrderedGroups,
    range_partition_into_slices,
    add_sliced_running_aggregates,
    running_sum,
)
from tillwatch.session import shuffle_partitions
from tillwatch.sources.scratch import materialize


def group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group with the exact median of `value_col`, which must not be null.

    Spark's built-in `median` holds a group's distinct values in the memory of one task, so
    oversized groups use a rank-based calculation instead.
    """
    groups = OrderedGroups.of(df.select(*keys, value_col), keys, [value_col])

    def compute_median_by_rank(oversized_df: DataFrame) -> DataFrame:
        value_counts = groups.in_slices(
            oversized_df.groupBy(*keys, value_col).agg(F.expr("count(*) AS _copies"))
        )
        group_sizes = value_counts.groupBy(*keys).agg(F.expr("sum(_copies) AS _size"))
        ranked_df = add_sliced_running_aggregates(
            value_counts, keys, [value_col], {"_upto": running_sum("_copies")}
        )
        return (
            attach(ranked_df, group_sizes, keys, nulls_match=True)
            .where("2 * _upto >= _size AND 2 * (_upto - _copies) <= _size")
            .groupBy(*keys)
            .agg(F.avg(value_col).cast("double").alias(output_col))
        )

    def compute_builtin_median(ordinary_df: DataFrame) -> DataFrame:
        return ordinary_df.groupBy(*keys).agg(F.median(value_col).alias(output_col))

    return groups.each(compute_builtin_median, compute_median_by_rank).rows()


def running_median(
    groups: OrderedGroups, value_col: str, position_col: str, output_col: str
) -> OrderedGroups:
    """Add the exact median of `value_col` from the group's first row to the current row.

    `position_col` holds the 1-based row number within each group. Values must not be null.
    """
    return groups.each(
        lambda df: _running_median_within_groups(
            df, groups.keys, groups.order, value_col, position_col, output_col
        ),
        lambda df: _running_median_across_slices(
            groups.in_slices(df), groups, value_col, position_col, output_col
        ),
    )


def _running_median_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    position_col: str,
    output_col: str,
    copies: str | None = None,
) -> DataFrame:
    """Add the running median for groups that fit in one task; `copies` names a frequency column.

    This is the only step that runs outside the JVM: `percentile` over an expanding frame re-sorts
    the whole history for every row, whereas pandas keeps it sorted. Only three numbers per row are
    sent to Python.
    """

    def compute_expanding_medians(batches: list[Sequence[pa.Array]]) -> pa.Array:
        values, positions, frequencies = map(np.concatenate, zip(*batches, strict=True))
        group_ids = np.cumsum(positions == 1).repeat(frequencies)
        medians = (
            pd.Series(values.repeat(frequencies))
            .groupby(group_ids)
            .expanding()
            .median()
        )
        return pa.array(medians.to_numpy()[np.cumsum(frequencies) - 1])

    @F.arrow_udf("double")
    def running_median_udf(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        buffer: list[Sequence[pa.Array]] = []
        for batch in batches:
            group_starts = np.flatnonzero(batch[1].to_numpy() == 1)
            if buffer and len(group_starts):
                yield compute_expanding_medians(
                    [*buffer, [column[: group_starts[-1]] for column in batch]]
                )
                buffer, batch = [], [column[group_starts[-1] :] for column in batch]
            buffer.append(batch)
        if buffer:
            yield compute_expanding_medians(buffer)

    # A row's median depends on other rows, so Spark must not drop the sort or push filters down.
    nondeterministic_udf = running_median_udf.asNondeterministic()
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .withColumn(
            output_col,
            nondeterministic_udf(
                F.col(value_col).cast("double"), position_col, copies or F.lit(1)
            ),
        )
    )


def _running_median_across_slices(
    sliced_df: DataFrame,
    groups: OrderedGroups,
    value_col: str,
    position_col: str,
    output_col: str,
) -> DataFrame:
    """Seed each slice with the middle values of earlier slices, then process it as a small group.

    A slice of m rows cannot move the median out of the middle m + 1 earlier values, so equal
    numbers of the lowest and highest earlier values can be dropped without changing the result.
    """
    slice_keys = [*groups.keys, SLICE]
    order_by = ["_own", *groups.order]
    candidates = _prior_median_candidates(
        sliced_df, groups, value_col, position_col
    ).withColumn("_own", F.lit(False))
    seeded_df = (
        sliced_df.selectExpr("*", "1L AS _copies", "true AS _own")
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_by)),
        )
    )
    medians = _running_median_within_groups(
        seeded_df,
        slice_keys,
        ["_place"],
        value_col,
        "_place",
        output_col,
        copies="_copies",
    )
    return medians.where("_own").drop("_copies", "_own", "_place")


def _prior_median_candidates(
    sliced_df: DataFrame, groups: OrderedGroups, value_col: str, position_col: str
) -> DataFrame:
    """Return, per slice, the middle values of all earlier slices and their frequency (`_copies`).

    The values are range-partitioned into ascending bands of about one slice's size. Per-band counts
    identify the bands that contain a slice's middle ranks, and only those are joined to it: at most
    three slices' worth of rows.
    """
    keys = groups.keys
    value_counts = sliced_df.groupBy(
        *keys, F.col(SLICE).alias("_source"), value_col
    ).count()
    banded_df = range_partition_into_slices(
        value_counts, [*keys, value_col, "_source"], groups.slices, "_band"
    )
    required_bands = _candidate_bands(
        banded_df, _middle_ranks(sliced_df, keys, position_col), keys
    )

    # Nearly every slice needs the central band, so salt the join to avoid skew.
    num_salts = min(groups.slices, shuffle_partitions(sliced_df.sparkSession))
    salted_values = banded_df.withColumn(
        "_salt", F.pmod(F.hash(value_col, "_source"), F.lit(num_salts))
    )
    salted_bands = materialize(
        required_bands.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
        )
    )
    join_keys = [*keys, "_band", "_salt"]
    joined_df = attach(
        salted_values.repartition(num_salts, *join_keys),
        salted_bands,
        join_keys,
        "inner",
        nulls_match=True,
    )

    slice_window = Window.partitionBy(*keys, SLICE).orderBy(value_col, "_source")
    return (
        joined_df.where(f"_source < {SLICE}")
        .withColumn(
            "_upto",
            F.min("_below").over(slice_window) + F.sum("count").over(slice_window),
        )
        .withColumn(
            "_copies", F.expr("least(_upto, _last) - greatest(_upto - count, _skipped)")
        )
        .where("_copies > 0")
        .select(*keys, SLICE, value_col, "_copies")
    )


def _middle_ranks(
    sliced_df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return the rank range (`_skipped`, `_last`] of the earlier values that each slice needs."""
    slice_sizes = sliced_df.groupBy(*keys, SLICE).agg(
        F.expr(f"min({position_col}) - 1 AS _earlier"), F.expr("count(*) AS _size")
    )
    return materialize(
        slice_sizes.withColumn(
            "_skipped", F.expr("greatest((_earlier - _size - 1) DIV 2, 0)")
        ).select(*keys, SLICE, "_skipped", F.expr("_earlier - _skipped AS _last"))
    )


def _candidate_bands(
    banded_df: DataFrame, rank_ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the bands covering each slice's middle ranks and the count of values `_below` each."""
    last_slices = rank_ranges.groupBy(*keys).agg(F.max(SLICE).alias("_end"))
    band_counts = banded_df.groupBy(*keys, "_band", "_source").agg(
        F.sum("count").alias("count")
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy("_source")
    prior_counts = (
        attach(band_counts, last_slices, keys, nulls_match=True)
        .withColumn("_held", F.sum("count").over(band_window))
        .withColumn("_until", F.coalesce(F.lead("_source").over(band_window), "_end"))
        .where("_source < _until")
        .select(
            *keys,
            "_band",
            "_held",
            F.expr(f"explode(sequence(_source + 1, _until)) {SLICE}"),
        )
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy("_band")
    band_offsets = prior_counts.withColumn(
        "_below", F.sum("_held").over(slice_window) - F.col("_held")
    )
    return attach(
        band_offsets, rank_ranges, [*keys, SLICE], "inner", nulls_match=True
    ).where("_below < _last AND _below + _held > _skipped")
