"""Trailing N-day sums per group, computed in time linear in the row count."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS_PER_DAY
from tillwatch.operators.joins import attach
from tillwatch.operators.ordered import OrderedGroups, range_partition_into_slices
from tillwatch.sources.scratch import materialize

_TIME_OF_DAY_SLICE = "_clock_slice"


def trailing_totals(
    groups: OrderedGroups, value_cols: Sequence[str], window_days: Sequence[int]
) -> OrderedGroups:
    """Add a trailing sum `{value_col}_{days}d` for each value column and window length.

    The sum covers the current row and the preceding rows that are less than `days` days older. The
    groups' first order column must be a timestamp in microseconds, and the value columns must be
    exact numeric types without nulls.
    """
    if not window_days or min(window_days) < 1:
        raise ValueError(
            f"Spans must be whole numbers of days from 1 up, not {list(window_days)}."
        )
    return groups.each(
        lambda df: _totals_within_groups(
            df, groups.keys, groups.order, value_cols, window_days
        ),
        lambda df: _totals_by_time_of_day(df, groups, value_cols, window_days),
    )


def _totals_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    window_days: Sequence[int],
) -> DataFrame:
    """Compute trailing sums as the cumulative sum minus the sum of rows older than the window.

    A window frame cannot combine a range-based start with a row-based end, and Spark recomputes a
    sliding frame for every row.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sums = {
        f"{value_col}_so_far": F.sum(value_col).over(cumulative_window)
        for value_col in value_cols
    }
    time_window = group_window.orderBy(order_by[0])
    totals = {}
    for days in window_days:
        expired_window = time_window.rangeBetween(
            Window.unboundedPreceding, -days * MICROS_PER_DAY
        )
        for value_col in value_cols:
            expired_sum = F.zeroifnull(F.sum(value_col).over(expired_window))
            totals[f"{value_col}_{days}d"] = F.col(f"{value_col}_so_far") - expired_sum
    return df.withColumns(cumulative_sums).withColumns(totals).drop(*cumulative_sums)


def _totals_by_time_of_day(
    df: DataFrame,
    groups: OrderedGroups,
    value_cols: Sequence[str],
    window_days: Sequence[int],
) -> DataFrame:
    """Compute trailing sums for oversized groups by slicing them by time of day.

    Both ends of a window then fall in the same slice, so every other slice contributes only whole
    days, which come from its daily totals.
    """
    keys, micros_col = groups.keys, groups.order[0]
    time_of_day = f"pmod({micros_col}, {MICROS_PER_DAY})"
    sliced_df = range_partition_into_slices(
        df,
        [*keys, F.expr(time_of_day), *groups.order],
        groups.slices,
        _TIME_OF_DAY_SLICE,
    ).withColumn("_day", F.expr(f"({micros_col} - {time_of_day}) DIV {MICROS_PER_DAY}"))
    slice_totals = _totals_within_groups(
        sliced_df, [*keys, _TIME_OF_DAY_SLICE], groups.order, value_cols, window_days
    )
    other_slice_totals = materialize(
        _totals_of_other_slices(sliced_df, keys, value_cols, window_days)
    )
    output_cols = [
        f"{value_col}_{days}d" for value_col, days in product(value_cols, window_days)
    ]
    return (
        attach(
            slice_totals,
            other_slice_totals,
            [*keys, _TIME_OF_DAY_SLICE, "_day"],
            nulls_match=True,
        )
        .withColumns(
            {name: F.expr(f"{name} + {name}_elsewhere") for name in output_cols}
        )
        .drop(
            _TIME_OF_DAY_SLICE, "_day", *(f"{name}_elsewhere" for name in output_cols)
        )
    )


def _totals_of_other_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    window_days: Sequence[int],
) -> DataFrame:
    """Sum the other slices' contributions to a window that ends in a given slice on a given day.

    A slice earlier in the day contributes that day and the previous `days - 1` days. A later slice
    contributes the `days` days before that day.
    """
    daily_totals = sliced_df.groupBy(*keys, _TIME_OF_DAY_SLICE, "_day").agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    exploded_df = daily_totals.withColumn(
        "_age", F.expr(f"explode(sequence(0, {max(window_days)}))")
    )
    day_window = Window.partitionBy(*keys, "_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_window = day_window.orderBy(_TIME_OF_DAY_SLICE)
    later_window = day_window.orderBy(F.desc(_TIME_OF_DAY_SLICE))
    contribution_aggs, total_cols = [], []
    for value_col, days in product(value_cols, window_days):
        name = f"{value_col}_{days}d"
        contribution_aggs += [
            F.expr(
                f"sum({value_col}) FILTER (WHERE _age < {days}) AS {name}_if_earlier"
            ),
            F.expr(
                f"sum({value_col}) FILTER (WHERE _age BETWEEN 1 AND {days}) AS {name}_if_later"
            ),
        ]
        earlier_sum = F.zeroifnull(F.sum(f"{name}_if_earlier").over(earlier_window))
        later_sum = F.zeroifnull(F.sum(f"{name}_if_later").over(later_window))
        total_cols.append((earlier_sum + later_sum).alias(f"{name}_elsewhere"))
    return (
        exploded_df.groupBy(*keys, _TIME_OF_DAY_SLICE, F.expr("_day + _age AS _day"))
        .agg(*contribution_aggs)
        .select(*keys, _TIME_OF_DAY_SLICE, "_day", *total_cols)
    )
