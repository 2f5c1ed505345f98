"""Point-in-time recency, frequency and monetary features for each account's payments.

The `add_*` transforms take the result of `build_account_histories`, so chaining them needs only one
shuffle and one sort. They never use rows after the current payment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import total_amount
from tillwatch.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from tillwatch.operators.medians import group_medians, running_median
from tillwatch.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    position,
    running_sum,
)
from tillwatch.operators.trailing import trailing_totals

# Rolling window sizes, in days.
WINDOW_DAYS = (1, 7, 14, 20, 30)

AMOUNT_COLUMN = "transaction_amount"

AMOUNT_COLUMNS = (
    "mean_transaction_amount",
    "median_transaction_amount",
    "std_transaction_amount",
    "z_score_transaction_amount",
    "transaction_amount_delta",
)

GAP_COLUMNS = (
    "transaction_hours_diff",
    "mean_transaction_freq",
    "std_transaction_freq",
    "transaction_freq_delta",
    "z_score_transaction_freq",
)


def get_rolling_column_names(window_days: Sequence[int] = WINDOW_DAYS) -> list[str]:
    """Return the count and mean amount column names for each rolling window."""
    return [
        f"account_{name}_{days}d"
        for days in window_days
        for name in ("tx_count", "avg_amount")
    ]


def filter_dated_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null account number and transaction time."""
    return payments.filter(
        "account_number IS NOT NULL AND transaction_time IS NOT NULL"
    )


def filter_payments_with_amount(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null account number, transaction time and amount."""
    return filter_dated_payments(payments).filter("transaction_amount IS NOT NULL")


def build_account_histories(
    payments: DataFrame,
    sized_like: DataFrame | None = None,
    account_col: str = "account_number",
    time_col: str = "transaction_time",
    ids: Sequence[str] = ("event_id", "ingest_seq"),
) -> OrderedGroups:
    """Group payments by `account_col`, ordered by `time_col` and `ids`, which must break all ties.

    If `payments` is expensive to compute, pass a materialized copy of its rows as `sized_like`.
    """
    with_micros = payments.withColumn("_micros", F.unix_micros(time_col))
    keys = [account_col]
    order_cols = ["_micros", *ids]
    return OrderedGroups.of(
        with_micros, keys, order_cols, sized_like, costly=sized_like is not None
    )


def flatten_histories(histories: OrderedGroups) -> DataFrame:
    """Convert account histories back to a DataFrame of payments, including any added features."""
    return histories.rows().drop("_micros")


def rolling_features(window_days: Sequence[int]) -> dict[str, Column]:
    """Build the rolling feature columns from the `trailing_totals` of `_payments` and `_spent`."""
    features = {}
    for days in window_days:
        count_col, mean_col = get_rolling_column_names([days])
        features[count_col] = F.expr(f"_payments_{days}d")
        features[mean_col] = F.expr(f"double(_spent_{days}d) / _payments_{days}d")
    return features


def add_rolling_spend(
    histories: OrderedGroups,
    window_days: Sequence[int] = WINDOW_DAYS,
    amount_col: str = AMOUNT_COLUMN,
) -> OrderedGroups:
    """Add the payment count and mean amount for each rolling window ending at the current payment.

    The lower bound of each window is exclusive.
    """
    measures = {"_payments": F.lit(1), "_spent": F.col(amount_col)}
    totals = trailing_totals(
        histories.with_columns(**measures), list(measures), window_days
    )
    temp_cols = [f"{measure}_{days}d" for measure in measures for days in window_days]
    return totals.with_columns(**rolling_features(window_days)).drop(
        *measures, *temp_cols
    )


def add_amount_stats(
    histories: OrderedGroups, amount_col: str = AMOUNT_COLUMN
) -> OrderedGroups:
    """Add the amount's running mean, exact median, standard deviation, delta and z-score."""
    moments = _add_amount_deviation(histories, amount_col).running(
        _squares=running_sum(_welford_increment("_n"))
    )
    std = "sqrt(_squares / nullif(_n - 1, 0))"
    stats = moments.with_columns(
        mean_transaction_amount=F.expr("double(_sum) / _n"),
        std_transaction_amount=F.expr(std),
        z_score_transaction_amount=F.expr(f"try_divide(_delta, {std})"),
        transaction_amount_delta=F.col("_delta"),
    ).drop("_sum", "_delta", "_squares")
    return running_median(stats, amount_col, "_n", "median_transaction_amount").drop(
        "_n"
    )


def add_earlier_amount_stats(histories: OrderedGroups) -> OrderedGroups:
    """Add the count, mean and standard deviation of prior amounts, and the delta from that mean."""
    sum_of_squares = running_sum(_welford_increment("_n")).before_this_row()
    moments = _add_amount_deviation(histories).running(_squares=sum_of_squares)
    return moments.with_columns(
        earlier_payments=F.expr("_n - 1"),
        earlier_mean=F.expr("try_divide(double(_sum - transaction_amount), _n - 1)"),
        earlier_std=F.expr("sqrt(try_divide(_squares, _n - 2))"),
        above_earlier_mean=F.expr("try_divide(_delta * _n, _n - 1)"),
    ).drop("_n", "_sum", "_delta", "_squares")


def add_median_estimate(histories: OrderedGroups) -> OrderedGroups:
    """Add `history_size` and `median_estimate`, the exact running median of the amounts."""
    numbered = histories.running(history_size=position())
    return running_median(numbered, AMOUNT_COLUMN, "history_size", "median_estimate")


def add_gap_stats(histories: OrderedGroups) -> OrderedGroups:
    """Add the gap in hours since the previous payment, and running statistics of those gaps."""
    with_gaps = histories.running(
        _n=position(),
        _first=running_min("_micros"),
        _previous=running_max("_micros").before_this_row(),
    ).with_columns(
        _gaps=F.expr("nullif(_n - 1, 0)"),
        _gap=F.expr("_micros - _previous"),
        _elapsed=F.expr("_micros - _first"),
    )
    # Subtract integer microseconds before dividing, so equal gaps have a deviation of exactly 0.
    moments = with_gaps.with_columns(
        _delta=F.expr(
            f"(_gap - _elapsed DIV _gaps - _elapsed % _gaps / _gaps) / {MICROS_PER_HOUR}"
        )
    ).running(_squares=running_sum(_welford_increment("_gaps")))
    std = "sqrt(_squares / nullif(_gaps - 1, 0))"
    return moments.with_columns(
        transaction_hours_diff=F.expr(f"_gap / {MICROS_PER_HOUR}"),
        mean_transaction_freq=F.expr(f"_elapsed / _gaps / {MICROS_PER_HOUR}"),
        std_transaction_freq=F.expr(std),
        transaction_freq_delta=F.col("_delta"),
        z_score_transaction_freq=F.expr(f"try_divide(_delta, {std})"),
    ).drop(
        "_n", "_first", "_previous", "_gaps", "_gap", "_elapsed", "_delta", "_squares"
    )


def build_account_profiles(
    payments: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Return each account's recency, frequency and spend as of the latest payment in the data."""
    valid_payments = filter_payments_with_amount(payments)
    as_of_micros = (
        valid_payments.selectExpr("unix_micros(max(transaction_time))").first()[0] or 0
    )
    window_aggs = []
    for days in window_days:
        count_col, mean_col = get_rolling_column_names([days])
        in_window = (
            f"unix_micros(transaction_time) > {as_of_micros - days * MICROS_PER_DAY}"
        )
        window_sum = f"sum(transaction_amount) FILTER (WHERE {in_window})"
        window_aggs += [
            F.expr(f"count_if({in_window}) AS {count_col}"),
            F.expr(
                f"try_divide(double({window_sum}), count_if({in_window})) AS {mean_col}"
            ),
        ]
    totals = valid_payments.groupBy("account_number").agg(
        F.max("transaction_time").alias("last_time"),
        F.count("*").alias("payments"),
        total_amount().alias("total_amount"),
        *window_aggs,
    )
    medians = group_medians(
        valid_payments, ["account_number"], "transaction_amount", "median_amount"
    )
    return totals.join(medians, "account_number").selectExpr(
        "account_number",
        "last_time",
        f"({as_of_micros} - unix_micros(last_time)) / {MICROS_PER_HOUR} AS recency_hours",
        "payments",
        "total_amount",
        "median_amount",
        *get_rolling_column_names(window_days),
    )


def _add_amount_deviation(
    histories: OrderedGroups, amount_col: str = AMOUNT_COLUMN
) -> OrderedGroups:
    """Add the running count `_n`, running `_sum` and `_delta`, the amount minus the running mean.

    The subtraction uses decimal arithmetic, so equal amounts have a deviation of exactly 0.
    """
    sums = histories.running(_n=position(), _sum=running_sum(amount_col))
    return sums.with_columns(_delta=F.expr(f"double(`{amount_col}` * _n - _sum) / _n"))


def _welford_increment(count_col: str) -> Column:
    """Return Welford's sum-of-squares increment, given the deviation `_delta` from the new mean.

    The increments are non-negative, so their running sum avoids catastrophic cancellation.
    """
    return F.expr(f"_delta * _delta * {count_col} / nullif({count_col} - 1, 0)")
