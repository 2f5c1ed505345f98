"""Labelled payment trends by UTC calendar month, keyed by month-end date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import rounded_quotient, total_amount
from tillwatch.functions.times import utc_date, utc_month_end
from tillwatch.operators.joins import attach
from tillwatch.sources.scratch import materialize

DRIFT_COLUMNS = ("mcc", "merchant_country", "pos_entry_mode")
DELAY_HORIZONS = (1, 7, 30)


def volume_by_month(payments: DataFrame) -> DataFrame:
    """Return `transaction_count` for every month from the earliest payment to the latest."""
    return _fill_missing_months(
        payments.groupBy(_month()).agg(F.expr("count(*) transaction_count"))
    )


def fraud_by_month(labelled: DataFrame) -> DataFrame:
    """Aggregate frauds, defrauded accounts, first-time defrauded accounts and losses by month."""
    per_account = (
        labelled.filter("label = 1")
        .groupBy("account_number", _month())
        .agg(F.count("*").alias("frauds"), total_amount().alias("amount"))
        .withColumn(
            "first_month", F.min("month_end").over(Window.partitionBy("account_number"))
        )
    )
    return _fill_missing_months(
        per_account.groupBy("month_end").agg(
            F.sum("frauds").alias("frauds"),
            F.count("*").alias("defrauded_accounts"),
            F.expr("count_if(month_end = first_month) AS first_time_accounts"),
            total_amount("amount").alias("fraud_amount"),
        )
    )


def average_month(monthly_volume: DataFrame, monthly_fraud: DataFrame) -> DataFrame:
    """Average `volume_by_month` and `fraud_by_month` results into one row, rounded half to even."""
    source_columns = {
        "avg_transactions": "transaction_count",
        "avg_frauds": "frauds",
        "avg_fraud_amount": "fraud_amount",
    }
    return monthly_volume.unionByName(monthly_fraud, allowMissingColumns=True).agg(
        *(
            rounded_quotient(F.sum(col), F.count(col)).alias(name)
            for name, col in source_columns.items()
        )
    )


def delays_by_month(
    labelled: DataFrame, horizons: Sequence[int] = DELAY_HORIZONS
) -> DataFrame:
    """Compute reporting delay statistics and frauds reported within each horizon, by payment month.

    Delays are whole days, so the median stores one counter per distinct delay instead of every row.
    """
    delay = F.datediff(utc_date("reported_time"), utc_date("transaction_time"))
    return (
        labelled.withColumn("delay", delay)
        .filter("delay IS NOT NULL")
        .groupBy(_month())
        .agg(
            F.count("*").alias("frauds"),
            F.avg("delay").alias("mean_days"),
            F.median("delay").alias("median_days"),
            F.max("delay").alias("max_days"),
            *(
                F.expr(f"count_if(delay <= {days}) AS known_in_{days}d")
                for days in horizons
            ),
        )
    )


def drift_by_month(
    labelled: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute month-over-month distribution drift per column and label.

    `drift` is the total variation distance, from 0 (identical distributions) to 1 (disjoint).
    """
    group_keys = ["feature", "label", "month_end"]
    counts = (
        labelled.filter("transaction_time IS NOT NULL")
        .select("label", _month(), *columns)
        .unpivot(["label", "month_end"], list(columns), "feature", "value")
        .groupBy(*group_keys, "value")
        .count()
    )
    stack_expr = (
        "stack(2, month_end, count, 0L, last_day(add_months(month_end, 1)), 0L, count)"
    )
    paired_counts = materialize(
        counts.selectExpr(
            "feature", "label", "value", f"{stack_expr} AS (month_end, now, prior)"
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("prior").alias("prior"))
    )
    group_totals = (
        paired_counts.groupBy(*group_keys)
        .agg(F.sum("now").alias("payments"), F.sum("prior").alias("prior_payments"))
        .filter("payments > 0 AND prior_payments > 0")
    )
    return (
        attach(paired_counts, group_totals, group_keys, "inner")
        .groupBy(*group_keys, "payments")
        .agg(
            F.expr(
                "least(sum(abs(now / payments - prior / prior_payments)) / 2, 1D) AS drift"
            ),
            F.expr("count_if(prior = 0) AS new_values"),
        )
    )


def _month() -> Column:
    return utc_month_end("transaction_time").alias("month_end")


def _fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Add zero-filled rows for missing months to a DataFrame with one row per month.

    The months are collected into a map, because a calendar join would compute the input twice.
    """
    measures = monthly.columns[1:]
    month_map = monthly.agg(
        F.map_from_entries(
            F.collect_list(F.struct("month_end", F.struct(*measures)))
        ).alias("by"),
        F.expr(
            "sequence(trunc(min(month_end), 'MM'), max(month_end), INTERVAL 1 MONTH) AS starts"
        ),
    )
    return month_map.selectExpr("by", "explode(starts) AS start").selectExpr(
        "last_day(start) AS month_end",
        *(
            f"coalesce(by[last_day(start)].{measure}, 0) AS {measure}"
            for measure in measures
        ),
    )
