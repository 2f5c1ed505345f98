"""Detect suspicious merchants and outlier amounts in labelled payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.features.accounts import (
    build_account_histories,
    add_earlier_amount_stats,
    flatten_histories,
)
from tillwatch.functions.money import fraud_amount
from tillwatch.functions.times import MICROS_PER_DAY
from tillwatch.operators.joins import attach


def build_merchant_watch_list(
    labelled: DataFrame, top_n: int = 100, min_payments: int = 20
) -> DataFrame:
    """Return the `top_n` merchants by fraud rate, among those with at least `min_payments`."""
    sort_order = [F.desc("merchant_risk_score"), F.desc("frauds"), F.asc("merchant_id")]
    top_merchants = (
        labelled.filter("merchant_id IS NOT NULL")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum("label").alias("frauds"),
            F.expr(
                "count(DISTINCT IF(label = 1, account_number, NULL)) AS defrauded_accounts"
            ),
            fraud_amount().alias("fraud_amount"),
            F.avg("label").alias("merchant_risk_score"),
        )
        .filter(f"payments >= {min_payments} AND frauds > 0")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_merchants.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("risk_rank"), "*"
    )


def find_amount_outliers(
    payments: DataFrame, z_threshold: float = 3.0, min_history: int = 10
) -> DataFrame:
    """Find payments over `z_threshold` standard deviations above their account's prior mean."""
    with_stats = flatten_histories(
        add_earlier_amount_stats(build_account_histories(payments))
    )
    return with_stats.filter(
        f"earlier_payments >= {min_history} AND above_earlier_mean > {z_threshold}D * earlier_std"
    )


def find_compromise_points(
    labelled: DataFrame, lookback_days: int = 30, min_victims: int = 2
) -> DataFrame:
    """Find merchants where several accounts paid within `lookback_days` before their first fraud."""
    payments = labelled.dropna(
        subset=["account_number", "merchant_id", "transaction_time"]
    )
    payments = payments.withColumn("paid", F.unix_micros("transaction_time"))
    first_frauds = (
        payments.filter("reported_time IS NOT NULL")
        .groupBy("account_number")
        .agg(F.min("paid").alias("first_fraud"))
    )
    return (
        attach(payments, first_frauds, ["account_number"])
        .groupBy("merchant_id", "account_number")
        .agg(
            F.expr(
                f"bool_or(first_fraud - paid BETWEEN 1 AND {lookback_days * MICROS_PER_DAY}) AS victim"
            )
        )
        .groupBy("merchant_id")
        .agg(F.count_if("victim").alias("victims"), F.count("*").alias("accounts"))
        .filter(f"victims >= {min_victims}")
        .withColumn("victim_share", F.expr("victims / accounts"))
    )
