"""Single-pass approximate aggregations using fixed-size sketches to avoid shuffling every row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.codes import fill_missing_category
from tillwatch.functions.times import format_year_month, utc_month_end
from tillwatch.sources.schemas import AMOUNT

KEY_COLUMNS = {"account": "account_number", "merchant": "merchant_id"}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_SHARE = 0.002

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_REGISTER_BITS = 15
# KLL sketches of this size keep the quantile rank error within 0.04%.
_QUANTILE_SKETCH_SIZE = 8192
# Number of tasks that partially merge the top-k sketches before the final single-task merge.
_MERGE_TASKS = 256


def estimate_active_keys(payments: DataFrame) -> DataFrame:
    """Count payments and estimate distinct accounts and merchants per industry and month.

    The 'all' period merges the monthly sketches, so an ID active in several months counts once.
    """
    # Hash the IDs first, because the HLL sketch ignores empty strings.
    sketches = [
        F.expr(
            f"hll_sketch_agg(nvl2({key}, xxhash64({key}), NULL), {_REGISTER_BITS}) AS {key_type}"
        )
        for key_type, key in KEY_COLUMNS.items()
    ]
    return (
        payments.filter("transaction_time IS NOT NULL")
        .groupBy(
            fill_missing_category("mcc_industry"),
            utc_month_end("transaction_time").alias("month_end"),
        )
        .agg(F.count("*").alias("payments"), *sketches)
        .withColumn(
            "period", F.explode(F.array(F.lit("all"), format_year_month("month_end")))
        )
        .groupBy("mcc_industry", "period")
        .agg(
            F.sum("payments").alias("payments"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(k)).alias(f"{k}s")
                for k in KEY_COLUMNS
            ),
        )
    )


def estimate_amount_quantiles(
    labelled: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate amount quantiles per industry and label. Each estimate is an observed amount."""
    cents = F.expr("bigint(transaction_amount * 100)")
    sketches = labelled.groupBy(fill_missing_category("mcc_industry"), "label").agg(
        F.count("*").alias("payments"),
        F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = {
        name: F.expr(f"kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01").cast(
            AMOUNT
        )
        for name, rank in quantiles.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def find_heavy_hitters(
    payments: DataFrame, min_share: float = HEAVY_SHARE
) -> DataFrame:
    """Find all accounts and merchants with at least `min_share` of all payments.

    Keys with less than half of `min_share` are never returned. The count error is below a fifth
    of `min_share`, so a cutoff at three quarters of it satisfies both guarantees.
    """
    max_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    stack_args = ", ".join(
        f"'{key_type}', {column}" for key_type, column in KEY_COLUMNS.items()
    )
    merged_sketches = (
        payments.selectExpr(
            f"spark_partition_id() % {_MERGE_TASKS} AS part",
            f"stack({len(KEY_COLUMNS)}, {stack_args}) AS (key_type, key_value)",
        )
        .groupBy("key_type", "part")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"approx_top_k_accumulate(key_value, {max_tracked}) top"),
        )
        .groupBy("key_type")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"approx_top_k_combine(top, {max_tracked}) AS top"),
        )
    )
    return (
        merged_sketches.selectExpr(
            "key_type", "n", f"inline(approx_top_k_estimate(top, {top_k}))"
        )
        .filter(f"item IS NOT NULL AND count >= {0.75 * min_share}D * n")
        .selectExpr("key_type", "item AS key_value", "count AS payments")
    )
