"""Classification metrics for fraud scores, by payment count and by amount.

A scored table has the columns `score` (non-null, in [0, 1]), `label` and
`transaction_amount`. A row is an alert if its score is at or above the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import (
    TOTAL_TYPE,
    fraud_amount,
    ratio_or_zero,
    rounded_quotient,
)
from tillwatch.functions.scores import log_loss
from tillwatch.functions.times import format_year_month, utc_month_end
from tillwatch.operators.ordered import add_global_running_aggregates, running_sum
from tillwatch.sources.scratch import materialize

THRESHOLDS = tuple(step / 20 for step in range(21))
ALERT_THRESHOLD = 0.05

METRICS_SCHEMA = """
    threshold double, recall double, precision double, tp bigint, fp bigint, tn bigint, fn bigint,
    total_workload bigint, saved_money bigint, defrauded_money bigint, saved_money_pct bigint
"""


def fraud_aggregates() -> list[Column]:
    """Return aggregate expressions for `scored_rows`, `frauds` and `fraud_amount`."""
    return [
        F.expr("count(*) AS scored_rows"),
        F.expr("count_if(label = 1) AS frauds"),
        fraud_amount().alias("fraud_amount"),
    ]


def compute_metrics_by_threshold(
    scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the confusion matrix, recall, precision, workload and rounded savings per threshold.

    A single scan bins rows by the highest threshold they meet; later steps use only the bin totals.
    """
    threshold_literals = [
        f"{float(threshold)!r}D" for threshold in sorted(set(thresholds), reverse=True)
    ]
    bin_expr = f"CASE {' '.join(f'WHEN score >= {literal} THEN {literal}' for literal in threshold_literals)} END"
    histogram = scored.groupBy(F.expr(bin_expr).alias("reached")).agg(
        *fraud_aggregates()
    )
    empty_bin = scored.sparkSession.sql("SELECT NULL, 0, 0, 0")
    counts = (
        histogram.union(empty_bin)
        .withColumn(
            "threshold", F.expr(f"explode(array({', '.join(threshold_literals)}))")
        )
        .withColumn("alerted", F.expr("int((reached >= threshold) IS TRUE)"))
        .groupBy("threshold")
        .agg(
            F.expr("sum(frauds * alerted) AS tp"),
            F.expr("sum((scored_rows - frauds) * alerted) AS fp"),
            F.expr("sum((scored_rows - frauds) * (1 - alerted)) AS tn"),
            F.expr("sum(frauds * (1 - alerted)) AS fn"),
            F.expr("sum(scored_rows * alerted) AS total_workload"),
            F.expr(
                "bigint(bround(sum(IF(alerted = 1, fraud_amount, 0)))) AS saved_money"
            ),
            F.expr("bigint(bround(sum(fraud_amount))) AS defrauded_money"),
        )
    )
    saved_pct = rounded_quotient(
        F.expr("100BD * saved_money"), F.col("defrauded_money")
    )
    return counts.select(
        "threshold",
        ratio_or_zero("tp", F.expr("tp + fn")).alias("recall"),
        ratio_or_zero("tp", "total_workload").alias("precision"),
        *counts.columns[1:],
        saved_pct.alias("saved_money_pct"),
    )


def compute_metrics_by_score(scored: DataFrame) -> DataFrame:
    """Compute workload, precision, recall and exact savings with each distinct score as threshold."""
    curve, _, fraud_count = _compute_cumulative_totals(scored)
    return curve.select(
        "threshold",
        "total_workload",
        "tp",
        F.expr("tp / total_workload AS precision"),
        ratio_or_zero("tp", F.lit(fraud_count)).alias("recall"),
        F.col("saved_amount").cast(TOTAL_TYPE),
    )


def compute_ranking_metrics(scored: DataFrame) -> DataFrame:
    """Return one row of exact ROC AUC and average precision, each null if a required class is absent."""
    curve, row_count, fraud_count = _compute_cumulative_totals(scored)
    non_fraud_count = row_count - fraud_count
    return curve.selectExpr(
        f"{row_count}L AS scored_rows",
        f"{fraud_count}L AS frauds",
        f"try_divide(sum((scored_rows - frauds) * (tp - frauds / 2)), {non_fraud_count * fraud_count}D) roc_auc",
        f"try_divide(sum(frauds * (tp / total_workload)), {fraud_count}) AS average_precision",
    )


def compute_metrics_by_segment(
    scored: DataFrame,
    segment_cols: Sequence[Column | str],
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute alert counts, recall, precision and saved and missed amounts per segment at `threshold`."""
    is_alert = F.col("score") >= threshold
    alert_count = F.count_if(is_alert)
    fraud_count = F.expr("count_if(label = 1)")
    true_positives = F.count_if(is_alert & F.expr("label = 1"))
    return scored.groupBy(*segment_cols).agg(
        F.count("*").alias("scored_rows"),
        fraud_count.alias("frauds"),
        alert_count.alias("alerts"),
        true_positives.alias("tp"),
        ratio_or_zero(true_positives, fraud_count).alias("recall"),
        ratio_or_zero(true_positives, alert_count).alias("precision"),
        fraud_amount(only=is_alert).alias("saved_amount"),
        fraud_amount(only=~is_alert).alias("missed_amount"),
    )


def compute_calibration_bins(
    scored: DataFrame, bins: int = 10, normalize: bool = True
) -> DataFrame:
    """Compute the mean score and observed fraud rate in equal-width bins.

    With `normalize`, scores are first min-max scaled to [0, 1]. Bins include their upper edge.
    """
    score = F.col("score")
    if normalize:
        min_score, max_score = scored.agg(F.min(score), F.max(score)).first()
        score = (
            F.lit(0.0)
            if min_score == max_score
            else (score - min_score) / (max_score - min_score)
        )
    return (
        scored.withColumn("score", score)
        .groupBy(F.expr(f"int(greatest(ceil({bins} * score) - 1, 0)) AS bin"))
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg("score").alias("mean_predicted"),
            F.avg("label").alias("fraud_share"),
        )
    )


def compute_log_loss_by_period(scored: DataFrame) -> DataFrame:
    """Compute mean log loss per month and for 'all' rows, including those with no `transaction_time`."""
    monthly_totals = scored.groupBy(
        utc_month_end("transaction_time").alias("month_end")
    ).agg(*fraud_aggregates(), F.sum(log_loss("score")).alias("loss"))
    return (
        monthly_totals.withColumn(
            "period", F.explode(F.array(F.lit("all"), format_year_month("month_end")))
        )
        .filter("period IS NOT NULL")
        .groupBy("period")
        .agg(
            F.sum("scored_rows").alias("scored_rows"),
            F.sum("frauds").alias("frauds"),
            F.expr("sum(loss) / sum(scored_rows) AS log_loss"),
        )
    )


def _compute_cumulative_totals(scored: DataFrame) -> tuple[DataFrame, int, int]:
    """Return (cumulative totals over descending distinct scores, row count, fraud count)."""
    totals_by_score = materialize(
        scored.groupBy(F.abs("score").alias("threshold")).agg(*fraud_aggregates())
    )
    row_count, fraud_count = totals_by_score.agg(
        F.sum("scored_rows"), F.sum("frauds")
    ).first()
    curve = add_global_running_aggregates(
        totals_by_score.withColumn("_descending", -F.col("threshold")),
        ["_descending"],
        total_workload=running_sum("scored_rows"),
        tp=running_sum("frauds"),
        saved_amount=running_sum("fraud_amount"),
    )
    return curve, row_count or 0, fraud_count or 0
