"""Alert threshold selection based on the review team's capacity."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.evaluation.metrics import fraud_aggregates
from tillwatch.functions.money import TOTAL_TYPE
from tillwatch.functions.scores import grid_step
from tillwatch.functions.times import utc_month_end
from tillwatch.operators.joins import attach
from tillwatch.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Baseline monthly review capacity and the payment volume it corresponds to.
MONTHLY_CASES = 400
MONTHLY_PAYMENTS = 8976

# Candidate thresholds are the multiples of 1 / GRID_STEPS in [0, 0.5].
GRID_STEPS = 1000

_CUTOFF_ACCURACY = 10_000


def scaled_capacity(row_count_expr: str = "scored_rows") -> Column:
    """Return a review capacity proportional to `row_count_expr`, rounded up."""
    return F.expr(
        f"({MONTHLY_CASES} * {row_count_expr} + {MONTHLY_PAYMENTS - 1}) DIV {MONTHLY_PAYMENTS}"
    )


def fixed_capacity(cases: int = MONTHLY_CASES) -> Column:
    """Return a constant review capacity of `cases` alerts, regardless of volume."""
    return F.lit(cases).cast("long")


def find_capacity_thresholds(
    scored: DataFrame, capacities: Mapping[str, Column], steps: int = GRID_STEPS
) -> DataFrame:
    """Find the lowest threshold that keeps `alerts` within each named capacity.

    If alerts at 0.5 already meet or exceed capacity, `over_capacity` is true and `threshold` is null.
    """
    empty_bin = scored.sparkSession.sql("SELECT 0, 0")
    histogram = (
        scored.groupBy(_capped_grid_step(steps))
        .agg(F.count("*").alias("at_step"))
        .union(empty_bin)
    )
    return _find_lowest_thresholds(histogram, [], capacities, steps).drop("lowest_step")


def flag_alerts(
    scored: DataFrame, capacity: Column | None = None, steps: int = GRID_STEPS
) -> DataFrame:
    """Add `threshold` and `predicted_class` for the given `capacity` (default: scaled capacity).

    If alerts at 0.5 already meet or exceed capacity, both columns are null and a warning is logged.
    """
    capacity = scaled_capacity() if capacity is None else capacity
    threshold_row = find_capacity_thresholds(
        scored, {"chosen": capacity}, steps
    ).first()
    if threshold_row.over_capacity:
        logger.warning(
            "Threshold 0.5 already fills the review capacity of %d among %d scored payments, "
            "so no threshold is chosen and no payment is flagged.",
            threshold_row.capacity,
            threshold_row.scored_rows,
        )
    threshold = F.lit(threshold_row.threshold).cast("double")
    is_alert = F.col("score") >= threshold
    return scored.withColumns(
        {"threshold": threshold, "predicted_class": is_alert.cast("int")}
    )


def backtest_monthly_thresholds(
    scored: DataFrame, steps: int = GRID_STEPS
) -> DataFrame:
    """Compute each month's alert metrics using the threshold selected on the previous month."""
    month_end = utc_month_end("transaction_time").alias("month_end")
    histogram = materialize(
        scored.groupBy(month_end, _capped_grid_step(steps))
        .agg(*fraud_aggregates())
        .withColumnRenamed("scored_rows", "at_step")
    )
    previous_month_thresholds = _find_lowest_thresholds(
        histogram, ["month_end"], {"scaled": scaled_capacity()}, steps
    ).selectExpr(
        "last_day(add_months(month_end, 1)) AS month_end", "threshold", "lowest_step"
    )

    def sum_over_alerts(column: str) -> Column:
        return F.expr(f"sum({column} * int(step >= lowest_step))")

    capacity = scaled_capacity("sum(at_step)")
    return (
        attach(histogram, previous_month_thresholds, ["month_end"])
        .groupBy("month_end")
        .agg(
            F.sum("at_step").alias("scored_rows"),
            F.sum("frauds").alias("frauds"),
            capacity.alias("capacity"),
            F.max("threshold").alias("threshold"),
            sum_over_alerts("at_step").alias("alerts"),
            sum_over_alerts("frauds").alias("tp"),
            sum_over_alerts("fraud_amount").cast(TOTAL_TYPE).alias("saved_amount"),
            (sum_over_alerts("at_step") <= capacity).alias("within_capacity"),
        )
    )


def estimate_monthly_cutoffs(scored: DataFrame) -> DataFrame:
    """Estimate the monthly score cutoff for the scaled capacity, with at most 0.01% rank error."""
    review_rate = MONTHLY_CASES / MONTHLY_PAYMENTS
    return scored.groupBy(utc_month_end("transaction_time").alias("month_end")).agg(
        F.count("*").alias("scored_rows"),
        scaled_capacity("count(*)").alias("capacity"),
        F.abs(
            F.percentile_approx(-F.col("score"), review_rate, _CUTOFF_ACCURACY)
        ).alias("cutoff"),
    )


def _capped_grid_step(steps: int) -> Column:
    return F.least(grid_step("score", steps), F.lit(steps // 2)).alias("step")


def _find_lowest_thresholds(
    histogram: DataFrame,
    keys: Sequence[str],
    capacities: Mapping[str, Column],
    steps: int,
) -> DataFrame:
    """Select thresholds from a histogram of `at_step` counts, with a few hundred bins per group."""
    group_cols = [*keys, "capacity_rule"]
    group_window = Window.partitionBy(*group_cols)
    rule = F.col("capacity_rule")
    capacity = F.coalesce(
        *(F.when(rule == name, cases) for name, cases in capacities.items())
    )
    return (
        histogram.withColumn("capacity_rule", F.explode(F.lit(list(capacities))))
        .withColumn(
            "reaching", F.sum("at_step").over(group_window.orderBy(F.desc("step")))
        )
        .withColumn("scored_rows", F.sum("at_step").over(group_window))
        .withColumn("capacity", capacity)
        .groupBy(*group_cols, "scored_rows", "capacity")
        .agg(
            F.expr(
                f"sum(IF(step = {steps // 2}, at_step, 0)) >= capacity AS over_capacity"
            ),
            F.expr("max(IF(reaching > capacity, step + 1, 0)) AS step"),
            F.expr("max(IF(reaching > capacity, 0, reaching)) AS alerts"),
        )
        .selectExpr(
            *group_cols,
            "scored_rows",
            "capacity",
            "over_capacity",
            "IF(over_capacity, NULL, step) AS lowest_step",
            f"IF(over_capacity, NULL, step / {steps}) AS threshold",
            "IF(over_capacity, NULL, alerts) AS alerts",
        )
    )
