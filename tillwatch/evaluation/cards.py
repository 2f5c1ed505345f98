"""Card-level alert evaluation: defrauded accounts detected, time to detection and amount saved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.evaluation.metrics import ALERT_THRESHOLD
from tillwatch.functions.money import fraud_amount, total_amount
from tillwatch.functions.times import hours_between
from tillwatch.operators.joins import attach
from tillwatch.sources.schemas import PAYMENT_ORDER
from tillwatch.sources.scratch import materialize


def compute_card_outcomes(
    labelled: DataFrame, scores: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row per account with an alert or fraud, as 'caught', 'missed' or 'false_alarm'.

    A payment is an alert if any score for its `event_id` is in [`threshold`, 1]. A card is blocked
    at its first true positive, which prevents that fraud and all later ones. The block point is a
    per-account min aggregate, so it needs no sort and no skew handling for high-volume accounts.
    """
    alerts = scores.filter(
        F.col("score").between(threshold, 1.0) & F.isnotnull("event_id")
    )
    payments = labelled.select(
        "account_number", *PAYMENT_ORDER, "transaction_amount", "label"
    )
    alert_flags = alerts.selectExpr("event_id", "true AS is_alert").distinct()
    events = materialize(
        attach(payments, alert_flags, ["event_id"]).filter("is_alert OR label = 1")
    )

    sort_key = F.struct(*PAYMENT_ORDER)
    true_positives = events.filter("is_alert AND label = 1")
    block_points = true_positives.groupBy("account_number").agg(
        F.min(sort_key).alias("block")
    )
    is_blocked = (sort_key >= F.col("block")).eqNullSafe(True)
    blocked_time = F.min("block.transaction_time")
    first_fraud_time = F.expr("min(transaction_time) FILTER (WHERE label = 1)")
    outcome = (
        F.when(blocked_time.isNotNull(), "caught")
        .when(first_fraud_time.isNull(), "false_alarm")
        .otherwise("missed")
    )
    return (
        attach(events, block_points, ["account_number"])
        .groupBy("account_number")
        .agg(
            F.count("is_alert").alias("alerts"),
            F.expr("count_if(label = 1) AS frauds"),
            outcome.alias("outcome"),
            blocked_time.alias("blocked_time"),
            hours_between(first_fraud_time, blocked_time).alias("hours_to_detect"),
            fraud_amount(only=is_blocked).alias("saved_amount"),
            fraud_amount(only=~is_blocked).alias("lost_amount"),
        )
    )


def aggregate_by_outcome(card_outcomes: DataFrame) -> DataFrame:
    """Aggregate `compute_card_outcomes` by outcome: accounts, mean hours to detection and amounts."""
    return card_outcomes.groupBy("outcome").agg(
        F.count("*").alias("accounts"),
        F.avg("hours_to_detect").alias("mean_hours_to_detect"),
        *(total_amount(name).alias(name) for name in ("saved_amount", "lost_amount")),
    )
