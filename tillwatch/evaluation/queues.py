"""Build monthly review queues from a scored table with a unique `score_id`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.evaluation.capacity import MONTHLY_CASES
from tillwatch.functions.money import fraud_amount
from tillwatch.functions.times import utc_month_end
from tillwatch.operators.ranking import first_per_group, top_per_group


def build_review_queue(scored: DataFrame, cases: int = MONTHLY_CASES) -> DataFrame:
    """Return each month's top `cases` payments by score, deduplicated on `event_id`."""
    monthly_scores = scored.withColumn("month_end", utc_month_end("transaction_time"))
    deduplicated = first_per_group(
        monthly_scores, ["month_end", "event_id"], [F.desc("score"), "score_id"]
    )
    return top_per_group(
        deduplicated, ["month_end"], "score", "score_id", cases, "queue_position"
    ).select(
        "month_end",
        "queue_position",
        "score_id",
        "event_id",
        "transaction_amount",
        "score",
    )


def compute_savings_by_ranking(
    scored: DataFrame, cases: int = MONTHLY_CASES
) -> DataFrame:
    """Compute monthly fraud caught by reviewing the top `cases` rows by 'score' and by 'expected_loss'."""
    monthly_scores = scored.withColumn("month_end", utc_month_end("transaction_time"))
    candidates = monthly_scores.withColumn(
        "expected_loss", F.expr("score * double(transaction_amount)")
    )
    unpivoted = candidates.unpivot(
        ["month_end", "score_id", "label", "transaction_amount"],
        ["score", "expected_loss"],
        "ranking",
        "priority",
    )
    savings = (
        top_per_group(
            unpivoted, ["month_end", "ranking"], "priority", "score_id", cases, "place"
        )
        .groupBy("month_end", "ranking")
        .agg(
            F.count("*").alias("alerts"),
            F.sum("label").alias("tp"),
            fraud_amount().alias("saved_amount"),
        )
    )
    fraud_totals = monthly_scores.groupBy("month_end").agg(
        fraud_amount().alias("defrauded_amount")
    )
    return savings.join(fraud_totals, "month_end")
