"""Streaming alert queue for analyst review of high-scoring payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.evaluation.capacity import MONTHLY_CASES
from tillwatch.evaluation.metrics import ALERT_THRESHOLD
from tillwatch.functions.times import utc_month_end
from tillwatch.operators.joins import attach
from tillwatch.operators.ordered import OrderedGroups, position
from tillwatch.sources.commit_table import CommitTable
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.base import MergingStream

_MONTH = ["month_end"]
_COUNTER_SCHEMA = "month_end date, used bigint, last_score_id bigint"


class ReviewQueue(MergingStream):
    """Emits at most one alert per payment from a stream of scores ordered by `score_id`.

    Alerts are numbered within each payment month. The first `cases` get status 'review' and the
    rest 'overflow'. Existing alerts are never updated or re-read: streaming state holds each
    payment's first score at or above `threshold`, and a counter table holds one row per month.
    """

    schema = """
        score_id bigint, event_id string, score double, month_end date, alert_no bigint,
        status string
    """
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        threshold: float = ALERT_THRESHOLD,
        cases: int = MONTHLY_CASES,
    ) -> None:
        super().__init__(spark, directory)
        self._threshold = threshold
        self._cases = cases
        self._counters = CommitTable(
            spark, f"{directory}/counters", _COUNTER_SCHEMA, _MONTH
        )

    def transform(self, scores: DataFrame) -> DataFrame:
        month = utc_month_end("transaction_time").alias("month_end")
        return (
            scores.filter(F.col("score").between(self._threshold, 1.0))
            .select("score_id", "event_id", "score", month)
            .dropna()
            .groupBy("event_id")
            .agg(F.min(F.struct("score_id", "score", "month_end")).alias("first"))
            .select("event_id", "first.*")
        )

    def merge(self, commit_label: str, batch: DataFrame) -> None:
        first_scores = materialize(batch)
        counters = materialize(
            self._counters.matching(first_scores, _MONTH, before=commit_label)
        )
        new_scores = (
            attach(first_scores, counters, _MONTH)
            .filter("last_score_id IS NULL OR score_id > last_score_id")
            .fillna({"used": 0})
        )
        updated_counters = new_scores.groupBy(*_MONTH).agg(
            F.expr("max(used) + count(*) AS used"),
            F.max("score_id").alias("last_score_id"),
        )
        self._counters.commit(commit_label, updated_counters)
        alerts = (
            OrderedGroups.of(new_scores, _MONTH, ["score_id"], sized_like=first_scores)
            .running(place=position())
            .rows()
            .withColumn("alert_no", F.expr("used + place"))
            .withColumn(
                "status", F.expr(f"IF(alert_no <= {self._cases}, 'review', 'overflow')")
            )
        )
        self.table.commit(commit_label, alerts)
