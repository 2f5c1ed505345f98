"""Stored reports and labels, updated as reports arrive weeks after their payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.cleaning.enrichment import add_labels, get_earliest_reports, label
from tillwatch.features.table import sample_weight
from tillwatch.operators.joins import attach
from tillwatch.sources.commit_table import CommitTable
from tillwatch.sources.schemas import PAYMENTS, REPORTS, extended
from tillwatch.sources.scratch import materialize

UNCHANGED = "unchanged"


class EarliestReports:
    """Table holding the earliest fraud report for each payment."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = CommitTable(spark, path, REPORTS, ["event_id"])

    def merge(self, reports: DataFrame) -> DataFrame:
        """Upsert reports idempotently.

        Returns one row per incoming event id with its number of `reports` and its `outcome`:
        'inserted', 'updated' (to an earlier time), or 'unchanged'.
        """
        incoming = (
            reports.dropna(subset=REPORTS.names)
            .groupBy("event_id")
            .agg(
                F.min("reported_time").alias("reported_time"),
                F.count("*").alias("reports"),
            )
        )
        existing = self._table.matching(incoming, ["event_id"]).toDF("was", "event_id")
        outcome = (
            F.when(F.isnull("was"), "inserted")
            .when(F.expr("reported_time < was"), "updated")
            .otherwise(UNCHANGED)
        )
        joined = incoming.join(existing, "event_id", "left")
        outcomes = materialize(joined.withColumn("outcome", outcome))
        commit_label = f"load-{len(self._table.labels()) + 1}"
        self._table.commit(commit_label, outcomes.filter(F.col("outcome") != UNCHANGED))
        return outcomes.select("event_id", "reports", "outcome")

    def read(self) -> DataFrame:
        return self._table.read()


class LabelledPayments:
    """Table of payments with their current `reported_time`, `label` and `sample_weight`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = extended(
            PAYMENTS, "reported_time timestamp, label int, sample_weight bigint"
        )
        self._table = CommitTable(spark, path, schema, ["ingest_seq"])
        self._reports = CommitTable(spark, f"{path}/reports", REPORTS)

    def add_payments(self, delivery: str, payments: DataFrame) -> None:
        """Store payments, labelled as genuine unless a fraud report has already arrived."""
        known_reports = self._reports.matching(payments, ["event_id"])
        self._table.commit(
            f"payments-{delivery}", _relabel(add_labels(payments, known_reports))
        )

    def merge_reports(self, delivery: str, reports: DataFrame) -> None:
        """Merge reports, rewriting only payments that get their first report or an earlier one."""
        if self._table.has(f"reports-{delivery}"):
            return
        self._reports.commit(delivery, get_earliest_reports(reports))
        incoming = self._reports.rows_of(delivery).withColumnRenamed(
            "reported_time", "offered"
        )
        updates = (
            attach(self._table.matching(incoming, ["event_id"]), incoming, ["event_id"])
            .filter("reported_time IS NULL OR offered < reported_time")
            .withColumn("reported_time", F.col("offered"))
        )
        self._table.commit(f"reports-{delivery}", _relabel(updates))

    def read(self) -> DataFrame:
        return self._table.read()


def _relabel(payments: DataFrame) -> DataFrame:
    return payments.withColumn("label", label()).withColumn(
        "sample_weight", sample_weight()
    )
