"""Streams that join fraud reports to payments, regardless of which arrives first."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.features.merchants import KNOWN_FRAUDS_COLUMN
from tillwatch.functions.times import hours_between
from tillwatch.operators.joins import join_selective_lookup
from tillwatch.sources.commit_table import CommitTable
from tillwatch.sources.filesystem import list_names
from tillwatch.sources.schemas import PAYMENT_ORDER, PAYMENTS, REPORTS
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.base import MergingStream

_COUNTS = (KNOWN_FRAUDS_COLUMN, "merchant_transaction_count")


class _PaymentReportJoinStream(MergingStream):
    """Store payments and deduplicated reports in two tables and join them per micro-batch.

    A report can arrive at any time, so payments can never be evicted. A stream-stream join would
    keep every payment in the state store, even though very few are ever reported.
    """

    payment_columns: ClassVar[tuple[str, ...]]
    report_columns: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        if list_names(spark, f"{folder}/checkpoint/state", "*"):
            raise ValueError(
                f"{folder} keeps its history as join state. Backfill a new folder."
            )
        payment_schema = StructType([PAYMENTS[name] for name in self.payment_columns])
        report_schema = StructType([REPORTS[name] for name in self.report_columns])
        self._payments = CommitTable(spark, f"{folder}/payments", payment_schema)
        self._reports = CommitTable(spark, f"{folder}/reports", report_schema)

    def transform(self, payments: DataFrame, reports: DataFrame) -> DataFrame:
        """Union payments and reports; report rows have a non-null `reported_time`."""
        valid_reports = reports.select(*REPORTS.names).dropna()
        return payments.select(*self.payment_columns).unionByName(
            valid_reports, allowMissingColumns=True
        )

    def _new_matches(self, label: str, batch_df: DataFrame) -> DataFrame:
        """Store the batch and return the newly matched payment-report pairs."""
        self._payments.commit(label, batch_df.filter("reported_time IS NULL"))
        if not self._reports.has(label):
            reports = batch_df.filter("reported_time IS NOT NULL").select(
                *self.report_columns
            )
            unseen_reports = self._reports.lacking(
                reports.distinct(), self.report_columns
            )
            self._reports.commit(label, unseen_reports)
        matches = _join_reports(self._payments.rows_of(label), self._reports.read())
        new_reports = self._reports.rows_of(label)
        if new_reports.isEmpty():
            return matches
        return matches.union(
            _join_reports(self._payments.read(before=label), new_reports)
        )


class ConfirmedFrauds(_PaymentReportJoinStream):
    """Emit one row per payment and distinct matching report, with the reporting delay in hours."""

    schema = """
        ingest_seq bigint, reported_time timestamp, event_id string, account_number string,
        merchant_id string, transaction_amount decimal(18,2), delay_hours double
    """
    payment_columns = (
        *PAYMENT_ORDER,
        "account_number",
        "merchant_id",
        "transaction_amount",
    )
    report_columns = tuple(REPORTS.names)

    def merge(self, label: str, batch_df: DataFrame) -> None:
        delay = hours_between("transaction_time", "reported_time")
        self.table.commit(
            label, self._new_matches(label, batch_df).withColumn("delay_hours", delay)
        )


class MerchantRisk(_PaymentReportJoinStream):
    """Incrementally update each merchant's payment count, fraud count and fraud rate."""

    schema = f"""
        merchant_id string, {KNOWN_FRAUDS_COLUMN} bigint, merchant_transaction_count bigint,
        merchant_risk_score double
    """
    key = ("merchant_id",)
    payment_columns = ("event_id", "merchant_id")
    report_columns = ("event_id",)

    def transform(self, payments: DataFrame, reports: DataFrame) -> DataFrame:
        return super().transform(payments.filter("merchant_id IS NOT NULL"), reports)

    def merge(self, label: str, batch_df: DataFrame) -> None:
        def sum_by_merchant(counts: DataFrame) -> DataFrame:
            return counts.groupBy("merchant_id").agg(
                *(F.sum(name).alias(name) for name in _COUNTS)
            )

        frauds = self._new_matches(label, batch_df).selectExpr(
            "merchant_id", "1L", "0L"
        )
        payments = self._payments.rows_of(label).selectExpr("merchant_id", "0L", "1L")
        increments = materialize(
            sum_by_merchant(frauds.union(payments).toDF("merchant_id", *_COUNTS))
        )
        stored_counts = self.table.matching(increments, self.key).drop(
            "merchant_risk_score"
        )
        totals = sum_by_merchant(stored_counts.unionByName(increments))
        self.table.commit(
            label, totals.withColumn("merchant_risk_score", F.try_divide(*_COUNTS))
        )


def _join_reports(payments: DataFrame, reports: DataFrame) -> DataFrame:
    return join_selective_lookup(payments, reports, ["event_id"])
