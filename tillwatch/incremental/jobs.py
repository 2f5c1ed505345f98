"""Jobs that backfill the stored tables from a data directory, one batch at a time.

When rerun with the same `out_dir`, each job resumes where it stopped and rejects changed input.
Pass subsequent batches directly to the `merge` methods of the stored tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.incremental.deliveries import (
    DELIVERIES,
    claim_for_backfill,
    payment_deliveries,
    report_deliveries,
)
from tillwatch.incremental.feature_store import FeatureStore
from tillwatch.incremental.labels import UNCHANGED, EarliestReports, LabelledPayments
from tillwatch.incremental.payments import MergedPayments
from tillwatch.operators.selection import values_at_ranks
from tillwatch.sources.deliveries import accepted, parse_report_lines, quarantined
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.outputs import output_folder, publish_table
from tillwatch.sources.scratch import materialize

_REFRESH_BATCH_DIVISOR = 13


def ingest_report_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming report files into the reports table, and quarantine malformed lines.

    Returns every stored report with its accepted line count and merge outcome.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    parsed = materialize(parse_report_lines(inputs.report_lines()))
    publish_table(quarantined(parsed), f"{out_dir}/quarantined_report_lines")
    table = EarliestReports(spark, f"{out_dir}/earliest_reports")
    table.merge(inputs.reports())
    outcomes = table.merge(accepted(parsed)).withColumnRenamed(
        "reports", "accepted_lines"
    )
    with_outcomes = table.read().join(outcomes, "event_id", "left")
    return with_outcomes.fillna({"accepted_lines": 0, "outcome": UNCHANGED})


def merge_transaction_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Merge payment batches, keeping first occurrences and flagging conflicting duplicates."""
    table_dir = f"{output_folder(spark, out_dir)}/merged_payments"
    payments = Inputs(spark, data_dir).payments()
    table = MergedPayments(spark, table_dir)
    claim_for_backfill(table_dir, payments=payments)
    for batch_id, batch in payment_deliveries(payments, deliveries).items():
        table.merge(batch_id, batch)
    return table.read()


def merge_late_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Store unlabelled purchases, then update labels and weights from late-arriving reports."""
    inputs = Inputs(spark, data_dir)
    table_dir = f"{output_folder(spark, out_dir)}/labelled_payments"
    claim_for_backfill(table_dir, payments=inputs.payments(), reports=inputs.reports())
    table = LabelledPayments(spark, table_dir)
    table.add_payments("history", inputs.payments().filter("transaction_amount > 0"))
    for batch_id, batch in report_deliveries(inputs.reports(), deliveries).items():
        table.merge_reports(batch_id, batch)
    return table.read().select(
        "ingest_seq",
        "event_id",
        "transaction_amount",
        "reported_time",
        "label",
        "sample_weight",
    )


def refresh_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature store from earlier payments, then merge the last 1/13 by `ingest_seq`.

    The first batch includes reports up to its latest transaction time; the second has the rest.
    """
    inputs = Inputs(spark, data_dir)
    table_dir = f"{output_folder(spark, out_dir)}/feature_store"
    payments = inputs.payments_with_extras()
    reports = inputs.reports()
    claim_for_backfill(table_dir, payments=payments, reports=reports)

    def get_cutoff_ranks(row_count: int) -> list[int]:
        return [row_count - (row_count - 1) // _REFRESH_BATCH_DIVISOR]

    (cutoff_seq,) = values_at_ranks(
        payments, F.col("ingest_seq"), get_cutoff_ranks
    ).get(0, [0])
    is_initial_payment = F.col("ingest_seq") < cutoff_seq
    cutoff_micros = (
        payments.filter(is_initial_payment)
        .agg(F.unix_micros(F.max("transaction_time")))
        .first()[0]
    )
    is_initial_report = (
        F.unix_micros("reported_time") <= F.lit(cutoff_micros)
    ).eqNullSafe(True)

    store = FeatureStore(inputs, table_dir, payments.schema)
    store.merge(
        1, payments.filter(is_initial_payment), reports.filter(is_initial_report)
    )
    store.merge(
        2, payments.filter(~is_initial_payment), reports.filter(~is_initial_report)
    )
    return store.read()
