"""Jobs that backfill each stream from the tables in `data_dir` and return its output.

Each job leaves the stream's table, checkpoint and inboxes under `out_dir`, ready for live data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features.table import build_features
from tillwatch.incremental.deliveries import (
    claim_for_backfill,
    cut_by_arrival,
    payment_deliveries,
    report_deliveries,
)
from tillwatch.modeling.experiments import latest_months
from tillwatch.modeling.settings import STANDARD, TrainingConfig
from tillwatch.modeling.splits import add_holdout
from tillwatch.modeling.training import fit_calibrated
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.outputs import output_folder
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.alerts import ReviewQueue
from tillwatch.streaming.base import Stream
from tillwatch.streaming.bursts import PaymentBursts
from tillwatch.streaming.frauds import ConfirmedFrauds, MerchantRisk
from tillwatch.streaming.inbox import backfill
from tillwatch.streaming.payments import CleanPayments, DailyVolume, ScoredPayments
from tillwatch.streaming.profiles import AccountProfiles
from tillwatch.streaming.rolling import StreamingRollingSpend


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean payments as they arrive, deduplicating across batches."""
    inputs = Inputs(spark, data_dir)
    folder = _stream_folder(spark, out_dir, "clean")
    payments = inputs.payments_with_extras()
    stream = CleanPayments(spark, folder, inputs.postcode_areas(), payments.schema)
    return _backfill_payments(stream, payments)


def stream_confirmed_frauds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join reports to payments to publish each fraud with its account and merchant."""
    stream = ConfirmedFrauds(spark, _stream_folder(spark, out_dir, "confirmed_frauds"))
    return _backfill_payments_and_reports(stream, Inputs(spark, data_dir))


def stream_account_rolling_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute per-account rolling counts and mean amounts as of each payment's arrival."""
    stream = StreamingRollingSpend(
        spark, _stream_folder(spark, out_dir, "rolling_spend")
    )
    return _backfill_payments(stream, Inputs(spark, data_dir).payments())


def stream_account_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each account's payment count, amount statistics and mean time between payments."""
    stream = AccountProfiles(spark, _stream_folder(spark, out_dir, "account_profiles"))
    return _backfill_payments(stream, Inputs(spark, data_dir).payments())


def stream_payment_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of payments in quick succession on one account."""
    stream = PaymentBursts(spark, _stream_folder(spark, out_dir, "bursts"))
    return _backfill_payments(stream, Inputs(spark, data_dir).payments())


def stream_merchant_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each merchant's risk score from the payment and report streams."""
    stream = MerchantRisk(spark, _stream_folder(spark, out_dir, "merchant_risk"))
    return _backfill_payments_and_reports(stream, Inputs(spark, data_dir))


def stream_daily_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily payment counts and amounts per industry, including late payments."""
    inputs = Inputs(spark, data_dir)
    stream = DailyVolume(
        spark, _stream_folder(spark, out_dir, "daily_volume"), inputs.industries()
    )
    return _backfill_payments(stream, inputs.payments())


def stream_review_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue alerts as scores arrive, marking those beyond the monthly capacity as overflow."""
    stream = ReviewQueue(spark, _stream_folder(spark, out_dir, "review_queue"))
    scores = Inputs(spark, data_dir).scores()
    claim_for_backfill(stream.folder, scores=scores)
    return backfill(stream, scores=cut_by_arrival(scores, F.col("score_id")))


def stream_score_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: TrainingConfig = STANDARD,
) -> DataFrame:
    """Fit and save a model on all months but the latest, then score that month as a stream."""
    inputs = Inputs(spark, data_dir)
    folder = _stream_folder(spark, out_dir, "scores")
    claim_for_backfill(folder, payments=inputs.payments(), reports=inputs.reports())
    features = materialize(build_features(inputs))
    (latest_month,) = latest_months(features, 1)
    is_latest_month = F.expr(f"transaction_date >= DATE '{latest_month}'")
    fit_calibrated(add_holdout(features.filter(~is_latest_month)), config).save(
        spark, f"{folder}/model"
    )
    stream = ScoredPayments(spark, folder, f"{folder}/model")
    return backfill(
        stream, features=payment_deliveries(features.filter(is_latest_month))
    )


def _stream_folder(spark: SparkSession, out_dir: str | None, stream_name: str) -> str:
    return f"{output_folder(spark, out_dir)}/streams/{stream_name}"


def _backfill_payments(stream: Stream, payments: DataFrame) -> DataFrame:
    claim_for_backfill(stream.folder, payments=payments)
    return backfill(stream, payments=payment_deliveries(payments))


def _backfill_payments_and_reports(stream: Stream, inputs: Inputs) -> DataFrame:
    payments = inputs.payments()
    reports = inputs.reports()
    claim_for_backfill(stream.folder, payments=payments, reports=reports)
    return backfill(
        stream,
        payments=payment_deliveries(payments),
        reports=report_deliveries(reports),
    )
