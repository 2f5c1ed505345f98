"""Investigation jobs that run on the raw payments in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cleaning.enrichment import add_labels
from tillwatch.features.accounts import filter_dated_payments
from tillwatch.investigation import leads, network
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.schemas import PAYMENT_ORDER


def riskiest_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 merchants by fraud rate, among those with enough payments."""
    return leads.build_merchant_watch_list(_load_labelled_payments(spark, data_dir))


def account_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases far above their account's earlier amounts, as a baseline for the model."""
    inputs = Inputs(spark, data_dir)
    purchases = filter_dated_payments(inputs.payments()).filter(
        "transaction_amount > 0"
    )
    outliers = leads.find_amount_outliers(
        purchases.select("account_number", *PAYMENT_ORDER, "transaction_amount")
    )
    return add_labels(outliers, inputs.reports()).select(
        "ingest_seq",
        "account_number",
        "transaction_amount",
        "earlier_payments",
        "earlier_mean",
        "earlier_std",
        "label",
    )


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where many cards were used shortly before their first fraud."""
    return leads.find_compromise_points(_load_labelled_payments(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by fraud at shared merchants, so each ring is one investigation."""
    return network.find_fraud_rings(_load_labelled_payments(spark, data_dir))


def fraud_exposure_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts and merchants by graph proximity to fraud, including fraud-free ones."""
    return network.compute_exposure_scores(_load_labelled_payments(spark, data_dir))


def _load_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return add_labels(inputs.payments(), inputs.reports())
