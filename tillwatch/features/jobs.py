"""Feature engineering jobs that read from a data directory.

The feature tables are built from cleaned payments. Each of the other jobs computes one feature
group from the raw payments, dropping only rows that are missing a value the group requires.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cleaning.enrichment import add_country, add_labels
from tillwatch.features import accounts, calendar, merchants
from tillwatch.features.history import add_history_features
from tillwatch.features.table import LEGACY_RULES, build_features, publish_features
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.outputs import output_folder, publish_table, read_table
from tillwatch.sources.schemas import PAYMENT_ORDER
from tillwatch.sources.scratch import with_scratch_cleanup

# Orders are much less frequent than card payments, so they use longer windows.
ORDER_WINDOW_DAYS = (30, 365)


@with_scratch_cleanup
def feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, gzip: bool = False
) -> DataFrame:
    """Build and write the feature table from raw payments, reports and lookup tables.

    Set `gzip` to compress the CSV output.
    """
    features = build_features(Inputs(spark, data_dir))
    return publish_features(features, output_folder(spark, out_dir), gzip)


@with_scratch_cleanup
def feature_table_as_coded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature table with the legacy rules, to reproduce existing models and results.

    Malformed IDs are kept, local times stay in UTC, and merchant fraud counts are compounded.
    """
    features = build_features(Inputs(spark, data_dir), LEGACY_RULES)
    return publish_features(features, output_folder(spark, out_dir))


def local_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's local time in the merchant's country, and its calendar features."""
    inputs = Inputs(spark, data_dir)
    return (
        add_country(inputs.payments(), inputs.countries())
        .select("ingest_seq", "transaction_time", "alpha_two")
        .transform(calendar.add_local_time, inputs.zones())
        .transform(calendar.add_local_calendar)
        .drop("transaction_time", "alpha_two")
    )


def time_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all UTC calendar properties from each payment's transaction time."""
    times = Inputs(spark, data_dir).payments().select("ingest_seq", "transaction_time")
    features = calendar.add_time_properties(times, "transaction_time", "transaction")
    return features.drop("transaction_time")


def account_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rolling payment counts and mean amounts as of each payment."""
    features = accounts.add_rolling_spend(
        _load_amount_histories(spark, data_dir)
    ).rows()
    return features.select(
        "ingest_seq", "account_number", *accounts.get_rolling_column_names()
    )


def account_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with its account's running mean, exact median and standard deviation."""
    features = accounts.add_amount_stats(_load_amount_histories(spark, data_dir)).rows()
    return features.select("ingest_seq", "account_number", *accounts.AMOUNT_COLUMNS)


def approx_running_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running median amount. The result is exact for any history length."""
    features = accounts.add_median_estimate(
        _load_amount_histories(spark, data_dir)
    ).rows()
    return features.select(
        "ingest_seq", "account_number", "history_size", "median_estimate"
    )


def account_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours since each account's previous payment, with running gap statistics."""
    payments = accounts.filter_dated_payments(Inputs(spark, data_dir).payments())
    features = accounts.add_gap_stats(_build_histories(payments)).rows()
    return features.select("ingest_seq", "account_number", *accounts.GAP_COLUMNS)


def account_rfm_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every account's current recency, frequency and monetary profile."""
    profiles = accounts.build_account_profiles(Inputs(spark, data_dir).payments())
    return publish_table(profiles, f"{output_folder(spark, out_dir)}/account_snapshot")


def history_features_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account history features per customer for the `orders` table."""
    features = add_history_features(
        read_table(spark, Inputs(spark, data_dir).path("orders")),
        key="o_custkey",
        time="o_orderdate",
        amount="o_totalprice",
        row_id="o_orderkey",
        spans=ORDER_WINDOW_DAYS,
    )
    return features.select(
        "o_orderkey",
        "o_custkey",
        *accounts.get_rolling_column_names(ORDER_WINDOW_DAYS),
        *accounts.AMOUNT_COLUMNS,
        *accounts.GAP_COLUMNS,
    )


def merchant_cumulative_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's frauds per report date, with the running total."""
    inputs = Inputs(spark, data_dir)
    payments = inputs.payments().filter("merchant_id IS NOT NULL")
    return merchants.count_cumulative_reports(add_labels(payments, inputs.reports()))


def merchant_fraud_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each merchant and transaction date, count the frauds reported before that date."""
    return merchants.count_known_frauds_per_day(
        _load_merchant_payments(spark, data_dir)
    ).selectExpr(
        "merchant_id",
        "transaction_date",
        "payments",
        f"known_frauds AS {merchants.KNOWN_FRAUDS_COLUMN}",
    )


def merchant_fraud_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy compounded fraud count and overcount per merchant and transaction date."""
    return merchants.count_known_frauds_per_day(
        _load_merchant_payments(spark, data_dir)
    ).selectExpr(
        "merchant_id",
        "transaction_date",
        f"compounded_frauds AS {merchants.KNOWN_FRAUDS_COLUMN}",
        "compounded_frauds - known_frauds AS overcount",
    )


def merchant_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's known fraud count, payment count and risk score as of each payment."""
    scored = merchants.add_merchant_risk(_load_merchant_payments(spark, data_dir))
    return scored.select("ingest_seq", "merchant_id", *merchants.RISK_COLUMNS)


def merchant_recent_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant risk over trailing 7- and 30-day windows, to track shifts in fraud."""
    return merchants.compute_recent_risk(_load_merchant_payments(spark, data_dir))


def category_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores by MCC, country and entry mode, to cover merchants with no history."""
    inputs = Inputs(spark, data_dir)
    payments = inputs.payments().filter("transaction_time IS NOT NULL")
    return merchants.compute_category_risk(add_labels(payments, inputs.reports()))


def _build_histories(payments: DataFrame) -> OrderedGroups:
    projected = payments.select("account_number", *PAYMENT_ORDER, "transaction_amount")
    return accounts.build_account_histories(projected)


def _load_amount_histories(spark: SparkSession, data_dir: str) -> OrderedGroups:
    return _build_histories(
        accounts.filter_payments_with_amount(Inputs(spark, data_dir).payments())
    )


def _load_merchant_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    payments = inputs.payments().filter(
        "merchant_id IS NOT NULL AND transaction_time IS NOT NULL"
    )
    return add_labels(payments.select("merchant_id", *PAYMENT_ORDER), inputs.reports())
