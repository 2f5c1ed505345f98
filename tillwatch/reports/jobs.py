"""Report jobs over a data directory. Jobs use raw payments unless documented as using clean ones."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cleaning.enrichment import add_country, add_industry, add_labels
from tillwatch.cleaning.rules import clean_rows
from tillwatch.evaluation.jobs import read_labelled_scores
from tillwatch.features.calendar import add_local_time
from tillwatch.reports import estimates, monthly, segments
from tillwatch.sources.inputs import Inputs


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the clean payments and of the logged scores."""
    inputs = Inputs(spark, data_dir)
    clean_payments = add_labels(clean_rows(inputs.payments()), inputs.reports())
    return segments.class_shares(
        {"clean": clean_payments, "scored": read_labelled_scores(inputs)}
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean payments per month, filling empty months with 0."""
    return monthly.volume_by_month(clean_rows(Inputs(spark, data_dir).payments()))


def monthly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fraud counts, affected accounts and losses from clean payments."""
    # Duplicates share a label, so it is safe to filter to the small fraud subset before cleaning.
    frauds = _load_labelled_payments(Inputs(spark, data_dir)).filter(
        "reported_time IS NOT NULL"
    )
    return monthly.fraud_by_month(clean_rows(frauds))


def monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average monthly payment count, fraud count and losses from clean payments."""
    return monthly.average_month(
        monthly_volume(spark, data_dir), monthly_fraud(spark, data_dir)
    )


def fraud_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break fraud down by industry, country and entry mode, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return segments.fraud_cube(
        add_country(
            add_industry(_load_labelled_payments(inputs), inputs.industries()),
            inputs.countries(),
        )
    )


def fraud_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break fraud down by local weekday and hour, to show what the calendar features capture."""
    inputs = Inputs(spark, data_dir)
    payments = add_country(
        _load_labelled_payments(inputs).filter("transaction_time IS NOT NULL"),
        inputs.countries(),
    )
    return segments.fraud_by_hour_of_week(add_local_time(payments, inputs.zones()))


def report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fraud reporting delay, to determine when a month's labels are reliable."""
    return monthly.delays_by_month(_load_labelled_payments(Inputs(spark, data_dir)))


def monthly_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in merchant category, country and entry mode."""
    return monthly.drift_by_month(_load_labelled_payments(Inputs(spark, data_dir)))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active accounts and merchants per industry, monthly and overall."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_active_keys(
        add_industry(inputs.payments(), inputs.industries())
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of positive amounts for fraudulent and genuine payments per industry."""
    inputs = Inputs(spark, data_dir)
    purchases = _load_labelled_payments(inputs).filter("transaction_amount > 0")
    return estimates.estimate_amount_quantiles(
        add_industry(purchases, inputs.industries())
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: merchants and accounts with a large share of all payments."""
    return estimates.find_heavy_hitters(Inputs(spark, data_dir).payments())


def _load_labelled_payments(inputs: Inputs) -> DataFrame:
    return add_labels(inputs.payments(), inputs.reports())
