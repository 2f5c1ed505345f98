"""Enrich payments with industry, country and label. Joins use exact matches and never add rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import attach, join_static_lookup


def add_industry(payments: DataFrame, industries: DataFrame) -> DataFrame:
    """Add `mcc_industry`; null if the category code is not in the lookup table."""
    return join_static_lookup(payments, industries, ["mcc"])


def add_country(payments: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `alpha_two`; null if the country code is not in the lookup table."""
    return join_static_lookup(payments, countries, ["merchant_country"])


def get_earliest_reports(reports: DataFrame) -> DataFrame:
    """Return the earliest `reported_time` per `event_id`, ignoring rows where either is null."""
    return (
        reports.filter("event_id IS NOT NULL AND reported_time IS NOT NULL")
        .groupBy("event_id")
        .agg(F.expr("min(reported_time) AS reported_time"))
    )


def label() -> Column:
    """Return the fraud label: 1 if `reported_time` is not null, else 0."""
    return F.expr("int(reported_time IS NOT NULL)")


def add_labels(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `label` and the `reported_time` of each payment's earliest fraud report."""
    return attach(payments, get_earliest_reports(reports), ["event_id"]).withColumn(
        "label", label()
    )
