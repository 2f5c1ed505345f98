"""Fraud rates and losses by class, segment and time of day."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.features.calendar import LOCAL_TIME_COLUMN, add_time_properties
from tillwatch.functions.codes import fill_missing_category
from tillwatch.functions.money import fraud_amount, total_amount

SEGMENT_COLUMNS = ("mcc_industry", "alpha_two", "pos_entry_mode")
SUBTOTAL = "(all)"


def class_shares(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and share of rows per `label` in each named dataset."""
    labels = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("dataset"), "label")
            for name, df in datasets.items()
        ),
    )
    dataset_total = F.sum("payments").over(Window.partitionBy("dataset"))
    counts = labels.groupBy("dataset", "label").agg(F.count("*").alias("payments"))
    return counts.withColumn("class_share", F.col("payments") / dataset_total)


def fraud_cube(
    labelled: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Aggregate payment count, fraud rate and losses over a cube of `columns`, with all subtotals.

    `rolled_up` is the grouping ID: a bitmask of the rolled-up columns, with the last column as the
    least significant bit. Pre-aggregating at the finest grain avoids replicating every payment
    once per grouping set.
    """
    pre_aggregated = labelled.groupBy(*map(fill_missing_category, columns)).agg(
        *_fraud_summary()
    )
    cube = pre_aggregated.cube(*columns).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("payments").alias("payments"),
        F.sum("frauds").alias("frauds"),
        F.expr("sum(frauds) / sum(payments) AS fraud_rate"),
        total_amount("total_amount").alias("total_amount"),
        total_amount("fraud_amount").alias("fraud_amount"),
    )
    return cube.fillna(SUBTOTAL, list(columns)).select(
        "rolled_up", *pre_aggregated.columns
    )


def fraud_by_hour_of_week(labelled: DataFrame) -> DataFrame:
    """Aggregate payment count, fraud rate and losses by local weekday and hour."""
    with_time_parts = add_time_properties(
        labelled, LOCAL_TIME_COLUMN, "local", ["weekday", "hour"]
    )
    return with_time_parts.groupBy("local_weekday", "local_hour").agg(*_fraud_summary())


def _fraud_summary() -> list[Column]:
    return [
        F.count("*").alias("payments"),
        F.sum("label").alias("frauds"),
        F.avg("label").alias("fraud_rate"),
        total_amount().alias("total_amount"),
        fraud_amount().alias("fraud_amount"),
    ]
