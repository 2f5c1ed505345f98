"""Reporting workflow that builds tables for analysts to chart from three saved CSV outputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.evaluation.jobs import (
    FLAGGED_CSV,
    METRICS_CSV,
    flag_predictions,
    threshold_metrics,
)
from tillwatch.evaluation.metrics import METRICS_SCHEMA, compute_calibration_bins
from tillwatch.features.jobs import feature_table
from tillwatch.features.schema import FEATURES_SCHEMA
from tillwatch.features.table import FEATURE_CSV
from tillwatch.reports.monthly import average_month, fraud_by_month, volume_by_month
from tillwatch.reports.segments import class_shares
from tillwatch.sources.csv_files import read_csv
from tillwatch.sources.outputs import current_version, output_folder, publish_table
from tillwatch.sources.scratch import materialize

# Maps each report to its key columns and the SQL expression that builds `item` from them.
_ITEMS = {
    "class_balance": (["dataset", "label"], "dataset || ':' || label"),
    "monthly_volume": (["month_end"], "string(month_end)"),
    "monthly_fraud": (["month_end"], "string(month_end)"),
    "monthly_averages": ([], "'all'"),
    "calibration_curve": (["bin"], "string(bin)"),
    "threshold_metrics": (["threshold"], "string(CAST(threshold AS DECIMAL(3, 2)))"),
}


def report_on_saved_outputs(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Build each report from a previous run's CSVs in `out_dir` and publish it there as a table.

    The files may start with an unnamed index column, and need only the columns the reports use.
    """

    def read_saved_csv(output_name: str, schema: StructType) -> DataFrame:
        path = current_version(spark, f"{out_dir}/{output_name}")
        return read_csv(spark, path, schema).select(*schema.names)

    def publish_report(name: str, report_df: DataFrame) -> None:
        reports[name] = publish_table(report_df, f"{out_dir}/reports/{name}")

    required_cols = (
        "transaction_time",
        "account_number",
        "transaction_amount",
        "label",
    )
    saved_features_df = read_saved_csv(
        FEATURE_CSV, StructType([FEATURES_SCHEMA[name] for name in required_cols])
    )
    features_df = materialize(saved_features_df, compression="zstd")
    flagged_df = read_saved_csv(
        FLAGGED_CSV, StructType.fromDDL("label int, fraud_probability double")
    )
    scored_df = materialize(flagged_df.withColumnRenamed("fraud_probability", "score"))

    reports: dict[str, DataFrame] = {}
    publish_report(
        "class_balance", class_shares({"clean": features_df, "scored": scored_df})
    )
    publish_report("monthly_volume", volume_by_month(features_df))
    publish_report("monthly_fraud", fraud_by_month(features_df))
    publish_report(
        "monthly_averages",
        average_month(reports["monthly_volume"], reports["monthly_fraud"]),
    )
    publish_report("calibration_curve", compute_calibration_bins(scored_df))
    publish_report(
        "threshold_metrics",
        read_saved_csv(METRICS_CSV, StructType.fromDDL(METRICS_SCHEMA)),
    )
    return reports


def analysis_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save features, flagged scores and metrics as CSV, then build reports from those files alone.

    Returns all reports in long form: one `figure` per `report`, `item` and `measure`. The feature
    files, by far the largest, are compressed with gzip.
    """
    out_dir = output_folder(spark, out_dir)
    feature_table(spark, data_dir, out_dir, gzip=True)
    for job in (flag_predictions, threshold_metrics):
        job(spark, data_dir, out_dir)
    reports = report_on_saved_outputs(spark, out_dir)
    return reduce(
        DataFrame.union,
        (_long_form(name, report_df) for name, report_df in reports.items()),
    )


def _long_form(report_name: str, report_df: DataFrame) -> DataFrame:
    key_cols, item_expr = _ITEMS[report_name]
    measure_cols = [
        F.col(column).cast("double")
        for column in report_df.columns
        if column not in key_cols
    ]
    wide_df = report_df.select(
        F.lit(report_name).alias("report"),
        F.expr(item_expr).alias("item"),
        *measure_cols,
    )
    return wide_df.unpivot(["report", "item"], None, "measure", "figure")
