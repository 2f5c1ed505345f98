"""A stream that maintains one summary row per account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.accounts import filter_payments_with_amount
from tillwatch.functions.money import total_amount
from tillwatch.functions.times import hours_between
from tillwatch.streaming.base import MergingStream


class AccountProfiles(MergingStream):
    """Track payment count, amount statistics and mean interval in fixed-size state per account."""

    schema = """
        account_number string, payments bigint, total_amount decimal(28,2), mean_amount double,
        std_amount double, first_time timestamp, last_time timestamp, mean_gap_hours double
    """
    key = ("account_number",)
    output_mode = "update"

    def transform(self, payments: DataFrame) -> DataFrame:
        # Merging partial variances can leave a rounding error when all amounts are equal.
        has_variance = "int(min(transaction_amount) < max(transaction_amount))"
        summary = (
            filter_payments_with_amount(payments)
            .groupBy("account_number")
            .agg(
                F.count("*").alias("payments"),
                total_amount().alias("total_amount"),
                F.expr(
                    f"stddev_samp(transaction_amount) * {has_variance} AS std_amount"
                ),
                F.min("transaction_time").alias("first_time"),
                F.max("transaction_time").alias("last_time"),
            )
        )
        elapsed_hours = hours_between("first_time", "last_time")
        return summary.withColumns(
            {
                "mean_amount": F.expr("double(total_amount) / payments"),
                "mean_gap_hours": F.try_divide(elapsed_hours, F.expr("payments - 1")),
            }
        )
