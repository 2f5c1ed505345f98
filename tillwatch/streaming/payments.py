"""Streams that clean, aggregate and score payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.cleaning.enrichment import add_industry
from tillwatch.cleaning.rules import filter_purchases, validate_postcodes
from tillwatch.functions.codes import fill_missing_category
from tillwatch.functions.money import total_amount
from tillwatch.functions.times import utc_date
from tillwatch.incremental.payments import FirstCopies
from tillwatch.modeling.forest import FraudModel
from tillwatch.sources.schemas import PAYMENTS
from tillwatch.streaming.base import AppendingStream, MergingStream


class CleanPayments(MergingStream):
    """Deduplicate and clean a stream of payments received in ingestion order.

    Seen payments are tracked in a table because `dropDuplicates` keeps an arbitrary duplicate
    within a batch and would retain every key in the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        postcode_areas: DataFrame,
        schema: StructType = PAYMENTS,
    ) -> None:
        self.schema = schema
        super().__init__(spark, folder)
        self._areas = postcode_areas
        self._seen = FirstCopies(spark, f"{folder}/seen", schema)

    def transform(self, payments: DataFrame) -> DataFrame:
        return payments

    def merge(self, label: str, batch_df: DataFrame) -> None:
        purchases = filter_purchases(self._seen.admit(label, batch_df))
        self.table.commit(label, validate_postcodes(purchases, self._areas))


class DailyVolume(MergingStream):
    """Aggregate payments by UTC day and industry. Late payments count on their transaction date."""

    schema = """
        transaction_date date, mcc_industry string, payments bigint, total_amount decimal(28,2),
        max_amount decimal(18,2)
    """
    key = ("transaction_date", "mcc_industry")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, industries: DataFrame) -> None:
        super().__init__(spark, folder)
        self._industries = industries

    def transform(self, payments: DataFrame) -> DataFrame:
        transaction_date = utc_date("transaction_time").alias("transaction_date")
        return (
            add_industry(
                payments.filter("transaction_time IS NOT NULL"), self._industries
            )
            .groupBy(transaction_date, fill_missing_category("mcc_industry"))
            .agg(
                F.count("*").alias("payments"),
                total_amount().alias("total_amount"),
                F.max("transaction_amount").alias("max_amount"),
            )
        )


class ScoredPayments(AppendingStream):
    """Predict fraud probabilities and classes for a stream of feature rows using a saved model.

    If present, `label` is passed through for later evaluation; scoring never reads it.
    """

    schema = """
        ingest_seq bigint, event_id string, label int, fraud_probability double, predicted_class int
    """

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self._model = FraudModel.load(spark, model_path)

    def transform(self, features: DataFrame) -> DataFrame:
        return self._model.flag(features).to(StructType.fromDDL(self.schema))
