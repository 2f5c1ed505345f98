"""Readers for the input tables of a data directory, each stored as `<folder>/<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources import schemas
from tillwatch.sources.outputs import read_table


@dataclass(frozen=True)
class Inputs:
    """Reads the tables of one data directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def payments(self) -> DataFrame:
        """Read the raw card payments, before any cleaning."""
        return self._read("card_transactions", schemas.PAYMENTS)

    def payments_with_extras(self) -> DataFrame:
        """Read the payments, appending any stored columns that are not in the declared schema."""
        stored_schema = read_table(self.spark, self.path("card_transactions")).schema
        extra_fields = [
            field for field in stored_schema if field.name not in schemas.PAYMENTS.names
        ]
        return self._read(
            "card_transactions", StructType(schemas.PAYMENTS.fields + extra_fields)
        )

    def reports(self) -> DataFrame:
        """Read the fraud reports, the only source of labels."""
        return self._read("fraud_reports", schemas.REPORTS)

    def scores(self) -> DataFrame:
        """Read the scores logged by any scorer, for evaluation, calibration or decisioning."""
        return self._read("payment_scores", schemas.SCORES)

    def payment_lines(self) -> DataFrame:
        """Read the raw lines of payment CSV files awaiting ingestion."""
        return self._read("transaction_file_lines", schemas.FILE_LINES)

    def report_lines(self) -> DataFrame:
        """Read the raw lines of fraud report CSV files awaiting ingestion."""
        return self._read("report_file_lines", schemas.FILE_LINES)

    def industries(self) -> DataFrame:
        """Read the lookup from merchant category code to industry."""
        return self._read("mcc_industries", schemas.INDUSTRIES)

    def countries(self) -> DataFrame:
        """Read the lookup from numeric to two-letter country code."""
        return self._read("country_codes", schemas.COUNTRIES)

    def zones(self) -> DataFrame:
        """Read the ranked time zones of each country."""
        return self._read("country_zones", schemas.ZONES)

    def postcode_areas(self) -> DataFrame:
        """Read the valid postcode areas."""
        return self._read("postcode_areas", schemas.POSTCODE_AREAS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)
