"""Test helpers for building small DataFrames and inspecting results and query plans."""

from collections.abc import Mapping
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import create_small_dataframe
from tillwatch.sources.schemas import PAYMENTS, REPORTS


def parse_utc(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=UTC)


def payments(spark: SparkSession, *row_overrides: Mapping[str, object]) -> DataFrame:
    """Build one payment per mapping, in ingestion order, overriding valid default values."""
    return create_small_dataframe(spark, make_payment_rows(*row_overrides), PAYMENTS)


def make_payment_rows(*row_overrides: Mapping[str, object]) -> list[list]:
    rows = []
    for ingest_seq, overrides in enumerate(row_overrides, start=1):
        row = {
            "ingest_seq": ingest_seq,
            "transaction_time": "2022-01-01",
            "event_id": f"e{overrides.get('ingest_seq', ingest_seq)}",
            "account_number": "a1",
            "merchant_id": "m1",
            "mcc": "5411",
            "merchant_country": "826",
            "merchant_zip": "E14",
            "pos_entry_mode": "5",
            "transaction_amount": 10,
            **overrides,
        }
        row["transaction_time"] = parse_utc(row["transaction_time"])
        if row["transaction_amount"] is not None:
            row["transaction_amount"] = Decimal(str(row["transaction_amount"]))
        rows.append(list(row.values()))
    return rows


def reports(spark: SparkSession, *rows: tuple[str | None, str | None]) -> DataFrame:
    """Build a fraud reports DataFrame from (reported_time, event_id) pairs."""
    return create_small_dataframe(
        spark,
        [(parse_utc(timestamp), event_id) for timestamp, event_id in rows],
        REPORTS,
    )


def collect_column(df: DataFrame, column: str, order: str = "ingest_seq") -> list:
    return [row[column] for row in df.orderBy(order).collect()]


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
