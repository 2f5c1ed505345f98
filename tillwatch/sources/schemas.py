"""Input table schemas. Codes are strings, so values such as '05' and 'NA' are preserved."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(18, 2)

PAYMENTS = (
    StructType()
    .add("ingest_seq", LongType())
    .add("transaction_time", TimestampType())
    .add("event_id", StringType())
    .add("account_number", StringType())
    .add("merchant_id", StringType())
    .add("mcc", StringType())
    .add("merchant_country", StringType())
    .add("merchant_zip", StringType())
    .add("pos_entry_mode", StringType())
    .add("transaction_amount", AMOUNT)
)

# Source payment schema, without ingest_seq, which is assigned at ingestion.
DELIVERED_PAYMENTS = StructType(PAYMENTS.fields[1:])

# Deduplication key: rows that match on these columns are duplicates of one payment.
PAYMENT_KEY = ("transaction_time", "event_id")

# Sort order for all payment histories. ingest_seq is unique, so there are no ties.
PAYMENT_ORDER = (*PAYMENT_KEY, "ingest_seq")

REPORTS = (
    StructType().add("reported_time", TimestampType()).add("event_id", StringType())
)

SCORES = (
    StructType()
    .add("score_id", LongType())
    .add("event_id", StringType())
    .add("transaction_time", TimestampType())
    .add("transaction_amount", AMOUNT)
    .add("score", DoubleType())
)

FILE_LINES = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

INDUSTRIES = StructType().add("mcc", StringType()).add("mcc_industry", StringType())

COUNTRIES = (
    StructType().add("alpha_two", StringType()).add("merchant_country", StringType())
)

ZONES = (
    StructType()
    .add("alpha_two", StringType())
    .add("zone_rank", IntegerType())
    .add("zone_name", StringType())
)

POSTCODE_AREAS = StructType().add("uk_postcode_area", StringType())


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any backticks it contains."""
    return f"`{name.replace('`', '``')}`"


def extended(schema: StructType, columns_ddl: str) -> StructType:
    """Return `schema` with the columns declared in `columns_ddl` appended."""
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])
