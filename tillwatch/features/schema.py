"""Schema of the feature table."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillwatch.features.accounts import (
    AMOUNT_COLUMNS,
    GAP_COLUMNS,
    get_rolling_column_names,
)
from tillwatch.features.calendar import LOCAL_TIME_COLUMN
from tillwatch.features.merchants import KNOWN_FRAUDS_COLUMN
from tillwatch.sources.schemas import PAYMENTS


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


FEATURES_SCHEMA = StructType(
    [
        *PAYMENTS.fields,
        *_fields(StringType(), "mcc_industry", "alpha_two"),
        StructField("reported_time", TimestampType()),
        StructField("label", IntegerType()),
        StructField(LOCAL_TIME_COLUMN, TimestampNTZType()),
        *_fields(IntegerType(), "local_hour", "local_quarter", "local_week"),
        *_fields(DateType(), "reported_date", "transaction_date"),
        *_fields(
            IntegerType(), "transaction_during_weekend", "transaction_during_night"
        ),
        *(
            StructField(name, LongType() if "_tx_count_" in name else DoubleType())
            for name in get_rolling_column_names()
        ),
        *_fields(DoubleType(), *AMOUNT_COLUMNS, *GAP_COLUMNS),
        *_fields(LongType(), KNOWN_FRAUDS_COLUMN, "merchant_transaction_count"),
        StructField("merchant_risk_score", DoubleType()),
        StructField("sample_weight", LongType()),
    ]
)
