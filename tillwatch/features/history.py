"""Account history features for any table of timestamped amounts, such as orders or transfers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampType

from tillwatch.features import accounts
from tillwatch.functions.times import utc_instant
from tillwatch.sources.schemas import quoted

FLOAT_DECIMAL_SCALE = 12


def add_history_features(
    df: DataFrame,
    *,
    key: str,
    time: str,
    amount: str,
    row_id: str,
    spans: Sequence[int] = accounts.WINDOW_DAYS,
) -> DataFrame:
    """Add rolling, amount and gap features per `key`, ordered by `time` and `row_id`.

    Rows without a key, a time or a finite amount are dropped. `row_id` must break all ties. Dates
    and naive timestamps are interpreted as UTC. Input columns are preserved unless a feature of
    the same name replaces them. Features are null where there is insufficient history.

    Amounts are scaled to integers before summing (using 12 decimal places for floating-point
    types), so equal amounts have a standard deviation of exactly 0. Amounts must be below 1e20.
    """
    spans = list(dict.fromkeys(spans))
    amount_col = F.col(quoted(amount))
    time_col = F.col(quoted(time))
    scale = _get_decimal_scale(df.schema[amount].dataType)
    is_tz_aware = isinstance(df.schema[time].dataType, TimestampType)
    scaled_amount = amount_col.cast(DecimalType(38, scale)) * F.expr(f"{10**scale}BD")
    feature_cols = [
        *accounts.get_rolling_column_names(spans),
        *accounts.AMOUNT_COLUMNS,
        *accounts.GAP_COLUMNS,
    ]
    payments = df.filter(F.abs(amount_col.cast("double")) < float("inf")).select(
        F.col(quoted(key)).alias("account_number"),
        (time_col if is_tz_aware else utc_instant(time_col)).alias("transaction_time"),
        scaled_amount.cast(DecimalType(38, 0)).alias(accounts.AMOUNT_COLUMN),
        F.col(quoted(row_id)).alias("row_id"),
        F.struct(
            *(quoted(name) for name in df.columns if name not in feature_cols)
        ).alias("given"),
    )
    histories = accounts.build_account_histories(
        accounts.filter_dated_payments(payments), ids=["row_id"]
    )
    with_rolling = accounts.add_rolling_spend(accounts.add_gap_stats(histories), spans)
    scaled_cols = [
        name
        for name in feature_cols
        if "amount" in name and not name.startswith("z_score")
    ]
    return (
        accounts.flatten_histories(accounts.add_amount_stats(with_rolling))
        .withColumns({name: F.col(name) / 10.0**scale for name in scaled_cols})
        .select("given.*", *feature_cols)
    )


def _get_decimal_scale(amount_type: DataType) -> int:
    if isinstance(amount_type, DecimalType):
        return amount_type.scale
    return 0 if isinstance(amount_type, IntegralType) else FLOAT_DECIMAL_SCALE
