"""Calendar features for payments, in UTC and in the time zone of the merchant's country."""

import zoneinfo
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillwatch.functions.times import utc_wall_time
from tillwatch.operators.joins import join_static_lookup

LOCAL_TIME_COLUMN = "localized_transaction_time"

_SATURDAY = 5
_LAST_NIGHT_HOUR = 6

TIME_PROPERTIES: dict[str, Callable[[Column], Column]] = {
    "date": F.to_date,
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "week": F.weekofyear,
    "day": F.dayofmonth,
    "dayofyear": F.dayofyear,
    "weekday": F.weekday,
    "hour": F.hour,
    "minute": F.minute,
    "second": F.second,
}


def add_time_properties(
    df: DataFrame,
    time_col: str,
    prefix: str,
    properties: Sequence[str] = tuple(TIME_PROPERTIES),
) -> DataFrame:
    """Add a `{prefix}_{property}` column for each requested calendar property of `time_col`.

    Timezone-aware timestamps are evaluated in UTC; naive ones are used as is. Weeks follow
    ISO 8601, and Monday is weekday 0.
    """
    unknown = [name for name in properties if name not in TIME_PROPERTIES]
    if unknown:
        raise ValueError(
            f"Unknown time properties {unknown}; use {list(TIME_PROPERTIES)}."
        )
    is_tz_aware = isinstance(df.schema[time_col].dataType, TimestampType)
    timestamp = utc_wall_time(time_col) if is_tz_aware else F.col(time_col)
    return df.withColumns(
        {f"{prefix}_{name}": TIME_PROPERTIES[name](timestamp) for name in properties}
    )


def get_primary_time_zones(zones: DataFrame) -> DataFrame:
    """Return each country's top-ranked `zone_name`, if it is an IANA zone that Spark supports."""
    primary_zones = zones.groupBy("alpha_two").agg(
        F.expr("min_by(zone_name, zone_rank) AS zone_name")
    )
    is_iana = F.array_contains(
        F.split(F.lit(_iana_zone_names()), " "), F.col("zone_name")
    )
    is_supported = F.expr(
        "try_make_timestamp(2000, 1, 1, 0, 0, 0, zone_name) IS NOT NULL"
    )
    return primary_zones.filter(is_iana & is_supported)


def add_local_time(
    payments: DataFrame, zones: DataFrame, zone: str = "zone_name"
) -> DataFrame:
    """Add the local time and a `zone` column, looked up by `alpha_two` and defaulting to UTC."""
    zone_lookup = get_primary_time_zones(zones).withColumnRenamed("zone_name", zone)
    local_time = F.convert_timezone(
        F.lit("UTC"), F.col(zone), utc_wall_time("transaction_time")
    )
    with_zone = join_static_lookup(payments, zone_lookup, ["alpha_two"]).fillna(
        {zone: "UTC"}
    )
    return with_zone.withColumn(LOCAL_TIME_COLUMN, local_time)


def add_local_calendar(payments: DataFrame) -> DataFrame:
    """Add the hour, quarter, week, weekend flag and night flag of the local time."""
    with_properties = add_time_properties(
        payments, LOCAL_TIME_COLUMN, "local", ["hour", "quarter", "week"]
    )
    return with_properties.selectExpr(
        "*",
        f"int(weekday({LOCAL_TIME_COLUMN}) >= {_SATURDAY}) AS transaction_during_weekend",
        f"int(local_hour <= {_LAST_NIGHT_HOUR}) AS transaction_during_night",
    )


@cache
def _iana_zone_names() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))
