"""Detect bursts of payments in quick succession on one account, a typical sign of a stolen card."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.features.accounts import filter_dated_payments
from tillwatch.functions.money import total_amount
from tillwatch.functions.times import MICROS_PER_HOUR
from tillwatch.incremental.days import DAY, add_day, day_ranges, on_days_of
from tillwatch.operators.joins import attach
from tillwatch.sources.commit_table import CommitTable
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.base import MergingStream

MIN_PAYMENTS = 3

_HOUR_KEYS = ("account_number", "hour")
_HOURLY_BUCKET_SCHEMA = f"""
    account_number string, hour bigint, merchant_id string, first_time timestamp,
    last_time timestamp, payments bigint, total_amount decimal(28,2), {DAY} int
"""


class PaymentBursts(MergingStream):
    """Detect sessions of at least three payments, each within an hour of the previous one.

    Payments in the same clock hour always share a session, so they are pre-aggregated by account,
    hour and merchant. Unlike a session window over raw payments, an account's hourly rows are
    bounded by elapsed time, not volume. A late payment can extend a session or merge two.
    """

    schema = f"""
        account_number string, first_time timestamp, last_time timestamp, payments bigint,
        merchants bigint, total_amount decimal(28,2), {DAY} int
    """
    key = ("account_number", "first_time")
    partition_by = DAY

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._cells = CommitTable(
            spark, f"{folder}/cells", _HOURLY_BUCKET_SCHEMA, partition_by=DAY
        )

    def transform(self, payments: DataFrame) -> DataFrame:
        return filter_dated_payments(payments).select(
            "account_number", "merchant_id", "transaction_time", "transaction_amount"
        )

    def merge(self, label: str, batch_df: DataFrame) -> None:
        """Recompute only the sessions that contain payments from this batch."""
        self._cells.commit(
            label, add_day(_cells(batch_df), "first_time").sortWithinPartitions(DAY)
        )
        new_buckets = self._cells.rows_of(label)
        candidate_bursts = self.table.matching(
            new_buckets, ["account_number"], _adjacent_days_filter(new_buckets)
        )
        stale_bursts = materialize(_affected_bursts(candidate_bursts, new_buckets))

        # Cover sessions too short to have been stored: each payment can extend one by an hour.
        nearby_hours = _explode_hours(new_buckets, margin=MIN_PAYMENTS - 1).select(
            *_HOUR_KEYS
        )
        hours = nearby_hours.union(_explode_hours(stale_bursts).select(*_HOUR_KEYS))
        day_filter = on_days_of(
            add_day(hours, F.expr("timestamp_seconds(3600 * hour)"))
        )
        # Joining one range per account is much cheaper than joining every hour. Any extra buckets
        # in the range form sessions with no new payments, which are left unchanged.
        hour_ranges = hours.groupBy("account_number").agg(
            F.min("hour").alias("since"), F.max("hour").alias("until")
        )
        stored_buckets = self._cells.read(before=label).filter(day_filter)
        joined = attach(stored_buckets, hour_ranges, ["account_number"], "inner")
        old_buckets = materialize(
            joined.filter("hour BETWEEN since AND until").drop("since", "until")
        )

        buckets = old_buckets.selectExpr("*", "false AS is_new").union(
            new_buckets.selectExpr("*", "true")
        )
        self.table.commit(
            label, add_day(_new_bursts(buckets), "last_time"), removed=stale_bursts
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(DAY)


def _adjacent_days_filter(new_buckets: DataFrame) -> Column:
    """Match tombstones, and bursts (partitioned by end day) within a day of `new_buckets`."""
    overlap_conditions = [
        f"{DAY} >= {first_day - 1} AND first_time < timestamp_seconds({(last_day + 2) * 24 * 3600})"
        for first_day, last_day in day_ranges(new_buckets)
    ]
    return F.expr(" OR ".join([f"{DAY} IS NULL", *overlap_conditions]))


def _hour_of(time: str) -> str:
    return f"floor(unix_seconds({time}) / 3600)"


def _time_bounds() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def _cells(payments: DataFrame) -> DataFrame:
    hour = F.expr(_hour_of("transaction_time")).alias("hour")
    return payments.groupBy("account_number", hour, "merchant_id").agg(
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
        F.count("*").alias("payments"),
        total_amount().alias("total_amount"),
    )


def _explode_hours(intervals: DataFrame, margin: int = 0) -> DataFrame:
    """Explode each interval into one row per `hour`, padded by `margin` hours on either side."""
    first_hour = _hour_of("first_time")
    last_hour = _hour_of("last_time")
    hours = F.expr(f"sequence({first_hour} - {margin}, {last_hour} + {margin})")
    return intervals.withColumn("hour", F.explode(hours))


def _affected_bursts(bursts: DataFrame, new_buckets: DataFrame) -> DataFrame:
    """Return the time ranges of stored bursts containing or within an hour of a new payment."""
    new_bounds = (
        new_buckets.groupBy(*_HOUR_KEYS)
        .agg(*_time_bounds())
        .toDF(*_HOUR_KEYS, "new_first", "new_last")
    )
    return (
        attach(_explode_hours(bursts, margin=1), new_bounds, _HOUR_KEYS, "inner")
        .filter(
            _is_within_session_gap("last_time", "new_first")
            & _is_within_session_gap("new_last", "first_time")
        )
        .select("account_number", "first_time", "last_time")
        .distinct()
    )


def _is_within_session_gap(end: Column | str, start: Column | str) -> Column:
    return F.unix_micros(start) - F.unix_micros(end) <= MICROS_PER_HOUR


def _new_bursts(buckets: DataFrame) -> DataFrame:
    """Return bursts with a new bucket. Most sessions are too short, so filter them out early."""
    account_window = Window.partitionBy("account_number").orderBy("hour")
    session_window = Window.partitionBy("account_number", "start")
    continues_session = _is_within_session_gap(
        F.lag("last_time").over(account_window), "first_time"
    )
    is_new_burst = F.bool_or("is_new").over(session_window) & (
        F.sum("payments").over(session_window) >= MIN_PAYMENTS
    )
    session_starts = (
        buckets.groupBy(*_HOUR_KEYS)
        .agg(
            *_time_bounds(),
            F.sum("payments").alias("payments"),
            F.bool_or("is_new").alias("is_new"),
        )
        .withColumn(
            "opening", F.when(continues_session, None).otherwise(F.col("first_time"))
        )
        .withColumn("start", F.max("opening").over(account_window))
        .withColumn("wanted", is_new_burst)
        .filter("wanted")
        .select(*_HOUR_KEYS, "start")
    )
    return (
        attach(buckets, session_starts, _HOUR_KEYS, "inner")
        .groupBy("account_number", "start")
        .agg(
            *_time_bounds(),
            F.sum("payments").alias("payments"),
            F.count_distinct("merchant_id").alias("merchants"),
            total_amount("total_amount").alias("total_amount"),
        )
    )
