"""Point-in-time rolling spend, using only the payments that were available to live scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.features.accounts import (
    WINDOW_DAYS,
    filter_payments_with_amount,
    get_rolling_column_names,
    rolling_features,
)
from tillwatch.features.schema import FEATURES_SCHEMA
from tillwatch.incremental.days import DAY, add_day, on_days_of
from tillwatch.operators.joins import attach
from tillwatch.operators.ordered import OrderedGroups, running_max, running_sum
from tillwatch.operators.trailing import trailing_totals
from tillwatch.sources.commit_table import CommitTable
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.base import MergingStream

_PAYMENT_COLUMNS = ("account_number", "ingest_seq", "micros", "amount")
_HISTORY_SCHEMA = f"""
    account_number string, ingest_seq bigint, micros bigint, amount decimal(18,2), {DAY} int
"""


class StreamingRollingSpend(MergingStream):
    """Compute each payment's rolling counts and mean amounts once, as of its arrival.

    Payments must be in ingestion order. History is stored in a table, and each batch reads only the
    accounts and days it needs. In the state store, a hot account would be one unbounded value.
    """

    schema = StructType(
        [
            FEATURES_SCHEMA[name]
            for name in ("ingest_seq", "account_number", *get_rolling_column_names())
        ]
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._history = CommitTable(
            spark, f"{folder}/history", _HISTORY_SCHEMA, partition_by=DAY
        )

    def transform(self, payments: DataFrame) -> DataFrame:
        return add_day(filter_payments_with_amount(payments)).selectExpr(
            "account_number",
            "ingest_seq",
            "unix_micros(transaction_time) AS micros",
            "transaction_amount AS amount",
            DAY,
        )

    def merge(self, label: str, batch_df: DataFrame) -> None:
        self._history.commit(label, batch_df.sortWithinPartitions(DAY))
        new_payments = self._history.rows_of(label)
        day_filter = on_days_of(new_payments, days_back=max(WINDOW_DAYS))
        history = self._history.matching(
            new_payments, ["account_number"], day_filter, before=label
        )
        self.table.commit(label, compute_spend_on_arrival(new_payments, history))


def compute_spend_on_arrival(
    new_payments: DataFrame, history: DataFrame, spans: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute rolling features for each new payment over itself and previously ingested payments.

    Each span is bounded by both event time and ingestion order, but a window has only one ordering.
    Payments are therefore grouped as contributing (`gives`) and query (`asks`) rows, such that a
    contributing row that precedes a query row in event time also arrived before it. Each group can
    then be windowed by event time alone, and a payment's totals are summed over its query rows.
    """
    window_rows = _build_window_groups(
        _add_late_arrival_columns(new_payments.select(*_PAYMENT_COLUMNS)), history
    ).withColumns(
        {"_payments": F.expr("int(gives)"), "_spent": F.expr("IF(gives, amount, 0)")}
    )
    groups = OrderedGroups.of(
        window_rows,
        ["account_number", "level", "block"],
        ["micros", "ingest_seq", "asks"],
    )
    total_columns = [
        f"{measure}_{days}d" for measure in ("_payments", "_spent") for days in spans
    ]
    return (
        trailing_totals(groups, ["_payments", "_spent"], spans)
        .rows()
        .filter("asks")
        .groupBy("ingest_seq", "account_number")
        .agg(*(F.sum(name).alias(name) for name in total_columns))
        .withColumns(rolling_features(spans))
        .drop(*total_columns)
    )


def _add_late_arrival_columns(new_payments: DataFrame) -> DataFrame:
    """Flag payments older than an earlier arrival as `is_late`, with a running count in `late`."""
    groups = (
        OrderedGroups.of(new_payments, ["account_number"], ["ingest_seq"])
        .running(latest=running_max("micros"))
        .with_columns(is_late=F.expr("micros < latest"))
        .running(late=running_sum(F.expr("int(is_late)")))
    )
    # Repartition to reduce skew: rows from hot accounts fan out the most in the next step.
    return materialize(groups.rows().repartition("ingest_seq"))


def _build_window_groups(new_payments: DataFrame, history: DataFrame) -> DataFrame:
    """Build (`level`, `block`) groups in which each payment counts every earlier one exactly once.

    Previous batches and on-time payments contribute to a group that all payments query, since event
    time alone orders them correctly. Late payments contribute in blocks of 1, 2, 4, ... as in a
    Fenwick tree: a payment with a running late count of k queries one block per set bit in k.
    Accounts without late payments add no overhead.
    """
    shared_group_columns = ["-1 AS level", "0L AS block"]
    late_counts = (
        new_payments.filter("is_late")
        .groupBy("account_number")
        .agg(F.expr("count(*) AS all_late"))
    )
    contributing_rows = (
        attach(new_payments.filter("is_late"), late_counts, ["account_number"])
        .withColumn("level", _explode_bit_positions("all_late"))
        .filter("bit_get(late - 1, level) = 0")
        .selectExpr(
            *_PAYMENT_COLUMNS,
            "level",
            "shiftright(late - 1, level + 1)",
            "true",
            "false",
        )
    )
    query_rows = (
        new_payments.filter("late > 0")
        .withColumn("level", _explode_bit_positions("late"))
        .filter("bit_get(late, level) = 1")
        .selectExpr(
            *_PAYMENT_COLUMNS, "level", "shiftright(late, level + 1)", "false", "true"
        )
    )
    return (
        new_payments.selectExpr(
            *_PAYMENT_COLUMNS,
            *shared_group_columns,
            "NOT is_late AS gives",
            "true AS asks",
        )
        .union(
            history.selectExpr(
                *_PAYMENT_COLUMNS, *shared_group_columns, "true", "false"
            )
        )
        .union(contributing_rows)
        .union(query_rows)
    )


def _explode_bit_positions(column_name: str) -> Column:
    return F.expr(f"explode(sequence(0, length(bin({column_name})) - 1))")
