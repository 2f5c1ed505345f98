"""Point-in-time fraud counts and risk scores per merchant or category.

To prevent label leakage, a fraud counts as known from the day after it was reported, not from its
transaction time. Inputs are payments with a `reported_time` column. Windows over daily aggregates
are bounded by the number of calendar days, regardless of how many payments a key has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_date, utc_midnight
from tillwatch.operators.ordered import OrderedGroups, running_sum
from tillwatch.sources.schemas import PAYMENT_ORDER

KNOWN_FRAUDS_COLUMN = "merchant_fraud_transactions_count"
RISK_COLUMNS = (
    KNOWN_FRAUDS_COLUMN,
    "merchant_transaction_count",
    "merchant_risk_score",
)

RECENT_WINDOW_DAYS = (7, 30)

CATEGORY_SCORE_COLUMNS = {
    "mcc": "mcc_risk_score",
    "merchant_country": "country_risk_score",
    "pos_entry_mode": "entry_mode_risk_score",
}


def count_cumulative_reports(labelled: DataFrame) -> DataFrame:
    """Count `reported_frauds` per merchant and `reported_date`, with a running total."""
    running_window = Window.partitionBy("merchant_id").orderBy("reported_date")
    daily_reports = _count_reports_per_day(labelled, ["merchant_id"])
    return daily_reports.withColumn(
        "cumulative_frauds", F.sum("reported_frauds").over(running_window)
    )


def count_known_frauds_per_day(labelled: DataFrame) -> DataFrame:
    """Count `payments` per merchant and transaction date, and frauds reported before that date.

    `known_frauds` counts each fraud once. `compounded_frauds` is the legacy count: it sums the
    cumulative fraud count over all earlier dates that have both a payment and a report.
    """
    prior_days = Window.partitionBy("merchant_id").orderBy("date")
    prior_days = prior_days.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _add_compounded_fraud_count(_aggregate_daily_activity(labelled))
        .select(
            "merchant_id",
            F.col("date").alias("transaction_date"),
            "payments",
            F.zeroifnull(F.sum("reported_frauds").over(prior_days)).alias(
                "known_frauds"
            ),
            F.zeroifnull(F.sum("compounded").over(prior_days)).alias(
                "compounded_frauds"
            ),
        )
        .filter("payments > 0")
    )


def compute_recent_risk(
    labelled: DataFrame, window_days: Sequence[int] = RECENT_WINDOW_DAYS
) -> DataFrame:
    """Compute trailing payment counts, fraud report counts and their ratio per merchant.

    Returns one row per merchant and transaction date. Each window excludes that date.
    """
    merchant_window = Window.partitionBy("merchant_id").orderBy("day")
    counts, columns = {}, []
    for days in window_days:
        trailing_window = merchant_window.rangeBetween(-days, -1)
        payments_col = f"payments_{days}d"
        frauds_col = f"frauds_{days}d"
        counts[payments_col] = F.zeroifnull(F.sum("payments").over(trailing_window))
        counts[frauds_col] = F.zeroifnull(
            F.sum("reported_frauds").over(trailing_window)
        )
        columns += [
            payments_col,
            frauds_col,
            f"try_divide({frauds_col}, {payments_col}) AS risk_{days}d",
        ]
    activity = _aggregate_daily_activity(labelled).withColumn(
        "day", F.unix_date("date")
    )
    active_days = activity.withColumns(counts).filter("payments > 0")
    return active_days.selectExpr("merchant_id", "date AS transaction_date", *columns)


def add_merchant_risk(
    labelled: DataFrame, compounded: bool = False, is_recent: Column | None = None
) -> DataFrame:
    """Add the merchant's known fraud count, running payment count and their ratio.

    `compounded` selects the legacy fraud count described in `count_known_frauds_per_day`.
    `is_recent` filters the output to the latest rows of each merchant's history; earlier rows only
    contribute to the counts.
    """
    if compounded:
        reports = (
            _add_compounded_fraud_count(_aggregate_daily_activity(labelled))
            .filter("compounded > 0")
            .selectExpr(
                "merchant_id", "date AS reported_date", "compounded AS reported_frauds"
            )
        )
    else:
        reports = _count_reports_per_day(labelled, ["merchant_id"])
    entries = _build_report_entries(reports, ["merchant_id"])
    if is_recent is not None:
        prior_counts = (
            labelled.filter(~is_recent)
            .groupBy("merchant_id")
            .agg(F.expr("count(*) AS _payments"))
        )
        labelled = labelled.filter(is_recent)
        entries = entries.unionByName(prior_counts, allowMissingColumns=True)
    return (
        _add_history_counts(labelled, entries, ["merchant_id"])
        .withColumn("merchant_risk_score", F.expr("_known / _position"))
        .withColumnsRenamed(
            {"_known": KNOWN_FRAUDS_COLUMN, "_position": "merchant_transaction_count"}
        )
    )


def compute_category_risk(
    labelled: DataFrame, score_cols: Mapping[str, str] = CATEGORY_SCORE_COLUMNS
) -> DataFrame:
    """Apply the merchant risk formula to other string columns, returning a row per `ingest_seq`.

    `score_cols` maps each input column to its score column. Null is treated as its own category.
    """
    keys = ["category", "value"]
    unpivoted = labelled.unpivot(
        [*PAYMENT_ORDER, "reported_time"], list(score_cols), *keys
    )
    entries = _build_report_entries(_count_reports_per_day(unpivoted, keys), keys)
    with_counts = _add_history_counts(unpivoted, entries, keys)
    return with_counts.groupBy("ingest_seq").agg(
        *(
            F.expr(
                f"max(_known / _position) FILTER (WHERE category = '{column}') AS {score_col}"
            )
            for column, score_col in score_cols.items()
        )
    )


def _count_reports_per_day(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        labelled.filter("reported_time IS NOT NULL")
        .groupBy(*keys, utc_date("reported_time").alias("reported_date"))
        .agg(F.count("*").alias("reported_frauds"))
    )


def _aggregate_daily_activity(labelled: DataFrame) -> DataFrame:
    """Count `payments` and `reported_frauds` per merchant for each `date` that has either."""
    events = labelled.selectExpr(
        "merchant_id",
        "stack(2, true, transaction_time, false, reported_time) AS (paid, time)",
    )
    return (
        events.filter("time IS NOT NULL")
        .groupBy("merchant_id", utc_date("time").alias("date"))
        .agg(
            F.expr("count_if(paid) AS payments"),
            F.expr("count_if(NOT paid) AS reported_frauds"),
        )
    )


def _add_compounded_fraud_count(activity: DataFrame) -> DataFrame:
    cumulative_frauds = F.sum("reported_frauds").over(
        Window.partitionBy("merchant_id").orderBy("date")
    )
    has_payment_and_report = F.expr("payments > 0 AND reported_frauds > 0")
    return activity.withColumn(
        "compounded", F.when(has_payment_and_report, cumulative_frauds)
    )


def _build_report_entries(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each daily report count to a timeline entry at the following UTC midnight.

    Entries have null IDs in the timeline, so they sort before payments with the same timestamp.
    """
    return reports.select(
        *keys,
        utc_midnight(F.date_add("reported_date", 1)).alias("transaction_time"),
        F.expr("reported_frauds AS _frauds"),
        F.expr("0L AS _payments"),
    )


def _add_history_counts(
    payments: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add running counts of known frauds (`_known`) and payments (`_position`) within each group.

    `entries` holds pre-aggregated `_frauds` or `_payments` counts. They are unioned with the
    payments, so a single ordered pass replaces an as-of join.
    """
    timeline = payments.unionByName(entries, allowMissingColumns=True)
    with_counts = OrderedGroups.of(
        timeline, keys, PAYMENT_ORDER, sized_like=payments
    ).running(
        _known=running_sum(F.expr("coalesce(_frauds, 0)")),
        _position=running_sum(F.expr("coalesce(_payments, 1)")),
    )
    return with_counts.rows().filter("_payments IS NULL").drop("_frauds", "_payments")
