"""Test monthly reports against hand-computed values and estimates against their error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right

import pytest

from tests.builders import collect_column, payments, reports
from tests.comparison import run_sql
from tillwatch.cleaning.enrichment import add_labels
from tillwatch.evaluation.jobs import approx_capacity_cutoff
from tillwatch.evaluation.sql import SCORED
from tillwatch.features.jobs import approx_running_median
from tillwatch.reports import estimates, jobs, monthly


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def test_monthly_average_includes_empty_months(spark):
    times = ["2017-01-31 23:59:59"] * 4 + ["2017-04-01"] * 6
    payments_df = payments(spark, *({"transaction_time": time} for time in times))
    labelled_df = add_labels(payments_df, reports(spark))
    volume_df = monthly.volume_by_month(labelled_df)
    assert collect_column(volume_df, "transaction_count", order="month_end") == [
        4,
        0,
        0,
        6,
    ]
    average_df = monthly.average_month(volume_df, monthly.fraud_by_month(labelled_df))
    assert average_df.collect() == [(2, None, None)]


def test_heavy_hitters_match_exact_counts_within_tolerance(spark, data_dir):
    counts = fetch_sql_rows(
        """SELECT kind, id, count(*) FROM (
            SELECT unnest(['account', 'merchant']) AS kind, unnest([account_number, merchant_id]) id
            FROM card_transactions) GROUP BY ALL""",
        data_dir,
    )
    num_rows = sum(count for *_, count in counts) / 2
    exact = {(kind, key): count for kind, key, count in counts if key is not None}
    estimated = {
        row[:2]: row.payments
        for row in jobs.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {key for key, count in exact.items() if count >= 0.002 * num_rows} <= set(
        estimated
    )
    for key, count in estimated.items():
        assert (
            exact[key] >= 0.001 * num_rows
            and abs(exact[key] - count) <= 0.001 * num_rows
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 300_000, 1, 4).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1001 = 1 THEN 'light' ELSE string(id) END "
        "AS account_number",
        "IF(id % 3 = 0, 'hub', NULL) AS merchant_id",
    )
    estimated = {
        row.key_value: row.payments
        for row in estimates.find_heavy_hitters(df).collect()
    }
    assert estimated == pytest.approx({"heavy": 600, "hub": 100_000}, abs=300)


def test_sketches_stay_within_error_bounds_on_large_groups(spark):
    num_rows = 400_000
    df = spark.range(0, num_rows, 1, 4).selectExpr(
        "'one' AS mcc_industry",
        "0 AS label",
        "timestamp_seconds(id * 20) AS transaction_time",
        "CAST((id + 1) * 0.01 AS DECIMAL(18, 2)) AS transaction_amount",
        "string(id % 150000) AS account_number",
        "string(NULL) AS merchant_id",
    )
    ranks = [
        float(amount) * 100 / num_rows
        for amount in estimates.estimate_amount_quantiles(df).first()[3:]
    ]
    assert ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.002)
    overall = estimates.estimate_active_keys(df).filter("period = 'all'").first()
    assert (overall.accounts, overall.merchants) == (
        pytest.approx(150_000, rel=0.05),
        0,
    )


def test_capacity_cutoffs_are_observed_scores_within_rank_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        f"""SELECT month_end, list(score ORDER BY score) FROM {SCORED}
        WHERE month_end IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimated = approx_capacity_cutoff(spark, data_dir).collect()
    for row, (month, scores) in zip(sorted(estimated), sorted(exact), strict=True):
        num_rows = len(scores)
        tolerance = math.ceil(len(scores) / 1000) + 1
        assert row[:3] == (month, num_rows, math.ceil(400 * num_rows / 8976))
        assert row.cutoff in scores
        assert num_rows - bisect_right(scores, row.cutoff) <= row.capacity + tolerance
        assert num_rows - bisect_left(scores, row.cutoff) >= row.capacity - tolerance
