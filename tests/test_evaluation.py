import math
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import collect_column
from tillwatch.evaluation import capacity, jobs, metrics, queues
from tillwatch.functions.money import rounded_quotient
from tillwatch.functions.scores import grid_step
from tillwatch.session import create_small_dataframe

SCORED_SCHEMA = "score double, label int, transaction_amount decimal(18,2)"

# One month of 8,976 payments binned by score: (score, genuine count, fraud count, total fraud amount).
TYPICAL_MONTH = [
    (0.025, 8811, 18, 3297),
    (0.075, 55, 2, 36),
    (0.125, 21, 0, 0),
    (0.175, 11, 2, 74),
    (0.225, 5, 0, 0),
    (0.275, 2, 0, 0),
    (0.425, 1, 0, 0),
    (0.475, 1, 0, 0),
    (0.525, 0, 1, 2),
    (0.575, 1, 2, 38),
    (0.625, 2, 1, 99),
    (0.675, 1, 1, 2),
    (0.725, 0, 1, 351),
    (0.775, 0, 2, 139),
    (0.825, 0, 1, 137),
    (0.925, 0, 4, 1042),
    (0.975, 0, 30, 2347),
]


def make_scored_df(spark, *rows):
    return create_small_dataframe(
        spark, [(s, label, Decimal(amount)) for s, label, amount in rows], SCORED_SCHEMA
    )


def test_threshold_metrics_for_typical_month(spark):
    rows = []
    for score, genuine_count, fraud_count, fraud_amount in TYPICAL_MONTH:
        rows += [(score, 0, 25)] * genuine_count + [
            (score, 1, 0 if n else fraud_amount) for n in range(fraud_count)
        ]
    actual = (
        metrics.compute_metrics_by_threshold(make_scored_df(spark, *rows))
        .orderBy("threshold")
        .collect()
    )

    assert [row.threshold for row in actual] == [step / 20 for step in range(21)]
    expected_tp = [65, 47, 45, 45, *[43] * 7, 42, 40, 39, 38, 37, 35, 34, 34, 30, 0]
    assert [row.tp for row in actual] == expected_tp
    assert [row.fp for row in actual] == [
        8911,
        100,
        45,
        24,
        13,
        8,
        6,
        6,
        6,
        5,
        4,
        4,
        3,
        1,
        *[0] * 7,
    ]
    expected_saved_pct = [100, 56, 56, 56, *[55] * 8, 54, 53, 53, 48, 47, 45, 45, 31, 0]
    assert [row.saved_money_pct for row in actual] == expected_saved_pct
    assert actual[1] == (
        0.05,
        47 / 65,
        47 / 147,
        47,
        100,
        8811,
        18,
        147,
        4267,
        7564,
        56,
    )
    assert actual[20] == (1.0, 0.0, 0.0, 0, 0, 8911, 65, 0, 0, 7564, 0)


def test_saved_percentage_uses_rounded_sums(spark):
    scored_df = make_scored_df(spark, (0.9, 1, "2.50"), (0.1, 1, "1.00"))
    row = metrics.compute_metrics_by_threshold(scored_df, [0.5]).first()
    assert (row.saved_money, row.defrauded_money, row.saved_money_pct) == (2, 4, 50)


def test_quotients_round_half_to_even(spark):
    cases = [
        (10, 4, 2),
        (14, 4, 4),
        (-10, 4, -2),
        (11, -4, -3),
        (0, 3, 0),
        (1, 0, None),
    ]
    cases.append((5 * 10**12 + 1, 2 * 10**12, 3))
    df = create_small_dataframe(
        spark, cases, "top bigint, bottom bigint, expected bigint"
    )
    result = df.select("top", "bottom", rounded_quotient(F.col("top"), F.col("bottom")))
    assert result.collect() == cases


def test_grid_step_matches_floating_point_comparison(spark):
    scores = [
        math.nextafter(k / 1000, toward)
        for k in range(1001)
        for toward in (0, k / 1000, 1)
    ]
    scores_df = create_small_dataframe(
        spark, [(score,) for score in scores], "score double"
    )
    for score, step in scores_df.select("score", grid_step("score", 1000)).collect():
        assert step / 1000 <= score < (step + 1) / 1000


def test_thresholds_for_small_review_capacities(spark):
    scored_df = make_scored_df(
        spark, *((score, 0, 1) for score in (0.9, 0.4005, 0.3005, 0.2, 0.2))
    )
    capacities = {str(cases): capacity.fixed_capacity(cases) for cases in (1, 2, 4, 5)}
    thresholds_df = capacity.find_capacity_thresholds(scored_df, capacities).orderBy(
        "capacity"
    )
    assert thresholds_df.select("over_capacity", "threshold", "alerts").collect() == [
        (True, None, None),
        (False, 0.301, 2),
        (False, 0.201, 3),
        (False, 0.0, 5),
    ]


def test_flag_alerts_warns_and_returns_nulls_when_over_capacity(spark, caplog):
    flagged_df = capacity.flag_alerts(make_scored_df(spark, (0.5, 1, 1), (0.1, 0, 1)))
    assert (
        flagged_df.select("threshold", "predicted_class").collect()
        == [(None, None)] * 2
    )
    assert "already fills the review capacity" in caplog.text


def test_expected_loss_ranks_high_amount_fraud_above_high_score_fraud(spark):
    scored_df = make_scored_df(
        spark, (0.9, 1, 1), (0.2, 1, 500), (0.5, 0, 10)
    ).selectExpr(
        "*",
        "bigint(score * 10) AS score_id",
        "timestamp_seconds(0) AS transaction_time",
    )
    savings_df = queues.compute_savings_by_ranking(scored_df, cases=1)
    assert collect_column(savings_df, "saved_amount", order="ranking") == [500, 1]


def test_review_queue_is_partitioned_by_month(spark, awkward_dir, tmp_path):
    queue_df = jobs.monthly_review_queue(spark, awkward_dir, str(tmp_path))
    partition_dirs = {path.name for path in tmp_path.glob("review_queue/*/month_end=*")}
    assert partition_dirs == {
        f"month_end={row.month_end}" for row in queue_df.collect()
    }
