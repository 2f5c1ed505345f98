"""Test jobs on small synthetic datasets against hand-computed expected results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.awkward import write_tables
from tests.builders import make_payment_rows, parse_utc
from tillwatch.evaluation import jobs as evaluation
from tillwatch.features import jobs as features
from tillwatch.investigation import jobs as investigation
from tillwatch.reports import jobs as reports

JANUARY = date(2022, 1, 31)
FEBRUARY = date(2022, 2, 28)

LOOKUPS = {
    "mcc_industries": [("5411", "Food")],
    "country_codes": [("GB", "826"), ("BV", "74")],
    "country_zones": [("GB", 1, "Europe/London")],
    "postcode_areas": [("E",), ("E",)],
}

# (event ID, transaction date, amount, score). e2 and e4 are fraudulent; the last score is invalid.
SCORES = [
    ("e1", "01-01", 10, 0.0),
    ("e2", "01-02", 20, 0.04),
    ("e3", "02-01", 30, 0.25),
    ("e4", "02-02", 40, 0.25),
    ("e5", None, 50, 0.5),
    ("e2", "02-03", 60, math.nan),
]


def make_payment(
    timestamp="01-01", amount=10, account="a1", merchant="m1", **overrides
):
    ids = {"account_number": account, "merchant_id": merchant}
    return (
        {
            "transaction_time": timestamp and f"2022-{timestamp}",
            "transaction_amount": amount,
        }
        | ids
        | overrides
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on payments e1, e2, ... and their fraud reports, and return the sorted rows."""

    def round_if_float(value):
        return round(value, 9) if isinstance(value, float) else value

    def run_job(job, payments=(), scores=(), **report_dates):
        data_dir = write_tables(
            tmp_path,
            card_transactions=make_payment_rows(*payments),
            fraud_reports=[
                (parse_utc(day and f"2022-{day}"), event_id)
                for event_id, day in report_dates.items()
            ],
            payment_scores=[
                (
                    score_id,
                    event_id,
                    parse_utc(day and f"2022-{day}"),
                    Decimal(amount),
                    score,
                )
                for score_id, (event_id, day, amount, score) in enumerate(scores)
            ],
            **LOOKUPS,
        )
        rows = job(spark, data_dir).toArrow().to_pylist()
        return sorted(tuple(map(round_if_float, row.values())) for row in rows)

    return run_job


@pytest.fixture
def run_on_scores(run):
    return lambda job, payments=(): run(
        job, payments, SCORES, e2="03-01", e4="03-01", e5=None
    )


def test_account_rfm_snapshot(run):
    payments = [
        make_payment("01-01", 10),
        make_payment("01-24", 40),
        make_payment("01-31", 5, account="a2"),
    ]
    assert run(features.account_rfm_snapshot, payments) == [
        (
            "a1",
            parse_utc("2022-01-24"),
            168,
            2,
            50,
            25,
            0,
            None,
            0,
            None,
            1,
            40,
            1,
            40,
            1,
            40,
        ),
        ("a2", parse_utc("2022-01-31"), 0, 1, 5, 5, *[1, 5] * 5),
    ]


def test_merchant_recent_risk(run):
    payments = [
        make_payment("01-01"),
        make_payment("01-01"),
        make_payment("01-08"),
        make_payment("01-09"),
    ]
    assert run(features.merchant_recent_risk, payments, e1="01-08", e2="01-08") == [
        ("m1", date(2022, 1, 1), 0, 0, None, 0, 0, None),
        ("m1", date(2022, 1, 8), 2, 0, 0, 2, 0, 0),
        ("m1", date(2022, 1, 9), 1, 2, 2, 3, 2, 0.666666667),
    ]


def test_category_risk_history(run):
    payments = [
        make_payment("01-01", mcc=None),
        make_payment("01-02"),
        make_payment("01-02"),
    ]
    payments.append(make_payment("01-03", mcc=None, pos_entry_mode="7"))
    assert run(features.category_risk_history, payments, e1="01-02") == [
        *[(ingest_seq, 0, 0, 0) for ingest_seq in (1, 2, 3)],
        (4, 1 / 2, 1 / 4, 0),
    ]


def test_calibration_curve(run_on_scores):
    expected = [(0, 2, 0.04, 0.5), (4, 2, 0.5, 0.5), (9, 1, 1, 0)]
    assert run_on_scores(evaluation.calibration_curve) == expected


def test_score_log_loss(run_on_scores):
    assert run_on_scores(evaluation.score_log_loss) == [
        ("2022-01", 2, 1, round(-math.log(0.04) / 2, 9)),
        ("2022-02", 2, 1, round(-math.log(0.75 * 0.25) / 2, 9)),
        ("all", 5, 2, round(-math.log(0.04 * 0.75 * 0.25 * 0.5) / 5, 9)),
    ]


def test_precision_recall_curve(run_on_scores):
    assert run_on_scores(evaluation.precision_recall_curve) == [
        (0.0, 5, 2, 0.4, 1, 60),
        (0.04, 4, 2, 0.5, 1, 60),
        (0.25, 3, 1, 0.333333333, 0.5, 40),
        (0.5, 1, 0, 0, 0, 0),
    ]


def test_segment_alert_metrics(run_on_scores):
    payments = [*[make_payment()] * 4, make_payment(event_id="e4", pos_entry_mode="7")]
    assert run_on_scores(evaluation.segment_alert_metrics, payments) == [
        ("Food", "5", 4, 2, 2, 1, 0.5, 0.5, 40, 20),
        ("missing_value", "missing_value", 1, 0, 1, 0, 0, 0, 0, 0),
    ]


def test_threshold_backtest(run_on_scores):
    assert run_on_scores(evaluation.threshold_backtest) == [
        (JANUARY, 2, 1, 1, None, None, None, None, None),
        (FEBRUARY, 2, 1, 1, 0.001, 2, 1, 40, False),
    ]


def test_riskiest_merchants(run):
    payments = (
        [make_payment()] * 20
        + [make_payment(merchant="m2")] * 40
        + [make_payment(merchant="m3")] * 19
    )
    report_dates = dict.fromkeys(["e1", "e21", "e22", "e61"], "02-01")
    assert run(investigation.riskiest_merchants, payments, **report_dates) == [
        (1, "m2", 40, 2, 1, 20, 0.05),
        (2, "m1", 20, 1, 1, 10, 0.05),
    ]


def test_account_amount_outliers(run):
    amounts_by_account = {
        "a1": [7, 13] * 5 + [19.49],
        "a2": [7, 13] * 5 + [19.48],
        "a3": [1] * 9 + [999],
    }
    payments = [
        make_payment(f"01-{day:02}", amount, account)
        for account, amounts in amounts_by_account.items()
        for day, amount in enumerate(amounts, start=1)
    ]
    assert run(investigation.account_amount_outliers, payments, e11="02-01") == [
        (11, "a1", Decimal("19.49"), 10, 10, round(math.sqrt(10), 9), 1)
    ]


def test_common_purchase_points(run):
    purchases = [
        make_payment("01-01", account=account) for account in ("a1", "a2", "a3", "a4")
    ]
    frauds = [("01-02", "a1"), ("01-31", "a2"), ("01-31 00:01", "a3")]
    payments = purchases + [
        make_payment(timestamp, account=account, merchant="m2")
        for timestamp, account in frauds
    ]
    report_dates = dict.fromkeys(["e5", "e6", "e7"], "02-01")
    assert run(investigation.common_purchase_points, payments, **report_dates) == [
        ("m1", 2, 4, 0.5)
    ]


def test_fraud_exposure_spread(run):
    # The account's exposure x starts at 1 and is updated to 1 - 0.85 * x on each iteration.
    account_exposure = 1 / 1.85 + (1 - 1 / 1.85) * 0.85**10
    payments = [
        make_payment(),
        make_payment(),
        make_payment(account="a2", merchant="m2"),
    ]
    assert run(investigation.fraud_exposure_spread, payments, e1="02-01") == [
        ("account", "a1", 1, round(account_exposure, 9)),
        ("account", "a2", 1, 0),
        ("merchant", "m1", 1, round(1 - account_exposure, 9)),
        ("merchant", "m2", 1, 0),
    ]


def test_fraud_by_segment(run):
    rows = run(
        reports.fraud_by_segment,
        [make_payment(amount=1), make_payment(amount=2, mcc="9")],
        e2="02-01",
    )
    assert len(rows) == 4 * 2 + 4
    assert [row for row in rows if row[0] in (1, 6)] == [
        (1, "Food", "GB", "(all)", 1, 0, 0, 1, 0),
        (1, "missing_value", "GB", "(all)", 1, 1, 1, 2, 2),
        (6, "(all)", "(all)", "5", 2, 1, 0.5, 3, 2),
    ]


def test_fraud_by_local_hour(run):
    # 3 July 2022 was a Sunday, and London was an hour ahead of UTC.
    payments = [make_payment("07-03 23:30"), make_payment("01-03 00:10")]
    payments.append(make_payment("07-03 23:30", merchant_country="74"))
    assert run(reports.fraud_by_local_hour, payments, e1="08-01") == [
        (0, 0, 2, 1, 0.5, 20, 10),
        (6, 23, 1, 0, 0, 10, 0),
    ]


def test_report_delay(run):
    report_dates = {"e1": "01-09", "e2": "01-17", "e3": "01-18", "e4": "02-10"}
    assert run(
        reports.report_delay, [make_payment("01-10 23:00")] * 5, **report_dates
    ) == [(JANUARY, 4, (-1 + 7 + 8 + 31) / 4, 7.5, 31, 1, 2, 3)]


def test_monthly_category_drift(run):
    payments = [make_payment(mcc=code) for code in "AAAB"] + [
        make_payment("02-01", mcc=c) for c in ("A", None)
    ]
    assert run(reports.monthly_category_drift, [*payments, make_payment("04-01")]) == [
        ("mcc", 0, FEBRUARY, 2, (0.25 + 0.25 + 0.5) / 2, 1),
        ("merchant_country", 0, FEBRUARY, 2, 0, 0),
        ("pos_entry_mode", 0, FEBRUARY, 2, 0, 0),
    ]
