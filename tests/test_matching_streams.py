"""Test streams that join fraud reports to payments using stored tables."""

import pytest

from tests.builders import payments, reports
from tillwatch.operators import joins
from tillwatch.streaming import frauds
from tillwatch.streaming.inbox import backfill


@pytest.fixture
def feeds(spark):
    """Return batches where e1's report follows its payment and e2 has early, duplicate and new reports."""
    early_report = ("2022-01-02", "e2")
    late_reports = (
        early_report,
        ("2022-01-03", "e1"),
        ("2022-01-04", "e2"),
        ("2022-01-05", None),
    )
    return {
        "payments": {
            "a": payments(spark, {}),
            "b": payments(
                spark, {"ingest_seq": 2}, {"ingest_seq": 3, "event_id": None}
            ),
        },
        "reports": {
            "a": reports(spark, early_report, early_report),
            "b": reports(spark, *late_reports),
        },
    }


def test_rejects_checkpoint_with_existing_join_state(spark, tmp_path):
    (tmp_path / "checkpoint/state/0").mkdir(parents=True)
    with pytest.raises(ValueError, match="new folder"):
        frauds.ConfirmedFrauds(spark, str(tmp_path))


def test_merchant_risk_aggregates_without_join_state(spark, feeds, tmp_path):
    result = backfill(frauds.MerchantRisk(spark, str(tmp_path)), **feeds)
    assert result.collect() == [("m1", 2, 3, 2 / 3)]
    assert not list(tmp_path.glob("checkpoint/state/*"))


@pytest.mark.usefixtures("no_broadcast")
def test_unreported_payments_are_filtered_before_shuffle_join(
    spark, tmp_path, monkeypatch
):
    original_attach, fact_counts = joins.attach, []

    def attach_spy(facts, *args):
        fact_counts.append(facts.count())
        return original_attach(facts, *args)

    monkeypatch.setattr(joins, "attach", attach_spy)
    result = backfill(
        frauds.MerchantRisk(spark, str(tmp_path)),
        payments={
            "a": payments(spark, *[{}] * 200),
            "b": payments(spark, {"event_id": None}),
        },
        reports={
            name: reports(spark, ("2022-01-02", f"e{n}"))
            for n, name in enumerate("ab", 1)
        },
    )
    assert result.collect() == [("m1", 2, 201, 2 / 201)]
    assert sum(fact_counts) == 2
