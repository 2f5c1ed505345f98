"""Test per-card alert outcomes against a hand-computed example."""

from tests.builders import payments, reports
from tillwatch.cleaning.enrichment import add_labels
from tillwatch.evaluation.cards import compute_card_outcomes, aggregate_by_outcome
from tillwatch.session import create_small_dataframe


def test_card_is_blocked_at_first_alerted_fraud(spark):
    payment_rows = [
        ("a1", "2022-01-01T00:00", "genuine", 1),
        ("a1", "2022-01-01T01:00", "first", 2),
        ("a1", "2022-01-01T02:30", "tie2", 4),
        ("a1", "2022-01-01T02:30", "tie1", 8),
        ("a1", "2022-01-02T00:00", "later", 16),
        ("A1", "2022-01-01T00:00", "unseen", 32),
        ("b1", "2022-01-01T00:00", "harmless", 64),
        ("c1", "2022-01-01T00:00", None, 128),
    ]
    columns = ("account_number", "transaction_time", "event_id", "transaction_amount")
    payments_df = payments(
        spark, *(dict(zip(columns, row, strict=True)) for row in payment_rows)
    )
    report_rows = [
        ("2022-02-01", e) for e in ("first", "tie1", "tie2", "tie2", "later", "unseen")
    ]
    score_rows = [
        ("genuine", 1.0),
        ("tie2", 0.05),
        ("tie2", 0.9),
        ("harmless", 0.5),
        (None, 0.5),
    ]
    score_rows += [("unseen", score) for score in (0.049, 99.0, float("nan"), None)]
    scores_df = create_small_dataframe(
        spark, score_rows, "event_id string, score double"
    )

    outcomes_df = compute_card_outcomes(
        add_labels(payments_df, reports(spark, *report_rows)), scores_df
    )

    assert sorted(outcomes_df.drop("blocked_time").collect()) == [
        ("A1", 0, 1, "missed", None, 0, 32),
        ("a1", 2, 4, "caught", 1.5, 20, 10),
        ("b1", 1, 0, "false_alarm", None, 0, 0),
    ]
    assert sorted(aggregate_by_outcome(outcomes_df).collect()) == [
        ("caught", 1, 1.5, 20, 10),
        ("false_alarm", 1, None, 0, 0),
        ("missed", 1, None, 0, 32),
    ]
