"""Test that deduplication drops redelivered payments without shuffling unique ones."""

import pytest

from tests.builders import payments
from tillwatch.cleaning import rules
from tillwatch.operators import joins


@pytest.mark.parametrize("hashes", [64, joins._HASHES])
def test_compares_only_candidate_duplicates_and_tolerates_hash_collisions(
    spark, monkeypatch, hashes
):
    original_keep_first_copies = rules.keep_first_copies
    candidate_counts = []

    def keep_first_copies_spy(df):
        candidate_counts.append(df.count())
        return original_keep_first_copies(df)

    invalid_then_duplicate = [{"transaction_amount": 0}, {"event_id": "e1"}]
    payments_df = payments(
        spark, *invalid_then_duplicate, *[{"event_id": None}] * 3, *[{}] * 300
    )
    expected = sorted(rules.clean_rows(payments_df).collect())
    monkeypatch.setattr(joins, "_HASHES", hashes)
    monkeypatch.setattr(rules, "keep_first_copies", keep_first_copies_spy)
    assert sorted(rules.clean_rows(payments_df, stored=True).collect()) == expected
    assert len(expected) == 301
    assert candidate_counts[0] > 5 if hashes == 64 else candidate_counts == [5]
