"""Test streams with late data, edge-case batch boundaries and restarts."""

import random
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest

from tests.builders import collect_column, payments, reports
from tillwatch.functions.times import MICROS_PER_DAY
from tillwatch.session import create_small_dataframe
from tillwatch.sources.schemas import PAYMENTS, POSTCODE_AREAS, SCORES
from tillwatch.streaming import bursts
from tillwatch.streaming.bursts import PaymentBursts
from tillwatch.streaming.frauds import MerchantRisk
from tillwatch.streaming.inbox import Inbox, backfill
from tillwatch.streaming.profiles import AccountProfiles
from tillwatch.streaming.rolling import compute_spend_on_arrival


def split_into_batches(df, *last_ids, order_col="ingest_seq"):
    bounds = pairwise([0, *last_ids])
    return {
        f"upto-{upper}": df.filter(df[order_col].between(lower + 1, upper))
        for lower, upper in bounds
    }


def make_payments_at(spark, *times):
    return payments(spark, *({"transaction_time": f"2022-01-{time}"} for time in times))


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("order", ["shuffled", "reversed"])
def test_spend_on_arrival_when_nearly_every_payment_is_late(spark, order):
    rng = random.Random(5)
    times = [rng.randrange(80) * MICROS_PER_DAY // 4 for _ in range(400)]
    times = sorted(times, reverse=True) if order == "reversed" else times
    rows = [
        ("a1", n, time, Decimal(rng.randrange(-5, 99))) for n, time in enumerate(times)
    ]
    schema = (
        "account_number string, ingest_seq bigint, micros bigint, amount decimal(18,2)"
    )
    batch_df = create_small_dataframe(spark, rows[50:], schema)
    history_df = create_small_dataframe(spark, rows[:50], schema)

    actual = sorted(compute_spend_on_arrival(batch_df, history_df, spans=[7]).collect())
    for row, (_, ingest_seq, time, _) in zip(actual, rows[50:], strict=True):
        window_amounts = [
            r[3]
            for r in rows[: ingest_seq + 1]
            if 0 <= time - r[2] < 7 * MICROS_PER_DAY
        ]
        assert row[2:] == pytest.approx(
            (len(window_amounts), float(sum(window_amounts)) / len(window_amounts))
        )


def test_late_payments_merge_and_extend_bursts(spark, tmp_path):
    two_bursts = [
        "01 20:00",
        "01 21:00",
        "01 22:00",
        "02 00:00",
        "02 00:00",
        "02 01:00",
    ]
    below_min_size = ["01 17:00", "01 18:00"]
    unaffected_burst = ["02 02:00:00.000001", "02 02:30", "02 03:00"]
    payments_df = make_payments_at(
        spark, *two_bursts, *below_min_size, *unaffected_burst, "01 23:00", "01 19:00"
    )
    stream = PaymentBursts(spark, str(tmp_path))
    before_df = backfill(stream, payments=split_into_batches(payments_df, 11))
    assert collect_column(before_df, "payments", "first_time") == [3, 3, 3]
    after_df = backfill(stream, payments=split_into_batches(payments_df, 11, 13))
    assert collect_column(after_df, "payments", "first_time") == [10, 3]


def test_only_burst_hours_are_joined_back_to_hourly_buckets(
    spark, tmp_path, monkeypatch
):
    original_attach, lookup_counts = bursts.attach, []

    def attach_spy(facts, lookup, *args):
        if "start" in lookup.columns:
            lookup_counts.append(lookup.count())
        return original_attach(facts, lookup, *args)

    monkeypatch.setattr(bursts, "attach", attach_spy)
    payments_df = make_payments_at(
        spark, "05 10:00", "05 10:30", "05 11:00", "07 10:00", "05 01:00", "05 20:00"
    )
    result = backfill(
        PaymentBursts(spark, str(tmp_path)),
        payments=split_into_batches(payments_df, 4, 6),
    )
    assert collect_column(result, "payments", "first_time") == [
        3
    ] and lookup_counts == [2, 0]


def test_stream_resumes_with_live_data_after_backfill(spark, tmp_path):
    stream = AccountProfiles(spark, str(tmp_path))
    backfill(stream, payments={"history": payments(spark, {}, {})})
    inbox = Inbox(spark, f"{tmp_path}/inbox/payments", PAYMENTS)
    query = stream.start(inbox.stream(), every="100 milliseconds")
    try:
        inbox.deliver("today", payments(spark, {"ingest_seq": 3}))
        inbox.archive_processed(query)
    finally:
        query.stop()
    assert stream.read().first().payments == 3
    assert [entry.name for entry in Path(inbox.folder).iterdir()] == ["_archive"]
