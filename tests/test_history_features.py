"""Test history features on tables other than payments."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tillwatch.features.history import add_history_features
from tillwatch.session import create_small_dataframe

TRANSFERS = [
    (10, "x", date(2022, 4, 2), 4.0, "third"),
    (9, "x", date(2022, 4, 2), -2.0, "second"),
    (11, "x", date(2022, 4, 1), 1.0, "first"),
    (1, "x", date(2022, 4, 4), 9.0, "after the clocks changed"),
    (2, None, date(2022, 4, 4), 1.0, "no key"),
    (3, "x", None, 1.0, "no time"),
    (4, "x", date(2022, 4, 3), None, "no amount"),
]
SCHEMA = "id int, sender string, day date, sent double, note string"


@pytest.mark.parametrize(
    ("names", "amount_type"),
    [
        (("id", "sender", "day", "sent", "note"), "int"),
        (("_n", "a.b", "transaction_amount", "s`ent", "_micros"), "double"),
        (("given", "row_id", "_delta", "account_number", "_slice"), "decimal(38, 18)"),
    ],
)
def test_features_are_independent_of_column_names_and_amount_type(
    spark, names, amount_type
):
    transfers_df = create_small_dataframe(spark, TRANSFERS, SCHEMA)
    typed_df = transfers_df.withColumn("sent", F.col("sent").cast(amount_type))
    column_mapping = dict(
        zip(("row_id", "key", "time", "amount"), names[:4], strict=True)
    )
    features_df = add_history_features(
        typed_df.toDF(*names), **column_mapping, spans=[2, 3]
    )
    rows = sorted(features_df.collect(), key=lambda row: (row[2], row[0]))

    assert features_df.columns[:5] == list(names)
    assert [row[:5] for row in rows] == [TRANSFERS[i] for i in (2, 1, 0, 3)]
    assert [row.account_tx_count_2d for row in rows] == [1, 2, 3, 1]
    assert [row.account_avg_amount_3d for row in rows] == pytest.approx(
        [1, -0.5, 1, 11 / 3]
    )
    assert [row.median_transaction_amount for row in rows] == [1, -0.5, 1, 2.5]
    assert [row.transaction_hours_diff for row in rows] == [None, 24, 0, 48]
    assert rows[0].std_transaction_amount is None
    assert rows[2].std_transaction_amount == pytest.approx(3)
    assert rows[2].z_score_transaction_amount == pytest.approx(1)


def test_equal_floats_have_zero_stddev_and_features_overwrite_existing_columns(spark):
    df = spark.range(50).selectExpr(
        "id",
        "1 AS k",
        "timestamp_seconds(id) AS t",
        "0.1D AS v",
        "'old' AS std_transaction_amount",
    )
    features_df = add_history_features(df, key="k", time="t", amount="v", row_id="id")
    with_history_df = features_df.filter("id > 0")
    stats_df = with_history_df.select(
        "std_transaction_amount", "z_score_transaction_amount"
    )
    assert stats_df.distinct().collect() == [(0.0, None)]
