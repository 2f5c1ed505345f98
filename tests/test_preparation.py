"""Test dataset splits, cross-validation folds, sample weights and categorical encoding."""

import math
from collections import Counter

import pytest

from tests.builders import collect_column, payments
from tillwatch.modeling import encoding, splits
from tillwatch.modeling.weights import add_weights
from tillwatch.sources.outputs import read_table


def labels(spark, num_rows, num_frauds):
    return spark.range(num_rows).selectExpr(
        "7 * id - 50 AS ingest_seq", f"int(id < {num_frauds}) AS label"
    )


def assert_exact_split(rows):
    for label, size in Counter(row.label for row in rows).items():
        test_size = math.ceil(size / 13)
        validation_size = math.ceil((size - test_size) / 5)
        expected = Counter(
            test=test_size,
            validation=validation_size,
            train=size - test_size - validation_size,
        )
        assert Counter(row.split for row in rows if row.label == label) == expected


def assert_even_folds(rows):
    for label in {row.label for row in rows}:
        sizes = [
            sum(row.fold == fold for row in rows if row.label == label)
            for fold in range(3)
        ]
        assert max(sizes) - min(sizes) <= 1
        assert sum(sizes) == sum(row.label == label for row in rows)


@pytest.mark.parametrize(
    ("rows", "frauds"), [(0, 0), (1, 0), (15, 2), (26, 13), (30_000, 211)]
)
def test_stratified_splits_and_folds_have_exact_sizes(spark, rows, frauds):
    assigned = splits.add_folds(splits.add_split(labels(spark, rows, frauds))).collect()
    assert len(assigned) == rows
    assert_exact_split(assigned)
    assert_even_folds(assigned)


def test_split_depends_on_seed_but_not_partitioning(spark):
    labels_df = labels(spark, 13_000, 130)
    split_rows = sorted(splits.add_split(labels_df).collect())
    assert sorted(splits.add_split(labels_df.repartition(7)).collect()) == split_rows
    assert sorted(splits.add_split(labels_df, seed=3).collect()) != split_rows

    test_counts_by_decile = Counter(
        i // 1300 for i, row in enumerate(split_rows) if row.split == "test"
    )
    assert all(65 <= test_counts_by_decile[decile] <= 135 for decile in range(10))


def test_weights_match_hand_computed_values(spark):
    payments_df = payments(
        spark, *({"transaction_amount": amount} for amount in (10.01, 0.2, 500))
    )
    weighted_df = add_weights(
        payments_df.selectExpr("*", "int(ingest_seq < 3) AS label")
    )
    assert collect_column(weighted_df, "sample_weight") == [11, 1, 1]
    assert collect_column(weighted_df, "training_weight") == [8.25, 0.75, 1.5]


def test_indicators_follow_byte_order_and_ignore_unseen_values(spark):
    training_df = payments(spark, *({"mcc": code} for code in ("2", "10", None, "")))
    levels_df = encoding.fit_levels(
        training_df, ["mcc", "pos_entry_mode"], drop_first=True
    )
    assert collect_column(levels_df, "indicator", order="position") == [
        "mcc_10",
        "mcc_2",
        "mcc_missing_value",
    ]

    new_df = payments(spark, {"mcc": "2"}, {"mcc": "new"}, {"mcc": None}).select(
        "ingest_seq", "mcc"
    )
    sparse_df = encoding.add_positions(new_df, levels_df, {"mcc": "at"})
    assert sorted(sparse_df.collect()) == [
        (1, "2", 1, 3),
        (2, "new", None, 3),
        (3, None, 2, 3),
    ]
    dense_df = encoding.to_indicator_columns(new_df, levels_df, ["mcc"])
    assert dense_df.columns == ["ingest_seq", "mcc_10", "mcc_2", "mcc_missing_value"]
    assert sorted(dense_df.collect()) == [(1, 0, 1, 0), (2, 0, 0, 0), (3, 0, 0, 1)]
