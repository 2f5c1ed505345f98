"""Test baselines against sort-based deciles and drift against a hand-computed example."""

import math
from datetime import date

import numpy as np
import pytest

from tests.builders import get_final_plan
from tillwatch.modeling import drift as drift_module
from tillwatch.modeling.drift import fit_baseline, monthly_drift
from tillwatch.sources.scratch import materialize


@pytest.mark.parametrize("size", [1, 7, 300_001])
def test_deciles_are_exact_even_above_sketch_capacity(spark, size):
    df = spark.range(size, numPartitions=5).selectExpr(
        "xxhash64(id) / 1e9D AS spread",
        "double(id) AS rising",
        "IF(id % 3 = 0, 0, id % 7) AS tied",
    )
    pandas_df = df.toPandas()
    positions = [math.ceil(k * size / 10) - 1 for k in range(1, 10)]
    baseline = fit_baseline(df, df.columns).collect()
    assert len(baseline) == 3
    for row in baseline:
        assert row.edges == np.sort(pandas_df[row.predictor])[positions].tolist()
        assert sum(row.shares) == pytest.approx(1)


def test_psi_uses_minimum_share_for_empty_bins(spark):
    def make_month_df(first_day, value_expr):
        time_expr = f"TIMESTAMP '{first_day}T00:00:00Z' AS transaction_time"
        return spark.range(10).selectExpr(time_expr, f"{value_expr} AS x")

    january = make_month_df("2022-01-01", "double(id)")
    february = make_month_df("2022-02-01", "id * 1e-8D")
    drift_df = monthly_drift(
        january.union(february), materialize(fit_baseline(january, ["x"]))
    )
    psi = 0.9 * math.log(10) + 9 * (0.0001 - 0.1) * math.log(0.001)
    assert sorted(drift_df.collect()) == [
        ("x", date(2022, 1, 31), 10, 0),
        ("x", date(2022, 2, 28), 10, pytest.approx(psi)),
    ]


def test_bin_counts_handle_null_and_nan_without_explode(spark):
    df = spark.range(1000).selectExpr(
        "IF(id < 500, NULL, 750D - id) AS half",
        "double(NULL) AS none",
        "double('NaN') AS nan",
    )
    baseline = {row.predictor: row for row in fit_baseline(df, df.columns).collect()}
    assert set(baseline) == {"half", "nan"} and baseline["nan"].shares[-1] == 1
    assert baseline["half"][1:] == (list(range(-200, 201, 50)), [0.1] * 10)
    counts_df = drift_module._bin_counts(df, {"half": baseline["half"].edges})
    assert "Generate" not in get_final_plan(counts_df)
