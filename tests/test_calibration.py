"""Test calibration against Spark's logistic regression and on degenerate samples."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from tillwatch.modeling import calibration
from tillwatch.modeling.calibration import Calibration, fit_calibration
from tillwatch.session import create_small_dataframe

SCHEMA = "score double, label int"


def build_design_matrix(scores):
    p = np.clip(scores, 2.0**-52, 1 - 2.0**-52)
    return np.column_stack([np.log(p), -np.log1p(-p), np.ones(len(p))])


def sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


def generate_scored_df(spark, coefficients, num_rows=3000):
    rng = np.random.default_rng(0)
    scores = rng.random(num_rows)
    labels = rng.random(num_rows) < sigmoid(build_design_matrix(scores) @ coefficients)
    return create_small_dataframe(
        spark, zip(scores.tolist(), map(int, labels), strict=True), SCHEMA
    )


def assert_maximum_likelihood(fit, rows):
    """Assert the Newton step is near zero, which implies a maximum as the log-likelihood is concave."""
    scores, labels = np.array(rows).T
    coefficients = np.array([fit.a, fit.b, fit.c])
    q = sigmoid(build_design_matrix(scores) @ coefficients)
    x = build_design_matrix(scores)[:, coefficients != 0]
    step = np.linalg.solve(x.T * (q * (1 - q)) @ x, x.T @ (labels - q))
    assert np.abs(step).max() < 1e-4
    assert (fit.scored_rows, fit.frauds) == (len(labels), labels.sum())


@pytest.mark.parametrize(
    ("truth", "kept"),
    [((1.5, 0.7, -1), [0, 1]), ((-1, 1.5, -3), [1]), ((2, -1, 2), [0])],
)
def test_fit_matches_logistic_regression_and_drops_negative_term(spark, truth, kept):
    scored_df = generate_scored_df(spark, np.array(truth))
    feature_cols = [[F.log("score"), -F.log1p(-F.col("score"))][term] for term in kept]
    training_df = scored_df.withColumn(
        "features", array_to_vector(F.array(feature_cols))
    )
    reference_model = LogisticRegression(tol=1e-10).fit(training_df)
    expected = np.array([0, 0, reference_model.intercept])
    expected[kept] = reference_model.coefficients.toArray()
    assert fit_calibration(scored_df)[2:] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([], "a class is missing"),
        ([(0.1, 0), (0.9, 0)], "a class is missing"),
        ([(0.1, 0), (0.2, 0), (0.8, 1), (0.9, 1)], "separate the classes"),
    ],
)
def test_degenerate_sample_logs_reason_and_yields_null_probabilities(
    spark, caplog, rows, complaint
):
    scored_df = create_small_dataframe(spark, rows, SCHEMA)
    fit = fit_calibration(scored_df)
    assert fit == Calibration(len(rows), sum(label for _, label in rows))
    assert complaint in caplog.text
    assert scored_df.filter(fit.probability("score").isNotNull()).isEmpty()


def test_probability_is_null_for_invalid_scores(spark):
    scores = [0.0, 0.25, 1.0, None, math.nan, -0.1, 1.1]
    scored_df = create_small_dataframe(spark, [(score, 0) for score in scores], SCHEMA)
    identity = Calibration(a=1.0, b=1.0, c=0.0)
    actual = [p for (p,) in scored_df.select(identity.probability("score")).collect()]
    assert actual == pytest.approx([0, 0.25, 1, None, None, None, None])


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(calibration, "_MAX_SCANS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_calibration(generate_scored_df(spark, [2.0, 1.0, -1.0]))
