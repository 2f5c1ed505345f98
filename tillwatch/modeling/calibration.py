"""Beta calibration (Kull, Silva Filho and Flach, 2017): logit(q) = a ln(p) - b ln(1 - p) + c.

Coefficients are fitted by maximum likelihood using Newton's method. Spark aggregates the gradient
and Hessian of all groups in one scan, so per-month fits need no more scans than a single fit.
"""

import json
import logging
import math
from collections.abc import Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.scores import clip_score, is_usable_score
from tillwatch.modeling.weights import ClassCounts
from tillwatch.session import create_small_dataframe
from tillwatch.sources.outputs import publish_table, read_table
from tillwatch.sources.scratch import materialize

logger = logging.getLogger(__name__)

CALIBRATION_SCHEMA = "scored_rows bigint, frauds bigint, a double, b double, c double"

_TERMS = ("log_p", "minus_log_q", "1D")
_TERM_PAIRS = tuple(combinations_with_replacement(range(len(_TERMS)), 2))
_MAX_SCANS = 80
# Newton's method converges quadratically, so a final step this small leaves an error of about 1e-6.
_STEP_TOLERANCE = 1e-3
# Large steps that improve the likelihood by less than this are diverging: no finite maximum exists.
_GAIN_TOLERANCE = 1e-9
# Relative tolerance for floating-point error in a likelihood summed over many rows.
_ROUNDING_TOLERANCE = 1e-10


class Calibration(NamedTuple):
    """Row counts and fitted coefficients, which are None if there is no finite maximum."""

    scored_rows: int = 0
    frauds: int = 0
    a: float | None = None
    b: float | None = None
    c: float | None = None

    @property
    def is_fitted(self) -> bool:
        return self.c is not None

    def probability(self, score_col: str) -> Column:
        """Return the calibrated probability, or null for an unusable score or a missing fit."""
        if not self.is_fitted:
            return F.lit(None).cast("double")
        p = clip_score(score_col)
        logit = self.a * F.log(p) - self.b * F.log1p(-p) + self.c
        return F.when(is_usable_score(score_col), 1 / (1 + F.exp(-logit)))

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the calibration as a single-row table and return the table."""
        return publish_table(
            create_small_dataframe(spark, [self], CALIBRATION_SCHEMA), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        return cls(**read_table(spark, path).first().asDict())


def fit_calibration(scored: DataFrame, score_col: str = "score") -> Calibration:
    """Fit a single calibration of `score_col` against `label`, warning if no fit is possible."""
    fit = fit_calibrations(scored, F.lit("all"), score_col).get("all", Calibration())
    if not fit.is_fitted:
        is_class_missing = fit.frauds in (0, fit.scored_rows)
        logger.warning(
            "No calibration can be fitted to %d rows with %d frauds: %s.",
            fit.scored_rows,
            fit.frauds,
            (
                "a class is missing"
                if is_class_missing
                else "the scores separate the classes completely"
            ),
        )
    return fit


def fit_calibrations(
    scored: DataFrame, group: Column, score_col: str = "score", min_class_rows: int = 1
) -> dict[str, Calibration]:
    """Fit a calibration per value of `group`, a low-cardinality string column such as the month.

    Groups with fewer than `min_class_rows` rows in either class are not fitted. If `a` or `b` is
    negative, the first negative one is fixed at 0 and the other two coefficients are refitted once.
    Raises `ArithmeticError` if a fit neither converges nor is found to have no finite maximum.
    """
    score_counts = materialize(
        scored.groupBy(group.alias("cohort"), clip_score(score_col).alias("p"))
        .agg(F.expr("count(*) AS n"), F.expr("count_if(label = 1) AS frauds"))
        .selectExpr(
            "cohort", "ln(p) AS log_p", "-log1p(-p) AS minus_log_q", "n", "frauds"
        )
    )
    group_sizes = (
        score_counts.groupBy("cohort").agg(F.sum("n"), F.sum("frauds")).collect()
    )
    counts = {name: ClassCounts(rows, frauds) for name, rows, frauds in group_sizes}
    optimizers = {
        name: _NewtonOptimizer(n)
        for name, n in counts.items()
        if n.smaller_class >= min_class_rows
    }
    for _ in range(_MAX_SCANS):
        trials = {
            name: opt.trial for name, opt in optimizers.items() if not opt.is_over
        }
        if not trials:
            break
        for name, evaluation in _evaluate_likelihood(score_counts, trials).items():
            optimizers[name].advance(evaluation)
    if unconverged := sorted(
        name for name, opt in optimizers.items() if not opt.is_over
    ):
        raise ArithmeticError(
            f"Calibrating {unconverged} did not converge in {_MAX_SCANS} scans."
        )
    return {
        name: Calibration(
            *count, *(optimizers[name].summit if name in optimizers else ())
        )
        for name, count in counts.items()
    }


class _LikelihoodEvaluation(NamedTuple):
    likelihood: float
    gradient: np.ndarray
    curvature: np.ndarray

    def newton_step(self, free: list[int]) -> np.ndarray:
        """Compute the Newton step for the `free` coefficients, rescaling to preserve tiny terms."""
        curvature = self.curvature[np.ix_(free, free)]
        scale = np.sqrt(np.maximum(curvature.diagonal(), 1e-100))
        scaled_step = np.linalg.lstsq(
            curvature / np.outer(scale, scale), self.gradient[free] / scale
        )[0]
        step = np.zeros(len(_TERMS))
        step[free] = scaled_step / scale
        return step


class _NewtonOptimizer:
    """Newton's method for one group, with backtracking when a step lowers the likelihood.

    The initial guess is halfway between the intercept-only model and the identity calibration. If
    that fits worse than the intercept-only model, the optimizer starts from that model instead.
    """

    def __init__(self, counts: ClassCounts) -> None:
        fraud_rate = counts.frauds / counts.rows
        self._base = np.array([0.0, 0.0, math.log(counts.frauds / counts.genuine)])
        self._base_likelihood = counts.frauds * self._base[
            2
        ] + counts.rows * math.log1p(-fraud_rate)
        self.summit: tuple[float, ...] = ()
        self.is_over = False
        self._start(free=[0, 1, 2])

    def advance(self, evaluation: _LikelihoodEvaluation) -> None:
        """Accept or reject `trial` based on its evaluation, then choose the next coefficients."""
        if not evaluation.likelihood >= self._best_likelihood * (
            1 + _ROUNDING_TOLERANCE
        ):
            self.trial = (
                self._base if self._best is None else (3 * self._best + self.trial) / 4
            )
            return
        self._best, self._best_likelihood = self.trial, evaluation.likelihood
        step = evaluation.newton_step(self._free)
        self.trial = self._best + step
        step_size = np.abs(step).max()
        is_flat = evaluation.gradient @ step < _GAIN_TOLERANCE
        if step_size < _STEP_TOLERANCE or (
            is_flat and step_size < np.abs(self.trial).max() / _MAX_SCANS
        ):
            self._arrive()
        elif is_flat:
            self.is_over = True

    def _start(self, free: list[int]) -> None:
        self._free = free
        self._best, self._best_likelihood = None, self._base_likelihood
        self.trial = (self._base + [0 in free, 1 in free, 0]) / 2

    def _arrive(self) -> None:
        negative_terms = [term for term in (0, 1) if self.trial[term] < 0]
        if negative_terms and len(self._free) == len(_TERMS):
            self._start(free=[term for term in self._free if term != negative_terms[0]])
        else:
            self.summit, self.is_over = tuple(self.trial.tolist()), True


def _evaluate_likelihood(
    score_counts: DataFrame, trials: Mapping[str, np.ndarray]
) -> dict[str, _LikelihoodEvaluation]:
    """Compute the log-likelihood, gradient and negative Hessian at each group's trial point."""
    # A single map literal keeps the generated code identical across scans.
    trials_json = json.dumps({name: trial.tolist() for name, trial in trials.items()})
    coefficients = F.from_json(F.lit(trials_json), "map<string, array<double>>")[
        F.col("cohort")
    ]
    sum_exprs = [
        "sum(frauds * z - n * (greatest(z, 0D) + log1p(exp(-abs(z)))))",
        *(f"sum((frauds - n * q) * {term})" for term in _TERMS),
        *(f"sum(n * q * (1 - q) * {_TERMS[i]} * {_TERMS[j]})" for i, j in _TERM_PAIRS),
    ]
    totals = (
        score_counts.withColumn("w", coefficients)
        .filter("w IS NOT NULL")
        .selectExpr("*", "w[0] * log_p + w[1] * minus_log_q + w[2] AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS q")
        .groupBy("cohort")
        .agg(F.expr(f"array({', '.join(sum_exprs)})"))
    )
    evaluations = {}
    for name, (likelihood, *derivatives) in totals.collect():
        gradient = np.array(derivatives[: len(_TERMS)])
        curvature = np.zeros((len(_TERMS),) * 2)
        for (i, j), value in zip(_TERM_PAIRS, derivatives[len(_TERMS) :], strict=True):
            curvature[i, j] = curvature[j, i] = value
        evaluations[name] = _LikelihoodEvaluation(likelihood, gradient, curvature)
    return evaluations
