"""Minimum covariance determinant (MCD) estimation for many populations at once, without sampling.

The estimate is the mean and covariance of the most concentrated half of the rows. Starting from the
rows nearest the median, each concentration step (Rousseeuw and Van Driessen, 1999) refits to the
half nearest the previous estimate. A final reweighting step refits to all inliers. A variance floor
on the diagonal keeps the covariance non-singular when most rows are identical.

Each step is one aggregation: moments are summed into narrow distance buckets (shells), and the
nearest half is a sum of shells, with the last one weighted pro rata. No population is sorted or
held in a single task.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.llm.rows import materialize_and_clean_shuffle
from tillwatch.llm.tasks import make_chunked_udf

# Each estimate has a fixed size of under a kilobyte, so a row limit bounds the broadcast.
_MAX_BROADCAST_ESTIMATES = 20_000
_SHELLS_PER_UNIT = 50
_INLIER_QUANTILE = 0.975

_ESTIMATE_TYPE = pa.struct(
    [
        ("centre", pa.list_(pa.float64())),
        ("whitening", pa.list_(pa.float64())),
        ("log_determinant", pa.float64()),
        ("is_final", pa.bool_()),
    ]
)


def fit_mcd(
    points: DataFrame, floors: Sequence[float], tolerance: float = 0.01
) -> DataFrame:
    """Fit one MCD estimate of the vectors `x` per `population`, for use with `robust_distance`.

    `floors` are the minimum standard deviations. A population converges once a step lowers its log
    determinant by less than `tolerance`, which is guaranteed because the floors bound it from below.
    """
    dim, floors = len(floors), np.array(floors)
    refit_udf = make_chunked_udf(
        partial(_refit, floors=floors, tolerance=tolerance), _ESTIMATE_TYPE
    )
    products = [f"x[{i}] * x[{j}]" for i, j in zip(*np.tril_indices(dim), strict=True)]
    terms = ["1D", *(f"x[{i}]" for i in range(dim)), *products]
    moments = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    shell = F.floor(_SHELLS_PER_UNIT * F.log1p(robust_distance(dim) ** 2))

    next_estimates = _initialize_from_medians(points, floors)
    converged = []
    while True:
        progress = Observation()
        estimates = materialize_and_clean_shuffle(
            next_estimates.observe(
                progress, F.count_if(~F.col("is_final")).alias("open")
            )
        )
        converged.append(
            estimates.filter("is_final").select("population", "centre", "whitening")
        )
        if not (num_active := progress.get.get("open")):
            return materialize_and_clean_shuffle(
                reduce(DataFrame.unionByName, converged)
            )
        active_estimates = estimates.filter("NOT is_final")
        if num_active <= _MAX_BROADCAST_ESTIMATES:
            active_estimates = F.broadcast(active_estimates)
        next_estimates = (
            points.join(active_estimates, "population")
            .groupBy("population", "log_determinant", shell.alias("shell"))
            .agg(moments.alias("moments"))
            .groupBy("population", "log_determinant")
            .agg(F.collect_list(F.struct("shell", "moments")).alias("shells"))
            .select(
                "population", refit_udf("shells", "log_determinant").alias("estimate")
            )
            .select("population", "estimate.*")
        )


def robust_distance(dim: int) -> Column:
    """Return the Mahalanobis distance of `x` (length `dim`) under the estimate joined to its row."""
    whitened_exprs = (
        " + ".join(
            f"whitening[{i * (i + 1) // 2 + j}] * (x[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dim)
    )
    return F.expr(f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in whitened_exprs)})")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _chi_square_cdf(value: float, dof: int) -> float:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance)).cdf((value / dof) ** (1 / 3))


def _initialize_from_medians(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Build diagonal estimates centred on the medians. Rounding bounds the exact median's memory."""
    bin_widths = [float(floor) / 10 for floor in floors]
    medians = [
        F.median(F.round(F.col("x")[i] / width)) * width
        for i, width in enumerate(bin_widths)
    ]
    whitening = np.diag(np.reciprocal(floors))[np.tril_indices(len(floors))]
    return points.groupBy("population").agg(
        F.array(*medians).alias("centre"),
        F.lit(whitening).alias("whitening"),
        F.lit(math.inf).alias("log_determinant"),
        F.lit(False).alias("is_final"),
    )


def _refit(
    shells: pa.Array, prev_log_dets: pa.Array, floors: np.ndarray, tolerance: float
) -> list:
    """Compute each population's next estimate from the moments of its shells."""
    dim, estimates = len(floors), []
    for population, prev_log_det in zip(shells, prev_log_dets.to_pylist(), strict=True):
        shell_ids, moments = population.values.sort(by="shell").flatten()
        moments = moments.flatten().to_numpy().reshape(len(shell_ids), -1)
        counts = moments[:, 0]
        support_size = min(counts.sum(), (counts.sum() + dim + 1) // 2)
        centre, covariance = _estimate_from_nearest_rows(moments, support_size, floors)
        log_det = np.linalg.slogdet(covariance).logabsdet
        is_final = bool(log_det > prev_log_det - tolerance)
        if is_final:
            max_inlier_shell = _SHELLS_PER_UNIT * math.log1p(
                chi_square_quantile(_INLIER_QUANTILE, dim)
            )
            num_inliers = counts[shell_ids.to_numpy() <= max_inlier_shell].sum()
            if num_inliers > support_size:
                centre, covariance = _estimate_from_nearest_rows(
                    moments, num_inliers, floors, _INLIER_QUANTILE
                )
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))[np.tril_indices(dim)]
        estimates.append((centre, whitening, log_det, is_final))
    return estimates


def _estimate_from_nearest_rows(
    moments: np.ndarray,
    num_rows: float,
    floors: np.ndarray,
    support_fraction: float | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the nearest `num_rows` rows.

    The consistency correction assumes they are the central `support_fraction` of a normal
    distribution.
    """
    dim, counts = len(floors), moments[:, 0]
    weights = np.clip((num_rows - (np.cumsum(counts) - counts)) / counts, 0, 1)
    means = weights @ moments / num_rows
    centre = means[1 : dim + 1]
    second_moments = np.zeros((dim, dim))
    second_moments[np.tril_indices(dim)] = means[dim + 1 :]
    scatter = second_moments + np.tril(second_moments, -1).T - np.outer(centre, centre)
    support_fraction = support_fraction or num_rows / counts.sum()
    if support_fraction < 1:
        scatter *= support_fraction / _chi_square_cdf(
            chi_square_quantile(support_fraction, dim), dim + 2
        )
    return centre, scatter + np.diag(floors**2)
