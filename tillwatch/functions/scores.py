"""Column expressions for fraud scores in the range [0, 1]."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPSILON = 2.0**-52


def is_usable_score(score: str) -> Column:
    """Return whether the score is in [0, 1]. False for NaN, which Spark sorts above all numbers."""
    return F.col(score).between(0.0, 1.0)


def clip_score(score: Column | str) -> Column:
    """Clip the score to [epsilon, 1 - epsilon], so that log(p) and log(1 - p) are finite."""
    return F.least(F.greatest(score, F.lit(_EPSILON)), F.lit(1 - _EPSILON))


def log_loss(score: Column | str) -> Column:
    """Return the per-row log loss: the negative log probability of the true `label`."""
    p = clip_score(score)
    return -F.when(F.col("label") == 1, F.log(p)).otherwise(F.log1p(-p))


def grid_step(score: str, num_steps: int) -> Column:
    """Return the largest integer k such that `score >= k / num_steps` in double precision.

    Flooring `score * num_steps` is not enough: the product can round across an integer boundary.
    """
    nearest = F.rint(F.col(score) * num_steps)
    return (nearest - (F.col(score) < nearest / num_steps).cast("int")).cast("int")
