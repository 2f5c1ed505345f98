"""Stratified random splits with exact sizes that preserve the fraud rate.

Each row is assigned by a hash of the seed and its unique `ingest_seq`, so its split does not depend
on the table's physical layout. Split thresholds are found by counting, and each row's hash is then
compared against them. No rows are shuffled, which avoids skew when 99% of them share one label.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.selection import values_at_ranks

SPLIT_SEED = 2
FOLDS = 3

_RARE_LABEL_ONE_IN = 20


def add_split(
    df: DataFrame,
    seed: int = SPLIT_SEED,
    test_one_in: int = 13,
    validation_one_in: int = 5,
) -> DataFrame:
    """Add a `split` column of 'test', 'validation' or 'train', stratified by label.

    'test' is sampled first and 'validation' from the remainder, both rounded up; the rest is
    'train'. The default 1/13 test fraction represents one average month of reviews out of thirteen.
    """

    def get_boundaries(n_rows: int) -> list[int]:
        n_test = _ceil_share(test_one_in, n_rows)
        return [n_test, n_test + _ceil_share(validation_one_in, n_rows - n_test)]

    return _assign_splits(
        df, "split", ["test", "validation", "train"], get_boundaries, seed
    )


def add_holdout(
    df: DataFrame, seed: int = SPLIT_SEED, validation_one_in: int = 5
) -> DataFrame:
    """Add a `split` column of 'validation' or 'train' only, for a model tested on separate data."""
    splits = ["validation", "train"]
    return _assign_splits(
        df,
        "split",
        splits,
        lambda n_rows: [_ceil_share(validation_one_in, n_rows)],
        seed,
    )


def add_folds(df: DataFrame, n_folds: int = FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Add a zero-based `fold` column. Within each label, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")

    def get_boundaries(n_rows: int) -> list[int]:
        return [_ceil_share(n_folds, n_rows * fold) for fold in range(1, n_folds)]

    return _assign_splits(df, "fold", range(n_folds), get_boundaries, seed)


def bounded_sample(df: DataFrame, max_rows: int, seed: int = SPLIT_SEED) -> DataFrame:
    """Return a stratified sample of `max_rows` rows, or all rows if there are no more than that.

    Label proportions are preserved, except that the minority class is raised to 5% of the sample
    as far as its row count allows.
    """
    total = df.count()
    if total <= max_rows:
        return df

    def get_boundaries(n_rows: int) -> list[int]:
        n_minority = min(n_rows, total - n_rows)
        quota = min(
            n_minority,
            max(
                n_minority * max_rows // total,
                _ceil_share(_RARE_LABEL_ONE_IN, max_rows),
            ),
        )
        return [quota if n_rows == n_minority else max_rows - quota]

    flagged_df = _assign_splits(df, "_sampled", [True, False], get_boundaries, seed)
    return flagged_df.filter("_sampled").drop("_sampled")


def _ceil_share(divisor: int, n_rows: int) -> int:
    return (n_rows + divisor - 1) // divisor


def _assign_splits(
    df: DataFrame,
    output_col: str,
    splits: Sequence[str | int],
    get_boundaries: Callable[[int], Sequence[int]],
    seed: int,
) -> DataFrame:
    # For a fixed seed this hash is a permutation of the 64-bit integers, so rows never collide.
    row_hash = F.xxhash64(F.lit(output_col), F.lit(seed), "ingest_seq")
    cases = [
        F.when((F.col("label") == label) & (row_hash <= threshold), split)
        for label, thresholds in values_at_ranks(
            df, row_hash, get_boundaries, F.col("label")
        ).items()
        for split, threshold in zip(splits[:-1], thresholds, strict=True)
    ]
    return df.withColumn(output_col, F.coalesce(*cases, F.lit(splits[-1])))
