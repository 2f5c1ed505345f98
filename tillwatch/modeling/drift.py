"""Drift of numeric predictors from a baseline, measured by the population stability index (PSI).

A baseline table has one row per `predictor`, with its decile `edges` and the proportion of rows in
each bin (`shares`). Once stored, it can be compared against any later data.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_month_end
from tillwatch.operators.joins import join_static_lookup
from tillwatch.operators.ordered import OrderedGroups, running_sum
from tillwatch.session import create_small_dataframe
from tillwatch.sources.schemas import quoted
from tillwatch.sources.scratch import materialize

BINS = 10
# A value must exceed an edge by more than this, so that rounding error does not change its bin.
EDGE_TOLERANCE = 1e-7
# Floor on bin proportions, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 1e-4

# Mask for a double's sign, exponent and top six mantissa bits. This truncation preserves order.
_LEADING_BITS = -(2**46)
_ROWS_PER_COUNT_BATCH = 100_000


def fit_baseline(features: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Compute each predictor's exact deciles and the proportion of its values in each bin.

    `features` is scanned three times, so it should be materialized. Nulls are ignored.
    """
    edges = _decile_edges(features, predictors)
    edges_df = create_small_dataframe(
        features.sparkSession, edges.items(), "predictor string, edges array<double>"
    )
    shares_df = (
        _bin_counts(features, edges).groupBy("predictor").agg(_shares().alias("shares"))
    )
    return join_static_lookup(shares_df, edges_df, ["predictor"]).select(
        "predictor", "edges", "shares"
    )


def monthly_drift(features: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the `payments` count and `psi` against a stored baseline per predictor and UTC month.

    As a rule of thumb, a PSI below 0.1 is stable and a PSI above 0.25 calls for retraining.
    """
    edges = dict(baseline.select("predictor", "edges").collect())
    monthly_shares = (
        _bin_counts(features, edges, F.unix_date(utc_month_end("transaction_time")))
        .groupBy("predictor", F.date_from_unix_date("part").alias("month_end"))
        .agg(F.sum("count").alias("payments"), _shares().alias("observed"))
    )

    def psi_term(observed: Column, expected: Column) -> Column:
        p, q = (
            F.greatest(share, F.lit(MIN_BIN_SHARE)) for share in (observed, expected)
        )
        return (p - q) * F.log(p / q)

    psi = F.aggregate(
        F.zip_with("observed", "shares", psi_term), F.lit(0.0), lambda acc, x: acc + x
    )
    joined = join_static_lookup(monthly_shares, baseline, ["predictor"])
    return joined.select("predictor", "month_end", "payments", psi.alias("psi"))


def _value_counts(
    features: DataFrame,
    predictors: Sequence[str],
    quantize: Callable[[str, np.ndarray], np.ndarray],
    group_key: Column | None = None,
) -> DataFrame:
    """Count rows by `predictor`, integer group key (`part`) and quantized non-null `value`.

    Tasks pre-aggregate each column, since unpivoting would multiply the row count by the number of
    predictors.
    """
    chunk_size = _ROWS_PER_COUNT_BATCH

    def count_chunk(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_keys, *columns = pa.Table.from_batches(batches).columns
        for name, column in zip(predictors, columns, strict=True):
            values = quantize(name, column.drop_null().to_numpy())
            table = pa.table(
                {"part": group_keys.filter(column.is_valid()), "value": values}
            )
            counts = table.group_by(["part", "value"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.append_column(
                "predictor", pa.repeat(name, len(counts))
            ).to_batches()

    def count_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_rows += len(batch)
            if n_rows >= chunk_size:
                yield from count_chunk(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield from count_chunk(buffer)

    numeric_columns = (F.col(quoted(name)).cast("double") for name in predictors)
    return (
        features.select(
            (F.lit(0) if group_key is None else group_key).alias("_part"),
            *numeric_columns,
        )
        .mapInArrow(
            count_in_chunks,
            "part int, value double, count_all bigint, predictor string",
        )
        .groupBy("predictor", "part", "value")
        .agg(F.sum("count_all").alias("count"))
    )


def _decile_edges(
    features: DataFrame, predictors: Sequence[str]
) -> dict[str, list[float]]:
    """Compute exact deciles in two passes, shuffling full-precision values only near a decile.

    Truncation preserves order, so the deciles of the truncated values are the truncated deciles.
    The second pass keeps exact values in those buckets and aggregates the rest by bucket.
    """

    def truncate(_: str, values: np.ndarray) -> np.ndarray:
        return (values.view(np.int64) & _LEADING_BITS).view(np.float64)

    approx_deciles = _deciles(_value_counts(features, predictors, truncate))

    def truncate_unless_near_decile(name: str, values: np.ndarray) -> np.ndarray:
        truncated = truncate(name, values)
        return np.where(np.isin(truncated, approx_deciles[name]), values, truncated)

    return _deciles(
        _value_counts(features, list(approx_deciles), truncate_unless_near_decile)
    )


def _deciles(value_counts: DataFrame) -> dict[str, list[float]]:
    counts = materialize(value_counts)
    sizes = materialize(counts.groupBy("predictor").agg(F.sum("count").alias("size")))
    groups = OrderedGroups.of(counts, ["predictor"], ["value"])
    ranked = join_static_lookup(
        groups.running(upto=running_sum("count")).rows(), sizes, ["predictor"]
    )
    edge_exprs = (
        f"min(value) FILTER (WHERE upto * {BINS} >= size * {k})" for k in range(1, BINS)
    )
    return dict(
        ranked.groupBy("predictor").agg(F.array(*map(F.expr, edge_exprs))).collect()
    )


def _bin_counts(
    features: DataFrame,
    edges: Mapping[str, Sequence[float]],
    group_key: Column | None = None,
) -> DataFrame:
    """Return `_value_counts` with the bin index as `value`.

    A NaN difference counts as exceeding the edge, matching Spark's NaN ordering.
    """

    def assign_bins(name: str, values: np.ndarray) -> np.ndarray:
        exceeds_edge = [~(values - edge <= EDGE_TOLERANCE) for edge in edges[name]]
        return np.sum(exceeds_edge, axis=0, dtype=np.uint8).astype(float)

    return _value_counts(features, list(edges), assign_bins, group_key)


def _shares() -> Column:
    share_exprs = (f"sum(IF(value = {i}, count, 0)) / sum(count)" for i in range(BINS))
    return F.array(*map(F.expr, share_exprs))
