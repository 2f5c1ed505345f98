"""Exact order statistics of an integer column, computed without sorting or shuffling the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_BITS_PER_PASS = 12


@dataclass
class _RankSearch:
    """Search state for the `rank`-th smallest of a stratum's `size` values in [`low`, `high`]."""

    stratum: int
    rank: int
    size: int
    low: int
    high: int

    @property
    def is_open(self) -> bool:
        return self.rank < self.size and self.low < self.high

    def bucket(self) -> str:
        """Return a SQL expression for a value's bucket; null for rows outside the search."""
        shift = max(0, (self.high - self.low).bit_length() - _BITS_PER_PASS)
        condition = (
            f"stratum = {self.stratum} AND value BETWEEN {self.low}L AND {self.high}L"
        )
        return f"IF({condition}, shiftright(value, {shift}), NULL)"

    def narrow(self, buckets: Sequence[Row]) -> None:
        for bucket in sorted(buckets, key=lambda row: row.low):
            if self.rank <= bucket.size:
                self.size, self.low, self.high = bucket.size, bucket.low, bucket.high
                return
            self.rank -= bucket.size


def values_at_ranks(
    df: DataFrame,
    value: Column,
    ranks_fn: Callable[[int], Sequence[int]],
    stratum: Column | None = None,
) -> dict[int, list[int]]:
    """Return each stratum's values at the 1-based ranks from `ranks_fn(size)`, ignoring nulls.

    `stratum` is a low-cardinality integer column, such as a label; if omitted, all rows form
    stratum 0. Each scan builds a histogram of the candidates with about 4,096 buckets and narrows
    the search to one, so five scans suffice for a trillion uniformly distributed values.
    """
    stratum_col = F.lit(0) if stratum is None else stratum
    values_df = df.select(stratum_col.alias("stratum"), value.alias("value")).filter(
        "value IS NOT NULL"
    )
    summary_aggs = [
        F.expr(expr)
        for expr in ("count(*) AS size", "min(value) AS low", "max(value) AS high")
    ]
    searches_by_stratum = {
        row.stratum: [
            _RankSearch(rank=rank, **row.asDict()) for rank in ranks_fn(row.size)
        ]
        for row in values_df.groupBy("stratum").agg(*summary_aggs).collect()
    }
    while pending := [
        search
        for searches in searches_by_stratum.values()
        for search in searches
        if search.is_open
    ]:
        candidates = values_df.selectExpr(
            "value",
            f"posexplode(array({', '.join(s.bucket() for s in pending)})) AS (search, bucket)",
        ).filter("bucket IS NOT NULL")
        buckets = candidates.groupBy("search", "bucket").agg(*summary_aggs).collect()
        for search_index, search in enumerate(pending):
            search.narrow(
                [bucket for bucket in buckets if bucket.search == search_index]
            )
    return {
        stratum: [search.high for search in searches]
        for stratum, searches in searches_by_stratum.items()
    }
