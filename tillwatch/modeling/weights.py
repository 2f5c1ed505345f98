"""Training weights that balance the two classes and upweight high-value fraud."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.table import sample_weight


class ClassCounts(NamedTuple):
    rows: int
    frauds: int

    @property
    def genuine(self) -> int:
        return self.rows - self.frauds

    @property
    def smaller_class(self) -> int:
        return min(self.frauds, self.genuine)


def count_classes(labelled_df: DataFrame) -> ClassCounts:
    return ClassCounts(
        *labelled_df.selectExpr("count(*)", "count_if(label = 1)").first()
    )


def add_weights(labelled_df: DataFrame, counts: ClassCounts | None = None) -> DataFrame:
    """Add `sample_weight`, `class_weight` and their product, `training_weight`.

    Each label's class weights sum to half the row count. Pass `counts` to avoid recomputing them.
    """
    counts = counts or count_classes(labelled_df)
    class_count_expr = f"IF(label = 1, {counts.frauds}L, {counts.genuine}L)"
    return labelled_df.withColumns(
        {
            "sample_weight": sample_weight(),
            "class_weight": F.expr(
                f"try_divide({counts.rows}L, 2 * {class_count_expr})"
            ),
        }
    ).withColumn("training_weight", F.expr("sample_weight * class_weight"))
