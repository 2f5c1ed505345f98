"""Test one-hot encoding with one named indicator column per category level."""

import pytest
from pyspark.sql import functions as F

from tests.builders import get_final_plan
from tillwatch.modeling import encoding
from tillwatch.session import create_small_dataframe
from tillwatch.sources.schemas import quoted


def test_levels_with_special_characters_round_trip(spark):
    # Synthetic codes containing SQL or JSON special characters.
    codes = ["", "it's", "a\\", '"', "${x}", "é`.", None]
    df = create_small_dataframe(spark, enumerate(codes), "id int, mcc string")
    encoded_df = encoding.to_indicator_columns(
        df, encoding.fit_levels(df, ["mcc"]), ["mcc"]
    )
    active_name = encoding.active_indicator_name(
        {name: F.col(quoted(name)) for name in encoded_df.columns[1:]}
    )
    actual = (
        encoded_df.orderBy("id")
        .select(active_name, encoding.active_indicator_name({}))
        .collect()
    )
    assert actual == [(f"mcc_{code}", None) for code in [*codes[:-1], "missing_value"]]


def test_active_indicator_name_avoids_case_when(spark):
    indicators = {f"level_{n}": F.expr(f"string(int(id = {n}))") for n in range(1, 40)}
    result = spark.range(3).select(
        encoding.active_indicator_name(indicators).alias("name")
    )
    assert result.collect() == [(None,), ("level_1",), ("level_2",)]
    assert "CASE WHEN" not in get_final_plan(result)


def test_fit_levels_with_drop_first_reads_each_row_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counting_udf(row_id):
        read_count.add(1)
        return str(row_id % 3)

    levels_df = encoding.fit_levels(
        spark.range(30).select(counting_udf("id").alias("mcc")), ["mcc"], True
    )
    assert sorted(level.indicator for level in levels_df.collect()) == [
        "mcc_1",
        "mcc_2",
    ]
    assert read_count.value == 30
