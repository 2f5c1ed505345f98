"""Test which columns the running median sends to Python and that downstream filters don't alter it."""

import re
from statistics import median

import pytest

from tests.builders import get_final_plan
from tillwatch.operators.medians import running_median
from tillwatch.operators.ordered import OrderedGroups, position


@pytest.fixture
def medians(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(60).selectExpr(
        "id", "id % 4 card", "id * 7 % 11 amount", "'x' note"
    )
    numbered_groups = OrderedGroups.of(df, ["card"], ["id"]).running(place=position())
    return running_median(numbered_groups, "amount", "place", "middle").rows()


def test_unrelated_columns_are_not_sent_to_python(medians):
    assert {row.note for row in medians.collect()} == {"x"}
    python_nodes = re.findall(
        r"(?:MapInArrow|ArrowEvalPython) .*", get_final_plan(medians)
    )
    assert python_nodes and not any("note" in node for node in python_nodes)


def test_median_includes_rows_filtered_out_downstream(medians):
    actual = dict(
        medians.filter("id % 5 = 0").orderBy("amount").select("id", "middle").collect()
    )
    histories = {row_id: range(row_id % 4, row_id + 1, 4) for row_id in range(0, 60, 5)}
    assert actual == {
        row_id: median(n * 7 % 11 for n in ids) for row_id, ids in histories.items()
    }
