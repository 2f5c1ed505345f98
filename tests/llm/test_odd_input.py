"""Test every operator with nulls, duplicates, long text, empty input and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_prose
from tillwatch.llm.bpe import decode_tokens, encode_texts
from tillwatch.llm.decontamination import drop_contaminated, find_contamination
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.line_dedup import dedup_lines, drop_repeated_lines
from tillwatch.llm.quality import assess_quality, filter_by_quality
from tillwatch.llm.secret_scan import scan_secrets
from tillwatch.llm.sharding import shuffle_into_shards
from tillwatch.llm.simhash import drop_near_duplicates, find_near_duplicates
from tillwatch.llm.substring_dedup import dedup_substrings
from tillwatch.session import create_small_dataframe

INTERNAL_COLUMNS = (
    "key _key _KEY_ _found words lines place _place x node origin _kept a.b".split()
)
OUTPUT_COLUMNS = (
    "n_words licenses token_ids secrets shard n_lines fingerprint leaks kept".split()
)
ROW_COUNT = len(make_edge_case_rows())

# Maps each operator to a SQL expression over its output and the expected value per edge-case row.
EXPECTED_COLUMN_VALUES = {
    "licenses": ("n_words + size(licenses)", [60] * 7 + [0, 0, 0, 0, 2, 200_000, 1]),
    "substrings": ("n_removed", [0, 0, 60, 0, 0, 60, 0, 0, 0, 0, 0, 0, 0, 0]),
    "tokens": ("decoded = coalesce(text, '')", [True] * ROW_COUNT),
    "secrets": ("size(secrets)", [0] * ROW_COUNT),
    "shards": ("shard BETWEEN 0 AND 3 AND slot BETWEEN 0 AND 3", [True] * ROW_COUNT),
    "lines": ("n_removed_lines", [0, 0, 5, 0, 0, 5, 0, 0, 0, 0, 0, 0, 0, 0]),
    "simhash": ("component_id", [1, 1, 1, 3, 3, 3, None, 4, 4, 4, 4, -7, 8, 9]),
    "leaks": ("size(leaks)", [0, 0, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0]),
    "quality": ("kept", [True] * 7 + [False] * 5 + [True, False]),
}

# Maps each filter to the indices of the edge-case rows it should keep.
EXPECTED_KEPT_ROWS = {
    "good": [0, 1, 2, 3, 4, 5, 6, 12],
    "unrepeated": [0, 1, 3, 4, 6, 7, 8, 9, 10, 11, 12, 13],
    "distinct": [0, 3, 4, 6, 8, 11, 12, 13],
    "clean": [0, 1, 2, 4, 6, 7, 8, 9, 10, 11, 12, 13],
}


@pytest.fixture(scope="module")
def operators(spark, vocabulary, encoding):
    items = [
        (1, generate_prose(24, 3)),
        (1, generate_prose(24, 3)),
        (None, generate_prose(24, 77)),
        (2, None),
        (3, ""),
    ]
    benchmark_df = create_small_dataframe(spark, items, "item_id long, text string")
    return {
        "licenses": scan_licenses,
        "substrings": dedup_substrings,
        "tokens": lambda docs: decode_tokens(
            encode_texts(docs, vocabulary), vocabulary
        ),
        "secrets": lambda docs: scan_secrets(docs, encoding),
        "shards": lambda docs: shuffle_into_shards(docs, 4),
        "lines": dedup_lines,
        "simhash": find_near_duplicates,
        "leaks": lambda docs: find_contamination(docs, benchmark_df),
        "quality": assess_quality,
        "good": filter_by_quality,
        "unrepeated": drop_repeated_lines,
        "distinct": drop_near_duplicates,
        "clean": lambda docs: drop_contaminated(docs, benchmark_df),
    }


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(*row, index) for index, row in enumerate(make_edge_case_rows())]
    schema = "doc_id long, text string, lang string, source string, number int"
    colliding_columns = {
        name: F.lit("mine") for name in INTERNAL_COLUMNS + OUTPUT_COLUMNS
    }
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(colliding_columns)
    )


@pytest.mark.parametrize("name", EXPECTED_COLUMN_VALUES)
def test_operators_handle_edge_cases_and_preserve_passthrough_columns(
    operators, odd, name
):
    expression, expected = EXPECTED_COLUMN_VALUES[name]
    passthrough_columns = [f"`{column}`" for column in INTERNAL_COLUMNS]
    rows = sorted(
        operators[name](odd)
        .selectExpr("number", expression, *passthrough_columns)
        .collect()
    )
    assert [row[1] for row in rows] == expected
    assert {value for row in rows for value in row[2:]} == {"mine"}


@pytest.mark.parametrize("name", EXPECTED_KEPT_ROWS)
def test_filters_keep_expected_rows_and_preserve_all_columns(operators, odd, name):
    filtered_df = operators[name](odd)
    assert filtered_df.dtypes == odd.dtypes
    rows = filtered_df.select("number", "text", *OUTPUT_COLUMNS).collect()
    texts = [row[1] for row in make_edge_case_rows()]
    # Rows 0 and 1 are duplicates, so deduplication may keep either one.
    assert Counter(max(row.number, 1) for row in rows) == Counter(
        max(n, 1) for n in EXPECTED_KEPT_ROWS[name]
    )
    assert all(
        row.text == texts[row.number] and set(row[2:]) == {"mine"} for row in rows
    )


@pytest.mark.parametrize("name", [*EXPECTED_COLUMN_VALUES, *EXPECTED_KEPT_ROWS])
def test_empty_input_returns_no_rows(spark, operators, name):
    assert operators[name](make_documents_df(spark, [])).collect() == []
