"""Deduplicate runs of lines with overlapping chunks, using only built-in Spark functions.

A sliding window over the non-blank lines starts a chunk at each line. Each chunk depends only on
its own lines, so the chunks fully cover a duplicated block regardless of its length or position.
Chunks are grouped by their bytes, and all but the first occurrence are removed.

Partial aggregation keeps one minimum per chunk per task, so a chunk that appears in every document
does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import (
    evaluate_once,
    row_key,
    unused_column_name,
    materialize_and_clean_shuffle,
    text_or_empty,
    join_derived_columns,
)

MIN_LINES = 2


def dedup_lines(docs_df: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove duplicate runs of lines from `text`, and add `n_lines` and `n_removed_lines`.

    Text is split on line feeds. A run needs at least `min_lines` non-blank lines, so a single
    duplicate line is kept. Blank lines are not compared; they are kept or removed with the
    preceding line, or with the following line at the start of a text.

    The first occurrence is kept, ordered by id (nulls last) and then by position in the document.
    Duplicate rows are not deduplicated against each other. Null text stays null and, like empty
    text, has no lines. If every line is removed, the text becomes an empty string.
    """
    retained_col = unused_column_name(docs_df, "kept")
    line_count = F.size(_lines()).cast("long")
    output_columns = {
        "text": _join_lines(retained_col),
        "n_lines": line_count,
        "n_removed_lines": line_count - F.size(retained_col),
    }
    return (
        _add_retained_lines(docs_df, retained_col, min_lines)
        .withColumns(output_columns)
        .drop(retained_col)
    )


def drop_repeated_lines(docs_df: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Like `dedup_lines`, but omit the counts and drop documents whose lines are all removed."""
    retained_col = unused_column_name(docs_df, "kept")
    should_keep = (text_or_empty() == "") | (F.size(retained_col) > 0)
    retained_df = _add_retained_lines(docs_df, retained_col, min_lines).filter(
        should_keep
    )
    return retained_df.withColumn("text", _join_lines(retained_col)).drop(retained_col)


def _add_retained_lines(
    docs_df: DataFrame, output_col: str, min_lines: int
) -> DataFrame:
    """Add `output_col`, an array of the lines that remain after deduplication."""

    def derive_columns(first_chunks: Column) -> dict[str, Column]:
        chunk_indices = F.coalesce(first_chunks["numbers"], F.array())
        return {
            output_col: evaluate_once(
                _lines(), lambda lines: _retained_lines(lines, chunk_indices, min_lines)
            )
        }

    return join_derived_columns(
        docs_df, row_key(), _first_occurrence_chunks(docs_df, min_lines), derive_columns
    )


def _first_occurrence_chunks(docs_df: DataFrame, min_lines: int) -> DataFrame:
    """Materialize the indices (`numbers`) of each document's first-occurrence chunks."""

    def build_chunks(lines: Column) -> Column:
        return F.transform(
            _range(F.size(lines) - min_lines + 1),
            lambda i: F.concat_ws(
                "\n", *(lines[i + offset] for offset in range(min_lines))
            ),
        )

    lines_df = docs_df.select(
        row_key().alias("key"), F.filter(_lines(), _is_non_blank).alias("lines")
    )
    chunks_df = lines_df.select(
        "key", F.posexplode(build_chunks(F.col("lines"))).alias("number", "chunk")
    )
    occurrences_df = chunks_df.select(
        F.col("chunk").cast("binary").alias("bytes"),
        F.struct("key", "number").alias("place"),
    )
    # The hash only speeds up sorting; chunk equality is determined by the bytes.
    first_occurrences_df = occurrences_df.groupBy(F.xxhash64("bytes"), "bytes").agg(
        F.min("place").alias("place")
    )
    chunk_indices = F.sort_array(F.collect_list("place.number")).alias("numbers")
    return materialize_and_clean_shuffle(
        first_occurrences_df.groupBy("place.key").agg(chunk_indices)
    )


def _retained_lines(lines: Column, first_occurrences: Column, min_lines: int) -> Column:
    """Return the lines not covered by a duplicate chunk (one not listed in `first_occurrences`)."""
    line_count = F.size(lines)

    def get_duplicate_line_indices(bounds: Column) -> Column:
        duplicate_chunk_indices = F.array_except(
            _range(F.size(bounds) - min_lines), first_occurrences
        )
        spans = F.transform(
            duplicate_chunk_indices,
            lambda i: F.sequence(bounds[i], bounds[i + min_lines] - 1),
        )
        return F.flatten(spans)

    non_blank_indices = F.filter(_range(line_count), lambda i: _is_non_blank(lines[i]))
    starts = F.transform(
        non_blank_indices, lambda line_index, i: F.when(i > 0, line_index).otherwise(0)
    )
    removed_indices = evaluate_once(
        F.concat(starts, F.array(line_count)), get_duplicate_line_indices
    )
    return F.transform(
        F.array_except(_range(line_count), removed_indices), lambda i: lines[i]
    )


def _lines() -> Column:
    return F.when(text_or_empty() == "", F.array()).otherwise(F.split("text", "\n"))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _join_lines(lines_col: str) -> Column:
    return F.when(F.col("text").isNotNull(), F.array_join(lines_col, "\n"))
