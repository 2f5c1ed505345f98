"""Substring deduplication: remove long passages that already occur earlier in the corpus.

`recompression` assigns each window of words an anchor, a high-level symbol shared by identical
windows. Consecutive windows with the same anchor form a window range (the `stretch` column), and
only one narrow row per range is shuffled:

- If no other range has the same anchor, all windows in the range are first occurrences.
- A range with the same anchor and content hash (`name`) as an earlier one, 128 bits in total, is a
  duplicate.
- If different ranges share an anchor, as at the boundaries of a duplicate passage, the anchor is
  ambiguous (`is_contested`). Only those few windows are compared word for word.

Each task first deduplicates locally and sends one representative (`is_delegate`) per anchor and
chunk to the anchor's group, so a passage that appears in every document does not cause skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.recompression import group_windows_by_anchor
from tillwatch.llm.rows import (
    row_key,
    materialize_and_clean_shuffle,
    text_or_empty,
    join_derived_columns,
)
from tillwatch.llm.tasks import make_chunked_udf, chunk_slices
from tillwatch.llm.words import Words, coverage_mask, concat_ranges
from tillwatch.sources.scratch import scratch_scope

WINDOW_WORDS = 20

_WINDOW_RANGE_SCHEMA = """
    anchor long, name long, id long, digest long, first int, size int,
    is_delegate boolean, is_repeat boolean, is_contested boolean
"""
_SPAN = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])
_DEDUP_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", pa.list_(_SPAN)),
    ]
)


def dedup_substrings(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window of `width` words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input. `text` is replaced by the remaining words joined by single spaces. Adds
    `n_words`, `n_removed` and `removed_spans`, where each span has `first_word` and `end_word`
    (zero-based, end exclusive).

    Earlier means a smaller id, or an earlier start in the same document; null ids sort last.
    Duplicate rows are not deduplicated against each other. A null text becomes an empty string.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    with scratch_scope(docs.sparkSession) as keep:
        candidates = materialize_and_clean_shuffle(
            _settle(
                texts.mapInArrow(
                    partial(_find_window_ranges, width=width), _WINDOW_RANGE_SCHEMA
                )
            )
        )
        originals = _first_occurrence_windows(
            texts, candidates.filter("NOT is_repeat"), width
        )
        removals = (
            candidates.unionByName(originals, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                F.collect_set("stretch").alias("stretches"),
                F.collect_list("original").alias("originals"),
            )
        )
        removals = keep(materialize_and_clean_shuffle(removals))

    def build_output_columns(removal: Column) -> dict[str, Column]:
        dedup_udf = make_chunked_udf(
            partial(_remove_duplicate_windows, width=width), _DEDUP_RESULT_TYPE
        )
        result = dedup_udf("text", removal["stretches"], removal["originals"])
        return {name: result[name] for name in _DEDUP_RESULT_TYPE.names}

    return join_derived_columns(docs, row_key(), removals, build_output_columns)


def _find_window_ranges(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's window ranges, flagging duplicates and ambiguous anchors in the chunk."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        chunk = chunk.sort_by("key")
        words = Words.of(chunk["text"])
        anchors, starts, sizes = group_windows_by_anchor(words, width)
        if not len(anchors):
            continue
        hashes = words.name_spans(starts, starts + sizes + width - 1)
        order = np.lexsort((hashes, anchors))
        anchors, hashes, starts, sizes = (
            anchors[order],
            hashes[order],
            starts[order],
            sizes[order],
        )
        text_indices = words.owners[starts]
        ids, digests = (
            field.to_numpy()[text_indices] for field in chunk["key"].flatten()
        )
        starts = starts - words.offsets[text_indices]

        is_representative = np.insert(anchors[1:] != anchors[:-1], 0, True)
        is_first = is_representative | np.insert(hashes[1:] != hashes[:-1], 0, True)
        first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        is_duplicate = np.any(
            [field != field[first_indices] for field in (ids, digests, starts)], axis=0
        )
        group_ids = np.cumsum(is_representative) - 1
        yield pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "name": hashes.view(np.int64),
                "id": ids,
                "digest": digests,
                "first": starts.astype(np.int32),
                "size": sizes.astype(np.int32),
                "is_delegate": is_representative,
                "is_repeat": is_duplicate,
                "is_contested": np.bincount(group_ids[is_first])[group_ids] > 1,
            }
        )


def _settle(stretches: DataFrame) -> DataFrame:
    """Return duplicate ranges, plus the first range per content hash for each ambiguous anchor."""
    salt = F.xxhash64("id", "digest", "first")
    salted = stretches.withColumn(
        "anchor", F.when(F.col("is_delegate"), F.col("anchor")).otherwise(salt)
    )
    ordered_window = Window.partitionBy("anchor").orderBy(
        "name", "id", "digest", "first"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def equals_previous(column: str) -> Column:
        return F.lag(column).over(ordered_window).eqNullSafe(F.col(column))

    is_same_occurrence = (
        equals_previous("id") & equals_previous("digest") & equals_previous("first")
    )
    duplicates_previous = equals_previous("name") & ~is_same_occurrence
    hashes_differ = F.min("name").over(full_window) != F.max("name").over(full_window)
    return (
        salted.select(
            F.struct("id", "digest").alias("key"),
            F.struct("first", "size").alias("stretch"),
            (F.col("is_repeat") | duplicates_previous).alias("is_repeat"),
            (F.max("is_contested").over(full_window) | hashes_differ).alias(
                "is_contested"
            ),
        )
        .filter("is_repeat OR is_contested")
        .drop("is_contested")
    )


def _first_occurrence_windows(
    texts: DataFrame, ambiguous_ranges: DataFrame, width: int
) -> DataFrame:
    """Return the start offset of each ambiguous window's first occurrence, as `original`."""
    ranges_by_key = ambiguous_ranges.groupBy("key").agg(
        F.collect_set("stretch").alias("stretches")
    )
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    passage = F.slice("words", F.col("first") + 1, F.col("size") + width - 1)
    passages = materialize_and_clean_shuffle(
        texts.join(ranges_by_key, "key")
        .select("key", "stretches", words.alias("words"))
        .select("key", "words", F.inline("stretches"))
        .select("key", "first", "size", F.array_join(passage, " ").alias("passage"))
    )
    windows = (
        passages.withColumn("words", F.split("passage", " "))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
        .select(
            F.array_join(F.slice("words", F.col("shift") + 1, width), " ").alias(
                "window"
            ),
            F.struct("key", F.expr("first + shift AS original")).alias("place"),
        )
    )
    first_occurrences = windows.groupBy(F.xxhash64("window"), "window").agg(
        F.min("place").alias("place")
    )
    return first_occurrences.select("place.*")


def _remove_duplicate_windows(
    texts: pa.Array, stretches: pa.Array, originals: pa.Array, width: int
) -> pa.Array:
    """Remove the words of each window in `stretches`, skipping windows starting at `originals`."""
    words = Words.of(texts)

    def to_flat_indices(lists: pa.Array, positions: pa.Array) -> np.ndarray:
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return np.repeat(words.offsets[:-1], lengths) + positions.to_numpy()

    starts, sizes = stretches.flatten().flatten()
    is_duplicate = np.zeros(len(words), bool)
    is_duplicate[
        concat_ranges(to_flat_indices(stretches, starts), sizes.to_numpy())
    ] = True
    is_duplicate[to_flat_indices(originals, originals.flatten())] = False
    is_removed = coverage_mask(len(words), np.flatnonzero(is_duplicate), width)

    n_removed = words.totals(is_removed)
    remaining_offsets = np.insert(np.cumsum(words.counts - n_removed), 0, 0)
    remaining_words = pa.ListArray.from_arrays(
        remaining_offsets, words.values.filter(~is_removed)
    )
    columns = [
        pc.binary_join(remaining_words, " "),
        words.counts,
        n_removed,
        _marked_spans(words, is_removed),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_DEDUP_RESULT_TYPE))


def _marked_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Return the maximal spans of consecutive words selected by `mask`, for each text."""
    continues_span = np.append(mask, False) & np.insert(mask, 0, False)
    continues_span[words.offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
    text_offsets = words.offsets[words.owners[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], fields=list(_SPAN)
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), spans)
