"""Near-duplicate detection using SimHash and an inverted index of positional bytes.

Fingerprints within Hamming distance d share at least 8 - d of their 8 positional bytes. The index
has a posting list of fingerprints for each (position, byte). Pairs that share at least 8 - d
posting lists become candidates, and their exact distance is then verified.

A single global index would pair each fingerprint with 1/256 of all others. The index is therefore
split into shards of bounded size, such that any qualifying pair occurs together in some shard.
Duplicates are indexed once, and each task emits only a spanning forest instead of all its pairs.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.rows import (
    MAX_ID,
    row_key,
    unused_column_name,
    materialize_and_clean_shuffle,
    text_or_empty,
    join_derived_columns,
)
from tillwatch.llm.tasks import make_chunked_udf, weighted_chunk_slices
from tillwatch.llm.words import concat_ranges
from tillwatch.operators.graph import connected_components
from tillwatch.sources.scratch import scratch_scope

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 1024

_HASH_SEED = 42
_BYTES = 8
_SHARD_KEYS = ["mask", "shared"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add the 64-bit `fingerprint` and the `component_id` columns.

    Documents within Hamming distance `max_distance` are linked into connected components. A
    component's id is its smallest `doc_id`, or null if all its ids are null. Texts with no words,
    including nulls, have fingerprint 0 and are linked as usual. Rows that share an id are
    fingerprinted separately. `shard_size` bounds the work per index shard and does not affect the
    result.
    """
    return join_derived_columns(
        docs,
        row_key(),
        _components(docs, shingle_words, max_distance, shard_size),
        lambda row: {
            "fingerprint": row["node"],
            "component_id": F.nullif(row["first"]["id"], F.lit(MAX_ID)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component: a single copy of the document with the smallest key."""
    key_col = unused_column_name(docs, "key")
    row_number_col = unused_column_name(docs, "place")
    components = _components(docs, shingle_words, max_distance, SHARD_SIZE)
    canonical_keys = components.filter("key = first").select(
        F.col("key").alias(key_col)
    )
    metadata = F.struct(*(f"`{name}`" for name in docs.columns if name != "text"))
    dedup_window = Window.partitionBy(key_col).orderBy(F.xxhash64(F.to_json(metadata)))
    return (
        docs.withColumn(key_col, row_key())
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, row_number_col)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half its shingles' XXH64s.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a
    shingle counts. A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    def compute_simhash(data: bytes) -> int:
        words = data.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    def hash_batch(texts: pa.Array) -> list[int]:
        return [compute_simhash(data) for data in texts.cast(pa.binary()).to_pylist()]

    return make_chunked_udf(hash_batch, pa.int64())(text)


def link_fingerprints(
    nodes: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges between distinct `node` fingerprints that span the near-duplicate components."""
    find_edges = partial(
        _link_within_shards, max_distance=max_distance, shard_size=shard_size
    )
    return _build_shards(nodes, max_distance, shard_size).mapInArrow(
        find_edges, "node long, other long"
    )


def _components(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Materialize each document's `key`, fingerprint (`node`) and component min key (`first`)."""
    if not 0 <= max_distance < _BYTES or shard_size < 2**max_distance:
        raise ValueError(
            "The distance must be 0 to 7, and shards must hold 2 ** distance values."
        )
    simhash = fingerprint(text_or_empty(), shingle_words)
    with scratch_scope(docs.sparkSession) as retain:
        fingerprints = materialize_and_clean_shuffle(
            docs.select(row_key().alias("key"), simhash.alias("node")).distinct()
        )
        nodes = materialize_and_clean_shuffle(fingerprints.select("node").distinct())
        roots = connected_components(link_fingerprints(nodes, max_distance, shard_size))
        components = fingerprints.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        canonical_keys = materialize_and_clean_shuffle(
            components.groupBy("root").agg(F.min("key").alias("first"))
        )
        return retain(
            materialize_and_clean_shuffle(
                components.join(canonical_keys, "root").drop("root")
            )
        )


def _build_shards(nodes: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Group fingerprints into shards of at most `shard_size` `members` that agree on `mask` bits.

    A near-duplicate pair has at least half its matching bytes in one half of the fingerprint, which
    gives the initial masks. An oversized shard is split by partitioning its varying bits into d + 1
    groups and resharding on each; a near-duplicate pair must agree on at least one group. Splitting
    terminates at the latest when only a few bits vary.
    """
    half = _BYTES // 2
    min_shared_bytes = math.ceil((_BYTES - max_distance) / 2)
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for start in (0, half)
        for positions in combinations(range(start, start + half), min_shared_bytes)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    postings = _build_postings(nodes, F.lit(signed_masks))
    finalized_postings = []
    while True:
        shards = postings.groupBy(*_SHARD_KEYS).agg(
            F.count("*").alias("size"),
            F.expr("bit_or(node) ^ bit_and(node) AS varying"),
        )
        split_masks = _finer_masks(max_distance + 1).alias("finer")
        oversized = materialize_and_clean_shuffle(
            shards.filter(F.col("size") > shard_size).select(*_SHARD_KEYS, split_masks)
        )
        if oversized.isEmpty():
            break
        finalized_postings.append(postings.join(oversized, _SHARD_KEYS, "left_anti"))
        postings = materialize_and_clean_shuffle(
            _build_postings(
                postings.join(oversized, _SHARD_KEYS), F.col("finer")
            ).distinct()
        )
    shards = reduce(DataFrame.unionByName, finalized_postings, postings).groupBy(
        *_SHARD_KEYS
    )
    return shards.agg(F.collect_list("node").alias("members")).filter(
        "size(members) > 1"
    )


def _build_postings(nodes: DataFrame, masks: Column) -> DataFrame:
    postings = nodes.select("node", F.explode(masks).alias("mask"))
    return postings.withColumn("shared", F.expr("node & mask"))


def _finer_masks(num_parts: int) -> Column:
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    part_bits = f"filter({varying_bits}, (bit, place) -> place % {num_parts} = part)"
    mask_expr = (
        f"aggregate({part_bits}, ~varying, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {num_parts - 1}), part -> {mask_expr})")


def _link_within_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int, shard_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
        for chunk in weighted_chunk_slices(all_sizes**2, shard_size**2):
            sizes = all_sizes[chunk]
            fingerprints = batch["members"][chunk].flatten().to_numpy()
            masks = np.repeat(batch["mask"][chunk].to_numpy(), sizes)
            shard_ids = np.repeat(np.arange(len(sizes)), sizes)
            src, dst = _count_filter(
                fingerprints, shard_ids, masks, _BYTES - max_distance
            )
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            nodes, roots = _spanning_forest(src[is_match], dst[is_match])
            yield pa.record_batch({"node": nodes, "other": roots})


def _count_filter(
    fingerprints: np.ndarray, shard_ids: np.ndarray, masks: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs within each shard that share at least `min_matches` posting lists.

    A byte fixed by the mask matches across the whole shard, so it is counted without building its
    posting list, unless a pair could qualify on fixed bytes alone.
    """
    is_fixed = np.array(
        [(masks >> 8 * position) & 0xFF == 0xFF for position in range(_BYTES)]
    )
    is_implied = is_fixed & (is_fixed.sum(axis=0) < min_matches)
    pair_keys = []
    for position in range(_BYTES):
        indices = np.flatnonzero(~is_implied[position])
        terms = shard_ids[indices] << 8 | (fingerprints[indices] >> 8 * position) & 0xFF
        order = np.argsort(terms, kind="stable")
        indices, terms = indices[order], terms[order]
        match_starts = np.arange(1, len(terms) + 1)
        match_counts = np.searchsorted(terms, terms, side="right") - match_starts
        pair_keys.append(
            np.repeat(indices, match_counts) * len(fingerprints)
            + indices[concat_ranges(match_starts, match_counts)]
        )
    pairs, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    left, right = np.divmod(pairs, len(fingerprints))
    is_candidate = counts + is_implied.sum(axis=0)[left] >= min_matches
    return fingerprints[left[is_candidate]], fingerprints[right[is_candidate]]


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-root node and its root, the smallest node in its connected component."""
    nodes, (left, right) = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
