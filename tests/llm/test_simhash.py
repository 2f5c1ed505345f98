import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tillwatch.llm.jobs import near_duplicate_report
from tillwatch.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tillwatch.session import create_small_dataframe


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    ids = list(fingerprints)
    values = np.array([v % 2**64 for v in fingerprints.values()], np.uint64)
    index_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return [(ids[i], ids[j]) for i, j in index_pairs]


def test_near_duplicate_report_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(sample_dir)
    }
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        sorted(map(tuple, near_duplicate_report(spark, sample_dir).collect()))
        == expected
    )


def test_fingerprints_match_reference_for_short_text_ties_and_mixed_case(spark):
    texts = ["One", "ONE  two", "É a b", "é a b", "a b c d", "a a a a a b", "a b\x0bc"]
    fingerprints = collect_by_id(
        find_near_duplicates(make_documents_df(spark, enumerate(texts))), "fingerprint"
    )
    assert [fingerprints[doc_id] % 2**64 for doc_id in range(len(texts))] == list(
        map(reference_simhash, texts)
    )


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(1, 1024), (3, 1024), (3, 12), (7, 1024)]
)
def test_index_preserves_connected_components_with_skewed_shards(
    spark, distance, shard_size
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size, num_bits in [(500, 64), (150, 14), *[(3, 64)] * 150]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(num_bits), rng.randint(0, distance + 3))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    nodes_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "node long"
    )
    edges = link_fingerprints(nodes_df, distance, shard_size).collect()
    expected = reference_connected_components(
        fingerprints,
        find_near_duplicate_pairs({value: value for value in fingerprints}, distance),
    )
    assert reference_connected_components(fingerprints, edges) == expected


def test_keeps_one_document_per_duplicate_cluster(spark):
    long_text = generate_prose(3000, 1)
    texts = [
        long_text + " again",
        long_text,
        long_text.upper(),
        generate_prose(3000, 2),
        *[generate_prose(50, 3)] * 40,
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 3, 4]
