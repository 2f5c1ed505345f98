import random
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    read_table_rows,
    generate_words,
)
from tillwatch.llm.jobs import repeated_passage_report
from tillwatch.llm.recompression import group_windows_by_anchor
from tillwatch.llm.substring_dedup import dedup_substrings
from tillwatch.llm.words import Words, concat_ranges


def reference_substring_dedup(texts, width):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated[doc_id] = b" ".join(
            w for i, w in enumerate(words) if i not in removed
        ).decode()
    return deduplicated


def generate_overlapping_texts(seed):
    """Generate texts mixing shared passages, two-word vocabularies, repeats and random words."""
    rng = random.Random(seed)
    shared_words = generate_words(300, seed)

    def generate_segment():
        start = rng.randrange(250)
        length = rng.randint(1, 60)
        return rng.choice(
            [
                shared_words[start : start + length],
                rng.choices("ab", k=length),
                (["a", "b", "a", "c"][: rng.randint(1, 4)] * length)[:length],
                generate_words(length, rng.random()),
            ]
        )

    return {
        doc_id: " ".join(word for _ in range(6) for word in generate_segment())
        for doc_id in range(80)
    }


@pytest.mark.parametrize("width", [1, 2, 7, 20, 50])
def test_equal_windows_have_equal_anchors_and_groups_cover_all_windows(width):
    words = Words.of(pa.array(list(generate_overlapping_texts(width).values())))
    anchors, group_starts, sizes = group_windows_by_anchor(words, width)
    starts = concat_ranges(group_starts, sizes)
    tokens = words.values.to_pylist()
    anchor_by_window = {}
    assert starts.tolist() == words.window_starts(width).tolist()
    for start, anchor in zip(starts, anchors.repeat(sizes), strict=True):
        assert (
            anchor_by_window.setdefault(tuple(tokens[start : start + width]), anchor)
            == anchor
        )


def test_anchors_are_sparse_and_unique_for_random_text():
    anchors, _, sizes = group_windows_by_anchor(
        Words.of(pa.array([" ".join(generate_words(50_000, 1))])), 20
    )
    assert sizes.mean() > 4 and len(set(anchors)) == len(anchors)


@pytest.mark.parametrize(("width", "batch_rows"), [(3, 1000), (20, 1000), (20, 2)])
def test_dedup_substrings_matches_brute_force(spark, configure, width, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    texts = generate_overlapping_texts(width + batch_rows)
    result = dedup_substrings(
        make_documents_df(spark, [*texts.items(), *texts.items()]), width
    )
    assert collect_by_id(result, "text") == reference_substring_dedup(texts, width)


def test_removes_only_repeats_of_at_least_twenty_words(spark):
    passage = generate_words(20, 1)
    texts = [passage, ["x", *passage[1:], "y"], ["x", "y", *passage, "z"], passage]
    result = dedup_substrings(
        make_documents_df(spark, enumerate(map("\t\n".join, texts)))
    )
    assert collect_by_id(result, "removed_spans") == {
        0: [],
        1: [],
        2: [(2, 22)],
        3: [(0, 20)],
    }


def test_repeated_passage_report_matches_brute_force(spark, larger_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(larger_dir)}
    expected = [
        (
            doc_id,
            word_count,
            word_count - len(deduped.encode().split()),
            sha256(deduped.encode()).hexdigest(),
        )
        for doc_id, deduped in reference_substring_dedup(texts, 20).items()
        for word_count in [len(texts[doc_id].encode().split())]
    ]
    assert (
        sorted(map(tuple, repeated_passage_report(spark, larger_dir).collect()))
        == expected
    )
