import random

import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
    generate_words,
)
from tillwatch.llm.alignment import GAP_SCORE, MATCH_SCORE, MISMATCH_SCORE, align
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.jobs import contamination_report
from tillwatch.session import create_small_dataframe


def reference_alignment_score(item, passage):
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item, start=1):
        for j, passage_word in enumerate(passage, start=1):
            diagonal_score = scores[i - 1][j - 1] + (
                MATCH_SCORE if item_word == passage_word else MISMATCH_SCORE
            )
            scores[i][j] = max(
                0,
                diagonal_score,
                scores[i - 1][j] + GAP_SCORE,
                scores[i][j - 1] + GAP_SCORE,
            )
    return max(map(max, scores))


def make_benchmark_df(spark, items):
    return create_small_dataframe(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )


def perturb_item(item, every, seed):
    """Apply a random substitution, deletion or insertion at intervals of `every` words."""
    rng, edited = random.Random(seed), []
    for position, word in enumerate(item, start=1):
        edited += (
            [word] if position % every else rng.choice([["new"], [], [word, "new"]])
        )
    return edited


def test_alignment_matches_reference_smith_waterman():
    rng = random.Random(1)
    for _ in range(300):
        item, passage = (rng.choices(range(4), k=rng.randrange(25)) for _ in range(2))
        score, start, end = align(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


@pytest.mark.parametrize("block_seeds", [10**6, 100])
def test_perturbed_item_scores_match_all_pairs_alignment(spark, block_seeds):
    items = [generate_words(length, -length) for length in (16, 24, 40, 55, 90)]
    texts = {doc_id: generate_words(120, 1000 + doc_id) for doc_id in range(30)}
    for doc_id in range(20):
        texts[doc_id][doc_id * 5 : doc_id * 5] = perturb_item(
            items[doc_id % 5], every=(5, 6, 9, 99)[doc_id % 4], seed=doc_id
        )
    docs = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    result_df = find_contamination(
        docs, make_benchmark_df(spark, items), block_seeds=block_seeds
    )
    leaks = collect_by_id(result_df, "leaks")
    for doc_id, text in texts.items():
        effective_matches = [
            reference_alignment_score(item, text) / MATCH_SCORE for item in items
        ]
        assert {leak.item_id: leak.score for leak in leaks[doc_id]} == {
            item_id: pytest.approx(effective_matches[item_id] / len(item))
            for item_id, item in enumerate(items)
            if effective_matches[item_id] >= min(len(item) / 2, 13)
        }
        assert [leak.item_id for leak in leaks[doc_id]] == (
            [doc_id % 5] if doc_id < 20 else []
        )


def test_ignores_case_punctuation_and_short_quotations(spark):
    item = generate_words(30, 1)
    texts = [
        f"{generate_prose(24, 2)} {'!! '.join(item).upper()}",
        f"{generate_prose(24, 3)} {' '.join(item[:7])}",
    ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, [item])
    )
    assert collect_by_id(result_df, "leaks") == {0: [(1.0, 0, 24, 54)], 1: []}


def test_items_shorter_than_seed_require_exact_match(spark):
    items = [["Kilomu"], ["bade", "nape"], ["?"], ["riso", "tuva", "wean"]]
    texts = [
        "a KILOMU!",
        "so Bade, nape",
        "nape bade kilomus",
        "bade and nape",
        "riso tuva wean",
    ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    expected = [[(1.0, 0, 1, 2)], [(1.0, 1, 1, 3)], [], [], [(1.0, 3, 0, 3)]]
    assert collect_by_id(result_df, "leaks") == dict(enumerate(expected))


def test_detects_items_in_unsegmented_scripts_and_ignores_boilerplate(spark):
    # These questions are synthetic test data.
    items = [
        "小镇东边的石桥一共有多少个桥洞",
        "次のうち正しいものはどれですか。村の東にある古い石橋が造られた年と長さを答えなさい",
        "สะพานหินทางตะวันออกของเมืองยาวกี่เมตร",
    ]
    texts = [f"请问{items[0]}呢", f"問題{items[1]}ね", f"ถาม{items[2]}นะ"]
    texts += [items[0].replace("石", "木"), "猫について次のうち正しいものはどれですか"]
    benchmark_df = make_benchmark_df(spark, [[item] for item in items])
    leaks = collect_by_id(
        find_contamination(make_documents_df(spark, enumerate(texts)), benchmark_df),
        "leaks",
    )
    assert leaks[0] == [(1.0, 0, 2, 17)]
    scores = [
        [(leak.item_id, leak.score) for leak in leaks[doc_id]] for doc_id in range(1, 5)
    ]
    assert scores == [[(1, 1.0)], [(2, 1.0)], [(0, 0.9)], []]


def test_detects_item_with_high_document_frequency(spark):
    item = generate_words(30, 1)
    texts = [
        " ".join(perturb_item(item, 6, 0) + generate_words(5, seed))
        for seed in range(2, 200)
    ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, [item])
    )
    assert result_df.filter("size(leaks) = 1").count() == len(texts)


def test_contamination_report_flags_documents_containing_benchmark_items(
    spark, larger_dir
):
    def normalize(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = [normalize(row["text"]) for row in read_table_rows(larger_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_table_rows(larger_dir)
    }
    report = contamination_report(spark, larger_dir).filter("contaminated").collect()
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert {row.doc_id for row in report if row.score == 1} == exact_match_ids != set()
    for row in report:
        item, text = items[row.item_id].split(), texts[row.doc_id].split()
        passage = text[row.first_word : row.end_word]
        assert reference_alignment_score(item, passage) == pytest.approx(
            row.score * MATCH_SCORE * len(item)
        )
