import re

import pytest

from tests.builders import get_final_plan
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_table_rows,
    generate_words,
)
from tillwatch.llm.jobs import license_report
from tillwatch.llm.license_texts import NOTICES, Template
from tillwatch.llm.licenses import scan_licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2"}
PHRASES["cc by nc"] = "cc-by-nc"


def reference_license_scan(text):
    lowered = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_report_counts_all_base_phrase_occurrences(spark, sample_dir, tmp_path):
    texts = [row["text"] for row in read_table_rows(sample_dir)] + [
        "cc by nc CC-BY-NC cc cc by by nc cc_by_nc",
        "UNDER the\nMIT...license under the under the mit license",
        "under the mit licensed, under the new mit license, under the mit the mit license",
        "under the mİt license, under the mit lİcense, apache license version 2é",
        "Apache License, Version 2.0",
        "cc by",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = sorted(license_report(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in report] == [
        reference_license_scan(text) for text in texts
    ]
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == (1.0 if row.labels else 0.0)


def test_detects_edited_notice_across_adjacent_diagonals(spark):
    notice = NOTICES[0].text.replace("and/or", "and or").split()
    edited = notice[:10] + ["hereafter", "always"] + notice[10:25] + notice[26:]
    prefix = " ".join(generate_words(30, 1))
    docs = make_documents_df(
        spark,
        [
            (1, f"{prefix} {' '.join(edited)} {generate_prose(30, 2)}"),
            (2, f"{prefix} {' '.join(notice[:15])}"),
            (
                3,
                f"{' '.join(notice[:24])} {generate_prose(40, 3)} {' '.join(notice[24:])}",
            ),
        ],
    )
    licenses_by_id = collect_by_id(scan_licenses(docs), "licenses")
    (span,) = licenses_by_id[1]
    assert (span.label, span.first_word, span.end_word) == ("mit", 30, 30 + len(edited))
    assert span.score == pytest.approx((len(notice) - 1) / len(edited))
    assert licenses_by_id[2] == licenses_by_id[3] == []
    assert collect_by_id(scan_licenses(docs, max_drift=0), "licenses")[1] == []


def test_hash_collisions_do_not_cause_false_matches(spark):
    docs = make_documents_df(
        spark, [(1, "für alle frei"), (2, "FÜR ALLE FREI"), (3, "FüR ALLE FREI")]
    )
    licenses_by_id = collect_by_id(
        scan_licenses(docs, [Template("free", "für alle frei")]), "licenses"
    )
    assert {doc_id: len(spans) for doc_id, spans in licenses_by_id.items()} == {
        1: 1,
        2: 0,
        3: 1,
    }


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(make_documents_df(spark, []), [Template("mit", "MIT license")])


def test_plan_contains_no_python_udfs(spark, sample_dir):
    assert not re.search(
        "Python|Arrow|Pandas", get_final_plan(license_report(spark, sample_dir))
    )
