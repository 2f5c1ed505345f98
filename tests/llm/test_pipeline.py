import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    generate_words,
)
from tillwatch.llm.jobs import MERGES_FILE
from tillwatch.llm.vocabularies import tokenizer_file
from tillwatch.session import create_small_dataframe

BENCHMARK_ITEM = " ".join(generate_words(30, 900))
REPEATED_BLOCK = generate_prose(12 * 20, 901)
SINGLE_LINE_TEXT = " ".join(generate_words(3000, 902))
CLEAN_DOCS = {100 + i: generate_prose(60 + i, 100 + i) for i in range(60)}
INJECTED_DOCS = {
    200: "$$$ ".join(generate_words(80, 200)),
    201: f"{generate_prose(60, 201)}\n{REPEATED_BLOCK}",
    202: f"{generate_prose(60, 202)}\n{REPEATED_BLOCK}",
    203: SINGLE_LINE_TEXT,
    204: f"{SINGLE_LINE_TEXT} again",
    205: f"{generate_prose(60, 205)} {BENCHMARK_ITEM}",
}


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_corpus(rows):
        make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = create_small_dataframe(
            spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_documents(spark, data_folder):
    data_dir = data_folder(
        [*make_edge_case_rows(), *CLEAN_DOCS.items(), *INJECTED_DOCS.items()]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.schema == input_docs.schema
        dropped_df = (
            input_docs.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .orderBy("doc_id")
        )
        dropped_ids_by_stage[name] = [row.doc_id for row in dropped_df.collect()]
    assert dropped_ids_by_stage == {
        "quality_rules": [None, -7, 4, 5, 6, 9, 200],
        "line_dedup": [None, 2],
        "simhash_near_dedup": [1, 204],
        "benchmark_decontamination": [205],
    }
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert all(rows_by_id[doc_id].text == text for doc_id, text in CLEAN_DOCS.items())
    assert rows_by_id[201].text == INJECTED_DOCS[201]
    assert (
        rows_by_id[202].n_chars
        == len(rows_by_id[202].text)
        < len(INJECTED_DOCS[202]) / 2
    )


def test_end_to_end_run_tokenizes_retained_documents(spark, data_folder):
    data_dir = data_folder(
        [
            *CLEAN_DOCS.items(),
            (300, CLEAN_DOCS[100]),
            (301, None),
            (302, INJECTED_DOCS[205]),
        ]
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file(MERGES_FILE)))
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    expected = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in CLEAN_DOCS.items()
    }
    assert {row.doc_id: row.token_ids for row in rows} == expected


def test_deduplicates_paragraphs_separated_by_blank_lines(spark, data_folder):
    paragraphs = REPEATED_BLOCK.replace("\n", "\n\n")
    prefix = generate_prose(60, 302)
    suffix = generate_prose(60, 303)
    injected_docs = {
        300: paragraphs,
        301: paragraphs,
        302: f"{prefix}\n\n{paragraphs}\n\n{suffix}",
    }
    data_dir = data_folder([*CLEAN_DOCS.items(), *injected_docs.items()])
    tokenizer = Tokenizer.from_file(str(tokenizer_file(MERGES_FILE)))
    expected_texts = {**CLEAN_DOCS, 300: paragraphs, 302: f"{prefix}\n\n{suffix}"}
    expected = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in expected_texts.items()
    }
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == expected


def test_empty_corpus_returns_no_rows(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([])).collect() == []
