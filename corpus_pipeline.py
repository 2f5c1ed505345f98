"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns. See the operators in `tillwatch.llm` for how nulls, duplicate
rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.bpe import decode_tokens, encode_texts
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.jobs import MERGES_FILE, read_corpus_table
from tillwatch.llm.line_dedup import drop_repeated_lines
from tillwatch.llm.quality import filter_by_quality
from tillwatch.llm.rows import materialize_and_clean_shuffle, text_or_empty
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.llm.vocabularies import MergeVocabulary, tokenizer_file
from tillwatch.sources.scratch import scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences and drop documents with no other content."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs decode to the original text."""
    vocabulary = MergeVocabulary.read(tokenizer_file(MERGES_FILE))
    return decode_tokens(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    return _run_stages(len(STAGES), spark, sf_dir)


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first `num_stages` stages, materializing each output as Parquet.

    Each intermediate output is released once the next one is written.
    """
    if not num_stages:
        return read_corpus_table(spark, sf_dir)
    _, stage = STAGES[num_stages - 1]
    with scratch_scope(spark) as retain:
        return retain(
            materialize_and_clean_shuffle(
                stage(spark, _run_stages(num_stages - 1, spark, sf_dir), sf_dir)
            )
        )
