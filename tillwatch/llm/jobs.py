"""Jobs that run an operator on a full table in a data directory and report one row per input row.

Large outputs are reported as digests, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.bpe import decode_tokens, encode_texts
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.html_extraction import extract_main_text
from tillwatch.llm.license_texts import BASE_PHRASES
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.line_dedup import dedup_lines
from tillwatch.llm.quality import BASE_COUNTS, assess_quality
from tillwatch.llm.rows import text_or_empty
from tillwatch.llm.secret_scan import BASE_KINDS, scan_secrets
from tillwatch.llm.sharding import shuffle_into_shards
from tillwatch.llm.simhash import find_near_duplicates
from tillwatch.llm.substring_dedup import dedup_substrings
from tillwatch.llm.vocabularies import MergeVocabulary, read_ranks, tokenizer_file
from tillwatch.sources.outputs import read_table

MERGES_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table from a data directory."""
    return read_table(spark, f"{data_dir}/{table}.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with the count and positions of base phrase matches."""
    base_spans = F.filter("licenses", lambda span: span["template"] < len(BASE_PHRASES))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word counts and a text digest per document after deduplicating 20-word passages."""
    return dedup_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    vocabulary = MergeVocabulary.read(tokenizer_file(MERGES_FILE, tokenizer_dir))
    encoded_df = encode_texts(read_corpus_table(spark, data_dir), vocabulary)
    return decode_tokens(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the count and positions of secrets in each document, without exposing their values."""
    encoding = read_ranks(tokenizer_file(RANKS_FILE, tokenizer_dir))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, data_dir), encoding).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shard_report(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Report each document's shard and slot after a uniform shuffle into shards of equal row count.

    `law` is the balancing strategy, here by rows. Adding a shard would reshuffle every document,
    so `grown_shard` is null.
    """
    text_bytes = text_or_empty().cast("binary")
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return shuffle_into_shards(docs_df, num_shards).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after line deduplication, and the number of lines removed."""
    deduplicated_df = dedup_lines(read_corpus_table(spark, data_dir))
    return deduplicated_df.select("doc_id", "n_lines", "n_removed_lines", "text")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the lowest id in its near-duplicate connected component."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    components_df = find_near_duplicates(read_corpus_table(spark, data_dir))
    return components_df.select("doc_id", fingerprint_hex, "component_id")


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text extracted from each web page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the best match and its span."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    best_match = F.get("leaks", 0)
    return find_contamination(read_corpus_table(spark, data_dir), benchmark_df).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(best_match["score"], F.lit(0.0)).alias("score"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "first_word", "end_word")
        ),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the quality rules."""
    assessed_df = assess_quality(read_corpus_table(spark, data_dir))
    return assessed_df.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "distance")
