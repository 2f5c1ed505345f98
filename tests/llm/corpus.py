"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we an er in on".split()
_FUNCTION_WORDS = "the of and to a in is it".split()


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate random words: about one third function words, the rest synthetic."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate synthetic text with one sentence of up to 12 words per line."""
    words = generate_words(num_words, seed)
    sentences = (
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) or (doc_id, text, lang, source)."""
    full_rows = [(*row, "en", "web")[:4] + (len(row[1] or ""),) for row in rows]
    return create_small_dataframe(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long text, and duplicate rows and IDs."""
    return [
        (1, generate_prose(60, 1), "en", "web"),
        (1, generate_prose(60, 1), "en", "web"),
        (2, generate_prose(60, 1), None, None),
        (3, generate_prose(60, 3), "en", None),
        (3, generate_prose(60, 4), None, "web"),
        (None, generate_prose(60, 3), "en", "web"),
        (None, generate_prose(60, 5), "en", "web"),
        (None, None, None, None),
        (4, None, "en", "web"),
        (5, "", "en", "web"),
        (6, " \t\n\r\n", "en", "web"),
        (-7, "Één 😀 wörd\x00", "en", "web"),
        (8, generate_prose(200_000, 8), "en", "web"),
        (9, "x" * 50_000, "en", "web"),
    ]


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    return {row[key]: row[column] for row in df.select(key, column).collect()}
