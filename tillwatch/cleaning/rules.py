"""Payment cleaning rules. Every step passes extra columns through unchanged.

Order matters: deduplication runs after ID validation but before the entry mode and amount filters,
so a later duplicate never replaces a first record that was rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.codes import ENTRY_MODES, is_valid_id, postcode_area
from tillwatch.operators.joins import (
    attach,
    join_static_lookup,
    key_hash,
    mark_possible_matches,
)
from tillwatch.operators.ranking import first_per_group
from tillwatch.sources.schemas import PAYMENT_KEY

ID_COLUMNS = ("account_number", "merchant_id")


def null_invalid_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Set each ID in `columns` to null unless it is a mix of ASCII letters and digits."""
    return df.withColumns(
        {name: F.when(is_valid_id(name), F.col(name)) for name in columns}
    )


def filter_identified_payments(
    payments: DataFrame, checked_ids: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Keep payments with a non-null timestamp, account and merchant, and valid `checked_ids`."""
    valid_payments = payments.dropna(subset=["transaction_time", *ID_COLUMNS])
    for name in checked_ids:
        valid_payments = valid_payments.filter(is_valid_id(name))
    return valid_payments


def keep_first_copies(payments: DataFrame) -> DataFrame:
    """Deduplicate on the payment key, keeping the row with the lowest `ingest_seq`."""
    return first_per_group(payments, PAYMENT_KEY, ["ingest_seq"])


def deduplicate_with_hash_prefilter(payments: DataFrame) -> DataFrame:
    """Deduplicate like `keep_first_copies` with far less shuffling, for input that is cheap to rescan.

    Repeated key hashes identify candidate duplicates, and only those are deduplicated as full rows.
    """
    hash_counts = payments.groupBy(key_hash(PAYMENT_KEY).alias("hash")).count()
    duplicate_hashes = hash_counts.filter("count > 1").select("hash")
    flagged = mark_possible_matches(
        payments, PAYMENT_KEY, duplicate_hashes, "_maybe_copy"
    )
    deduplicated = keep_first_copies(flagged.filter("_maybe_copy"))
    return flagged.filter("NOT _maybe_copy").union(deduplicated).drop("_maybe_copy")


def filter_purchases(
    payments: DataFrame, entry_modes: Sequence[str] = ENTRY_MODES
) -> DataFrame:
    """Keep payments with an accepted entry mode and a positive amount."""
    return payments.filter(_has_entry_mode(entry_modes) & _has_positive_amount())


def clean_rows(
    payments: DataFrame, checked_ids: Sequence[str] = ID_COLUMNS, stored: bool = False
) -> DataFrame:
    """Return the payments that pass all cleaning rules, with their values unchanged.

    If `stored` is true, scan the input three times to avoid a full shuffle.
    """
    deduplicate = deduplicate_with_hash_prefilter if stored else keep_first_copies
    return filter_purchases(
        deduplicate(filter_identified_payments(payments, checked_ids))
    )


def add_postcode_validity(
    df: DataFrame, areas: DataFrame, postcode_col: str, name: str
) -> DataFrame:
    """Add boolean column `name`, true if the area of the upper-case `postcode_col` is in `areas`."""
    area_lookup = areas.selectExpr(
        "uk_postcode_area AS _area", f"true AS {name}"
    ).distinct()
    joined = join_static_lookup(
        df.withColumn("_area", postcode_area(postcode_col)), area_lookup, ["_area"]
    )
    return joined.fillna({name: False}).drop("_area")


def validate_postcodes(
    df: DataFrame, areas: DataFrame, column: str = "merchant_zip"
) -> DataFrame:
    """Upper-case postcodes and null those whose area is not in `areas`. No rows are dropped."""
    validated = add_postcode_validity(
        df.withColumn(column, F.upper(column)), areas, column, "_valid"
    )
    return validated.withColumn(column, F.when(F.col("_valid"), F.col(column))).drop(
        "_valid"
    )


def get_rejected_rows(payments: DataFrame) -> DataFrame:
    """Return the full rows that `clean_rows` drops, with the first failed rule as `reason`.

    For duplicates, `first_seq` is the `ingest_seq` of the first occurrence.
    """
    duplicate_keys = (
        filter_identified_payments(payments)
        .groupBy(*PAYMENT_KEY)
        .agg(F.min("ingest_seq").alias("first_seq"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    reason = (
        F.when(F.isnull("transaction_time"), "no_time")
        .when(~is_valid_id("account_number"), "bad_account")
        .when(~is_valid_id("merchant_id"), "bad_merchant")
        .when(F.expr("first_seq < ingest_seq"), "repeat")
        .when(~_has_entry_mode(ENTRY_MODES), "bad_entry_mode")
        .when(~_has_positive_amount(), "bad_amount")
    )
    return (
        attach(payments, duplicate_keys, PAYMENT_KEY, nulls_match=True)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .withColumn("first_seq", F.expr("CASE reason WHEN 'repeat' THEN first_seq END"))
    )


def _has_entry_mode(entry_modes: Sequence[str]) -> Column:
    return F.col("pos_entry_mode").isin(*entry_modes).eqNullSafe(True)


def _has_positive_amount() -> Column:
    return F.expr("(transaction_amount > 0) IS TRUE")
