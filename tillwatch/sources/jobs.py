"""CSV ingestion and export jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillwatch.operators.ranking import sorted_with_index
from tillwatch.sources import schemas
from tillwatch.sources.csv_files import read_csv
from tillwatch.sources.deliveries import accepted, parse_payment_lines, quarantined
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.lookups import load_lookups, standard_zones
from tillwatch.sources.outputs import output_folder, publish_csv, publish_table
from tillwatch.sources.scratch import materialize


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw payment files into a typed table and quarantine malformed lines.

    Returns the status and parsed values of every data line.
    """
    out_dir = output_folder(spark, out_dir)
    parsed = materialize(parse_payment_lines(Inputs(spark, data_dir).payment_lines()))
    publish_table(accepted(parsed), f"{out_dir}/ingested_payments")
    publish_table(quarantined(parsed), f"{out_dir}/quarantined_payment_lines")
    return parsed.drop("line_text")


def export_and_reload_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the payments to CSV in time order with a row index, then read them back."""
    sort_keys = [F.asc_nulls_last("transaction_time"), "event_id", "ingest_seq"]
    payments = Inputs(spark, data_dir).payments_with_extras()
    indexed = sorted_with_index(payments, sort_keys, "row_index")
    csv_dir = publish_csv(indexed, f"{output_folder(spark, out_dir)}/payments_csv")
    schema = StructType([StructField("row_index", LongType()), *payments.schema])
    return read_csv(spark, csv_dir, schema)


def import_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    payments: str,
    reports: str,
    industries: str,
    countries: str,
    postcode_areas: str,
    extra_columns: str | None = None,
    multi_line: bool = False,
) -> None:
    """Build a data directory from five well-formed CSV inputs, each a file or a directory.

    Payments are assigned `ingest_seq` in file and line order. Extra payment columns are kept as
    strings unless `extra_columns` declares their types in DDL. Time zones come from IANA.
    Set `multi_line` if values contain line breaks; this makes large files non-splittable.
    """
    inputs = Inputs(spark, data_dir)
    position_columns = {
        "_file": F.input_file_name(),
        "_block": F.input_file_block_start(),
        "_line": F.monotonically_increasing_id(),
    }
    payment_schema = schemas.DELIVERED_PAYMENTS
    if extra_columns:
        payment_schema = schemas.extended(payment_schema, extra_columns)
    raw_payments = read_csv(spark, payments, payment_schema, multi_line)
    indexed = sorted_with_index(
        raw_payments.withColumns(position_columns), list(position_columns), "ingest_seq"
    )
    publish_table(indexed.drop(*position_columns), inputs.path("card_transactions"))
    fraud_reports = read_csv(spark, reports, schemas.REPORTS, multi_line)
    publish_table(fraud_reports, inputs.path("fraud_reports"))
    publish_table(standard_zones(spark), inputs.path("country_zones"))
    lookup_paths = {
        "mcc_industries": industries,
        "country_codes": countries,
        "postcode_areas": postcode_areas,
    }
    load_lookups(spark, lookup_paths, data_dir)
