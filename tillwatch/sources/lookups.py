"""Loaders for third-party lookup tables supplied as CSV files."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import pytz
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.session import create_small_dataframe
from tillwatch.sources import schemas
from tillwatch.sources.csv_files import read_csv
from tillwatch.sources.outputs import publish_table


class Lookup(NamedTuple):
    schema: StructType
    code: str
    meaning: str | None


LOOKUPS = {
    "mcc_industries": Lookup(schemas.INDUSTRIES, "mcc", "mcc_industry"),
    "country_codes": Lookup(schemas.COUNTRIES, "merchant_country", "alpha_two"),
    "postcode_areas": Lookup(schemas.POSTCODE_AREAS, "uk_postcode_area", None),
}


def load_lookups(
    spark: SparkSession, csv_paths: Mapping[str, str], data_dir: str
) -> DataFrame:
    """Load each named lookup CSV into a table in `data_dir`, deduplicated by code.

    All values remain strings. A code with several values keeps the minimum, so lookup joins never
    fan out payments. Returns each `code` with its value (`meaning`) and source row count (`copies`).
    """
    summaries = []
    for name, path in csv_paths.items():
        schema, key_column, value_column = LOOKUPS[name]
        deduplicated = (
            read_csv(spark, path, schema)
            .groupBy(F.col(key_column).alias("code"))
            .agg(
                F.expr(f"string(min({value_column or 'NULL'})) AS meaning"),
                F.expr("count(*) copies"),
            )
        )
        columns = [
            f"{'code' if field == key_column else 'meaning'} AS {field}"
            for field in schema.names
        ]
        publish_table(deduplicated.selectExpr(*columns), f"{data_dir}/{name}.parquet")
        summaries.append(deduplicated.select(F.lit(name).alias("lookup_name"), "*"))
    return reduce(DataFrame.union, summaries)


def standard_zones(spark: SparkSession) -> DataFrame:
    """Return the time zones of every country, ranked in IANA database order."""
    rows = [
        (country, rank, zone)
        for country, zones in pytz.country_timezones.items()
        for rank, zone in enumerate(zones, start=1)
    ]
    return create_small_dataframe(spark, rows, schemas.ZONES)
