"""The feature table: one row per cleaned payment, with all features and its label."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.cleaning.enrichment import add_country, add_industry, add_labels
from tillwatch.cleaning.rules import ID_COLUMNS, clean_rows, validate_postcodes
from tillwatch.features import accounts
from tillwatch.features.calendar import (
    LOCAL_TIME_COLUMN,
    add_local_calendar,
    add_local_time,
)
from tillwatch.features.merchants import add_merchant_risk
from tillwatch.features.schema import FEATURES_SCHEMA
from tillwatch.functions.codes import MISSING_CATEGORY
from tillwatch.functions.times import utc_date, utc_wall_time
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.outputs import publish_csv, publish_table
from tillwatch.sources.schemas import PAYMENT_ORDER, quoted
from tillwatch.sources.scratch import materialize

FEATURE_TABLE = "features"
FEATURE_CSV = "features_csv"

_UNDECLARED_STRUCT_COLUMN = "_undeclared"


@dataclass(frozen=True)
class FeatureRules:
    """Settings that differ between the current and legacy feature definitions."""

    checked_ids: tuple[str, ...] = ID_COLUMNS
    local_clocks: bool = True
    compounded_fraud_count: bool = False


CURRENT_RULES = FeatureRules()
LEGACY_RULES = FeatureRules(
    checked_ids=(), local_clocks=False, compounded_fraud_count=True
)


def build_features(inputs: Inputs, rules: FeatureRules = CURRENT_RULES) -> DataFrame:
    """Clean and label the input payments, then add all features."""
    payments = pack_undeclared(inputs.payments_with_extras())
    cleaned = _unpack_undeclared(clean_rows(payments, rules.checked_ids, stored=True))
    return add_features(add_labels(cleaned, inputs.reports()), inputs, rules)


def add_features(
    labelled: DataFrame, lookups: Inputs, rules: FeatureRules = CURRENT_RULES
) -> DataFrame:
    """Add all features to cleaned, labelled payments.

    Rows are shuffled once by merchant and once by account. The steps that add the most columns run
    last, to keep those columns out of both shuffles.
    """
    labelled = materialize(pack_undeclared(labelled), compression="zstd")
    with_risk = add_merchant_risk(labelled, rules.compounded_fraud_count)
    histories = add_account_features(
        accounts.build_account_histories(with_risk, sized_like=labelled)
    )
    return finalize_features(accounts.flatten_histories(histories), lookups, rules)


def add_account_features(histories: OrderedGroups) -> OrderedGroups:
    """Add the gap, rolling spend and amount features to the account histories."""
    return accounts.add_amount_stats(
        accounts.add_rolling_spend(accounts.add_gap_stats(histories))
    )


def finalize_features(
    payments: DataFrame, lookups: Inputs, rules: FeatureRules = CURRENT_RULES
) -> DataFrame:
    """Add row-level features, fill nulls and move columns outside the schema to the end.

    Nulls are filled after the history features are computed, so an account's first payment gets a
    gap of 0 without affecting any mean.
    """
    enriched = (
        payments.transform(validate_postcodes, lookups.postcode_areas())
        .transform(add_industry, lookups.industries())
        .transform(add_country, lookups.countries())
    )
    if rules.local_clocks:
        with_local_time = add_local_time(enriched, lookups.zones(), zone="_zone").drop(
            "_zone"
        )
    else:
        with_local_time = enriched.withColumn(
            LOCAL_TIME_COLUMN, utc_wall_time("transaction_time")
        )
    features = add_local_calendar(with_local_time).withColumns(
        {
            "reported_date": utc_date("reported_time"),
            "transaction_date": utc_date("transaction_time"),
            "sample_weight": sample_weight(),
        }
    )
    extra_cols = [
        name for name in features.columns if name not in FEATURES_SCHEMA.names
    ]
    extra_exprs = (
        f"{name}.*" if name == _UNDECLARED_STRUCT_COLUMN else name
        for name in extra_cols
    )
    return (
        features.selectExpr(*FEATURES_SCHEMA.names, *extra_exprs)
        .fillna(MISSING_CATEGORY)
        .fillna(0)
    )


def sample_weight() -> Column:
    """Return the misclassification cost: the amount rounded up for a fraud, and 1 otherwise."""
    return F.expr("IF(label = 1, bigint(ceil(transaction_amount)), 1L)")


def publish_features(
    features: DataFrame, out_dir: str, gzip: bool = False
) -> DataFrame:
    """Write the table as Parquet for downstream jobs, and as time-ordered CSV for inspection."""
    stored = store_features(features, out_dir)
    export_features(stored, out_dir, gzip)
    return stored


def store_features(features: DataFrame, out_dir: str) -> DataFrame:
    """Write the table as Parquet, and return the stored table."""
    return publish_table(features, f"{out_dir}/{FEATURE_TABLE}")


def export_features(stored: DataFrame, out_dir: str, gzip: bool = False) -> None:
    """Export a stored feature table as CSV, sorted by transaction time."""
    publish_csv(stored.orderBy(*PAYMENT_ORDER), f"{out_dir}/{FEATURE_CSV}", gzip)


def pack_undeclared(payments: DataFrame) -> DataFrame:
    """Pack columns outside the feature schema into one struct to avoid name collisions."""
    schema_cols = [name for name in payments.columns if name in FEATURES_SCHEMA.names]
    extra_cols = [quoted(name) for name in payments.columns if name not in schema_cols]
    return (
        payments.select(
            *schema_cols, F.struct(*extra_cols).alias(_UNDECLARED_STRUCT_COLUMN)
        )
        if extra_cols
        else payments
    )


def _unpack_undeclared(packed: DataFrame) -> DataFrame:
    return packed.select(
        [
            f"{name}.*" if name == _UNDECLARED_STRUCT_COLUMN else name
            for name in packed.columns
        ]
    )
