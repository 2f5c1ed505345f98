import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.awkward import write_edge_case_tables
from tests.builders import collect_column, payments, reports
from tillwatch.cleaning import rules
from tillwatch.cleaning.enrichment import add_labels
from tillwatch.features.jobs import feature_table
from tillwatch.session import create_small_dataframe
from tillwatch.sources.outputs import read_table
from tillwatch.sources.schemas import PAYMENTS, POSTCODE_AREAS


def test_id_must_mix_ascii_letters_and_digits(spark):
    ids = ["a1", "9Z", "12", "ab", "a-1", "", "a1\n", " a1", "é1", "a١", None]
    validated_df = rules.null_invalid_ids(
        payments(spark, *({"merchant_id": value} for value in ids))
    )
    assert collect_column(validated_df, "merchant_id") == ["a1", "9Z", *[None] * 9]


def test_unknown_id_column_raises(spark):
    with pytest.raises(AnalysisException):
        rules.null_invalid_ids(payments(spark, {}), ["merchant"])


def test_postcode_validation_checks_only_the_area(spark):
    areas_df = create_small_dataframe(
        spark, [("E",), ("SW",), ("XX",), ("KY",), ("KY",)], POSTCODE_AREAS
    )
    valid = {
        "e14": "E14",
        "SW1A": "SW1A",
        "XXXXX": "XXXXX",
        "1E9": "1E9",
        "ky1 ß": "KY1 SS",
    }
    invalid = ["*", "...", "DUMMY", "90210", " SW1", None]
    payments_df = payments(
        spark, *({"merchant_zip": postcode} for postcode in [*valid, *invalid])
    )
    validated_df = rules.validate_postcodes(payments_df, areas_df)
    assert collect_column(validated_df, "merchant_zip") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_later_duplicate_is_kept_only_if_first_has_invalid_ids(spark):
    payments_df = payments(
        spark,
        {"event_id": "x", "transaction_amount": -5},
        {"event_id": "x"},
        {"event_id": "y", "account_number": "123"},
        {"event_id": "y"},
        {"event_id": "y", "transaction_time": "2022-01-02", "pos_entry_mode": "05"},
    )
    assert collect_column(rules.clean_rows(payments_df), "ingest_seq") == [4]
    rejected_df = rules.get_rejected_rows(payments_df).select(
        "ingest_seq", "reason", "first_seq"
    )
    assert sorted(rejected_df.collect()) == [
        (1, "bad_amount", None),
        (2, "repeat", 1),
        (3, "bad_account", None),
        (5, "bad_entry_mode", None),
    ]


def test_fraud_label_requires_dated_report_with_exact_event_id(spark):
    payments_df = payments(
        spark, *({"event_id": event} for event in ["twice", "undated", "Case", None])
    )
    report_rows = [("2022-02-01", "twice"), ("2022-03-01", "twice"), (None, "undated")]
    report_rows += [("2022-02-01", "case"), ("2022-02-01", None)]
    labelled_df = add_labels(payments_df, reports(spark, *report_rows))
    assert collect_column(labelled_df, "label") == [1, 0, 0, 0]


@pytest.mark.parametrize("job", [feature_table])
def test_undeclared_columns_pass_through(spark, tmp_path, job):
    data_dir = write_edge_case_tables(tmp_path, payments=60)
    path = tmp_path / "card_transactions.parquet"
    table = pq.read_table(path)
    extra_columns = ["till.note", "zone_name", "count", "reason"]
    for name in extra_columns:
        table = table.append_column(name, table["ingest_seq"].cast(pa.string()))
    pq.write_table(table, path)

    result = job(spark, data_dir)
    assert result.columns[-len(extra_columns) :] == extra_columns
    rows = result.collect()
    assert rows and all(
        row[name] == str(row.ingest_seq) for row in rows for name in extra_columns
    )
