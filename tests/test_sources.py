import csv
from pathlib import Path

import pytest
from tests.builders import collect_column
from tillwatch.features.jobs import feature_table
from tillwatch.sources import jobs, schemas
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.outputs import (
    current_version,
    publish_new_version,
    publish_table,
    read_table,
)
from tillwatch.sources.scratch import checkpoint_root, scratch_folder, scratch_scope

ID_TEXT_SCHEMA = "id int, text string"


def test_export_preserves_row_order_across_files_sorted_by_name(
    spark, sample_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    exported_df = jobs.export_and_reload_payments(spark, sample_dir, str(tmp_path))
    files = sorted(tmp_path.glob("payments_csv/*/*.csv"))
    assert len(files) > 1
    indexes = [
        int(row["row_index"])
        for f in files
        for row in csv.DictReader(f.open(newline=""))
    ]
    assert indexes == list(range(exported_df.count()))


def test_malformed_lines_are_quarantined_with_raw_text(spark, awkward_dir, tmp_path):
    result = jobs.ingest_transaction_files(spark, awkward_dir, str(tmp_path))
    ingested_df = read_table(spark, f"{tmp_path}/ingested_payments")
    quarantined_df = read_table(spark, f"{tmp_path}/quarantined_payment_lines")
    assert (
        ingested_df.count()
        == result.filter("status = 'ok'").count()
        == result.count() - quarantined_df.count()
    )
    assert ("reordered.csv", 9, "1,e9\r", "bad_shape") in quarantined_df.collect()


def test_imports_csv_files_into_data_directory(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 900)
    header = ",".join(["cash", "till", *schemas.DELIVERED_PAYMENTS.names])
    rows = [
        f"500,07,2017-01-01T00:00:00Z,e{n},a1,m1,0742,516,E14,05,1.5" for n in range(60)
    ]
    contents = {
        "payments": "\n".join([header, *rows]),
        "reports": "reported_time,event_id\r\n2017-01-04T00:00:00Z,e7",
        "industries": 'mcc,mcc_industry\n0742,"Vets, farms"\n0742,Zoos\n',
        "countries": "alpha_two,merchant_country\nNA,516\n",
        "postcode_areas": "uk_postcode_area\nE\nE\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    files = {name: f"{tmp_path}/{name}" for name in contents}
    jobs.import_csv_files(
        spark, f"{tmp_path}/data", **files, extra_columns="cash double"
    )

    inputs = Inputs(spark, f"{tmp_path}/data")
    imported_df = inputs.payments_with_extras().select(
        "ingest_seq", "event_id", "mcc", "cash", "till"
    )
    assert sorted(imported_df.collect()) == [
        (n, f"e{n}", "0742", 500.0, "07") for n in range(60)
    ]
    assert collect_column(inputs.reports(), "event_id", "event_id") == ["e7"]
    assert inputs.industries().collect() == [("0742", "Vets, farms")]
    assert inputs.countries().collect() == [("NA", "516")]
    assert inputs.postcode_areas().collect() == [("E",)]
    assert inputs.zones().filter("alpha_two = 'NA'").collect() == [
        ("NA", 1, "Africa/Windhoek")
    ]


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    publish_table(spark.range(5), str(tmp_path))
    publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(RuntimeError), publish_new_version(
        spark, str(tmp_path)
    ) as version_dir:
        Path(version_dir).mkdir()
        raise RuntimeError("stopped halfway")
    assert read_table(spark, str(tmp_path)).count() == 2

    publish_table(spark.range(3), str(tmp_path))
    assert current_version(spark, str(tmp_path)).endswith("v000004")
    assert (tmp_path / "notes.txt").exists()


def test_scratch_is_under_checkpoint_root_and_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = scratch_folder(spark)
    with scratch_scope(spark):
        scoped_dir = scratch_folder(spark)
    assert scoped_dir.startswith(checkpoint_root(spark))
    assert Path(unscoped_dir.removeprefix("file:")).exists()
    assert not Path(scoped_dir.removeprefix("file:")).exists()


def test_feature_table_cleans_up_scratch_and_keeps_published_output(
    spark, sample_dir, tmp_path
):
    scratch_root = Path(checkpoint_root(spark).removeprefix("file:"))
    entries_before = set(scratch_root.iterdir())
    published_df = feature_table(spark, sample_dir, str(tmp_path))
    assert set(scratch_root.iterdir()) == entries_before and published_df.count() > 0
