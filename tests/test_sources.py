"""Test CSV landing files, databases and scratch directories."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, spark_partition_id

from tallyhouse.ingest.conform import conform_csv
from tallyhouse.loading.warehouse import create_scratch_copy
from tallyhouse.periods import Period
from tallyhouse.session import disable_codegen
from tallyhouse.sources.csv_files import (
    format_as_strings,
    interval_folder,
    read_csv,
    write_csv,
)
from tallyhouse.sources.files import is_smaller_than
from tallyhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tallyhouse.sources.tables import (
    BRANCH,
    CUSTOMER_CATEGORY,
    INVOICE,
    INVOICE_DETAIL,
    ITEM,
)
from tests.support.awkward import SPECIAL_CHARS_TEXT
from tests.support.builder import DatasetBuilder
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("table", [ITEM, INVOICE, BRANCH], ids=lambda table: table.name)
def test_csv_round_trip_preserves_rows(spark, dataset, tmp_path, table):
    builder = DatasetBuilder()
    for key, text in enumerate(
        [
            SPECIAL_CHARS_TEXT,
            "#007",
            "\\",
            '""',
            "\n",
            " ",
            "null",
            "long, " * 50_000,
            None,
        ]
    ):
        builder.store(
            ITEM,
            key,
            notes=text,
            unitprice="9999999999999999.999999",
            weight="0.000001",
            useppn=False,
        )
    builder.invoice(
        2**62, "0987-06-05", printedtime="2025-03-09 02:30:00", totalamount="0"
    )
    df = dataset(builder).read(table)

    write_csv(format_as_strings(df, table), str(tmp_path / "landed"))
    assert_rows_equal(
        conform_csv(read_csv(spark, str(tmp_path / "landed"), table), table, []).select(
            table.columns
        ),
        df,
    )


def test_landing_folders_are_named_by_interval():
    week = Period(date(2026, 3, 1), date(2026, 3, 8))
    assert (
        interval_folder("zone", CUSTOMER_CATEGORY, week)
        == "zone/customerCategory_20260301"
    )
    assert (
        interval_folder("zone", INVOICE_DETAIL, week)
        == "zone/invoiceDetail_20260301_20260308"
    )


def test_read_csv_raises_on_missing_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent"), ITEM)


@pytest.mark.parametrize("header", ["id,name,colour", "id,name,ID"])
def test_read_csv_raises_on_unknown_or_duplicate_columns(spark, tmp_path, header):
    (tmp_path / "other.csv").write_text(f"{header}\n1,A,2\n")
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path / "other.csv"), CUSTOMER_CATEGORY)


def test_read_csv_maps_columns_by_file_header_and_flags_malformed_records(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfName,"id"\r\nA,1\r\n\r\n"x\r\n\r\ny",2\r\n"a"b,3\r\nC,4,5\r\na"b,6'
    )
    (tmp_path / "b.csv").write_text("id,extractedAt,name\n7,,D\n")
    records = read_csv(
        spark, str(tmp_path), CUSTOMER_CATEGORY, datetime(2026, 3, 9)
    ).collect()
    assert sorted(row.fields for row in records if not row.malformed) == [
        ["1", "A", "", "", "2026-03-09 00:00:00"],
        ["2", "x\r\n\r\ny", "", "", "2026-03-09 00:00:00"],
        ["7", "D", "", "", ""],
    ]
    assert sum(row.malformed for row in records) == 3


def test_read_csv_splits_multiline_file_across_partitions(cluster_like, tmp_path):
    rows = [
        (str(key), f'line "{key}",\n' * (key % 7 if key else 500)) for key in range(400)
    ]
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "name"), *rows])
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    records_df = read_csv(cluster_like, str(tmp_path), CUSTOMER_CATEGORY).withColumn(
        "task", spark_partition_id()
    )
    actual = records_df.collect()
    assert_rows_equal([row.fields[:2] for row in actual], rows)
    assert len({row.task for row in actual}) > 4


@pytest.mark.parametrize("table", [BRANCH, INVOICE], ids=lambda table: table.name)
def test_failed_overwrite_preserves_existing_rows(dataset, table):
    builder = DatasetBuilder()
    builder.store(table, 1)
    stored_table = create_scratch_copy(dataset(builder), [table]).stored(table)
    original_rows = stored_table.read().collect()
    with pytest.raises((PySparkException, Py4JJavaError), match="lost for the test"):
        stored_table.overwrite(
            stored_table.read().withColumn(
                table.key, raise_error("lost for the test").cast("bigint")
            ),
            True,
        )
    assert stored_table.read().collect() == original_rows
    for _ in range(2):
        stored_table.overwrite(
            stored_table.read().withColumn(table.key, col(table.key) + 1)
        )
    assert_rows_equal(stored_table.read().select(table.key), [(3,)])


@pytest.fixture
def branches(dataset):
    builder = DatasetBuilder()
    builder.store(BRANCH, 1, zipcode="00101")
    builder.store(BRANCH, 2, city=SPECIAL_CHARS_TEXT)
    return dataset(builder).read(BRANCH).repartitionByRange(2, "id")


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "kept"))
    with scratch_scope(spark):
        scoped_dir = Path(create_scratch_folder(spark, "passing"))
        assert materialize(spark.range(5)).count() == 5
        assert scoped_dir.is_dir()
    assert (
        unscoped_dir.parent
        == scoped_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert unscoped_dir.is_dir()
    assert not scoped_dir.exists()


def test_is_smaller_than_sums_file_sizes_recursively(spark, tmp_path):
    (tmp_path / "table/month=1").mkdir(parents=True)
    (tmp_path / "table/month=1/part").write_bytes(bytes(70))
    (tmp_path / "file").write_bytes(bytes(30))
    paths = [str(tmp_path / name) for name in ("table", "absent", "file")]
    assert [is_smaller_than(spark, paths, limit) for limit in (70, 100, 101)] == [
        False,
        False,
        True,
    ]


def test_disable_codegen_restores_default_and_respects_explicit_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.codegen.wholeStage"
    with pytest.raises(RuntimeError), disable_codegen(session):
        assert session.conf.get(config_key) == "false"
        raise RuntimeError
    assert session.conf.get(config_key) == "true"
    session.conf.set(config_key, "true")
    with disable_codegen(session):
        assert session.conf.get(config_key) == "true"
