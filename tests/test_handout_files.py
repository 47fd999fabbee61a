"""Test writing exported workbooks to storage and reading them back."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ledgerloom.plans.handouts import (
    WORKBOOKS_FOLDER,
    export_statements,
    read_exported_statements,
)
from ledgerloom.sources.storage import Storage
from ledgerloom.sources.xlsx import Workbook
from ledgerloom.sources.xlsx_writer import write_workbook
from tests.support.building import make_ledger_row, table
from tests.support.comparing import collect_sorted_rows

SALES = [(None, 1.0), ("North", 2.5), ("South", -3.0)]


def export_sales(spark, location: str):
    fact = table(
        spark,
        "fact_pnl",
        [
            make_ledger_row("2024-03-31", "Actual", "4001", amount, name)
            for name, amount in SALES
        ],
    )
    accounts = table(
        spark,
        "dim_account",
        [dict(account_code="4001", account_name="Goods", pnl_group="Revenue")],
    )
    return export_statements(fact, accounts, location)


def read_exported_sales(export) -> list[tuple]:
    return collect_sorted_rows(
        read_exported_statements(export).filter("line_item = 'Net Income'"),
        "entity",
        "total",
    )


def test_workbook_io_runs_only_on_executors_for_mounted_path(
    spark, tmp_path, monkeypatch
):
    driver_paths = []
    original_resolve = Storage.resolve
    monkeypatch.setattr(
        Storage,
        "resolve",
        lambda storage, path: driver_paths.append(path)
        or original_resolve(storage, path),
    )
    assert (
        read_exported_sales(export_sales(spark, str(tmp_path / "hand outs"))) == SALES
    )
    assert [path for path in driver_paths if f"/{WORKBOOKS_FOLDER}/" in path] == []


def test_export_to_hadoop_filesystem_matches_mounted_export(spark, tmp_path):
    mount_conf_key = "fs.viewfs.mounttable.handouts.link./out"
    spark.conf.set(mount_conf_key, tmp_path.as_uri())
    try:
        assert (
            read_exported_sales(export_sales(spark, "viewfs://handouts/out/remote"))
            == SALES
        )
    finally:
        spark.conf.unset(mount_conf_key)
    export_sales(spark, str(tmp_path / "mounted"))
    remote_files, mounted_files = (
        {file.relative_to(folder): file.read_bytes() for file in folder.rglob("*.xlsx")}
        for folder in (tmp_path / "remote", tmp_path / "mounted")
    )
    assert len(remote_files) == len(SALES)
    assert remote_files == mounted_files


def test_reading_export_raises_on_empty_workbook_file(spark, tmp_path):
    export = export_sales(spark, str(tmp_path))
    next(Path(export.folder).rglob("*.xlsx")).write_bytes(b"")
    with pytest.raises(PySparkException, match="no content"):
        read_exported_sales(export)


def test_amounts_are_read_in_shortest_representation():
    expected_by_input = {
        "0.00": "0",
        "-0.00": "0",
        "100": "100",
        "100.00": "100",
        "-10.50": "-10.5",
        "10.05": "10.05",
        "0.50": "0.5",
        "007": "7",
        "1e3": "1000",
        "999999999999.99": "999999999999.99",
        "9007199254740993.00": "9007199254740992",
    }
    workbook = Workbook(
        write_workbook(
            {"Amounts": [([None, "Sum"], list(expected_by_input), False)]}, [10]
        )
    )
    assert list(workbook.rows(0)) == [[None, "Sum", *expected_by_input.values()]]
