"""End-to-end tests of chained jobs: from workbooks to the dashboard, and from the ledger to exported files."""

import zipfile
from datetime import date, datetime
from pathlib import Path
from xml.etree import ElementTree

import pytest

from ledgerloom.cli import main
from ledgerloom.plans.conformed import conform_model
from ledgerloom.plans.handouts import (
    WORKBOOKS_FOLDER,
    export_statements,
    read_exported_statements,
)
from ledgerloom.plans.statements import rebuild_model
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.sources.releases import get_latest_release, publish
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.streaming.arrivals import replay_table
from ledgerloom.streaming.workbooks import update_model
from tests.support.building import (
    make_ledger_row,
    make_statement_row,
    table,
    write_table,
)
from tests.support.comparing import get_physical_plan, collect_sorted_rows
from tests.support.xlsx_files import sent_file, build_workbook

REFRESHED_AT = datetime(2025, 2, 1)
LEDGER_HEADER = ["MonthEndDate", "Scenario", "Entity", "AccountCode", "Amount"]


def run(*args) -> None:
    main(list(map(str, args)))


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    sheets = {
        f"Actual P&L {year}": [make_statement_row("4001", "Goods", "4")]
        for year in (2023, 2024)
    }
    files = table(
        spark,
        "workbook_files",
        [sent_file(1, build_workbook(sheets), arrived_at="2025-01-10 09:00")],
    )
    return rebuild_model(spark, files, str(tmp_path_factory.mktemp("model")))


def test_streaming_and_batch_models_produce_same_dashboard(spark, sample_dir, tmp_path):
    run(
        "rebuild",
        "--workbooks",
        table_path(sample_dir, "workbook_files"),
        "--output",
        tmp_path / "rebuilt",
    )
    with replay_table(spark, sample_dir, "workbook_files") as files:
        update_model(files, str(tmp_path / "streamed"), REFRESHED_AT)
    for model_dir in (tmp_path / "rebuilt", tmp_path / "streamed"):
        run(
            "dashboard",
            "--tables",
            model_dir,
            "--layout",
            sample_dir,
            "--output",
            model_dir / "pages",
        )
    batch_release, stream_release = (
        get_latest_release(spark, str(tmp_path / model_name / "pages"))
        for model_name in ("rebuilt", "streamed")
    )
    for name in batch_release.outputs:
        columns = batch_release.table(name).drop("refreshed_at").columns
        assert (
            collect_sorted_rows(batch_release.table(name), *columns)
            == collect_sorted_rows(stream_release.table(name), *columns)
            != []
        ), name

    group_keys = ["line_code", "region", "month_end"]
    grouped_detail = (
        stream_release.table("account_detail")
        .join(stream_release.table("line_accounts"), "account_code")
        .groupBy(*group_keys)
    )
    lines = stream_release.table("report_lines").filter("actual <> 0")
    assert collect_sorted_rows(
        grouped_detail.sum("actual").toDF(*group_keys, "actual").filter("actual <> 0")
    ) == collect_sorted_rows(lines, *group_keys, "actual")
    yearly_report = QUERIES["pnl_layout"](spark, stream_release.folder).filter(
        "actual <> 0"
    )
    assert collect_sorted_rows(
        yearly_report.groupBy("line_code").sum("actual")
    ) == collect_sorted_rows(lines.groupBy("line_code").sum("actual"))


def test_conform_model_merges_normalised_sheets_and_builds_dashboard(spark, tmp_path):
    january = ["2024-01-31", "actual", "North", "4001"]
    february = ["2024-02-29", "Actual", "North", "4001"]
    sales = [["MonthEndDate", "Entity", "Units"], ["2024-01-31", "North", "1"]]
    first_sheets = {
        "FactPnL_Monthly": [LEDGER_HEADER, [*january, "1"], [*february, "20"]],
        "DimAccount": [
            ["AccountCode", "AccountName", "PnLGroup"],
            ["4001", "Old", "Revenue"],
        ],
        "FactSales_Operational": sales,
    }
    second_sheets = {
        "FactPnL_Monthly": [
            LEDGER_HEADER,
            *[[*january, "300"]] * 2,
            [*february, "1,000"],
            february[:3],
        ],
        "DimAccount": [
            ["AccountCode", "AccountName"],
            ["4001", "Draft"],
            [" 4001", "Goods"],
            [None, "Stray"],
        ],
        "DimEntity": [["Entity", "Sites"], ["North", "1"], ["North", "2"]],
        "FactSales_Operational": sales,
    }
    files = [
        sent_file(9, build_workbook(first_sheets), arrived_at="2025-01-01"),
        *(sent_file(n, build_workbook(second_sheets)) for n in (1, 2)),
    ]
    model = conform_model(
        spark, table(spark, "workbook_files", files), str(tmp_path), REFRESHED_AT
    )
    assert collect_sorted_rows(
        model.table("fact_pnl"), "file_id", "scenario", "product", "amount"
    ) == [
        *[(2, "ACTUAL", "", 300)] * 2,
        (9, "ACTUAL", "", 20),
    ]
    assert collect_sorted_rows(
        model.table("dim_account"), "account_name", "pnl_group"
    ) == [("Goods", None)]
    assert (
        collect_sorted_rows(model.table("dim_entity"), "sites")
        == collect_sorted_rows(model.table("sales_ops"), "file_id")
        == [(2,)]
    )
    assert collect_sorted_rows(
        model.table("quarantine").filter("file_id = 2"), "sheet", "row_idx", "reason"
    ) == [
        ("DimAccount", 3, "no account_code"),
        ("FactPnL_Monthly", 3, "malformed amount"),
        ("FactPnL_Monthly", 4, "no account_code"),
    ]
    cards = get_latest_release(spark, str(tmp_path / "dashboard")).table("cards")
    assert collect_sorted_rows(cards.filter("selection = 'all'"), "revenue") == [(620,)]


def test_rebuilt_fact_records_load_timestamp(spark, rebuilt):
    movements = QUERIES["post_close_movements"](spark, rebuilt.folder).filter(
        "month_end > '2024-11-01'"
    )
    assert collect_sorted_rows(
        movements, "month_end", "ebitda_at_close", "late_amount"
    ) == [
        (date(2024, 11, 30), 0, 4),
        (date(2024, 12, 31), 4, 0),
    ]


def test_rebuilt_model_has_report_layout_and_prunes_year_partitions(spark, rebuilt):
    report = QUERIES["pnl_layout"](spark, rebuilt.folder).filter(
        "year = 2024 AND label = 'Net Income'"
    )
    assert collect_sorted_rows(report, "actual") == [(48,)]
    snapshot = QUERIES["month_snapshot"](spark, rebuilt.folder)
    assert any(
        "= 2024" in line
        for line in get_physical_plan(snapshot).splitlines()
        if line.startswith("PartitionFilters")
    )


def test_dashboard_falls_back_to_default_layout(spark, tmp_path):
    fact_rows = [make_ledger_row("2024-01-31", "Actual", "950", 3)]
    for name, rows in {
        "fact_pnl": fact_rows,
        "dim_entity": [],
        "dim_account": [],
    }.items():
        write_table(tmp_path, name, rows)
    run("dashboard", "--tables", tmp_path, "--output", tmp_path / "pages")
    lines = get_latest_release(spark, str(tmp_path / "pages")).table("report_lines")
    assert collect_sorted_rows(lines.filter("actual = 3"), "label") == [
        ("Net Income",),
        ("Unclassified",),
    ]


def test_rebuild_from_unreadable_files_leaves_model_unchanged(spark, rebuilt, tmp_path):
    (tmp_path / "close.xlsx").write_bytes(b"made-up bytes that are no workbook")
    location = Path(rebuilt.folder).parent
    with pytest.raises(ValueError, match="left as it was"):
        run("rebuild", "--workbooks", tmp_path, "--output", location)
    assert get_latest_release(spark, str(location)).folder == rebuilt.folder


def test_read_table_rejects_missing_required_column(spark, tmp_path):
    fact = table(
        spark, "fact_pnl", [make_ledger_row("2024-01-31", "Actual", "4001", 1)]
    ).drop("loaded_at", "product")
    fact.write.partitionBy("scenario").parquet(table_path(tmp_path, "fact_pnl"))
    with publish(spark, str(tmp_path / "published")) as draft:
        draft.add_table("fact_pnl", fact)
    for folder in (str(tmp_path), draft.release.folder):
        with pytest.raises(ValueError, match="lacks the columns loaded_at$"):
            read_table(spark, folder, "fact_pnl")


def test_sql_command_reads_all_micro_batches_and_publishes_without_row_limit(
    spark, tmp_path, capsys
):
    batches = {
        "first": [
            make_ledger_row("2023-01-31", "Actual", "4001", 10, f"E{n}")
            for n in range(150)
        ]
    }
    batches["second"] = [
        make_ledger_row("2024-01-31", "Actual", "4001", 1),
        batches["first"][0],
    ]
    for name, rows in batches.items():
        write_table(tmp_path / "inbox", "fact_pnl", rows, name)
        run(
            "follow",
            "--arrivals",
            tmp_path / "inbox",
            "--keep",
            "monthly-kpis",
            "--output",
            tmp_path / "kpis",
        )
    run(
        "sql",
        "SELECT revenue FROM rows",
        "--release",
        tmp_path / "kpis",
        "--output",
        tmp_path / "answer",
    )
    assert collect_sorted_rows(
        get_latest_release(spark, str(tmp_path / "answer")).table("result")
    ) == [(1,), *[(10,)] * 149, (20,)]
    run("replaced", "--release", tmp_path / "kpis")
    assert capsys.readouterr().out == ""


def test_exported_workbooks_are_valid_and_round_trip_to_same_ledger(spark, tmp_path):
    label = " <Café> & _x000D_\r\n\x01"
    accounts = table(
        spark,
        "dim_account",
        [dict(account_code="004001", account_name=label, pnl_group="Revenue")],
    )
    entities = ["A/B", "a b", "", None, "é" * 300]
    periods = [
        ("2024-03-31", "Budget"),
        ("2024-03-31", "Actual"),
        ("2023-03-31", "Budget"),
    ]
    rows = [
        make_ledger_row(*period, "004001", f"-1234.5{n}", name)
        for n, name in enumerate(entities)
        for period in periods
    ]
    fact = table(spark, "fact_pnl", rows)
    export = export_statements(fact, accounts, str(tmp_path / "handouts"))
    lines = read_exported_statements(export).filter(
        "account = '004001' AND sheet = 'Actual P&L 2024'"
    )
    assert {row.entity: (row.line_item, row.mar) for row in lines.collect()} == {
        name: (f"  {label}", float(f"-1234.5{n}")) for n, name in enumerate(entities)
    }

    folder = Path(export.folder, WORKBOOKS_FOLDER)
    files = sorted(folder.glob("*/*.xlsx"))
    assert [(file.stem,) for file in files] == collect_sorted_rows(
        export.table("files"), "name"
    )
    with zipfile.ZipFile(files[-1]) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
        assert archive.comment == b"\n"
    sheet_names = [
        sheet.get("name") for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet")
    ]
    assert sheet_names == ["Budget P&L 2023", "Actual P&L 2024", "Budget P&L 2024"]
    styles = [
        (style.get("numFmtId"), style.get("fontId"))
        for style in parts["xl/styles.xml"].find("{*}cellXfs")
    ]
    cell_styles = {
        c.get("r"): styles[int(c.get("s"))]
        for c in parts["xl/worksheets/sheet1.xml"].iterfind(".//{*}c")
    }
    assert list(map(cell_styles.get, ("B3", "B4", "E4", "E5"))) == [
        ("0", "1"),
        ("0", "0"),
        ("164", "0"),
        ("164", "1"),
    ]

    columns = ("month_end_date", "account_code", "amount")
    model = rebuild_model(spark, str(folder), str(tmp_path / "model"))
    assert collect_sorted_rows(
        model.table("fact_pnl").filter("amount <> 0"), *columns
    ) == collect_sorted_rows(fact, *columns)


def test_empty_ledger_exports_no_statements(spark, tmp_path):
    export = export_statements(
        table(spark, "fact_pnl", []), table(spark, "dim_account", []), str(tmp_path)
    )
    assert read_exported_statements(export).isEmpty()
