"""Tests for workbook job outputs that the SQL equivalence tests do not cover."""

import csv
import io
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerloom.plans import intake, statements
from tests.support.building import HEADER, MONTHS, make_statement_row, sheet, table
from tests.support.comparing import collect_sorted_rows
from tests.support.xlsx_files import sent_file, build_workbook

STATEMENT = [
    ["North: results"],
    [],
    HEADER,
    [None, "REVENUE"],
    make_statement_row("4001", '  Goods, "new"', "1,000", "12,000"),
    make_statement_row(None, "Total Revenue", "1,000", "12,000"),
    [],
    make_statement_row("950", "  Rounding", "(1)", "(12)"),
    make_statement_row(None, "EBITDA", "999", "11,988"),
]
DIMENSIONS = {
    "DimDate": [
        ["Calendar"],
        ["Locked", "YEAR", "MonthEndDate", "WorkingDays"],
        ["True", "2024", "2024-01-31 00:00:00", "23"],
        ["perhaps", "2024.5", "2024-02-29", "21"],
    ],
    "DimProduct": [["ProductKey", "Product", "BasePrice"], ["7", " Core ", "10.005"]],
}


@pytest.fixture(scope="module")
def files(spark):
    shifted_rows = [[None, *HEADER], [None, *make_statement_row("4001", "Goods", "1")]]
    return table(
        spark,
        "workbook_files",
        [
            sent_file(
                1,
                build_workbook(
                    {
                        "Actual P&L 2024": STATEMENT,
                        "Budget P&L 2024": shifted_rows,
                        "Empty": [],
                    }
                ),
            ),
            sent_file(
                2,
                build_workbook(
                    {"Actual P&L 2024": [make_statement_row("4002", "Old", "5")]}
                ),
                arrived_at="2024-06-01 00:00",
            ),
            sent_file(3, build_workbook(DIMENSIONS)),
            sent_file(4, b"made-up bytes that are no workbook"),
        ],
    )


def read_json_records(release, name: str) -> dict:
    lines = (
        line
        for path in Path(release.path(name)).glob("*.json")
        for line in path.read_text().splitlines()
    )
    return {
        (record["file_id"], record["sheet"]): record
        for record in map(json.loads, lines)
    }


def read_preview_rows(release, safe_name: str) -> list[list[str]]:
    part_files = Path(release.path("previews"), f"safe_name={safe_name}").glob("part-*")
    return sorted(
        row
        for file in part_files
        for row in csv.reader(io.StringIO(file.read_bytes().decode(), newline=""))
    )


def test_audit(spark, files, tmp_path):
    release = intake.audit_workbooks(spark, files, str(tmp_path))
    assert collect_sorted_rows(release.table("unreadable_files"), "file_id") == [(4,)]
    assert collect_sorted_rows(
        release.table("sheet_inventory").filter("file_id = 1"),
        "sheet_idx",
        "n_rows",
        "n_cols",
    ) == [
        (0, 9, 15),
        (1, 2, 16),
        (2, 0, 0),
    ]
    records = read_json_records(release, "audit_records")
    statement_record = records[1, "Actual P&L 2024"]
    assert statement_record["raw_shape"] == {"rows": 9, "columns": 15}
    assert statement_record["table_shape"] == {"rows": 5, "columns": 15}
    assert statement_record["header_candidates"] == [
        {"rank": 1, "row_idx": 2, "score": 22, "preview": HEADER}
    ]
    assert (statement_record["columns"], statement_record["month_columns"]) == (
        HEADER,
        MONTHS,
    )
    assert list(statement_record["row_types"].values()) == [5, 2, 2, 2, 3]
    assert statement_record["profile"][0] == {
        "col_idx": 0,
        "column_name": "Account",
        "null_fraction": 0.6,
        "distinct_count": 2,
        "examples": ["4001", "950"],
    }
    assert records[1, "Budget P&L 2024"]["blank_columns"] == ["Column1"]
    headerless_record = records[2, "Actual P&L 2024"]
    assert (
        headerless_record["header_row"],
        headerless_record["table_shape"],
        headerless_record["profile"],
    ) == (None, None, [])
    assert ["1", "Actual P&L 2024", "4", *STATEMENT[4]] in read_preview_rows(
        release, "actual_p_l_2024"
    )


def test_preview_rows_are_padded_to_their_own_sheet_width(spark, tmp_path):
    narrow_row = [" a, b ", 'say "so"\r\n', None]
    wide_row = [None] * 4000 + ["stray"]
    grid_df = table(
        spark,
        "sheet_rows",
        sheet("Actual P&L 2024", [narrow_row, []])
        + sheet("actual p&l 2024", [wide_row], 2),
    )
    release = intake.export_previews(grid_df, str(tmp_path))
    assert read_preview_rows(release, "actual_p_l_2024") == [
        ["1", "Actual P&L 2024", "0", *narrow_row[:2], ""],
        ["1", "Actual P&L 2024", "1", "", "", ""],
        ["2", "actual p&l 2024", "0", *[""] * 4000, "stray"],
    ]
    assert collect_sorted_rows(release.table("previews"), "workbook_id", "row_idx") == [
        (1, 0),
        (1, 1),
        (2, 0),
    ]


def test_header_report(spark, files, tmp_path):
    records = read_json_records(
        intake.report_headers(spark, files, str(tmp_path), skip=["DimProduct"]),
        "header_report",
    )
    statement_record = records[1, "Actual P&L 2024"]
    dim_date_record = records[3, "DimDate"]
    skipped_record = records[3, "DimProduct"]
    assert statement_record["titles"] == ["North: results", "Account"]
    assert (statement_record["data_row"], statement_record["data_row_number"]) == (4, 5)
    assert statement_record["preview"] == [
        (row + [None] * 8)[:8] for row in STATEMENT[4:9]
    ]
    assert (dim_date_record["header_row_number"], dim_date_record["preview"]) == (
        2,
        DIMENSIONS["DimDate"][2:],
    )
    assert (
        skipped_record["kind"],
        skipped_record["columns"],
        skipped_record["preview"],
    ) == ("skipped", None, None)


def test_table_load(spark, files, tmp_path):
    release = intake.load_tables(spark, files, str(tmp_path))
    assert collect_sorted_rows(release.table("dim_date")) == [
        (3, 2, date(2024, 1, 31), 2024, None, None, 23, True)
    ]
    assert collect_sorted_rows(release.table("dim_product")) == [
        (3, 1, 7, "Core", Decimal("10.01"))
    ]
    assert collect_sorted_rows(release.table("quarantine")) == [
        (3, "DimDate", 3, DIMENSIONS["DimDate"][3], ["year", "locked"])
    ]
    assert release.table("fact_pnl").isEmpty()


def test_statement_extraction(spark, files, tmp_path):
    release = statements.extract_statements(spark, files, str(tmp_path))
    assert collect_sorted_rows(
        release.table("files_without_statements"), "file_id"
    ) == [(3,)]
    assert collect_sorted_rows(release.table("long_fact")) == collect_sorted_rows(
        release.table("fact")
    )
    assert release.table("fact").count() == 3 * 12
    assert collect_sorted_rows(
        release.table("wide_rows").filter("account = '950'"), "line_item", "jan"
    ) == [("  Rounding", -1)]
    assert collect_sorted_rows(release.table("non_account_rows"), "line_item") == [
        ("EBITDA",),
        ("Total Revenue",),
    ]
    assert collect_sorted_rows(
        release.table("structure_summary"),
        "file_id",
        "n_cols",
        "sample_accounts",
        "error",
    ) == [
        (1, 15, "4001|950", None),
        (1, 16, None, "no_account_row"),
        (2, 15, "4002", None),
    ]


def test_extraction_fails_without_any_statement(spark, files, tmp_path):
    with pytest.raises(ValueError, match="no workbook has a sheet"):
        statements.extract_statements(
            spark, files.filter("file_id >= 3"), str(tmp_path)
        )


def test_rebuild_uses_only_the_latest_version(spark, files, tmp_path):
    release = statements.rebuild_model(spark, files, str(tmp_path))
    assert collect_sorted_rows(
        release.table("dim_account"),
        "account_code",
        "line_item",
        "sort_order",
        "pnl_group",
    ) == [
        ("4001", 'Goods, "new"', 2, "Revenue"),
        ("950", "Rounding", 1, "Other"),
    ]
    assert collect_sorted_rows(release.table("dim_date"), "date_key")[:2] == [
        (20240131,),
        (20240229,),
    ]
    assert collect_sorted_rows(
        release.table("unusable_sheets"), "file_id", "sheet"
    ) == [(1, "Budget P&L 2024")]
    assert (
        spark.read.parquet(
            f"{release.path('fact_pnl')}/year=2024/scenario=ACTUAL"
        ).count()
        == 2 * 12
    )
