"""Tests for decoding .xlsx files. The corrupt files are synthetic."""

import os
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.sources.workbooks import (
    read_workbook_files,
    scan_workbooks,
    unreadable_files,
)
from ledgerloom.sources.xlsx import Workbook
from tests.support.building import table
from tests.support.comparing import collect_sorted_rows
from tests.support.xlsx_files import (
    build_zip_archive,
    sent_file,
    build_workbook,
    build_workbook_from_xml,
)

STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="#,##0 &quot;days&quot;;[Red](#,##0)\\m"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)
SHARED_STRINGS_XML = "<si><t> plain </t></si><si><r><t>ri</t></r><r><rPr/><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"


def decode(rows_xml: str, settings_xml: str = "") -> list[list]:
    return list(
        Workbook(
            build_workbook_from_xml(
                {"Sheet": rows_xml}, SHARED_STRINGS_XML, STYLES_XML, settings_xml
            )
        ).rows(0)
    )


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ('<c t="s"><v>0</v></c>', " plain "),
        ('<c t="s"><v>1</v></c>', "rich"),
        (
            '<c t="inlineStr"><is><r><t>a</t></r><r><t>_x000D_b_x005F_x000D_</t></r></is></c>',
            "a\rb_x000D_",
        ),
        ('<c t="str"><f>A1&amp;B1</f><v>joined</v></c>', "joined"),
        ("<c><v>4001.0</v></c>", "4001"),
        ("<c><f>SUM(A1:A2)</f><v>9636.4099999999999</v></c>", "9636.41"),
        ("<c><v>1.5E-7</v></c>", "0.00000015"),
        ("<c><v>1E+22</v></c>", "1" + "0" * 22),
        ("<c><v>-0</v></c>", "0"),
        ('<c s="3"><v>-45322.5</v></c>', "-45322.5"),
        ('<c s="1"><v>45351</v></c>', "2024-02-29 00:00:00"),
        ('<c s="2"><v>45322.354166666664</v></c>', "2024-01-31 08:30:00"),
        ('<c s="2"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="2"><v>1E+12</v></c>', "1000000000000"),
        ('<c t="d"><v>2024-01-31T08:30:00Z</v></c>', "2024-01-31 08:30:00"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="b"><v>1</v></c>', "True"),
    ],
)
def test_decodes_cell_to_text(cell, expected):
    assert decode(f"<row>{cell}</row>") == [[expected]]


@settings(deadline=None, database=None, derandomize=True)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_numbers_round_trip_as_plain_decimal_text(number):
    ((text,),) = decode(f"<row><c><v>{number:.17G}</v></c></row>")
    assert re.fullmatch(r"-?[0-9]+(\.[0-9]*[1-9])?", text)
    assert float(text) == number


def test_preserves_data_across_chunk_boundaries():
    rows = [
        [f"{n} é😀 <&>" * (n % 7 + 1), None, str(n)] if n % 11 else []
        for n in range(6000)
    ] + [["x" * 200_000]]
    assert list(Workbook(build_workbook({"Long": rows})).rows(0)) == rows


def test_supports_1904_date_system():
    assert decode('<row><c s="1"><v>1</v></c></row>', '<workbookPr date1904="1"/>') == [
        ["1904-01-02 00:00:00"]
    ]


def test_preserves_sparse_cell_positions_and_trims_trailing_empty_cells():
    empty_cells_xml = '<c r="AC3" t="e"><v>#REF!</v></c><c r="AD3" s="1"/><c r="AE3" t="s"><v>2</v></c>'
    rows = decode(
        f'<row r="3"><c r="AB3"><v>1</v></c>{empty_cells_xml}</row><row r="9"><c r="A9" s="3"/></row>'
    )
    assert rows == [[], [], [None] * 27 + ["1"]]


def test_scan_preserves_sheet_order_and_marks_empty_sheets(spark):
    content = build_workbook({"First": [["a"]], "Empty": [], "Last": [[], ["b"]]})
    files_df = table(spark, "workbook_files", [sent_file(1, content)])
    assert collect_sorted_rows(
        scan_workbooks(files_df), "sheet_idx", "sheet", "row_idx", "cells"
    ) == [
        (0, "First", 0, ["a"]),
        (1, "Empty", None, []),
        (2, "Last", 0, []),
        (2, "Last", 1, ["b"]),
    ]
    assert collect_sorted_rows(
        scan_workbooks(files_df, "^LA", max_rows=1), "sheet_idx", "row_idx"
    ) == [(2, 0)]


@pytest.mark.parametrize("sheet_pattern", [None, "Good|Broken"])
def test_corrupt_file_yields_one_error_and_no_data_rows(spark, sheet_pattern):
    valid_content = build_workbook({"Good": [["a"]], "Other": [["checked text"]]})
    corrupt_contents = [
        None,
        b"",
        b"entity;amount",
        valid_content[:-40],
        valid_content.replace(b"checked text", b"changed text"),
        build_zip_archive({"notes.txt": "no workbook"}),
        build_workbook_from_xml(
            {"Good": "<row><c><v>1</v></c></row>" * 5000, "Broken": "<row><c>"}
        ),
        build_workbook_from_xml(
            {"Broken": '<row r="2000000000"><c><v>1</v></c></row>'}
        ),
    ]
    files_df = table(
        spark,
        "workbook_files",
        [sent_file(n, content) for n, content in enumerate(corrupt_contents)],
    )
    scan_df = scan_workbooks(files_df, sheet_pattern)
    assert collect_sorted_rows(scan_df, "workbook_id", "sheet") == [
        (n, None) for n in range(len(corrupt_contents))
    ]
    assert [
        bool(reason)
        for (reason,) in collect_sorted_rows(unreadable_files(scan_df), "reason")
    ] == [True] * len(corrupt_contents)


def test_reads_directory_as_workbook_files_table(spark, tmp_path):
    folder = tmp_path / "R+D 100% & Co"
    folder.mkdir()
    for name, content in {
        "May close.XLSX": build_workbook({"Sheet": [["a"]]}),
        "empty.xlsx": b"",
        "notes.txt": b"x",
    }.items():
        (folder / name).write_bytes(content)
        os.utime(folder / name, (0, 1_725_767_100))
    files_df = read_workbook_files(spark, str(tmp_path))
    arrived_at = datetime(2024, 9, 8, 3, 45)
    assert collect_sorted_rows(files_df, "entity", "file_name", "arrived_at") == [
        (folder.name, "May close.XLSX", arrived_at),
        (folder.name, "empty.xlsx", arrived_at),
    ]
    assert collect_sorted_rows(
        unreadable_files(scan_workbooks(files_df)), "file_name"
    ) == [("empty.xlsx",)]
    assert collect_sorted_rows(
        scan_workbooks(read_workbook_files(spark, str(folder / "May close.XLSX"))),
        "cells",
    ) == [(["a"],)]


def test_entity_is_derived_from_top_level_directory_for_nested_files(spark, tmp_path):
    for folder in ("North/2024", "South/2024/final"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "close.xlsx").write_bytes(
            build_workbook({"Sheet": [["a"]]})
        )
    assert collect_sorted_rows(
        read_workbook_files(spark, f"{tmp_path}/"), "entity"
    ) == [("North",), ("South",)]


@pytest.mark.parametrize(
    ("ending", "expected"), [("", (70_000, 70_000, 0)), ("<row><c>", (1, 0, 1))]
)
def test_file_too_large_to_buffer_yields_all_rows_or_only_an_error(
    spark, ending, expected
):
    content = build_workbook_from_xml(
        {"Long": "<row><c><v>1</v></c></row>" * 70_000 + ending}
    )
    scan_df = scan_workbooks(table(spark, "workbook_files", [sent_file(1, content)]))
    assert collect_sorted_rows(
        scan_df.selectExpr("count(*)", "count(DISTINCT row_idx)", "count(error)")
    ) == [expected]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_workbook_files(spark, str(tmp_path / "nowhere"))
