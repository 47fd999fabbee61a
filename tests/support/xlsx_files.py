"""Helpers for building minimal .xlsx files."""

import io
import zipfile
from itertools import groupby
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def build_workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build an .xlsx file whose sheets contain the given rows of strings."""
    return build_workbook_from_xml(
        {
            name: "".join(map(_build_row_xml, enumerate(rows, 1)))
            for name, rows in sheets.items()
        }
    )


def build_workbook_from_xml(
    sheets: dict[str, str], strings: str = "", styles: str = "", settings: str = ""
) -> bytes:
    """Build an .xlsx file from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""
    sheet_paths = {
        f"rId{n}": f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{rel_id}"/>'
        for name, rel_id in zip(sheets, sheet_paths)
    )
    relationships = [
        (rel_id, "worksheet", target) for rel_id, target in sheet_paths.items()
    ]
    relationships += [
        ("rIdS", "sharedStrings", "sharedStrings.xml"),
        ("rIdT", "styles", "/xl/styles.xml"),
    ]
    parts = {
        "_rels/.rels": _build_relationships_xml(
            [("rId1", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    for target, rows_xml in zip(sheet_paths.values(), sheets.values()):
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    return build_zip_archive(parts)


def build_zip_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def sent_file(
    file_id: int,
    content: bytes | None,
    entity: str = "North",
    arrived_at: str = "2025-01-10 09:00",
) -> dict:
    """Build a row of the ``workbook_files`` table."""
    name = f"close-{file_id}.xlsx"
    return {
        "file_id": file_id,
        "entity": entity,
        "file_name": name,
        "arrived_at": arrived_at,
        "content": content,
    }


def build_files_from_grid(grid: list[dict], uploads: list[dict]) -> list[dict]:
    """Build ``workbook_files`` rows whose files contain the same sheets as the uploads."""
    contents = {}
    sorted_rows = sorted(
        grid,
        key=lambda row: (row["workbook_id"], row["sheet_idx"], row.get("row_idx") or 0),
    )
    for workbook_id, rows in groupby(sorted_rows, lambda row: row["workbook_id"]):
        sheets = groupby(rows, lambda row: row["sheet"])
        contents[workbook_id] = build_workbook(
            {name: [row["cells"] for row in sheet_rows] for name, sheet_rows in sheets}
        )
    return [
        {
            **upload,
            "file_id": upload["workbook_id"],
            "content": contents[upload["workbook_id"]],
        }
        for upload in uploads
    ]


def _build_row_xml(numbered: tuple[int, list]) -> str:
    row_number, cells = numbered
    non_null_cells = (
        (chr(ord("A") + n), escape(text, {"\r": "&#13;"}))
        for n, text in enumerate(cells)
        if text is not None
    )
    body = "".join(
        f'<c r="{column}{row_number}" t="inlineStr"><is><t>{text}</t></is></c>'
        for column, text in non_null_cells
    )
    return f'<row r="{row_number}">{body}</row>'


def _build_relationships_xml(relationships: list[tuple[str, str, str]]) -> str:
    body = "".join(
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, rel_type, path in relationships
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{body}</Relationships>'
