"""Serialize rows of text and amounts to an .xlsx file, since Spark has no built-in writer for the format."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

# Text cells, then amount cells as plain decimal strings, then a bold flag. A row has at most 26 cells.
Row = tuple[Sequence[str | None], Sequence[str | None], bool]

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_TEMPLATE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
)

# Cell styles, in order: text, bold text, amount, bold amount. Amounts show no decimals, with negatives in parentheses.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
<numFmts count="1"><numFmt numFmtId="164" formatCode="#,##0;(#,##0)"/></numFmts>
<fonts count="2"><font><sz val="11"/></font><font><b/><sz val="11"/></font></fonts>
<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="4"><xf numFmtId="0" fontId="0"/><xf numFmtId="0" fontId="1" applyFont="1"/>
<xf numFmtId="164" fontId="0" applyNumberFormat="1"/><xf numFmtId="164" fontId="1" applyNumberFormat="1" applyFont="1"/>
</cellXfs></styleSheet>"""

# Matches characters that XML cannot store, and underscores that would be parsed as the start of an escape sequence.
_NEEDS_ESCAPE_PATTERN = re.compile(
    "[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)


def write_workbook(
    sheets: Mapping[str, Iterable[Row]], column_widths: Sequence[int]
) -> bytes:
    """Serialize the sheets, in order, to deterministic .xlsx bytes. ``None`` and ``''`` produce empty cells."""
    paths = [f"worksheets/sheet{number}.xml" for number in range(1, len(sheets) + 1)]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(sheets, 1)
    )
    part_types = dict.fromkeys(paths, "worksheet") | {
        "styles.xml": "styles",
        "sharedStrings.xml": "sharedStrings",
    }
    shared_strings: dict[str, int] = {}
    worksheets = {
        f"xl/{path}": _render_sheet(rows, column_widths, shared_strings)
        for path, rows in zip(paths, sheets.values())
    }
    parts = {
        "[Content_Types].xml": _render_content_types(
            part_types | {"workbook.xml": "sheet.main"}
        ),
        "_rels/.rels": _links({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(part_types),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(map(_render_shared_string, shared_strings))}</sst>',
        **worksheets,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(
                zipfile.ZipInfo(path),
                _XML_DECLARATION + xml,
                zipfile.ZIP_DEFLATED,
                compresslevel=1,
            )
    return buffer.getvalue()


def _render_sheet(
    rows: Iterable[Row], column_widths: Sequence[int], shared_strings: dict[str, int]
) -> str:
    """Render worksheet XML. Text cells reference ``shared_strings`` by index, and new strings are added in place."""
    columns_xml = "".join(
        f'<col min="{n}" max="{n}" width="{w}" customWidth="1"/>'
        for n, w in enumerate(column_widths, 1)
    )
    rows_xml = "".join(
        _render_row(row_number, *row, shared_strings)
        for row_number, row in enumerate(rows, 1)
    )
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><cols>{columns_xml}</cols><sheetData>{rows_xml}</sheetData></worksheet>'


def _render_row(
    row_number: int,
    texts: Sequence[str | None],
    amounts: Sequence[str | None],
    bold: bool,
    shared_strings: dict[str, int],
) -> str:
    if len(texts) + len(amounts) > len(ascii_uppercase):
        raise ValueError(f"row {row_number} has too many cells")
    text_markup = f'{row_number}" s="{bold:d}" t="s"><v>'
    amount_markup = f'{row_number}" s="{2 + bold}"><v>'
    text_cells = zip(ascii_uppercase, texts)
    amount_cells = zip(ascii_uppercase[len(texts) :], amounts)
    cells = [
        f'<c r="{col}{text_markup}{shared_strings.setdefault(text, len(shared_strings))}</v></c>'
        for col, text in text_cells
        if text
    ]
    cells += [
        f'<c r="{col}{amount_markup}{amount}</v></c>'
        for col, amount in amount_cells
        if amount
    ]
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _render_shared_string(text: str) -> str:
    escaped = escape(
        _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    )
    return f'<si><t xml:space="preserve">{escaped}</t></si>'


def _links(part_types: Mapping[str, str]) -> str:
    relationships = (
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{path}"/>'
        for number, (path, part_type) in enumerate(part_types.items(), 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(relationships)}</Relationships>'


def _render_content_types(part_types: Mapping[str, str]) -> str:
    rels_default = '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    overrides = (
        f'<Override PartName="/xl/{path}" ContentType="{_CONTENT_TYPE_TEMPLATE.format(part_types[path])}"/>'
        for path in part_types
    )
    return f'<Types xmlns="{_PACKAGE_NS}/content-types">{rels_default}{"".join(overrides)}</Types>'
