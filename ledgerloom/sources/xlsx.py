"""Extract cell text from an .xlsx file, since Spark has no built-in reader for the format."""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised by the zip and XML readers when a file is corrupt, encrypted or in another format.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Limits of the file format, and the IDs of its built-in date and time formats.
_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_CHUNK_BYTES = 1 << 16
_COLUMN_INDEX_BY_LETTER = {
    letter: index for index, letter in enumerate(ascii_uppercase)
}
# A double round-trips this many digits, so a plain number within the limit only needs trailing decimal zeros stripped.
_MAX_EXACT_DIGITS = 15
_PLAIN_NUMBER_PATTERN = re.compile(
    r"(-?[1-9][0-9]*+(?:\.[0-9]*[1-9](?=0*\Z))?|0(?![0-9]))\.?0*"
)
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff]|FFF[EF])_")


class Workbook:
    """Streaming row reader for the sheets of an .xlsx file, which are indexed in tab order."""

    def __init__(self, content: bytes | None) -> None:
        if not content:
            raise ValueError("the file has no content")
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values())["officeDocument"]
        workbook = self._parse(workbook_path)
        relationships = self._links(workbook_path)
        if not workbook.tag.endswith("workbook"):
            raise ValueError("the file is no workbook")
        part_paths = dict(relationships.values())
        namespace = workbook.tag.removesuffix("workbook")
        self._value_tag = f"{namespace}v"
        self._inline_tag = f"{namespace}is"
        self._run_tag = f"{namespace}r"
        self._text_tag = f"{namespace}t"
        self._counts_from_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )
        self._date_styles = (
            _date_styles(self._parse(part_paths["styles"]))
            if "styles" in part_paths
            else set()
        )
        string_items = (
            self._stream(part_paths["sharedStrings"], "{*}sst")
            if "sharedStrings" in part_paths
            else ()
        )
        self._shared_strings = [self._string(item) for item in string_items]
        sheets = workbook.findall("{*}sheets/{*}sheet")
        self.sheet_names = [sheet.attrib["name"] for sheet in sheets]
        self._sheet_paths = [
            relationships[_get_relationship_id(sheet)][1] for sheet in sheets
        ]

    def verify(self) -> None:
        """Verify the archive's checksums to detect corruption in parts that are not otherwise read."""
        if corrupt_part := self._archive.testzip():
            raise zipfile.BadZipFile(f"{corrupt_part} is damaged")

    def rows(self, sheet_idx: int) -> Iterator[list[str | None]]:
        """Yield a sheet's rows from row 1 through the last non-empty row, omitting trailing empty cells."""
        row_number = last_yielded_row = 0
        for row in self._stream(self._sheet_paths[sheet_idx], "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            if cells := self._cells(row):
                if not last_yielded_row < row_number <= _MAX_ROWS:
                    raise ValueError(f"row {row_number} is out of place")
                yield from [[]] * (row_number - last_yielded_row - 1)
                yield cells
                last_yielded_row = row_number

    def _cells(self, row: Element) -> list[str | None]:
        values, column_idx = [], -1
        for cell in row:
            column_idx += 1
            if cell_ref := cell.get("r"):
                letters = cell_ref.rstrip("0123456789")
                column_idx = (
                    _COLUMN_INDEX_BY_LETTER[letters]
                    if letters in _COLUMN_INDEX_BY_LETTER
                    else _column_index(letters)
                )
            if not (text := self._text(cell)):
                continue
            if column_idx == len(values):
                values.append(text)
            else:
                values += [None] * (column_idx + 1 - len(values))
                values[column_idx] = text
        return values

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._string, cell.findall(self._inline_tag)))
        raw_value = cell.findtext(self._value_tag)
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "n":
            if self._date_styles and cell.get("s", "0") in self._date_styles:
                return self._date_text(float(raw_value))
            plain_match = len(
                raw_value
            ) <= _MAX_EXACT_DIGITS and _PLAIN_NUMBER_PATTERN.fullmatch(raw_value)
            return plain_match[1] if plain_match else _format_number(float(raw_value))
        if cell_type == "s":
            return self._shared_strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        return _unescape(raw_value)

    def _string(self, item: Element) -> str:
        """Return a string item's plain text or concatenated rich-text runs, ignoring phonetic hints."""
        elements = [item, *item.findall(self._run_tag)]
        return _unescape(
            "".join([element.findtext(self._text_tag, "") for element in elements])
        )

    def _date_text(self, days: float) -> str:
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if self._counts_from_1904
            else datetime(1899, 12, 31 if 0 < days < 60 else 30)
        )
        try:
            return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
        except OverflowError:
            return _format_number(days)

    def _parse(self, path: str) -> Element:
        return ElementTree.fromstring(self._archive.read(path))

    def _stream(self, path: str, parent_xpath: str) -> Iterator[Element]:
        """Stream the children of an element in an XML part, discarding them after use to bound memory usage."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(path) as part:
            while chunk := part.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_xpath):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_xpath}/*")

    def _links(self, path: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of the part at ``path`` to its type and target path."""
        folder, name = posixpath.split(path)
        return {
            relationship.attrib["Id"]: (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in self._parse(
                posixpath.join(folder, "_rels", f"{name}.rels")
            )
        }


def _get_relationship_id(sheet: Element) -> str:
    return {key.rpartition("}")[2]: value for key, value in sheet.attrib.items()}["id"]


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    is_date_format = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.attrib["formatCode"]
        ).lower()
        is_date_format[custom_format.attrib["numFmtId"]] = any(
            letter in placeholders for letter in "ymdhs"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index, e.g. ``A`` to 0 and ``AB`` to 27."""
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ord(letter) - 64
    if not 0 < column_number <= _MAX_COLUMNS:
        raise ValueError(f"there is no column {letters!r}")
    return column_number - 1


def _format_number(number: float) -> str:
    """Return the shortest round-trip representation, without an exponent or ``.0``, to preserve numeric codes."""
    text = repr(number or 0.0)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


def _unescape(text: str) -> str:
    """Decode escapes such as ``_x000D_``, which represent control characters that XML cannot store."""
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
