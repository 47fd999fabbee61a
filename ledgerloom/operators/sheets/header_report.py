"""Inspect unfamiliar workbooks by classifying each sheet and locating its first data row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, least, when

from ledgerloom.functions.labels import classify_sheet
from ledgerloom.functions.money import is_plain_number
from ledgerloom.functions.text import trimmed, trim_to_null
from ledgerloom.operators.sheets.grid import (
    SHEET,
    cell_at,
    describe_sheets,
    collect_ordered,
    padded_cells,
    first_row_where,
    join_layouts,
)
from ledgerloom.operators.sheets.headers import TABLE_HEADER_ROWS, find_table_headers

# Search limits for titles and the first numeric row, and the preview dimensions.
TITLE_ROWS = 3
NUMBER_SEARCH_ROWS = 60
PREVIEW_ROWS = 5
STATEMENT_PREVIEW_COLUMNS = 8


def find_titles(grid: DataFrame) -> DataFrame:
    """Return each sheet's titles: the trimmed, non-blank first cells of its top rows."""
    top_rows = grid.filter(col("row_idx") < TITLE_ROWS)
    return top_rows.select(
        *SHEET, "row_idx", trim_to_null(cell_at(0)).alias("title")
    ).dropna(subset="title")


def find_first_numeric_rows(grid: DataFrame) -> DataFrame:
    """Return layouts with ``data_row``, the first row starting with a numeric cell, even a malformed account code."""
    return describe_sheets(grid, data_row=_first_numeric_row())


def inspect_sheets(grid: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Classify each sheet by ``kind``.

    Statements also get ``titles`` and ``data_row``, and tables get ``header_row`` and ``columns``.
    """
    titles = {
        f"title_{n}": when(col("row_idx") == n, trim_to_null(cell_at(0)))
        for n in range(TITLE_ROWS)
    }
    layouts = find_table_headers(grid, data_row=_first_numeric_row(), **titles)
    is_statement = col("kind") == "statement"
    is_table = col("kind") == "structured"
    return layouts.withColumn("kind", classify_sheet(col("sheet"), skip)).select(
        *SHEET,
        "kind",
        "height",
        "width",
        when(is_statement, array_compact(array(*titles))).alias("titles"),
        when(is_statement, col("data_row")).alias("data_row"),
        when(is_table, col("header_row")).alias("header_row"),
        when(is_table, array_compact("header_cells")).alias("columns"),
    )


def with_previews(sheets: DataFrame, grid: DataFrame) -> DataFrame:
    """Add one-based spreadsheet row numbers and a data ``preview`` to the output of :func:`inspect_sheets`."""
    first_row = coalesce("data_row", col("header_row") + 1)
    top_rows = grid.filter(
        col("row_idx") < max(NUMBER_SEARCH_ROWS, TABLE_HEADER_ROWS) + PREVIEW_ROWS
    )
    preview_rows = join_layouts(top_rows, sheets).filter(
        col("row_idx").between(first_row, first_row + PREVIEW_ROWS - 1)
    )
    width = least("width", when(col("kind") == "statement", STATEMENT_PREVIEW_COLUMNS))
    previews = preview_rows.groupBy(*SHEET).agg(
        collect_ordered("row_idx", padded_cells(width)).alias("preview")
    )
    row_numbers = {
        "data_row_number": col("data_row") + 1,
        "header_row_number": col("header_row") + 1,
    }
    return sheets.withColumns(row_numbers).join(previews, SHEET, "left")


def _first_numeric_row() -> Column:
    return first_row_where(is_plain_number(trimmed(cell_at(0))), NUMBER_SEARCH_ROWS)
