"""Sheet inventory and profiling that do not depend on header detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from ledgerloom.functions.accounts import is_account_code
from ledgerloom.functions.expressions import alias_columns
from ledgerloom.functions.labels import classify_sheet, parse_statement_name
from ledgerloom.functions.text import is_blank, normalized, safe_name
from ledgerloom.operators.sheets.grid import (
    SHEET,
    cell_at,
    describe_sheets,
    padded_cells,
    join_layouts,
)

# Default sheet name pattern and row limit for previews.
PREVIEW_SHEETS = "Actual P&L 2024|Budget P&L 2024"
PREVIEW_ROWS = 35


def list_sheets(layouts: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """List each sheet in ``layouts`` with its shape, its kind, and the scenario and year parsed from its name."""
    sheet_name = col("sheet")
    return layouts.select(
        "workbook_id",
        "sheet",
        "sheet_idx",
        col("height").alias("n_rows"),
        col("width").alias("n_cols"),
        classify_sheet(sheet_name, skip).alias("kind"),
    ).withColumns(parse_statement_name(sheet_name))


def explode_cells(grid: DataFrame) -> DataFrame:
    """Return one row per non-null cell (``status`` is "cell") and one per empty sheet (``status`` is "empty")."""
    is_empty_sheet = col("row_idx").isNull()
    cells = grid.select(
        *SHEET, "row_idx", posexplode_outer("cells").alias("col_idx", "value")
    )
    status = when(is_empty_sheet, "empty").otherwise("cell")
    return cells.filter(col("value").isNotNull() | is_empty_sheet).withColumn(
        "status", status
    )


def mark_account_rows(grid: DataFrame) -> DataFrame:
    """Drop empty-sheet placeholders and add ``is_account_row``, true where the first cell is an account code."""
    return grid.filter(col("row_idx").isNotNull()).withColumn(
        "is_account_row", is_account_code(cell_at(0))
    )


def normalized_cells(grid: DataFrame) -> DataFrame:
    """Return one row per cell position in each sheet, with its value as trimmed, non-null text."""
    rows = mark_account_rows(join_layouts(grid, describe_sheets(grid)))
    cells = rows.select(
        "*", posexplode(padded_cells(col("width"))).alias("col_idx", "value")
    )
    text = normalized(col("value")).alias("cell_text")
    return cells.select(
        "workbook_id", "sheet", "row_idx", "col_idx", text, "is_account_row"
    )


def find_blank_columns(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Find columns that are entirely ``missing`` or entirely ``whitespace``. Columns mixing the two are excluded."""
    cells = grid.select(*SHEET, posexplode("cells").alias("col_idx", "value"))
    column_stats = cells.groupBy(*SHEET, "col_idx").agg(*sheet_fill_count_aggs())
    return filter_blank_columns(
        column_stats.filter("sheet_filled = sheet_white").join(layouts, SHEET)
    )


def sheet_fill_count_aggs() -> list[Column]:
    """Return aggregates that count a column's non-null and whitespace-only cells across the whole sheet."""
    return alias_columns(
        sheet_filled=count("value"), sheet_white=count_if(is_blank(col("value")))
    )


def filter_blank_columns(column_stats: DataFrame) -> DataFrame:
    """Filter to blank columns. The input needs the :func:`sheet_fill_count_aggs` counts and the sheet's ``height``."""
    kind = when(col("sheet_filled") == 0, "missing").when(
        col("sheet_white") == col("height"), "whitespace"
    )
    name = concat(lit("Column"), col("col_idx") + 1)
    return column_stats.select(
        *SHEET, "col_idx", *alias_columns(column_name=name, blank_kind=kind)
    ).dropna(subset="blank_kind")


def get_preview_rows(
    grid: DataFrame, sheet_pattern: str = PREVIEW_SHEETS, max_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the raw top rows, padded to full width, of sheets whose name contains the pattern (case-insensitive)."""
    matching_sheets = grid.filter(col("sheet").rlike(f"(?i){sheet_pattern}"))
    top_rows = matching_sheets.filter(col("row_idx") < max_rows).join(
        describe_sheets(matching_sheets), SHEET, "left"
    )
    return top_rows.select(
        "workbook_id",
        "sheet",
        "row_idx",
        safe_name(col("sheet")).alias("safe_name"),
        padded_cells(col("width")).alias("cells"),
    )
