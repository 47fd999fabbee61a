"""Queries on the raw rows of uploaded sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get

from ledgerloom.operators.sheets import header_report, headers, inventory, tables
from ledgerloom.operators.sheets.audit import audit_records
from ledgerloom.operators.sheets.grid import describe_sheets
from ledgerloom.plans.intake import export_previews
from ledgerloom.sources.releases import publish
from ledgerloom.sources.scratch import new_folder, stage
from ledgerloom.sources.tables import read_table

# Known malformed sheets, excluded from header inspection.
SKIPPED_SHEETS = ("Actual P&L 2021", "Actual_P_L_2021")


def sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sheet's shape and kind, with the scenario and year parsed from its name."""
    return inventory.list_sheets(describe_sheets(_read_grid(spark, data_dir)))


def sheet_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sheet as skipped, a statement or a structured table."""
    sheets = inventory.list_sheets(
        describe_sheets(_read_grid(spark, data_dir)), SKIPPED_SHEETS
    )
    return sheets.select("workbook_id", "sheet", "kind")


def normalize_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all cells to trimmed strings and flag account rows."""
    return inventory.normalized_cells(_read_grid(spark, data_dir))


def flag_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows that start with an account code."""
    return inventory.mark_account_rows(_read_grid(spark, data_dir)).drop(
        "sheet_idx", "cells"
    )


def blank_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entirely blank columns in each sheet."""
    grid = _read_grid(spark, data_dir)
    return inventory.find_blank_columns(grid, describe_sheets(grid)).drop("sheet_idx")


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first rows of the 2024 statements as CSV and return each row as a pipe-delimited string."""
    preview_df = export_previews(
        _read_grid(spark, data_dir), new_folder(spark, "raw-preview")
    ).table("preview_rows")
    return preview_df.withColumn("row_text", array_join("cells", "|", "")).drop("cells")


def title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title lines at the top of each sheet."""
    return header_report.find_titles(_read_grid(spark, data_dir)).drop("sheet_idx")


def first_numeric_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 0-based and 1-based index of the first row in each sheet that starts with a number."""
    layouts = header_report.find_first_numeric_rows(_read_grid(spark, data_dir))
    return layouts.select(
        "workbook_id",
        "sheet",
        "data_row",
        (col("data_row") + 1).alias("data_row_number"),
    )


def header_row_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a header score for each candidate row."""
    return headers.score_rows(_read_grid(spark, data_dir)).drop("sheet_idx", "cells")


def header_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten header candidates for each sheet."""
    grid = _read_grid(spark, data_dir)
    candidates = headers.rank_header_candidates(grid, describe_sheets(grid))
    return candidates.withColumn("preview", array_join("preview", "|")).drop(
        "sheet_idx"
    )


def header_row_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sheet's statement header row, if any, and return it with its score."""
    layouts = headers.find_statement_headers(_read_grid(spark, data_dir))
    return layouts.select("workbook_id", "sheet", "header_row", "header_score")


def header_row_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sheet's header row, treating the sheet as a plain table."""
    return headers.find_table_headers(_read_grid(spark, data_dir)).select(
        "workbook_id", "sheet", "header_row"
    )


def header_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the account, line item and month columns in each sheet."""
    return tables.assign_column_roles(_find_tables(_read_grid(spark, data_dir))).drop(
        "sheet_idx"
    )


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table cells below each header, dropping blank rows and columns."""
    grid = _read_grid(spark, data_dir)
    return tables.extract_table_cells(grid, _find_tables(grid)).drop("sheet_idx")


def row_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account, section and subtotal rows below each statement header."""
    grid = _read_grid(spark, data_dir)
    return tables.count_row_types(grid, _find_tables(grid)).drop("sheet_idx")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column below a header: null ratio, distinct count and three example values."""
    grid = _read_grid(spark, data_dir)
    profile = tables.build_column_profiles(
        tables.describe_columns(grid, headers.find_statement_headers(grid), examples=3)
    )
    example_cols = {f"example_{i + 1}": get("examples", i) for i in range(3)}
    return profile.withColumns(example_cols).drop("sheet_idx", "examples")


def sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested audit record per sheet."""
    grid = _read_grid(spark, data_dir)
    layouts = stage(headers.find_statement_headers(grid), "headers")
    return audit_records(
        grid, layouts, stage(tables.describe_columns(grid, layouts), "columns")
    )


def audit_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audit records as JSON and read them back."""
    with publish(spark, new_folder(spark, "audit-export")) as draft:
        draft.add_json("audit_records", sheet_audit(spark, data_dir))
    return draft.release.table("audit_records")


def _read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def _find_tables(grid: DataFrame) -> DataFrame:
    return tables.find_tables(grid, headers.find_statement_headers(grid))
