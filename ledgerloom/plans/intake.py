"""Ingestion jobs that inspect workbook files or load their tabular sheets.

``workbooks`` is anything that ``read_workbook_files`` accepts. Every job decodes each file once, and lists those
that it cannot read in ``unreadable_files`` instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.text import safe_name
from ledgerloom.operators.sheets import inventory, structured
from ledgerloom.operators.sheets.audit import audit_records, build_audit_summary
from ledgerloom.operators.sheets.header_report import inspect_sheets, with_previews
from ledgerloom.operators.sheets.headers import find_statement_headers
from ledgerloom.operators.sheets.structured import MODEL_TABLES, SheetTableSpec
from ledgerloom.operators.sheets.tables import describe_columns, build_table_layouts
from ledgerloom.sources.releases import Draft, Release, publish
from ledgerloom.sources.workbooks import (
    rename_to_file_id,
    read_workbook_files,
    filter_readable_rows,
    scan_workbooks,
    unreadable_files,
    get_upload_metadata,
)


def stage_scan(
    draft: Draft,
    files: DataFrame,
    sheet_pattern: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Scan the files, stage the result for reuse, and add the ``unreadable_files`` table to the draft."""
    scan = draft.stage(scan_workbooks(files, sheet_pattern, max_rows), "scan")
    draft.add_table("unreadable_files", unreadable_files(scan))
    return scan


def stage_grid(
    draft: Draft,
    files: DataFrame,
    sheet_pattern: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Run :func:`stage_scan` and return its readable rows as the grid."""
    return filter_readable_rows(stage_scan(draft, files, sheet_pattern, max_rows))


def add_csv_by_sheet(draft: Draft, name: str, rows: DataFrame) -> None:
    """Export sheet rows as CSV in source order, partitioned by sanitised sheet name."""
    draft.add_csv(
        name,
        rows.withColumn("safe_name", safe_name(col("sheet"))),
        ["safe_name"],
        _get_sort_columns(rows),
    )


def decode_workbooks(
    spark: SparkSession,
    workbooks: DataFrame | str,
    location: str,
    sheet_pattern: str | None = None,
    max_rows: int | None = None,
) -> Release:
    """Decode workbooks into ``sheet_rows`` and ``sheet_uploads``, the input tables for all sheet queries."""
    files = read_workbook_files(spark, workbooks)
    with publish(spark, location) as draft:
        draft.add_table("sheet_uploads", get_upload_metadata(files))
        draft.add_table("sheet_rows", stage_grid(draft, files, sheet_pattern, max_rows))
    return draft.release


def audit_workbooks(
    spark: SparkSession,
    workbooks: DataFrame | str,
    location: str,
    preview_sheets: str = inventory.PREVIEW_SHEETS,
) -> Release:
    """Audit every sheet.

    Publishes the ``summary`` table, ``sheet_inventory`` as CSV, ``audit_records`` with one JSON record per sheet,
    and ``previews`` as CSV with the first rows of each sheet whose name contains ``preview_sheets``.
    """
    files = read_workbook_files(spark, workbooks)
    with publish(spark, location) as draft:
        grid = stage_grid(draft, files)
        headers = draft.stage(find_statement_headers(grid), "headers")
        draft.add_csv(
            "sheet_inventory", rename_to_file_id(inventory.list_sheets(headers))
        )
        columns = draft.stage(describe_columns(grid, headers), "columns")
        draft.add_json(
            "audit_records", rename_to_file_id(audit_records(grid, headers, columns))
        )
        draft.add_table(
            "summary",
            rename_to_file_id(
                build_audit_summary(headers, build_table_layouts(columns))
            ),
        )
        _add_previews(
            draft, rename_to_file_id(inventory.get_preview_rows(grid, preview_sheets))
        )
    return draft.release


def export_previews(
    grid: DataFrame,
    location: str,
    sheet_pattern: str = inventory.PREVIEW_SHEETS,
    num_rows: int = inventory.PREVIEW_ROWS,
) -> Release:
    """Publish the first rows of the matching sheets as the ``preview_rows`` table and as CSV in ``previews``."""
    with publish(grid.sparkSession, location) as draft:
        draft.add_table(
            "preview_rows", inventory.get_preview_rows(grid, sheet_pattern, num_rows)
        )
        _add_previews(draft, draft.table("preview_rows"))
    return draft.release


def report_headers(
    spark: SparkSession,
    workbooks: DataFrame | str,
    location: str,
    skip: Sequence[str] = (),
) -> Release:
    """Classify each sheet and detect where its data starts, skipping the sheets named in ``skip``.

    Publishes the ``sheets`` table and the JSON ``header_report``, which includes a preview of each sheet's data.
    """
    files = read_workbook_files(spark, workbooks)
    with publish(spark, location) as draft:
        grid = stage_grid(draft, files)
        draft.add_table("sheets", inspect_sheets(grid, skip))
        draft.add_json(
            "header_report",
            rename_to_file_id(with_previews(draft.table("sheets"), grid)),
        )
    return draft.release


def load_tables(
    spark: SparkSession,
    workbooks: DataFrame | str,
    location: str,
    tables: Sequence[SheetTableSpec] = MODEL_TABLES,
) -> Release:
    """Load the dimension and fact sheets as typed tables.

    Publishes valid rows under each table's name, malformed rows in ``quarantine``, and all rows as strings in
    ``loaded_rows``.
    """
    files = read_workbook_files(spark, workbooks)
    with publish(spark, location) as draft:
        grid = stage_grid(draft, files, structured.sheet_pattern(tables))
        draft.add_table(
            "loaded_rows", structured.align_rows(grid, tables), partition_by=["sheet"]
        )
        aligned = draft.table("loaded_rows")
        draft.add_table(
            "quarantine", rename_to_file_id(structured.find_malformed_rows(aligned))
        )
        for table in tables:
            draft.add_table(
                table.name,
                rename_to_file_id(structured.parse_typed_rows(aligned, table))
                .filter("valid")
                .drop("valid"),
            )
    return draft.release


def _add_previews(draft: Draft, rows: DataFrame) -> None:
    """Export previews as ragged CSV. Each row has its workbook, sheet and position, then one field per sheet column."""
    draft.add_ragged_csv(
        "previews", rows, "cells", ["safe_name"], _get_sort_columns(rows)
    )


def _get_sort_columns(df: DataFrame) -> list[str]:
    return [
        column
        for column in ("file_id", "workbook_id", "sheet", "row_idx")
        if column in df.columns
    ]
