"""Per-sheet audit results, as a flat summary or a nested record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.expressions import alias_columns
from ledgerloom.operators.sheets.grid import SHEET
from ledgerloom.operators.sheets.headers import rank_header_candidates
from ledgerloom.operators.sheets.inventory import filter_blank_columns
from ledgerloom.operators.sheets.tables import (
    count_row_types,
    month_columns,
    build_column_profiles,
    build_table_layouts,
)


def build_audit_summary(headers: DataFrame, tables: DataFrame) -> DataFrame:
    """Summarize each sheet's raw shape, header and table size. Header and table fields are null without a header."""
    return headers.join(
        tables.select(*SHEET, "table_rows", "columns"), SHEET, "left"
    ).select(
        *SHEET,
        col("height").alias("raw_rows"),
        col("width").alias("raw_cols"),
        "header_row",
        "header_score",
        _table_size(col("table_rows")).alias("table_rows"),
        _table_size(array_size("columns")).alias("table_cols"),
        _table_size(array_size(month_columns())).alias("month_cols"),
    )


def audit_records(
    grid: DataFrame, headers: DataFrame, column_metadata: DataFrame
) -> DataFrame:
    """Build one nested audit record per sheet. Array sizes are bounded by the sheet's width."""
    tables = build_table_layouts(column_metadata)
    row_types = count_row_types(grid, tables)
    sections = [
        tables.select(*SHEET, "table_rows", "columns"),
        _collect_findings(rank_header_candidates(grid, headers), "header_candidates"),
        _collect_findings(filter_blank_columns(column_metadata), "blank_columns"),
        _collect_findings(build_column_profiles(column_metadata), "profile"),
        row_types.select(*SHEET, _details_struct(row_types).alias("row_types")),
    ]
    sheets = headers
    for section in sections:
        sheets = sheets.join(section, SHEET, "left")
    table_shape = _shape_struct(
        _table_size(col("table_rows")), _table_size(array_size("columns"))
    )
    array_cols = {
        "header_candidates": col("header_candidates"),
        "columns": col("columns.column_name"),
        "month_columns": month_columns()["column_name"],
        "blank_columns": col("blank_columns.column_name"),
        "profile": col("profile"),
    }
    return sheets.select(
        *SHEET,
        _shape_struct(col("height"), col("width")).alias("raw_shape"),
        "header_row",
        "header_score",
        when(col("header_row").isNotNull(), table_shape).alias("table_shape"),
        "row_types",
        *(
            coalesce(array_col, array()).alias(name)
            for name, array_col in array_cols.items()
        ),
    )


def _table_size(size: Column) -> Column:
    return when(col("header_row").isNotNull(), coalesce(size, lit(0)))


def _shape_struct(row_count: Column, column_count: Column) -> Column:
    return struct(*alias_columns(rows=row_count, columns=column_count))


def _details_struct(findings: DataFrame) -> Column:
    return struct(*(name for name in findings.columns if name not in SHEET))


def _collect_findings(findings: DataFrame, name: str) -> DataFrame:
    """Collect each sheet's findings into an array of structs, sorted by the first non-key column."""
    return findings.groupBy(*SHEET).agg(
        sort_array(collect_list(_details_struct(findings))).alias(name)
    )
