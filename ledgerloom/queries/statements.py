"""Queries on the wide-format statements in uploaded sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.analysis.reconciliation import reconcile_with_ledger
from ledgerloom.operators.model.dimensions import derive_accounts
from ledgerloom.operators.statements import checks, cleaning, versions
from ledgerloom.plans.intake import add_csv_by_sheet
from ledgerloom.plans.statements import append_sources
from ledgerloom.sources.releases import publish
from ledgerloom.sources.scratch import new_folder
from ledgerloom.sources.tables import read_table, read_tables


def statement_sheet_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets that match the statement naming pattern, with their scenario and year."""
    return _read_statement_layouts(spark, data_dir).select(
        "workbook_id", "sheet", "scenario", "year"
    )


def first_account_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of the first row after each statement's preamble."""
    return _read_statement_layouts(spark, data_dir).select(
        "workbook_id", "sheet", "start_row"
    )


def positional_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign column names to each statement by position."""
    return cleaning.assign_column_names(_read_statement_layouts(spark, data_dir)).drop(
        "sheet_idx"
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounting-formatted strings in all statements with their parsed amounts."""
    return cleaning.parse_amount_cells(read_table(spark, data_dir, "sheet_rows"))


def clean_wide_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable statements in wide format, with named columns, typed amounts and no preamble."""
    return cleaning.wide_rows(_read_statement_rows(spark, data_dir))


def non_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heading, subtotal and note rows that must be excluded from the fact table."""
    return cleaning.filter_non_account_rows(_read_statement_rows(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned statements as CSV partitioned by sheet and read them back."""
    with publish(spark, new_folder(spark, "csv-export")) as draft:
        add_csv_by_sheet(draft, "wide_rows", clean_wide_statement(spark, data_dir))
    return draft.release.table("wide_rows").drop("safe_name")


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the usable statements to one record per account row and month."""
    return cleaning.build_long_facts(_read_statement_rows(spark, data_dir)).drop(
        "month_start_date", "month_end_date", "quarter"
    )


def period_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar attributes for each unpivoted amount."""
    facts = cleaning.with_period_attributes(
        cleaning.to_long_format(_read_statement_rows(spark, data_dir))
    )
    period_cols = (
        "year",
        "month_number",
        "month",
        "month_start_date",
        "month_end_date",
        "quarter",
        "year_month",
    )
    return facts.select("workbook_id", "sheet", "row_idx", *period_cols)


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the facts from all uploads and workbook files, with a ``source`` column identifying their origin."""
    uploaded_rows, workbook_files = read_tables(
        spark, data_dir, "sheet_rows", "workbook_files"
    )
    return append_sources(
        uploaded_rows, workbook_files, new_folder(spark, "all-facts")
    ).table("fact")


def unpivot_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each statement by its headers, regardless of column count or order."""
    return cleaning.unpivot_by_headers(read_table(spark, data_dir, "sheet_rows"))


def structure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the structure of every statement, including those that produce no facts."""
    grid = read_table(spark, data_dir, "sheet_rows")
    return cleaning.summarize_structure(grid, cleaning.find_statements(grid))


def layout_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the statement templates in use."""
    return versions.summarize_templates(
        *read_tables(spark, data_dir, "sheet_rows", "sheet_uploads")
    )


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported subtotal and profit line against the account rows above it."""
    return checks.reconcile_subtotals(_read_statement_rows(spark, data_dir))


def row_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account rows whose monthly amounts do not sum to their Total."""
    return checks.check_row_totals(_read_statement_rows(spark, data_dir))


def uncoded_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement rows whose amounts are excluded from the fact table due to a missing or malformed account code."""
    return checks.find_uncoded_amounts(
        cleaning.extract_rows_with_preamble(read_table(spark, data_dir, "sheet_rows"))
    )


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between versions of each resubmitted statement."""
    return versions.find_restatements(*_read_grid_and_versions(spark, data_dir))


def statement_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each entity's latest statements against the posted ledger by account."""
    grid, statement_versions = _read_grid_and_versions(spark, data_dir)
    latest_rows = cleaning.extract_statement_rows(
        grid, versions.get_latest_versions(statement_versions)
    )
    return reconcile_with_ledger(latest_rows, read_table(spark, data_dir, "fact_pnl"))


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension from all statements, with each account's latest label and a sort order."""
    return derive_accounts(
        cleaning.filter_account_rows(
            cleaning.extract_statement_rows(*_read_grid_and_versions(spark, data_dir))
        )
    )


def _read_statement_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.find_statements(read_table(spark, data_dir, "sheet_rows"))


def _read_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.extract_statement_rows(read_table(spark, data_dir, "sheet_rows"))


def _read_grid_and_versions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    grid, uploads = read_tables(spark, data_dir, "sheet_rows", "sheet_uploads")
    return grid, versions.build_versions(cleaning.find_statements(grid), uploads)
