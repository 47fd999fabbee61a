"""Queries that run the workbook processing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from ledgerloom.operators.model.quality import LEDGER_KEY
from ledgerloom.operators.model.star import with_account_attributes
from ledgerloom.operators.sheets.inventory import explode_cells
from ledgerloom.operators.sheets.structured import MODEL_TABLES, parse_typed_rows
from ledgerloom.plans import intake, statements
from ledgerloom.plans.conformed import conform_model
from ledgerloom.queries.model import REFRESHED_AT
from ledgerloom.queries.sheets import SKIPPED_SHEETS
from ledgerloom.sources.scratch import new_folder
from ledgerloom.sources.tables import table_path
from ledgerloom.sources.workbooks import rename_to_file_id


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all workbooks and return each cell value with its position, plus empty sheets and unreadable files."""
    release = intake.decode_workbooks(
        spark, _workbook_files_path(data_dir), new_folder(spark, "workbook-scan")
    )
    unreadable_df = release.table("unreadable_files").select(
        "file_id", lit("unreadable").alias("status")
    )
    return rename_to_file_id(explode_cells(release.table("sheet_rows"))).unionByName(
        unreadable_df, allowMissingColumns=True
    )


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all workbooks and return each sheet's shape, header and table size."""
    return intake.audit_workbooks(
        spark, _workbook_files_path(data_dir), new_folder(spark, "workbook-audit")
    ).table("summary")


def header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect all workbooks and return each sheet's kind with either its titles and first data row or its header."""
    release = intake.report_headers(
        spark,
        _workbook_files_path(data_dir),
        new_folder(spark, "header-report"),
        SKIPPED_SHEETS,
    )
    return rename_to_file_id(release.table("sheets")).select(
        "file_id",
        "sheet_idx",
        "sheet",
        "kind",
        array_join("titles", " | ").alias("titles"),
        "data_row",
        "header_row",
        array_join("columns", " | ").alias("header_text"),
    )


def structured_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dimension and fact sheets and return the ledger rows, including invalid ones."""
    release = intake.load_tables(
        spark, _workbook_files_path(data_dir), new_folder(spark, "table-load")
    )
    ledger_spec = next(spec for spec in MODEL_TABLES if spec.name == "fact_pnl")
    return rename_to_file_id(
        parse_typed_rows(release.table("loaded_rows"), ledger_spec)
    )


def conformed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the dimension and fact sheets to a star schema and dashboard, and return the enriched ledger."""
    model = conform_model(
        spark,
        _workbook_files_path(data_dir),
        new_folder(spark, "conformed-model"),
        REFRESHED_AT,
    )
    attribute_cols = ("account_name", "pnl_group")
    fact = with_account_attributes(
        model.table("fact_pnl"), model.table("dim_account"), *attribute_cols
    )
    return fact.select(
        "file_id", "row_idx", *LEDGER_KEY, *attribute_cols, "amount", "loaded_at"
    )


def statements_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export all statements in the workbooks, and return the long-format fact table."""
    return statements.extract_statements(
        spark, _workbook_files_path(data_dir), new_folder(spark, "statements")
    ).table("fact")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the latest statements and return the published fact table."""
    release = statements.rebuild_model(
        spark,
        _workbook_files_path(data_dir),
        new_folder(spark, "full-refresh"),
        allow_empty=True,
    )
    return release.table("fact_pnl").drop("loaded_at", "sheet_idx")


def workbook_kpi_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each entity's monthly KPI pack directly from its latest statements."""
    return statements.publish_kpi_pack_from_workbooks(
        spark, _workbook_files_path(data_dir), new_folder(spark, "entity-pack")
    ).table("kpi_pack")


def _workbook_files_path(data_dir: str) -> str:
    return table_path(data_dir, "workbook_files")
