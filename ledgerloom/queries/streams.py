"""Queries that replay a stored table through a streaming job in micro-batches and return the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries.model import REFRESHED_AT
from ledgerloom.sources.scratch import new_folder
from ledgerloom.sources.tables import read_tables
from ledgerloom.streaming import ledger
from ledgerloom.streaming.arrivals import replay_table
from ledgerloom.streaming.merged_table import MergedTable
from ledgerloom.streaming.workbooks import update_dashboard, update_model


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all workbook files into the fact table and return it."""
    with replay_table(spark, data_dir, "workbook_files") as file_stream:
        fact = update_model(
            file_stream, new_folder(spark, "monthly-refresh"), REFRESHED_AT
        ).table("fact_pnl")
    return fact.select(
        "entity",
        "file_id",
        "sheet",
        "row_idx",
        "month_end_date",
        "scenario",
        "account_code",
        "amount",
    )


def monthly_dashboard_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all workbook files and return all KPIs by region and month, with the count of reporting entities."""
    dimensions = read_tables(spark, data_dir, "dim_entity", "dim_account")
    with replay_table(spark, data_dir, "workbook_files") as file_stream:
        return update_dashboard(
            file_stream, *dimensions, new_folder(spark, "monthly-update"), REFRESHED_AT
        ).table("measures")


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ledger rows and return each entity's monthly KPIs."""
    with replay_table(spark, data_dir, "fact_pnl") as ledger_stream:
        return ledger.update_monthly_kpis(
            ledger_stream, _create_scratch_table(spark, "monthly-kpis")
        )


def stream_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ledger rows and return the trial balance of the valid rows."""
    entities, accounts = read_tables(spark, data_dir, "dim_entity", "dim_account")
    with replay_table(spark, data_dir, "fact_pnl") as ledger_stream:
        return ledger.update_trial_balance(
            ledger_stream,
            entities,
            accounts,
            _create_scratch_table(spark, "trial-balance"),
        )


def stream_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when Actual and Budget data arrived for each entity and month."""
    with replay_table(spark, data_dir, "fact_pnl") as ledger_stream:
        return ledger.update_completeness(
            ledger_stream, _create_scratch_table(spark, "completeness")
        )


def stream_repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings in the ledger stream."""
    with replay_table(spark, data_dir, "fact_pnl") as ledger_stream:
        return ledger.update_repeated_postings(
            ledger_stream, _create_scratch_table(spark, "repeats")
        )


def _create_scratch_table(spark: SparkSession, purpose: str) -> MergedTable:
    return MergedTable(spark, new_folder(spark, purpose))
