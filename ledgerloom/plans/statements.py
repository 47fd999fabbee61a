"""Jobs that transform wide-format statements in workbook files into fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.functions.labels import STATEMENT_NAME_PATTERN
from ledgerloom.operators.model.dimensions import (
    to_chart_of_accounts,
    build_calendar,
    derive_accounts,
    derive_entities,
)
from ledgerloom.operators.model.standard import union_by_name
from ledgerloom.operators.reporting.kpi_pack import build_entity_kpi_pack
from ledgerloom.operators.statements import cleaning
from ledgerloom.operators.statements.versions import (
    get_latest_versions,
    build_version_facts,
    build_versions,
)
from ledgerloom.plans.intake import add_csv_by_sheet, stage_grid, stage_scan
from ledgerloom.plans.reporting import add_standard_layout
from ledgerloom.sources.releases import Draft, Release, publish
from ledgerloom.sources.workbooks import (
    rename_to_file_id,
    read_workbook_files,
    filter_readable_rows,
)


def extract_latest_facts(draft: Draft, files: DataFrame) -> DataFrame:
    """Extract the fact rows of each statement's latest version in ``files``.

    Rejected inputs are recorded with a reason in the draft's ``unreadable_files`` and ``unusable_sheets`` tables.
    """
    scan = stage_scan(draft, files, STATEMENT_NAME_PATTERN)
    grid = filter_readable_rows(scan)
    uploads = scan.select("workbook_id", "entity", "arrived_at").distinct()
    statements = cleaning.find_statements(grid)
    draft.add_table(
        "unusable_sheets",
        rename_to_file_id(cleaning.find_unusable_statements(statements)),
    )
    facts = build_version_facts(
        grid, get_latest_versions(build_versions(statements, uploads))
    )
    return rename_to_file_id(facts).withColumnRenamed("arrived_at", "loaded_at")


def add_dimensions(draft: Draft, fact: DataFrame) -> None:
    """Add a report layout and derive ``dim_date``, ``dim_entity`` and ``dim_account`` from ``fact``.

    ``fact`` is the output of :func:`extract_latest_facts`.
    """
    draft.add_table("dim_date", build_calendar(fact.select("year").distinct()))
    draft.add_table("dim_entity", derive_entities(fact))
    add_standard_layout(draft)
    january_rows = fact.filter("month_number = 1").withColumnsRenamed(
        {"file_id": "workbook_id", "loaded_at": "arrived_at"}
    )
    draft.add_table(
        "dim_account",
        to_chart_of_accounts(derive_accounts(january_rows, "account_code")),
    )


def extract_statements(
    spark: SparkSession, workbooks: DataFrame | str, location: str
) -> Release:
    """Clean and unpivot every version of every statement.

    Publishes the ``fact`` table and these CSV exports: ``long_fact`` (the same rows), ``wide_rows`` and
    ``non_account_rows`` (partitioned by sheet), and ``structure_summary``. Skipped files are listed in
    ``unreadable_files`` and ``files_without_statements``. Fails if no statement is found, which indicates the wrong
    input files.
    """
    files = read_workbook_files(spark, workbooks)
    with publish(spark, location) as draft:
        grid = stage_grid(draft, files, STATEMENT_NAME_PATTERN)
        statements = draft.stage(cleaning.find_statements(grid), "statements")
        if statements.isEmpty():
            raise ValueError(
                "no workbook has a sheet named like 'Actual P&L 2024' or 'Budget P&L 2024'"
            )
        summary = rename_to_file_id(cleaning.summarize_structure(grid, statements))
        draft.add_csv("structure_summary", summary, order_by=["sheet", "file_id"])
        readable_files = files.drop("content").join(
            draft.table("unreadable_files"), "file_id", "left_anti"
        )
        draft.add_table(
            "files_without_statements",
            readable_files.join(rename_to_file_id(statements), "file_id", "left_anti"),
        )

        rows = draft.stage(
            cleaning.extract_statement_rows(grid, statements), "statement-rows"
        )
        fact = rename_to_file_id(cleaning.build_long_facts(rows))
        draft.add_table("fact", fact)
        draft.add_csv("long_fact", fact)
        add_csv_by_sheet(
            draft, "wide_rows", rename_to_file_id(cleaning.wide_rows(rows))
        )
        add_csv_by_sheet(
            draft,
            "non_account_rows",
            rename_to_file_id(cleaning.filter_non_account_rows(rows)),
        )
    return draft.release


def append_sources(
    uploaded_grid: DataFrame, workbooks: DataFrame | str, location: str
) -> Release:
    """Union the statements from an uploaded grid and workbook files, and publish as ``fact``, tagged by ``source``."""
    files = read_workbook_files(uploaded_grid.sparkSession, workbooks)
    with publish(uploaded_grid.sparkSession, location) as draft:
        grids = {
            "upload": uploaded_grid,
            "file": stage_grid(draft, files, STATEMENT_NAME_PATTERN),
        }
        facts = {
            source: cleaning.build_long_facts(cleaning.extract_statement_rows(grid))
            for source, grid in grids.items()
        }
        draft.add_table(
            "fact",
            union_by_name(
                [facts[name].select(lit(name).alias("source"), "*") for name in facts]
            ),
        )
    return draft.release


def rebuild_model(
    spark: SparkSession,
    workbooks: DataFrame | str,
    location: str,
    allow_empty: bool = False,
) -> Release:
    """Rebuild the star schema used by the reports and the dashboard from all files.

    Publishes ``fact_pnl`` partitioned by year and scenario, its dimensions and a ``report_layout``. If no file has a
    usable statement, the input is most likely wrong, so the job fails and leaves the previous model in place unless
    ``allow_empty`` is set.
    """
    files = read_workbook_files(spark, workbooks)
    with publish(spark, location) as draft:
        draft.add_table(
            "fact_pnl",
            extract_latest_facts(draft, files),
            partition_by=["year", "scenario"],
        )
        fact = draft.table("fact_pnl")
        if not allow_empty and fact.isEmpty():
            raise ValueError(
                "no workbook has a usable statement, so the model is left as it was"
            )
        add_dimensions(draft, fact)
    return draft.release


def publish_kpi_pack_from_workbooks(
    spark: SparkSession, workbooks: DataFrame | str, location: str
) -> Release:
    """Publish each entity's monthly ``kpi_pack`` directly from the latest version of its statements."""
    files = read_workbook_files(spark, workbooks)
    with publish(spark, location) as draft:
        draft.add_table(
            "kpi_pack", build_entity_kpi_pack(extract_latest_facts(draft, files))
        )
    return draft.release
