"""Command-line interface for running jobs and queries."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerloom.operators.posting.rules import DEFAULT_RULES, PostingRules
from ledgerloom.operators.reporting.report_layout import build_standard_layout
from ledgerloom.plans import (
    conformed,
    handouts,
    intake,
    learning,
    ledger,
    reporting,
    statements,
)
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.session import build_session
from ledgerloom.sources.releases import get_latest_release, publish, iter_releases
from ledgerloom.sources.tables import has_table, read_table, read_tables
from ledgerloom.streaming import ledger as ledger_streams
from ledgerloom.streaming.arrivals import read_table_stream, read_workbook_stream
from ledgerloom.streaming.merged_table import MergedTable
from ledgerloom.streaming.workbooks import (
    get_facts_table,
    update_dashboard,
    update_model,
)

Command = Callable[[SparkSession, Namespace], None]

_MAX_DISPLAY_ROWS = 100

_LEDGER_STREAMS = {
    "monthly-kpis": ledger_streams.update_monthly_kpis,
    "completeness": ledger_streams.update_completeness,
    "repeated-postings": ledger_streams.update_repeated_postings,
}

_OPTIONS = {
    "--workbooks": {
        "required": True,
        "help": "a folder of .xlsx files, or a .parquet table of workbook files",
    },
    "--tables": {
        "required": True,
        "help": "a folder of input tables, or a location that a job published them to",
    },
    "--arrivals": {
        "required": True,
        "help": "the folder in which Parquet files of ledger rows land",
    },
    "--output": {"required": True, "help": "the location to publish to"},
    "--sheets": {
        "metavar": "PATTERN",
        "help": "read only sheets whose name contains this pattern",
    },
    "--max-rows": {"type": int, "help": "read only this many rows of each sheet"},
    "--skip": {
        "nargs": "*",
        "default": [],
        "metavar": "SHEET",
        "help": "names of sheets to leave out",
    },
    "--year": {
        "type": int,
        "required": True,
        "help": "the first year that is not learned from",
    },
    "--groups": {"type": int, "default": 4, "help": "the number of peer groups"},
    "--rules": {
        "type": Path,
        "help": "a JSON file of planning rules that replace the defaults",
    },
    "--refreshed-at": {
        "type": datetime.fromisoformat,
        "help": "the refresh time to report (default: now, in UTC)",
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in at once"},
    "--layout": {
        "metavar": "TABLES",
        "help": "where to find report_layout (default: among the tables, or standard)",
    },
    "--keep": {
        "required": True,
        "choices": list(_LEDGER_STREAMS),
        "help": "the table to keep current",
    },
    "--release": {
        "required": True,
        "metavar": "LOCATION",
        "help": "the location that a job published to",
    },
    "statement": {"help": "Spark SQL, in which each output of the job is a table"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "the name of a ready-made query",
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Profit-and-loss data work on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            flag = option.strip("[]")
            subparser.add_argument(
                flag, **_OPTIONS[flag] | ({} if flag == option else {"required": False})
            )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    for name in ("tables", "layout"):
        if folder := getattr(args, name, None):
            setattr(
                args,
                name,
                next(
                    (release.folder for release in iter_releases(spark, folder)), folder
                ),
            )
    args.run(spark, args)


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    """Return a decorator that registers a subcommand. Square brackets make a normally required option optional."""

    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return decorator


@_register_command("scan", "--workbooks", "--output", "--sheets", "--max-rows")
def _scan_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Decode workbooks to a table of sheet rows."""
    intake.decode_workbooks(
        spark, args.workbooks, args.output, args.sheets, args.max_rows
    )


@_register_command("audit", "--workbooks", "--output")
def _audit_sheets(spark: SparkSession, args: Namespace) -> None:
    """Audit the shape, header and columns of every sheet."""
    intake.audit_workbooks(spark, args.workbooks, args.output)


@_register_command("inspect", "--workbooks", "--output", "--skip")
def _inspect_sheets(spark: SparkSession, args: Namespace) -> None:
    """Report each sheet's kind and where its data begins."""
    intake.report_headers(spark, args.workbooks, args.output, args.skip)


@_register_command("load-tables", "--workbooks", "--output")
def _load_tables(spark: SparkSession, args: Namespace) -> None:
    """Load dimension and fact sheets as typed tables."""
    intake.load_tables(spark, args.workbooks, args.output)


@_register_command("conform", "--workbooks", "--output", "--refreshed-at")
def _conform_tables(spark: SparkSession, args: Namespace) -> None:
    """Conform dimension and fact sheets to one star schema, and refresh its dashboard."""
    conformed.conform_model(spark, args.workbooks, args.output, _get_refresh_time(args))


@_register_command("extract", "--workbooks", "--output")
def _extract_statements(spark: SparkSession, args: Namespace) -> None:
    """Clean and unpivot all statements, and export them as CSV."""
    statements.extract_statements(spark, args.workbooks, args.output)


@_register_command("rebuild", "--workbooks", "--output")
def _rebuild_star_schema(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema from the latest statements."""
    statements.rebuild_model(spark, args.workbooks, args.output)


@_register_command(
    "refresh", "--workbooks", "--output", "--refreshed-at", "--files-per-batch"
)
def _refresh_star_schema(spark: SparkSession, args: Namespace) -> None:
    """Merge the workbooks that are new since the last run into the star schema."""
    update_model(
        read_workbook_stream(spark, args.workbooks, args.files_per_batch),
        args.output,
        _get_refresh_time(args),
    )


@_register_command(
    "update",
    "--workbooks",
    "--tables",
    "--output",
    "--refreshed-at",
    "--files-per-batch",
)
def _update_star_schema_and_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Update the star schema and its dashboard with the workbooks that are new since the last run."""
    files_df = read_workbook_stream(spark, args.workbooks, args.files_per_batch)
    update_dashboard(
        files_df,
        *read_tables(spark, args.tables, "dim_entity", "dim_account"),
        args.output,
        _get_refresh_time(args),
    )


@_register_command("entity-pack", "--workbooks", "--output")
def _build_entity_packs(spark: SparkSession, args: Namespace) -> None:
    """Build each entity's KPI pack from its latest statements."""
    statements.publish_kpi_pack_from_workbooks(spark, args.workbooks, args.output)


@_register_command("post", "--tables", "--output", "--rules", "--refreshed-at")
def _post_ledger(spark: SparkSession, args: Namespace) -> None:
    """Post the ledger from sales and headcount, and publish the whole model."""
    rules = (
        PostingRules.from_json(args.rules.read_text(encoding="utf-8"))
        if args.rules
        else DEFAULT_RULES
    )
    ledger.publish_model(
        ledger.PostingInputs.read(spark, args.tables),
        args.output,
        _get_refresh_time(args),
        rules,
    )


@_register_command("check", "--tables", "--output")
def _check_ledger(spark: SparkSession, args: Namespace) -> None:
    """Check the ledger for duplicate keys and missing months."""
    reporting.check_ledger(read_table(spark, args.tables, "fact_pnl"), args.output)


@_register_command("dashboard", "--tables", "--output", "--layout", "--refreshed-at")
def _refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the tables behind the finance dashboard."""
    has_layout = args.layout or has_table(spark, args.tables, "report_layout")
    layout_df = (
        read_table(spark, args.layout or args.tables, "report_layout")
        if has_layout
        else build_standard_layout(spark)
    )
    reporting.publish_pnl_pages(
        spark, args.tables, layout_df, args.output, _get_refresh_time(args)
    )


@_register_command("hand-out", "--tables", "--output")
def _export_entity_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Export each entity's statements to a separate workbook."""
    handouts.export_statements(
        *read_tables(spark, args.tables, "fact_pnl", "dim_account"), args.output
    )


@_register_command("forecast", "--tables", "--output", "--year")
def _forecast_revenue(spark: SparkSession, args: Namespace) -> None:
    """Forecast a year's revenue per entity and product."""
    learning.propose_budget(
        read_table(spark, args.tables, "sales_ops"), args.year, args.output
    )


@_register_command("learn-labels", "--tables", "--output", "--year")
def _train_label_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier that predicts the P&L group of statement lines from their labels."""
    learning.train_label_model(
        *read_tables(spark, args.tables, "sheet_rows", "dim_account"),
        args.year,
        args.output,
    )


@_register_command("peers", "--tables", "--output", "--groups")
def _cluster_peers(spark: SparkSession, args: Namespace) -> None:
    """Group entities with similar cost structures."""
    learning.cluster_entity_peers(
        *read_tables(spark, args.tables, "fact_pnl", "dim_entity"),
        args.output,
        args.groups,
    )


@_register_command("follow", "--arrivals", "--output", "--keep", "--files-per-batch")
def _update_ledger_summary(spark: SparkSession, args: Namespace) -> None:
    """Merge the ledger rows that are new since the last run into a summary table."""
    ledger_df = read_table_stream(
        spark, args.arrivals, "fact_pnl", args.files_per_batch
    )
    _LEDGER_STREAMS[args.keep](ledger_df, MergedTable(spark, args.output))


@_register_command("book", "--arrivals", "--tables", "--output", "--files-per-batch")
def _update_trial_balance(spark: SparkSession, args: Namespace) -> None:
    """Merge the valid ledger rows that are new since the last run into the trial balance."""
    ledger_df = read_table_stream(
        spark, args.arrivals, "fact_pnl", args.files_per_batch
    )
    entities_df, accounts_df = read_tables(
        spark, args.tables, "dim_entity", "dim_account"
    )
    ledger_streams.update_trial_balance(
        ledger_df, entities_df, accounts_df, MergedTable(spark, args.output)
    )


@_register_command("query", "query", "--tables", "--output")
def _publish_query(spark: SparkSession, args: Namespace) -> None:
    """Publish the result of a ready-made query."""
    with publish(spark, args.output) as draft:
        draft.add_table(args.query, QUERIES[args.query](spark, args.tables))


@_register_command("show", "query", "--tables")
def _show_query(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a ready-made query."""
    QUERIES[args.query](spark, args.tables).show(_MAX_DISPLAY_ROWS, truncate=False)


@_register_command("sql", "statement", "--release", "[--output]")
def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against a job's latest release. Publish the output as `result`, or print its first rows."""
    get_latest_release(spark, args.release).register_views()
    if not args.output:
        spark.sql(args.statement).show(_MAX_DISPLAY_ROWS, truncate=False)
        return
    with publish(spark, args.output) as draft:
        draft.add_table("result", spark.sql(args.statement))


@_register_command("replaced", "--release")
def _list_obsolete_folders(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that a streaming job's current tables no longer need."""
    is_star_schema = "fact_pnl" in get_latest_release(spark, args.release).outputs
    table = (
        get_facts_table(spark, args.release)
        if is_star_schema
        else MergedTable(spark, args.release)
    )
    for folder in table.replaced_segments():
        print(folder)


def _get_refresh_time(args: Namespace) -> datetime:
    return args.refreshed_at or datetime.now(UTC).replace(tzinfo=None)
