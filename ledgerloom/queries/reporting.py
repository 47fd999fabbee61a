"""Reporting queries on the posted ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.model.standard import standardize
from ledgerloom.operators.reporting import (
    income_statement,
    kpis,
    over_time,
    report_layout,
    variances,
)
from ledgerloom.operators.reporting.kpi_pack import (
    aggregate_kpis_by_scenario,
    pivot_scenarios,
)
from ledgerloom.operators.reporting.ownership import consolidate_groups
from ledgerloom.operators.reporting.trial_balance import compute_net_balances
from ledgerloom.plans.handouts import export_statements, read_exported_statements
from ledgerloom.plans.reporting import (
    prepare_kpi_pack,
    publish_pnl_pages,
    refresh_dashboard,
)
from ledgerloom.queries.model import REFRESHED_AT, calendar_dimension
from ledgerloom.sources.scratch import new_folder
from ledgerloom.sources.tables import read_table, read_tables


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four KPIs in the KPI pack by date and scenario."""
    return aggregate_kpis_by_scenario(standardize(_read_ledger(spark, data_dir)))


def scenario_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four KPIs in the KPI pack into Actual and Budget columns per date."""
    return pivot_scenarios(monthly_kpis(spark, data_dir))


def kpi_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger, register the reporting views, and return the monthly KPI pack."""
    return prepare_kpi_pack(
        _read_ledger(spark, data_dir), new_folder(spark, "ledger-checks")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard tables and return all KPIs by region and month."""
    tables = read_tables(spark, data_dir, "fact_pnl", "dim_entity", "dim_account")
    return refresh_dashboard(
        *tables, new_folder(spark, "dashboard"), REFRESHED_AT
    ).table("measures")


def dashboard_pnl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full dashboard and return all report lines with their margins by region and month."""
    layout = read_table(spark, data_dir, "report_layout")
    location = new_folder(spark, "dashboard")
    return publish_pnl_pages(spark, data_dir, layout, location, REFRESHED_AT).table(
        "report_lines"
    )


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger balances netted across products and split into debits and credits."""
    return compute_net_balances(*_read_ledger_and_accounts(spark, data_dir))


def consolidate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consolidated amounts by year, scenario, account and month."""
    return income_statement.aggregate_monthly_amounts(_read_ledger(spark, data_dir))


def pivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot consolidated account amounts into one column per month."""
    return income_statement.pivot_accounts_by_month(
        *_read_ledger_and_accounts(spark, data_dir)
    )


def statement_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly P&L group totals and profit lines for each entity."""
    return income_statement.monthly_subtotals(
        *_read_ledger_and_accounts(spark, data_dir)
    )


def pnl_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consolidated income statement for each year and scenario."""
    return income_statement.build_statements(
        *_read_ledger_and_accounts(spark, data_dir)
    ).drop("row_style")


def format_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consolidated statements with accounting-formatted amounts and row styles."""
    return income_statement.format_statement_amounts(
        income_statement.build_statements(*_read_ledger_and_accounts(spark, data_dir))
    )


def statement_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one statement workbook per entity and return the lines read back from the files."""
    return read_exported_statements(
        export_statements(
            *_read_ledger_and_accounts(spark, data_dir), new_folder(spark, "handouts")
        )
    )


def pnl_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the management report for each entity and year."""
    layout = read_table(spark, data_dir, "report_layout")
    return report_layout.evaluate_lines(
        _read_ledger(spark, data_dir), layout, report_layout.resolve_layout(layout)
    )


def drill_through(
    spark: SparkSession,
    data_dir: str,
    line_code: str = "opex",
    first_day: date = date(2024, 10, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Break down a management report line by entity, cost centre and account for the given period."""
    layout, accounts = read_tables(spark, data_dir, "report_layout", "dim_account")
    detail = report_layout.account_detail(
        _read_ledger(spark, data_dir, (first_day, last_day)), accounts
    )
    return report_layout.drill_down_line(
        detail, report_layout.resolve_layout(layout), line_code
    )


def pnl_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly Actual, Budget and variance at every level of the account hierarchy."""
    return variances.build_matrix(*_read_ledger_and_accounts(spark, data_dir))


def variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the budget-to-actual net income bridge for each entity and year."""
    return variances.build_bridge(*_read_ledger_and_accounts(spark, data_dir))


def level1_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the budget-to-actual net income bridge for each entity and year at level 1 of the chart of accounts."""
    return variances.build_level_bridge(*_read_ledger_and_accounts(spark, data_dir))


def top_variance_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts with the largest absolute budget variance in each year."""
    return variances.find_top_variances(*_read_ledger_and_accounts(spark, data_dir))


def group_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate yearly revenue and EBITDA for each entity and all of its subsidiaries."""
    return consolidate_groups(*read_tables(spark, data_dir, "fact_pnl", "dim_entity"))


def scenario_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Actual, Budget and variance by quarter, entity and cost centre."""
    return kpis.compare_scenarios(
        _read_ledger(spark, data_dir), ["year", "quarter", "entity", "cost_center"]
    )


def kpi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's quarterly KPIs against budget."""
    return kpis.compare_kpis(
        _read_ledger(spark, data_dir), ["entity", "year", "quarter"]
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive KPI cards for every year and region selection."""
    return kpis.build_cards(
        kpis.regional_kpis(*read_tables(spark, data_dir, "fact_pnl", "dim_entity"))
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consolidated monthly revenue and EBITDA against budget."""
    return kpis.build_trend(
        _read_ledger(spark, data_dir), calendar_dimension(spark, data_dir)
    )


def month_snapshot(
    spark: SparkSession, data_dir: str, month_end: date = date(2024, 12, 31)
) -> DataFrame:
    """Compare each entity's KPIs against budget for the given month end."""
    return kpis.build_snapshot(
        _read_ledger(spark, data_dir, (month_end, month_end)), month_end
    )


def prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's monthly KPIs with their prior-year values."""
    return over_time.pair_with_prior_year(_read_ledger(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue and EBITDA growth by entity and quarter."""
    return over_time.compute_quarterly_growth(_read_ledger(spark, data_dir))


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly gross margin by entity and product against budget and the prior year."""
    return over_time.compute_yearly_margins(_read_ledger(spark, data_dir))


def year_to_date_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date and trailing twelve-month revenue and EBITDA for each entity."""
    return over_time.compute_running_kpis(_read_ledger(spark, data_dir))


def full_year_outlook(
    spark: SparkSession, data_dir: str, closed_through: date = date(2025, 3, 31)
) -> DataFrame:
    """Project each entity's full-year revenue and EBITDA: actuals for closed months, forecast or budget otherwise."""
    year_range = (date(closed_through.year, 1, 1), date(closed_through.year, 12, 31))
    return over_time.project_full_year(
        _read_ledger(spark, data_dir, year_range), closed_through
    )


def _read_ledger(
    spark: SparkSession, data_dir: str, period: tuple[date, date] | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "fact_pnl", period)


def _read_ledger_and_accounts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "fact_pnl", "dim_account")
