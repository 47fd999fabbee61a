"""Star schema queries and data quality checks."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.operators.model import quality, star
from ledgerloom.operators.model.dimensions import build_calendar, distinct_years
from ledgerloom.operators.model.standard import with_normalized_scenario
from ledgerloom.plans.reporting import register_standard_view
from ledgerloom.sources.tables import read_table, read_tables

# Refresh timestamp reported by the predefined queries. It is fixed so that their results are reproducible.
REFRESHED_AT = datetime(2025, 5, 1)

_FACT_TABLES = ("fact_pnl", "sales_ops", "headcount_ops")
# Join the entity dimension last: it is the only one that grows, so the other filters should reduce the ledger first.
_DIMENSION_TABLES = {
    "account_code": "dim_account",
    "cost_center": "dim_cost_center",
    "product": "dim_product",
    "entity": "dim_entity",
}


def standardize_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard reporting view of the ledger and register it as ``vw_fact_pnl``."""
    return register_standard_view(read_table(spark, data_dir, "fact_pnl"))


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly calendar dimension for the years in the ledger."""
    return build_calendar(distinct_years(read_table(spark, data_dir, "fact_pnl")))


def enrich_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every ledger row with its account hierarchy, period and region."""
    fact, accounts, entities = read_tables(
        spark, data_dir, "fact_pnl", "dim_account", "dim_entity"
    )
    return star.enrich(with_normalized_scenario(fact), accounts, entities)


def star_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the ledger on all dimensions: 2023-2024 revenue and COGS in three regions, products priced 50 or more."""
    filters = {
        "entity": col("region").isin("Northmark", "Southmere", "Eastvale"),
        "account_code": col("pnl_group").isin("Revenue", "COGS"),
        "cost_center": col("cost_center").isin("Sales", "Operations"),
        "product": col("base_price") >= 50,
    }
    filtered_dims = {
        key: table.filter(filters[key])
        for key, table in _read_dimensions(spark, data_dir).items()
    }
    fact = read_table(
        spark, data_dir, "fact_pnl", period=(date(2023, 1, 1), date(2024, 12, 31))
    )
    return star.slice_fact(fact.drop("loaded_at"), filtered_dims)


def account_range_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked accounts that number ranges, code lists and the chart of accounts classify differently."""
    return quality.compare_account_groupings(
        *read_tables(spark, data_dir, "fact_pnl", "dim_account")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ledger keys, most frequent first."""
    return quality.find_duplicate_keys(read_table(spark, data_dir, "fact_pnl"))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that have no Actual rows or no Budget rows."""
    return quality.find_missing_months(
        read_table(spark, data_dir, "fact_pnl"), calendar_dimension(spark, data_dir)
    )


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of Actual and Budget data per entity and year."""
    return quality.entity_coverage(
        *read_tables(spark, data_dir, "fact_pnl", "dim_entity"), REFRESHED_AT
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in the ledger, sales and headcount tables that have no matching dimension row."""
    facts = {name: read_table(spark, data_dir, name) for name in _FACT_TABLES}
    return quality.find_orphan_keys(
        facts, _read_dimensions(spark, data_dir), optional=[("fact_pnl", "product")]
    )


def wrong_sign_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly account balances whose sign contradicts the chart of accounts."""
    return quality.find_wrong_signs(
        *read_tables(spark, data_dir, "fact_pnl", "dim_account")
    )


def _read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        key: read_table(spark, data_dir, name)
        for key, name in _DIMENSION_TABLES.items()
    }
