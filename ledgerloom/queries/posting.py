"""Queries that generate ledger postings from sales and headcount using the default planning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.model.dimensions import distinct_years
from ledgerloom.operators.posting import postings, rollups
from ledgerloom.operators.posting.rules import DEFAULT_RULES
from ledgerloom.plans.ledger import PostingInputs, publish_ledger, publish_model
from ledgerloom.queries.model import REFRESHED_AT
from ledgerloom.sources.scratch import new_folder
from ledgerloom.sources.tables import read_table, read_tables


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by date, entity and product."""
    return rollups.roll_up_sales(read_table(spark, data_dir, "sales_ops"))


def headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average headcount and salary by date, entity and cost centre."""
    return rollups.mean_staffing(
        rollups.roll_up_headcount(read_table(spark, data_dir, "headcount_ops"))
    )


def budget_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual revenue and the budget derived from it."""
    return rollups.with_budget_revenue(sales_rollup(spark, data_dir), DEFAULT_RULES)


def budget_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average headcount and salary with their budgeted values."""
    return rollups.with_budget_staffing(
        headcount_rollup(spark, data_dir), DEFAULT_RULES
    )


def post_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate revenue postings."""
    entities, products = read_tables(spark, data_dir, "dim_entity", "dim_product")
    return postings.revenue_postings(
        sales_rollup(spark, data_dir), entities, products, DEFAULT_RULES
    )


def post_cogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate COGS postings for materials, labour and freight."""
    entities, products = read_tables(spark, data_dir, "dim_entity", "dim_product")
    return postings.cogs_postings(
        sales_rollup(spark, data_dir), entities, products, DEFAULT_RULES
    )


def post_revenue_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate marketing and travel postings."""
    entities = read_table(spark, data_dir, "dim_entity")
    return postings.revenue_linked_postings(
        sales_rollup(spark, data_dir), entities, DEFAULT_RULES
    )


def post_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate salary and payroll tax postings."""
    headcount, entities, cost_centers = read_tables(
        spark, data_dir, "headcount_ops", "dim_entity", "dim_cost_center"
    )
    return postings.payroll_postings(
        rollups.roll_up_headcount(headcount), entities, cost_centers, DEFAULT_RULES
    )


def post_fixed_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rent and software postings for each year with sales."""
    entities, sales = read_tables(spark, data_dir, "dim_entity", "sales_ops")
    return postings.fixed_cost_postings(entities, distinct_years(sales), DEFAULT_RULES)


def post_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate interest income and expense postings for each year with sales."""
    entities, sales = read_tables(spark, data_dir, "dim_entity", "sales_ops")
    return postings.interest_postings(entities, distinct_years(sales), DEFAULT_RULES)


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the full ledger, and return the published fact table."""
    release = publish_ledger(
        PostingInputs.read(spark, data_dir), new_folder(spark, "ledger"), REFRESHED_AT
    )
    return release.table("fact_pnl").drop("loaded_at")


def model_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full model and return the published trial balance."""
    release = publish_model(
        PostingInputs.read(spark, data_dir), new_folder(spark, "model"), REFRESHED_AT
    )
    return release.table("trial_balance")
