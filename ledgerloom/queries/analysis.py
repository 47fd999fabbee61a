"""Queries for financial analysis, reconciliation and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.analysis import distributions, reconciliation
from ledgerloom.operators.analysis.cost_behaviour import fit_cost_regression
from ledgerloom.operators.analysis.price_volume import decompose_revenue_change
from ledgerloom.plans import learning
from ledgerloom.sources.scratch import new_folder
from ledgerloom.sources.tables import read_table, read_tables


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year revenue change per entity and product into volume and price effects."""
    return decompose_revenue_change(read_table(spark, data_dir, "sales_ops"))


def revenue_per_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's monthly booked revenue with its sales and headcount."""
    tables = read_tables(spark, data_dir, "fact_pnl", "sales_ops", "headcount_ops")
    return reconciliation.compare_with_operations(*tables)


def post_close_movements(
    spark: SparkSession, data_dir: str, close_day: int = 10
) -> DataFrame:
    """Return the impact of post-close postings on each entity's monthly EBITDA."""
    return reconciliation.split_ebitda_at_close(
        read_table(spark, data_dir, "fact_pnl"), close_day
    )


def approx_ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts and amount quantiles of the ledger, per year and scenario."""
    return distributions.profile_ledger(read_table(spark, data_dir, "fact_pnl"))


def variance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the entities' monthly budget variances for each account."""
    return distributions.budget_variance_percentiles(
        read_table(spark, data_dir, "fact_pnl")
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly amounts that are outliers relative to their account's history."""
    return distributions.find_outliers(read_table(spark, data_dir, "fact_pnl"))


def cost_driver_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed and revenue-driven components of each entity's cost accounts."""
    return fit_cost_regression(read_table(spark, data_dir, "fact_pnl"))


def revenue_forecast(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Forecast monthly revenue per entity and product for ``year`` from prior years."""
    sales = read_table(spark, data_dir, "sales_ops")
    return learning.propose_budget(sales, year, new_folder(spark, "forecast")).table(
        "forecasts"
    )


def line_item_classifier(
    spark: SparkSession, data_dir: str, holdout_from: int = 2024
) -> DataFrame:
    """Predict the P&L groups of holdout statement lines with a model trained on labels from earlier years."""
    grid, accounts = read_tables(spark, data_dir, "sheet_rows", "dim_account")
    release = learning.train_label_model(
        grid, accounts, holdout_from, new_folder(spark, "label-model")
    )
    return release.table("predictions")


def entity_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the entities into four peer groups by cost structure."""
    fact, entities = read_tables(spark, data_dir, "fact_pnl", "dim_entity")
    return learning.cluster_entity_peers(
        fact, entities, new_folder(spark, "peer-groups")
    ).table("members")
