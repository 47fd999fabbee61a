"""Aggregate sales and headcount to the ledger grain and derive their budget values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from ledgerloom.functions.accounts import BUDGET
from ledgerloom.functions.money import MONEY_TOTAL_TYPE, divide_to_cents, safe_ratio
from ledgerloom.operators.posting.rules import PostingRules
from ledgerloom.operators.posting.schedule import (
    FRACTION,
    to_fraction_fields,
    build_schedule_column,
)

SALES_KEY = ["month_end_date", "entity", "product"]
HEADCOUNT_KEY = ["month_end_date", "entity", "cost_center"]


def total_sales() -> Column:
    """Sum sales revenue. Null revenue falls back to units times price, rounded to cents, and then to zero.

    Reported revenue takes precedence because it was calculated before units and price were rounded.
    """
    derived_revenue = F.round(col("units") * col("avg_price"), 2)
    return F.sum(coalesce("revenue", derived_revenue, lit(0))).cast(MONEY_TOTAL_TYPE)


def total_sales_by_key(sales_df: DataFrame) -> DataFrame:
    """Aggregate ``sales_rows`` and ``actual_revenue`` by date, entity and product, keeping null keys."""
    return sales_df.groupBy(*SALES_KEY).agg(
        count("*").alias("sales_rows"), total_sales().alias("actual_revenue")
    )


def roll_up_sales(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales by date, entity and product, dropping rows with a null key."""
    return total_sales_by_key(sales_df.dropna(subset=SALES_KEY))


def with_budget_revenue(revenue_df: DataFrame, rules: PostingRules) -> DataFrame:
    """Add ``budget_revenue`` to aggregated sales. It is floored at zero because net returns are not budgeted."""
    factor = build_schedule_column(
        rules,
        lambda day: to_fraction_fields(rules.revenue_factor(BUDGET, day)),
        FRACTION,
    )
    budget_base = greatest("actual_revenue", lit(0))
    return revenue_df.withColumn(
        "budget_revenue",
        divide_to_cents(budget_base * factor["numerator"], factor["denominator"]),
    )


def roll_up_headcount(headcount_df: DataFrame) -> DataFrame:
    """Sum and count the non-null headcount and salary values by date, entity and cost center.

    Returns sums and counts instead of means so that payroll can be calculated exactly.
    """
    return (
        headcount_df.dropna(subset=HEADCOUNT_KEY)
        .groupBy(*HEADCOUNT_KEY)
        .agg(
            F.sum("headcount").alias("head_sum"),
            count("headcount").alias("head_readings"),
            F.sum("avg_monthly_salary").alias("salary_sum"),
            count("avg_monthly_salary").alias("salary_readings"),
        )
    )


def mean_staffing(staffing_df: DataFrame) -> DataFrame:
    """Compute the unweighted means ``heads`` and ``salary`` from aggregated headcount. Each is null without data."""
    return staffing_df.select(
        *HEADCOUNT_KEY,
        safe_ratio(col("head_sum"), col("head_readings")).alias("heads"),
        safe_ratio(col("salary_sum"), col("salary_readings")).alias("salary"),
    )


def with_budget_staffing(mean_staffing_df: DataFrame, rules: PostingRules) -> DataFrame:
    """Add ``budget_heads`` and ``budget_salary`` by applying the budget uplifts to mean staffing."""
    return mean_staffing_df.withColumns(
        {
            "budget_heads": col("heads") * rules.budget_head_uplift,
            "budget_salary": col("salary") * rules.budget_salary_uplift,
        }
    )
