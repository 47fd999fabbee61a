"""Estimate fixed costs and variable cost rates for planning from historical actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from ledgerloom.functions.accounts import ACTUAL, in_kpi_range
from ledgerloom.operators.reporting.measures import prepare_reporting_rows, sum_amount


def fit_cost_regression(fact: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit ``cost = fixed_cost + variable_rate * revenue`` by least squares for each entity and cost account.

    Only months with both revenue and the cost account are used. Series with constant revenue are dropped, since their
    fixed and variable components cannot be separated. The fit uses doubles, so it is accurate to about 15 significant
    digits of a series' largest amount.
    """
    account_num = col("account_number")
    # Group all revenue accounts under a null account number, giving one revenue row per month alongside the cost rows.
    monthly = (
        prepare_reporting_rows(fact.dropna(subset=["entity", "amount"]), [ACTUAL])
        .filter(in_kpi_range(account_num, "ebitda"))
        .groupBy(
            "entity",
            "month_end",
            when(~in_kpi_range(account_num, "revenue"), account_num).alias(
                "account_number"
            ),
        )
        .agg(sum_amount().alias("amount"))
        .repartition("entity")
    )
    monthly_revenue = F.max(when(account_num.isNull(), col("amount"))).over(
        Window.partitionBy("entity", "month_end")
    )
    observations = monthly.withColumns(
        {"revenue": monthly_revenue, "cost": -col("amount")}
    ).dropna()
    fits = observations.groupBy("entity", "account_number").agg(
        count("*").alias("months"),
        regr_intercept("cost", "revenue").alias("fixed_cost"),
        regr_slope("cost", "revenue").alias("variable_rate"),
        when(
            F.min("cost") < F.max("cost"), least(regr_r2("cost", "revenue"), lit(1.0))
        ).alias("r_squared"),
        (F.min("revenue") < F.max("revenue")).alias("revenue_varies"),
    )
    return fits.filter((col("months") >= min_months) & col("revenue_varies")).drop(
        "revenue_varies"
    )
