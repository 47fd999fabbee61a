"""Reconcile the ledger against other sources and against the figures reported at period close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, last_day, when

from ledgerloom.functions.accounts import ACTUAL, account_number, in_kpi_range
from ledgerloom.functions.money import (
    MONEY_TOTAL_TYPE,
    difference,
    null_to_zero,
    safe_ratio,
    sum_money_array,
)
from ledgerloom.operators.posting.rollups import total_sales
from ledgerloom.operators.reporting.measures import (
    prepare_reporting_rows,
    union_and_sum,
    sum_amount,
)
from ledgerloom.operators.statements.cleaning import filter_account_rows
from ledgerloom.operators.statements.versions import STATEMENT_KEY


def reconcile_with_ledger(statement_rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare yearly statement and ledger totals per account number, wherever a statement exists."""
    key_cols = [*STATEMENT_KEY, "account_number"]
    statement_totals = (
        filter_account_rows(statement_rows)
        .withColumns(
            {
                "account_number": account_number(col("account")),
                "amount": sum_money_array(col("amounts")),
            }
        )
        .groupBy(*key_cols)
        .agg(F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("statement_amount"))
    )
    ledger_totals = (
        prepare_reporting_rows(fact)
        .groupBy(*key_cols)
        .agg(sum_amount().alias("ledger_amount"))
    )
    statement_amount = col("statement_amount")
    ledger_amount = col("ledger_amount")
    has_statement = count(statement_amount).over(Window.partitionBy(*STATEMENT_KEY)) > 0
    side = (
        when(ledger_amount.isNull(), "statement_only")
        .when(statement_amount.isNull(), "ledger_only")
        .otherwise("both")
    )
    return (
        union_and_sum(
            [statement_totals, ledger_totals], key_cols, spread_by=STATEMENT_KEY
        )
        .withColumn("is_compared", has_statement & col("account_number").isNotNull())
        .filter("is_compared")
        .select(*key_cols, statement_amount, ledger_amount)
        .withColumns(
            {
                "difference": difference(
                    null_to_zero(statement_amount), null_to_zero(ledger_amount)
                ),
                "side": side,
            }
        )
    )


def compare_with_operations(
    fact: DataFrame, sales: DataFrame, headcount: DataFrame
) -> DataFrame:
    """Compare each entity's monthly ledger revenue with sales revenue and headcount. Missing sources yield nulls."""
    key_cols = ["entity", "month_end"]

    def with_month_end(df: DataFrame) -> DataFrame:
        return df.dropna(subset=["entity", "month_end_date"]).withColumn(
            "month_end", last_day("month_end_date")
        )

    revenue_rows = prepare_reporting_rows(with_month_end(fact), [ACTUAL]).filter(
        in_kpi_range(col("account_number"), "revenue")
    )
    ledger_totals = revenue_rows.groupBy(*key_cols).agg(
        sum_amount().alias("ledger_revenue")
    )
    sales_totals = (
        with_month_end(sales)
        .groupBy(*key_cols)
        .agg(total_sales().alias("sales_revenue"))
    )
    mean_headcount = safe_ratio(F.sum("headcount"), count("headcount")).alias("heads")
    cost_center_headcount = (
        with_month_end(headcount).groupBy(*key_cols, "cost_center").agg(mean_headcount)
    )
    ledger_revenue = col("ledger_revenue")
    return union_and_sum(
        [ledger_totals, sales_totals, cost_center_headcount], key_cols
    ).select(
        *key_cols,
        ledger_revenue,
        "sales_revenue",
        difference(ledger_revenue, col("sales_revenue")).alias("revenue_gap"),
        "heads",
        safe_ratio(ledger_revenue, col("heads")).alias("revenue_per_head"),
    )


def split_ebitda_at_close(fact: DataFrame, close_day: int = 10) -> DataFrame:
    """Split each entity's monthly EBITDA into amounts loaded by ``close_day`` of the next month and late arrivals."""
    is_late = col("loaded_at").cast("date") > date_add("month_end", close_day)
    ebitda_rows = prepare_reporting_rows(fact, [ACTUAL]).filter(
        in_kpi_range(col("account_number"), "ebitda")
    )
    return ebitda_rows.groupBy("entity", "month_end").agg(
        sum_amount(covers=~is_late).alias("ebitda_at_close"),
        sum_amount(covers=is_late).alias("late_amount"),
        sum_amount().alias("ebitda_final"),
        count_if(is_late).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
