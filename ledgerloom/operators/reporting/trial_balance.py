"""The trial balance. It contains only profit-and-loss accounts, so credits minus debits equals net income."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from ledgerloom.functions.accounts import ACTUAL
from ledgerloom.functions.expressions import alias_columns
from ledgerloom.functions.money import null_to_zero
from ledgerloom.functions.periods import period_columns
from ledgerloom.operators.model.standard import with_normalized_scenario
from ledgerloom.operators.model.star import with_account_attributes

BALANCE_KEY = ["month_end_date", "scenario", "entity", "cost_center", "account_code"]

# Source system labels assigned to Actual and to all other scenarios, respectively.
ACTUAL_SYSTEM = "ERP_GL"
PLANNING_SYSTEM = "FP&A_BudgetTool"


def debit_credit_columns() -> list[Column]:
    """Split ``net_amount`` into ``debit`` (if negative) and ``credit`` (if positive). The other column is zero."""
    net = col("net_amount")
    return alias_columns(debit=greatest(-net, lit(0)), credit=greatest(net, lit(0)))


def compute_net_balances(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Net ledger amounts across products. Groups with null keys are kept so the total reconciles to the ledger."""
    balances = (
        with_normalized_scenario(fact)
        .groupBy(*BALANCE_KEY)
        .agg(F.sum(null_to_zero(col("amount"))).alias("net_amount"))
    )
    return with_account_attributes(balances, accounts, "account_name").select(
        "month_end_date",
        *alias_columns(**period_columns(col("month_end_date"))),
        "scenario",
        when(col("scenario") == ACTUAL, ACTUAL_SYSTEM)
        .otherwise(PLANNING_SYSTEM)
        .alias("source_system"),
        "entity",
        "cost_center",
        "account_code",
        "account_name",
        *debit_credit_columns(),
        "net_amount",
    )
