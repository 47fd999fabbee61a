"""The profit and loss statement, organized by the P&L groups in the chart of accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    inline,
    lit,
    replace,
    row_number,
    struct,
    when,
)

from ledgerloom.functions.accounts import PNL_GROUPS
from ledgerloom.functions.expressions import typed_literal, first_match, alias_columns
from ledgerloom.functions.money import (
    MONEY_TOTAL_TYPE,
    format_amount,
    from_lots,
    split_cents,
)
from ledgerloom.functions.periods import MONTH_COLUMNS
from ledgerloom.operators.model.star import with_account_attributes
from ledgerloom.operators.reporting.measures import (
    fill_missing_months,
    prepare_reporting_rows,
    sum_amount,
)
from ledgerloom.sources.spreading import repartition_by_size

# Maps each P&L group to its heading, total label and the label of the profit line that follows it.
SECTIONS = {
    "Revenue": ("REVENUE", "Total Revenue", None),
    "COGS": ("COST OF GOODS SOLD (COGS)", "Total COGS", "Gross Profit"),
    "Opex": ("OPERATING EXPENSES (OPEX)", "Total Operating Expenses", "EBITDA"),
    "Other": ("OTHER INCOME / (EXPENSE)", "Total Other", "Net Income"),
}
AMOUNT_COLUMNS = (*MONTH_COLUMNS, "total")

_STATEMENT_KEY = ["year", "scenario"]
_SPACER, _HEADING, _ACCOUNTS, _TOTAL, _PROFIT = range(5)
_LINE_TYPE = "struct<section int, slot int, row_style string, account string, line_item string, groups array<string>>"


def aggregate_monthly_amounts(fact_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``amount`` by the ``by`` columns, year, scenario, account and month."""
    return (
        prepare_reporting_rows(fact_df)
        .groupBy(*by, *_STATEMENT_KEY, "account_code", "month_number")
        .agg(sum_amount().alias("amount"))
    )


def pivot_accounts_by_month(fact_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Pivot amounts for known accounts to one column per month plus a ``total``. Months without rows are zero."""
    matched_df = aggregate_monthly_amounts(fact_df).join(accounts_df, "account_code")
    return matched_df.groupBy(
        *_STATEMENT_KEY, "account_code", "account_name", "pnl_group"
    ).agg(*_month_sum_aggs(col("amount")))


def monthly_subtotals(
    fact_df: DataFrame, accounts_df: DataFrame, by: Sequence[str] = ("entity",)
) -> DataFrame:
    """Compute P&L group totals and profit lines for all twelve months of each year and scenario."""
    revenue, cogs, opex, other = total_cols = [
        f"total_{group.lower()}" for group in PNL_GROUPS
    ]
    enriched_df = with_account_attributes(
        prepare_reporting_rows(fact_df), accounts_df, "pnl_group"
    )
    monthly_df = (
        enriched_df.filter(col("pnl_group").isin(*PNL_GROUPS))
        .groupBy(*by, *_STATEMENT_KEY, "month_number")
        .agg(
            *(
                sum_amount(covers=col("pnl_group") == group).alias(name)
                for group, name in zip(PNL_GROUPS, total_cols)
            )
        )
    )
    gross_profit = col(revenue) + col(cogs)
    ebitda = gross_profit + col(opex)
    return fill_missing_months(monthly_df, [*by, "scenario"]).select(
        *by,
        *_STATEMENT_KEY,
        "month_number",
        revenue,
        cogs,
        gross_profit.cast(MONEY_TOTAL_TYPE).alias("gross_profit"),
        opex,
        ebitda.cast(MONEY_TOTAL_TYPE).alias("ebitda"),
        other,
        (ebitda + col(other)).cast(MONEY_TOTAL_TYPE).alias("net_income"),
    )


def build_statements(fact_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Build a consolidated statement per year and scenario, sorted by ``line_order``, with a ``row_style`` per line."""
    return build_statement_lines(fact_df, accounts_df).orderBy(
        *_STATEMENT_KEY, "line_order"
    )


def build_statement_lines(
    fact_df: DataFrame, accounts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the numbered lines of one statement per ``by`` group, year and scenario.

    Each account is exploded into its own line and the fixed lines that include its P&L group. The first account of a
    statement is exploded into all fixed lines, so a single pass yields every line, even for sections with no accounts.
    """
    statement_keys = [*by, *_STATEMENT_KEY]
    pnl_group = col("pnl_group")
    label = replace("account_name", concat(pnl_group, lit(" - ")))
    account_line = struct(
        *alias_columns(
            section=array_position(lit(list(SECTIONS)), pnl_group).cast("int"),
            slot=lit(_ACCOUNTS),
            row_style=lit("account"),
            account=col("account_code"),
            line_item=concat(lit("  "), label),
            groups=array(pnl_group),
        )
    )
    cases = [(col("is_first"), _build_fixed_lines())]
    cases += [
        (
            pnl_group == name,
            [line for line in _build_fixed_lines() if name in line["groups"]],
        )
        for name in SECTIONS
    ]
    fixed_lines = first_match(
        (condition, typed_literal(case_lines, f"array<{_LINE_TYPE}>"))
        for condition, case_lines in cases
    )
    lines = when(
        pnl_group.isin(*SECTIONS), concat(fixed_lines, array(account_line))
    ).otherwise(fixed_lines)
    lot_cols, remainder_cols = (
        [f"{month}_{part}" for month in MONTH_COLUMNS] for part in ("lots", "rest")
    )
    account_aggs = (
        F.sum(when(col("month_number") == month, col(part)).otherwise(0)).alias(name)
        for part, names in (("lots", lot_cols), ("rest", remainder_cols))
        for month, name in enumerate(names, 1)
    )
    line_aggs = (
        F.sum(when(col("covers"), col(name)).otherwise(0)).alias(name)
        for name in (*lot_cols, *remainder_cols)
    )
    amount_parts = (
        [*map(col, names), sum(map(col, names))] for names in (lot_cols, remainder_cols)
    )
    amounts = zip(AMOUNT_COLUMNS, map(from_lots, *amount_parts))
    line_order_window = Window.partitionBy(*statement_keys).orderBy(
        "section", "slot", "account"
    )
    has_amounts = col("slot") >= _ACCOUNTS
    # Keep amounts as integers until each line is fully aggregated.
    integer_parts = {
        name: part.cast("bigint")
        for name, part in zip(("lots", "rest"), split_cents(col("cents")))
    }
    pivoted_df = (
        prepare_reporting_rows(fact_df)
        .withColumns(integer_parts)
        .groupBy(*statement_keys, "account_code")
        .agg(*account_aggs)
    )
    # Repartition by statement once so that all later steps reuse the same shuffle.
    pivoted_df = (
        repartition_by_size(pivoted_df, *by, weight=2)
        if by
        else pivoted_df.repartition(*_STATEMENT_KEY)
    )
    return (
        with_account_attributes(pivoted_df, accounts_df, "account_name", "pnl_group")
        .withColumn(
            "is_first",
            row_number().over(
                Window.partitionBy(*statement_keys).orderBy("account_code")
            )
            == 1,
        )
        .select("*", inline(lines))
        .withColumn("covers", array_contains("groups", pnl_group))
        .groupBy(
            *statement_keys, "section", "slot", "row_style", "account", "line_item"
        )
        .agg(*line_aggs)
        .select(
            *statement_keys,
            row_number().over(line_order_window).alias("line_order"),
            "row_style",
            "account",
            "line_item",
            *(when(has_amounts, amount).alias(name) for name, amount in amounts),
        )
    )


def format_statement_amounts(statements_df: DataFrame) -> DataFrame:
    """Format amounts in accounting notation. Each amount, including ``total``, is rounded from its exact value."""
    return statements_df.withColumns(
        {name: format_amount(col(name)) for name in AMOUNT_COLUMNS}
    )


def _build_fixed_lines() -> list[dict]:
    """Return the lines common to every statement, each with the P&L groups it sums."""
    lines = []
    for section, (group, (heading, total_label, profit_label)) in enumerate(
        SECTIONS.items(), 1
    ):
        candidates = [
            (_SPACER, "spacer", "" if section > 1 else None, []),
            (_HEADING, "section", heading, []),
            (_TOTAL, "total", total_label, [group]),
            (_PROFIT, "total", profit_label, list(SECTIONS)[:section]),
        ]
        lines += [
            {
                "section": section,
                "slot": slot,
                "row_style": style,
                "account": "",
                "line_item": label,
                "groups": groups,
            }
            for slot, style, label, groups in candidates
            if label is not None
        ]
    return lines


def _month_sum_aggs(amount: Column) -> list[Column]:
    """Return aggregates that sum ``amount`` into one column per month and a ``total``."""
    monthly_amounts = [
        when(col("month_number") == month, amount).otherwise(0)
        for month in range(1, 13)
    ]
    return [
        F.sum(value).cast(MONEY_TOTAL_TYPE).alias(name)
        for value, name in zip([*monthly_amounts, amount], AMOUNT_COLUMNS)
    ]
