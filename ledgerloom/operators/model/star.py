"""Joins from the ledger fact table to its dimensions. Join keys must match exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ledgerloom.functions.periods import is_month_end, period_columns
from ledgerloom.operators.lookup import look_up

ACCOUNT_ATTRIBUTES = ("account_name", "pnl_group", "level1", "level2", "sort_order")

# Salt columns that distribute a skewed key's ledger rows across tasks when its dimension cannot be broadcast.
_LEDGER_SALT_COLUMNS = ("month_end_date", "account_code", "amount")


def with_account_attributes(
    df: DataFrame, accounts_df: DataFrame, *attributes: str
) -> DataFrame:
    """Left join the given attributes from the chart of accounts. They are null for unknown account codes."""
    return df.join(
        accounts_df.select("account_code", *attributes), "account_code", "left"
    )


def with_region(
    df: DataFrame,
    entities_df: DataFrame,
    salt_columns: Sequence[str] = _LEDGER_SALT_COLUMNS,
) -> DataFrame:
    """Add each entity's ``region``, which is null for unknown entities."""
    return look_up(df, entities_df.select("entity", "region"), "entity", salt_columns)


def enrich(
    fact_df: DataFrame, accounts_df: DataFrame, entities_df: DataFrame
) -> DataFrame:
    """Add account hierarchy, region and period attributes. Period attributes are only set for month-end dates."""
    date_col = col("month_end_date")
    enriched_df = with_region(
        with_account_attributes(fact_df, accounts_df, *ACCOUNT_ATTRIBUTES), entities_df
    )
    return enriched_df.withColumns(
        period_columns(when(is_month_end(date_col), date_col))
    ).select(
        date_col,
        "year",
        "quarter",
        "month_number",
        "scenario",
        "entity",
        "region",
        "cost_center",
        "product",
        "account_code",
        *ACCOUNT_ATTRIBUTES,
        "amount",
    )


def slice_fact(
    fact_df: DataFrame,
    dimension_filters: Mapping[str, DataFrame],
    condition: Column | None = None,
) -> DataFrame:
    """Filter the fact table by ``condition`` and all dimension filters, without modifying or duplicating rows.

    ``dimension_filters`` maps each key column to the selected rows of its dimension.
    """
    filtered_df = fact_df if condition is None else fact_df.filter(condition)
    for key, selected_df in dimension_filters.items():
        filtered_df = look_up(
            filtered_df, selected_df.select(key), key, _LEDGER_SALT_COLUMNS, "left_semi"
        )
    return filtered_df.select(*fact_df.columns)
