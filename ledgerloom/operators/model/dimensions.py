"""Derive the calendar, account and entity dimensions from fact data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dayofmonth,
    explode,
    max_by,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from ledgerloom.functions.accounts import (
    KPI_GROUPS,
    OTHER_GROUP,
    account_number,
    in_kpi_range,
)
from ledgerloom.functions.expressions import first_match
from ledgerloom.functions.periods import (
    month_end,
    month_name,
    month_numbers,
    quarter_name,
    year_month,
)
from ledgerloom.functions.text import trim_to_null
from ledgerloom.operators.ordering import with_global_row_number


def distinct_years(df: DataFrame) -> DataFrame:
    """Return each distinct ``year`` of the non-null ``month_end_date`` values."""
    return (
        df.filter(col("month_end_date").isNotNull())
        .select(year("month_end_date").alias("year"))
        .distinct()
    )


def explode_years(df: DataFrame, years: DataFrame) -> DataFrame:
    """Replicate each row once per ``year``. The number of years is bounded, so they are sent to tasks as one array."""
    all_years = years.agg(sort_array(collect_set("year"))).scalar()
    return df.withColumn("year", all_years).withColumn("year", explode("year"))


def explode_months(df: DataFrame) -> DataFrame:
    """Replicate each row for the twelve months of its ``year``, adding ``month_number`` and ``month_end_date``."""
    months = df.withColumn("month_number", explode(month_numbers()))
    return months.withColumn(
        "month_end_date", month_end(col("year"), col("month_number"))
    )


def build_calendar(years: DataFrame) -> DataFrame:
    """Build the monthly date dimension for the given years, keyed by month-end date."""
    month_end_date = col("month_end_date")
    return explode_months(years).select(
        (
            col("year") * 10_000
            + col("month_number") * 100
            + dayofmonth(month_end_date)
        ).alias("date_key"),
        month_end_date,
        "year",
        "month_number",
        month_name(col("month_number")).alias("month_name"),
        quarter_name(month_end_date).alias("quarter"),
        trunc(month_end_date, "month").alias("month_start_date"),
        year_month(month_end_date).alias("year_month"),
    )


def derive_accounts(statement_rows: DataFrame, code_col: str = "account") -> DataFrame:
    """Return one row per account code, with its latest non-blank ``line_item`` and a consecutive ``sort_order``.

    Labels get corrected over time, so the latest is chosen by year, then by arrival time, then by position in the
    workbook. Accounts are sorted by account number, then by the code's text.
    """
    label = trim_to_null(col("line_item"))
    recency = when(
        label.isNotNull(),
        struct("year", "arrived_at", "workbook_id", "sheet_idx", "row_idx"),
    )
    accounts = statement_rows.groupBy(code_col).agg(
        max_by(label, recency).alias("line_item")
    )
    ordered = with_global_row_number(
        accounts, "sort_order", [account_number(col(code_col)), code_col]
    )
    return ordered.withColumn("sort_order", col("sort_order").cast("int"))


def to_chart_of_accounts(accounts: DataFrame) -> DataFrame:
    """Add the chart of accounts attributes that reports expect, assigning P&L groups by account number range."""
    account_num = account_number(col("account_code"))
    pnl_group = first_match(
        ((in_kpi_range(account_num, kpi), group) for kpi, group in KPI_GROUPS.items()),
        OTHER_GROUP,
    )
    account_name = coalesce("line_item", "account_code")
    return accounts.withColumns(
        {"account_name": account_name, "pnl_group": pnl_group, "level1": pnl_group}
    )


def derive_entities(fact: DataFrame) -> DataFrame:
    """Return the fact table's distinct entities, each with a surrogate key that is stable across rebuilds."""
    return fact.select("entity").distinct().withColumn("entity_key", xxhash64("entity"))
