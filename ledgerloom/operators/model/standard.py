"""The standard reporting view of the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, year

from ledgerloom.functions.accounts import normalize_scenario
from ledgerloom.functions.money import MONEY_TYPE
from ledgerloom.functions.periods import quarter_name


def standardize(fact_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast to the standard schema, add period attributes, normalize scenarios and pass through the ``keep`` columns.

    No rows are corrected or dropped. Invalid dates and codes stay as posted so the data quality checks can find them.
    """
    date_col = col("month_end_date").cast("date")
    return fact_df.select(
        date_col.alias("month_end_date"),
        year(date_col).alias("year"),
        month(date_col).alias("month_number"),
        quarter_name(date_col).alias("quarter"),
        normalize_scenario(col("scenario")).alias("scenario"),
        col("account_code").cast("string"),
        col("amount").cast(MONEY_TYPE),
        *keep,
    )


def with_normalized_scenario(fact_df: DataFrame) -> DataFrame:
    """Normalize the ``scenario`` column, leaving all other columns unchanged."""
    return fact_df.withColumn("scenario", normalize_scenario(col("scenario")))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
