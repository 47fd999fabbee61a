"""Data quality checks on the star schema. Checks that return violations pass when the result is empty."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    getbit,
    inline,
    lit,
    struct,
    when,
    year,
)

from ledgerloom.functions.accounts import (
    ACTUAL,
    KPI_CODES,
    KPI_GROUPS,
    SCENARIOS,
    account_number,
    in_kpi_range,
)
from ledgerloom.functions.expressions import first_match, alias_columns
from ledgerloom.functions.money import null_to_zero, sum_cents, to_cents
from ledgerloom.functions.periods import is_month_end, timestamp_ntz_literal, month_end
from ledgerloom.operators.model.dimensions import explode_years, distinct_years
from ledgerloom.operators.model.standard import union_by_name, with_normalized_scenario
from ledgerloom.operators.model.star import with_account_attributes
from ledgerloom.operators.reporting.measures import prepare_reporting_rows, sum_amount

LEDGER_KEY = (
    "month_end_date",
    "scenario",
    "entity",
    "cost_center",
    "product",
    "account_code",
)

_KPI_LABELS = {"revenue": "Revenue", "cogs": "COGS", "opex": "OPEX"}


def find_duplicate_keys(
    fact_df: DataFrame, key: Sequence[str] = LEDGER_KEY
) -> DataFrame:
    """Return keys with more than one row, most frequent first. Scenarios are normalized before comparison."""
    counts_df = (
        with_normalized_scenario(fact_df)
        .groupBy(*key)
        .agg(count("*").alias("row_count"))
    )
    # orderBy samples its input first. The small rebalance shuffle avoids recomputing the large aggregation.
    return (
        counts_df.filter(col("row_count") > 1)
        .hint("rebalance")
        .orderBy(desc("row_count"), *key)
    )


def find_missing_months(fact_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return the calendar month ends for which the fact table has no Actual or no Budget row."""
    join_keys = ["month_end_date", "scenario"]
    present_df = with_normalized_scenario(fact_df).select(*join_keys).distinct()
    return (
        _explode_scenarios(calendar_df)
        .select(*join_keys)
        .join(present_df, join_keys, "left_anti")
        .orderBy(*join_keys)
    )


def month_coverage(
    counts_df: DataFrame, calendar_df: DataFrame, refreshed_at: datetime
) -> DataFrame:
    """Return the row count, null amount count and ``is_present`` flag per calendar month and scenario.

    ``counts_df`` must have ``month_end_date``, a normalized ``scenario`` and the columns from
    :func:`row_count_aggregates`.
    """
    join_keys = ["month_end_date", "scenario"]
    totals_df = counts_df.groupBy(*join_keys).agg(
        *(F.sum(name).alias(name) for name in ("row_count", "null_amounts"))
    )
    coverage_df = (
        _explode_scenarios(calendar_df)
        .select(*join_keys, "year")
        .join(totals_df, join_keys, "left")
        .fillna(0)
    )
    return coverage_df.withColumns(
        {
            "is_present": col("row_count") > 0,
            "refreshed_at": timestamp_ntz_literal(refreshed_at),
        }
    )


def row_count_aggregates() -> list[Column]:
    """Return the ``row_count`` and ``null_amounts`` aggregates. Null amounts can silently understate a total."""
    return alias_columns(
        row_count=count("*"), null_amounts=count_if(col("amount").isNull())
    )


def entity_coverage(
    fact_df: DataFrame, entities_df: DataFrame, refreshed_at: datetime
) -> DataFrame:
    """Return month coverage per entity, scenario and year in the fact table, including entities with no data."""
    date_col = col("month_end_date")
    join_keys = ["entity", "year", "scenario"]
    # Track months in a bitmask (bit n is month n) to avoid a second, distinct aggregation.
    month_bit = call_function("shiftleft", lit(1), F.month(date_col))
    observed_df = (
        with_normalized_scenario(fact_df)
        .filter(is_month_end(date_col) & col("scenario").isin(*SCENARIOS))
        .withColumn("year", year(date_col))
        .groupBy(*join_keys)
        .agg(
            bit_or(month_bit).alias("months"),
            *row_count_aggregates(),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    expected_df = _explode_scenarios(
        explode_years(entities_df.select("entity"), distinct_years(fact_df))
    )
    first_missing_month = first_match(
        (getbit("months", lit(month)) == 0, month) for month in range(1, 13)
    )
    return (
        expected_df.join(observed_df, join_keys, "left")
        .fillna(0)
        .select(
            *join_keys,
            bit_count("months").alias("months_present"),
            (12 - bit_count("months")).alias("months_missing"),
            month_end(col("year"), first_missing_month).alias("first_missing"),
            "row_count",
            "null_amounts",
            "last_loaded_at",
            timestamp_ntz_literal(refreshed_at).alias("refreshed_at"),
        )
    )


def find_orphan_keys(
    facts: Mapping[str, DataFrame],
    dimensions: Mapping[str, DataFrame],
    optional: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Return foreign key values missing from their dimension, including nulls, with their row counts.

    ``dimensions`` maps each key column to its dimension table. Each fact table is checked in a single scan on the
    key columns it contains. For ``optional`` (fact, column) pairs, null and ``''`` mean not applicable and are skipped.
    """

    def unpivot_foreign_keys(table_name: str, fact_df: DataFrame) -> DataFrame:
        keys = [key for key in dimensions if key in fact_df.columns]
        foreign_keys_df = fact_df.select(
            lit(table_name).alias("fact_table"),
            inline(array(*map(_key_value_struct, keys))),
        )
        is_optional = col("column_name").isin(
            [key for key in keys if (table_name, key) in optional]
        )
        return foreign_keys_df.filter(~is_optional | (col("value") != ""))

    foreign_keys_df = union_by_name(
        [
            unpivot_foreign_keys(table_name, fact_df)
            for table_name, fact_df in facts.items()
        ]
    )
    counts_df = foreign_keys_df.groupBy("fact_table", "column_name", "value").agg(
        count("*").alias("row_count")
    )
    return counts_df.join(
        _dimension_key_values(dimensions), ["column_name", "value"], "left_anti"
    ).select(*counts_df.columns)


def validate_unique_dimension_keys(dimensions: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if a dimension has duplicate keys, which would fan out joins and double-count amounts."""
    counts_df = (
        _dimension_key_values(dimensions)
        .dropna()
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    if duplicate := counts_df.filter(col("row_count") > 1).first():
        raise ValueError(
            f"the dimension of {duplicate.column_name} lists {duplicate.value!r} {duplicate.row_count} times"
        )


def compare_account_groupings(fact_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Compare each posted account's group by number range, code list and chart of accounts, with its Actual total."""
    code = col("account_code")
    actual_amount = sum_cents(when(col("scenario") == ACTUAL, to_cents(col("amount"))))
    account_totals_df = (
        with_normalized_scenario(fact_df)
        .groupBy(code)
        .agg(
            count("*").alias("row_count"),
            null_to_zero(actual_amount).alias("actual_amount"),
        )
    )
    labels = _KPI_LABELS.items()
    range_group = first_match(
        (in_kpi_range(account_number(code), kpi), label) for kpi, label in labels
    )
    list_group = first_match(
        (code.isin(*KPI_CODES[kpi]), label) for kpi, label in labels
    )
    chart_group = first_match(
        (col("pnl_group") == KPI_GROUPS[kpi], label) for kpi, label in labels
    )
    groups_match = range_group.eqNullSafe(list_group) & list_group.eqNullSafe(
        chart_group
    )
    return with_account_attributes(account_totals_df, accounts_df, "pnl_group").select(
        code,
        *alias_columns(
            range_group=range_group,
            list_group=list_group,
            chart_group=chart_group,
            agree=groups_match,
        ),
        "row_count",
        "actual_amount",
    )


def find_wrong_signs(fact_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Return monthly balances whose sign is opposite to the account's natural sign, such as a cost shown as income.

    Individual rows are not checked, because refunds and reversals legitimately have the opposite sign.
    """
    group_keys = ["entity", "month_end", "scenario", "account_code"]
    balances_df = (
        prepare_reporting_rows(fact_df)
        .groupBy(*group_keys)
        .agg(sum_amount().alias("amount"), count("*").alias("row_count"))
    )
    enriched_df = with_account_attributes(
        balances_df, accounts_df, "account_name", "natural_sign"
    )
    wrong_sign_df = enriched_df.filter(col("amount") * col("natural_sign") < 0)
    return wrong_sign_df.select(
        *group_keys, "account_name", "natural_sign", "amount", "row_count"
    )


def _explode_scenarios(df: DataFrame) -> DataFrame:
    return df.withColumn("scenario", explode(lit(list(SCENARIOS))))


def _key_value_struct(key: str) -> Column:
    return struct(lit(key).alias("column_name"), col(key).cast("string").alias("value"))


def _dimension_key_values(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        [
            dimension_df.select(inline(array(_key_value_struct(key))))
            for key, dimension_df in dimensions.items()
        ]
    )
