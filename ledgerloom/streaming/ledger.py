"""Aggregate tables that are incrementally updated from a stream of ledger rows.

Each job merges only sums, counts, minima and maxima, so its result does not depend on micro-batch boundaries or
order. Each micro-batch is read once, and only its partial aggregates are written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from ledgerloom.functions.accounts import (
    ACTUAL,
    BUDGET,
    KPI_CODES,
    SCENARIOS,
    normalize_scenario,
)
from ledgerloom.functions.expressions import first_match, is_true, alias_columns
from ledgerloom.functions.money import MONEY_TOTAL_TYPE, null_to_zero, to_cents
from ledgerloom.functions.periods import is_month_end
from ledgerloom.operators.lookup import look_up
from ledgerloom.operators.model.quality import LEDGER_KEY
from ledgerloom.operators.model.standard import with_normalized_scenario
from ledgerloom.operators.reporting.kpi_pack import is_pack_kpi_account, pack_ebitda
from ledgerloom.operators.reporting.measures import sum_amount
from ledgerloom.operators.reporting.trial_balance import BALANCE_KEY
from ledgerloom.sources.releases import Draft
from ledgerloom.sources.spreading import repartition_by_size
from ledgerloom.streaming.merged_table import MergedTable, MergeRule

# Merge queries for each table. The input has the table's own schema, but may omit the derived columns.
_MONTHLY_KPIS_SQL = f"""
SELECT entity, month_end_date, scenario,
    sum(revenue)::{MONEY_TOTAL_TYPE} AS revenue, sum(cogs)::{MONEY_TOTAL_TYPE} AS cogs, sum(opex)::{MONEY_TOTAL_TYPE} AS opex,
    sum(ebitda)::{MONEY_TOTAL_TYPE} AS ebitda, sum(row_count) AS row_count
FROM {{rows}} GROUP BY ALL
"""
_TRIAL_BALANCE_SQL = f"""
SELECT {", ".join(BALANCE_KEY)}, sum(postings) AS postings,
    greatest(-sum(net_amount), 0)::{MONEY_TOTAL_TYPE} AS debit, greatest(sum(net_amount), 0)::{MONEY_TOTAL_TYPE} AS credit,
    sum(net_amount)::{MONEY_TOTAL_TYPE} AS net_amount
FROM {{rows}} GROUP BY ALL
"""
_COMPLETENESS_SQL = """
SELECT *,
    CASE WHEN actual_loaded_at IS NULL THEN 'no_actual' WHEN budget_loaded_at IS NULL THEN 'no_budget'
        ELSE 'complete' END AS status,
    if(status = 'complete', greatest(actual_loaded_at, budget_loaded_at), NULL) AS complete_at
FROM (
    SELECT entity, month_end_date, min(actual_loaded_at) AS actual_loaded_at, min(budget_loaded_at) AS budget_loaded_at
    FROM {rows} GROUP BY ALL
)
"""
_POSTINGS_SQL = f"""
SELECT {", ".join(LEDGER_KEY)}, amount, sum(copies) AS copies,
    min(first_loaded_at) AS first_loaded_at, max(last_loaded_at) AS last_loaded_at,
    ((sum(copies) - 1) * amount)::{MONEY_TOTAL_TYPE} AS excess_amount
FROM {{rows}} GROUP BY ALL
"""

# This partition key is granular enough to split a large entity, while co-locating similar rows for better compression.
_COST_CENTER_MONTH_KEY = ("month_end_date", "scenario", "entity", "cost_center")


def update_monthly_kpis(ledger: DataFrame, table: MergedTable) -> DataFrame:
    """Update the KPI pack totals and row count per entity, date and scenario, and return the stored table."""

    def aggregate_batch(batch: DataFrame, _: Draft) -> DataFrame:
        group_keys = ["entity", "month_end_date", "scenario"]
        kpi_sums = (
            sum_amount(covers=is_pack_kpi_account(kpi)).alias(kpi) for kpi in KPI_CODES
        )
        normalized = with_normalized_scenario(batch).withColumn(
            "cents", null_to_zero(to_cents(col("amount")))
        )
        totals = normalized.groupBy(*group_keys).agg(
            *kpi_sums, count("*").alias("row_count")
        )
        return totals.select(*group_keys, *KPI_CODES, pack_ebitda(), "row_count")

    return table.update_from(ledger, MergeRule(aggregate_batch, _MONTHLY_KPIS_SQL))


def update_trial_balance(
    ledger: DataFrame, entities: DataFrame, accounts: DataFrame, table: MergedTable
) -> DataFrame:
    """Merge valid rows into the trial balance and return it. Invalid rows are logged to ``quarantine`` with a reason."""

    def extract_valid_postings(batch: DataFrame, draft: Draft) -> DataFrame:
        checked_rows = draft.stage(
            with_rejection_reason(batch, entities, accounts), "checked-rows"
        )
        draft.add_table("quarantine", checked_rows.dropna(subset="reason"))
        valid_rows = with_normalized_scenario(
            checked_rows.filter(col("reason").isNull())
        )
        return valid_rows.select(
            *BALANCE_KEY, *alias_columns(postings=lit(1), net_amount=col("amount"))
        )

    return table.update_from(
        ledger,
        _build_merge_rule(
            extract_valid_postings, _TRIAL_BALANCE_SQL, _COST_CENTER_MONTH_KEY
        ),
    )


def with_rejection_reason(
    df: DataFrame, entities: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with the first validation rule that each ledger row fails, or null if it is valid."""
    known_entities = entities.select("entity", lit(True).alias("known_entity"))
    known_accounts = accounts.select("account_code", lit(True).alias("known_account"))
    validation_rules = {
        "date is no month end": is_month_end(col("month_end_date")),
        "scenario is neither Actual nor Budget": normalize_scenario(
            col("scenario")
        ).isin(*SCENARIOS),
        "unknown entity": col("known_entity"),
        "unknown account": col("known_account"),
        "no amount": col("amount").isNotNull(),
    }
    reason = first_match(
        (~is_true(condition), message)
        for message, condition in validation_rules.items()
    )
    joined = look_up(df, known_entities, "entity", df.columns).join(
        known_accounts, "account_code", "left"
    )
    return joined.select(*df.columns, reason.alias("reason"))


def update_completeness(ledger: DataFrame, table: MergedTable) -> DataFrame:
    """Track when Actual and Budget data were first loaded for each entity and month, and return the stored table."""

    def extract_load_times(batch: DataFrame, _: Draft) -> DataFrame:
        scenario = col("scenario")
        scenario_by_column = {"actual_loaded_at": ACTUAL, "budget_loaded_at": BUDGET}
        is_valid = (
            col("entity").isNotNull()
            & is_month_end(col("month_end_date"))
            & scenario.isin(*SCENARIOS)
        )
        load_times = (
            when(scenario == value, col("loaded_at")).alias(name)
            for name, value in scenario_by_column.items()
        )
        return (
            with_normalized_scenario(batch)
            .filter(is_valid)
            .select("entity", "month_end_date", *load_times)
        )

    return table.update_from(
        ledger, _build_merge_rule(extract_load_times, _COMPLETENESS_SQL)
    )


def update_repeated_postings(ledger: DataFrame, table: MergedTable) -> DataFrame:
    """Count the occurrences of each posting, and return the duplicates with their overcounted amount.

    Unique postings are stored too, because a duplicate may arrive at any later time.
    """

    def extract_postings(batch: DataFrame, _: Draft) -> DataFrame:
        tracking_columns = alias_columns(
            copies=lit(1),
            first_loaded_at=col("loaded_at"),
            last_loaded_at=col("loaded_at"),
        )
        return (
            with_normalized_scenario(batch)
            .dropna(subset="amount")
            .select(*LEDGER_KEY, "amount", *tracking_columns)
        )

    return table.update_from(
        ledger,
        _build_merge_rule(extract_postings, _POSTINGS_SQL, _COST_CENTER_MONTH_KEY),
    ).filter(col("copies") > 1)


def _build_merge_rule(
    transform_batch: Callable[[DataFrame, Draft], DataFrame],
    merge_sql: str,
    partition_keys: tuple[str, ...] = (),
) -> MergeRule:
    """Build a rule that pre-aggregates each micro-batch with the same SQL that merges the table."""

    def aggregate_batch(batch: DataFrame, draft: Draft) -> DataFrame:
        df = transform_batch(batch, draft)
        return batch.sparkSession.sql(
            merge_sql,
            rows=repartition_by_size(df, *partition_keys) if partition_keys else df,
        )

    return MergeRule(aggregate_batch, merge_sql, partition_keys)
