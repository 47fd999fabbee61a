"""The monthly KPI pack. Unlike the dashboard, it defines its KPIs by fixed lists of exact account codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from ledgerloom.functions.accounts import KPI_CODES, SCENARIOS
from ledgerloom.functions.money import MONEY_TOTAL_TYPE, sum_cents, to_cents
from ledgerloom.operators.reporting.measures import (
    kpi_variance_columns,
    prepare_reporting_rows,
    unpivot_kpis,
    sum_amount,
    variance,
)

PACK_KPIS = (*KPI_CODES, "ebitda")


def is_pack_kpi_account(kpi: str) -> Column:
    """Return whether a row's ``account_code`` is in the KPI's code list."""
    code_lists = KPI_CODES.values() if kpi == "ebitda" else [KPI_CODES[kpi]]
    return col("account_code").isin([code for codes in code_lists for code in codes])


def pack_ebitda() -> Column:
    """Compute ``ebitda`` as the sum of the ``revenue``, ``cogs`` and ``opex`` columns."""
    return (
        (col("revenue") + col("cogs") + col("opex"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("ebitda")
    )


def aggregate_kpis_by_scenario(
    standardized_df: DataFrame, by: Sequence[str] = ("month_end_date",)
) -> DataFrame:
    """Aggregate the four KPIs from a standardized fact table per ``by`` group and scenario.

    Rows on other accounts contribute zero, so a KPI is null only if every row in the group belongs to it and has a
    null amount.
    """
    cents = col("cents")
    kpi_aggs = (
        sum_cents(when(is_pack_kpi_account(kpi), cents).otherwise(0)).alias(kpi)
        for kpi in KPI_CODES
    )
    cents_df = standardized_df.withColumn("cents", to_cents(col("amount")))
    return cents_df.groupBy(*by, "scenario").agg(*kpi_aggs).select("*", pack_ebitda())


def pivot_scenarios(
    kpis_df: DataFrame, by: Sequence[str] = ("month_end_date",)
) -> DataFrame:
    """Pivot each KPI into Actual and Budget columns. Groups with only other scenarios are kept, with null values."""
    scenario_aggs = (
        F.max(when(col("scenario") == scenario, col(kpi))).alias(
            f"{kpi}_{scenario.lower()}"
        )
        for kpi in PACK_KPIS
        for scenario in SCENARIOS
    )
    return kpis_df.groupBy(*by).agg(*scenario_aggs)


def build_kpi_pack(
    kpis_df: DataFrame, by: Sequence[str] = ("month_end_date",)
) -> DataFrame:
    """Return each KPI's Actual, Budget, variance and relative variance, ordered by ``by``.

    ``kpis_df`` is the output of :func:`aggregate_kpis_by_scenario`.
    """
    pack_df = pivot_scenarios(kpis_df, by).select("*", *kpi_variance_columns(PACK_KPIS))
    measure_cols = (
        f"{kpi}_{suffix}"
        for kpi in PACK_KPIS
        for suffix in ("actual", "budget", "variance", "variance_pct")
    )
    return pack_df.select(*by, *measure_cols).orderBy(*by)


def build_entity_kpi_pack(fact_df: DataFrame) -> DataFrame:
    """Build the KPI pack per entity, month and KPI from statement facts.

    ``null_cells`` counts the null amounts that may distort each KPI.
    """
    kpi_aggs = []
    for kpi in PACK_KPIS:
        kpi_aggs += [
            sum_amount(scenario, is_pack_kpi_account(kpi)).alias(
                f"{kpi}_{scenario.lower()}"
            )
            for scenario in SCENARIOS
        ]
        kpi_aggs.append(
            count_if(is_pack_kpi_account(kpi) & col("amount").isNull()).alias(
                f"{kpi}_null_cells"
            )
        )
    group_keys = ["entity", "month_end_date"]
    monthly_df = prepare_reporting_rows(fact_df).groupBy(*group_keys).agg(*kpi_aggs)
    kpis_df = monthly_df.select(
        *group_keys, unpivot_kpis(PACK_KPIS, ("actual", "budget", "null_cells"))
    )
    return kpis_df.select(
        *group_keys, "kpi", "actual", "budget", *variance(), "null_cells"
    )
