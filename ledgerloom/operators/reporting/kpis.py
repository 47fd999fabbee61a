"""Dashboard KPIs versus budget. ``by`` accepts any fact column, ``year``, ``quarter`` or ``month_end``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat_ws, grouping, lit, when

from ledgerloom.functions.expressions import alias_columns
from ledgerloom.functions.money import safe_ratio
from ledgerloom.operators.reporting.measures import (
    ALL_KPIS,
    HEADLINE_KPIS,
    actual_and_budget_aggs,
    kpi_variance_columns,
    kpi_scenario_aggs,
    prepare_reporting_rows,
    unpivot_kpis,
    sum_non_key_columns,
    variance,
)


def compare_scenarios(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return Actual, Budget and variance across all accounts, grouped by ``by``."""
    return (
        prepare_reporting_rows(fact)
        .groupBy(*by)
        .agg(*actual_and_budget_aggs())
        .select("*", *variance())
    )


def aggregate_kpis(
    fact: DataFrame, by: Sequence[str], kpis: Sequence[str] = ALL_KPIS
) -> DataFrame:
    """Return Actual and Budget totals for each KPI, grouped by ``by``."""
    return prepare_reporting_rows(fact).groupBy(*by).agg(*kpi_scenario_aggs(kpis))


def compare_kpis(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return Actual and Budget totals for all KPIs, plus revenue and EBITDA variances, grouped by ``by``."""
    return aggregate_kpis(fact, by).select("*", *kpi_variance_columns(HEADLINE_KPIS))


def regional_kpis(fact: DataFrame, entities: DataFrame) -> DataFrame:
    """Return yearly KPI totals per entity, labelled by ``region``. The ledger is aggregated before the join."""
    totals = aggregate_kpis(fact, ["entity", "year"])
    return totals.join(entities.select("entity", "region"), "entity", "left").drop(
        "entity"
    )


def build_cards(
    totals: DataFrame, slicers: Sequence[str] = ("year", "region")
) -> DataFrame:
    """Precompute the executive KPI cards for every slicer combination, so a dashboard only has to look up a row.

    ``totals`` must contain the slicer columns and the output columns of :func:`aggregate_kpis`. ``selection`` lists
    the slicers a row is grouped by, or is ``all`` for the grand total. Costs are reported as absolute values.
    """
    active_slicers = concat_ws(
        "_", *(when(grouping(slicer) == 0, slicer) for slicer in slicers)
    )
    cube_df = totals.cube(*slicers).agg(
        active_slicers.alias("selection"), *sum_non_key_columns(totals, slicers)
    )
    card_cols = alias_columns(
        revenue=col("revenue_actual"),
        cogs_abs=F.abs("cogs_actual"),
        gross_profit=col("gross_profit_actual"),
        gross_margin=safe_ratio(col("gross_profit_actual"), col("revenue_actual")),
        opex_abs=F.abs("opex_actual"),
        ebitda=col("ebitda_actual"),
    )
    selection = (
        when(col("selection") == "", "all")
        .otherwise(col("selection"))
        .alias("selection")
    )
    return cube_df.select(
        selection, *slicers, *card_cols, *kpi_variance_columns(HEADLINE_KPIS)
    )


def build_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return revenue and EBITDA for every calendar month. Months without facts stay null so charts show a gap."""
    months = calendar.select(col("month_end_date").alias("month_end"), "year_month")
    return months.join(
        aggregate_kpis(fact, ["month_end"], HEADLINE_KPIS), "month_end", "left"
    ).orderBy("month_end")


def build_snapshot(
    fact: DataFrame, day: date, by: Sequence[str] = ("entity",)
) -> DataFrame:
    """Return one row per group and KPI for facts dated exactly ``day``. The date filter is pushed down to the scan."""
    kpi_rows = aggregate_kpis(fact.filter(col("month_end_date") == day), by).select(
        *by, unpivot_kpis(ALL_KPIS)
    )
    kpi_order = (
        array_position(lit(list(ALL_KPIS)), col("kpi")).cast("int").alias("kpi_order")
    )
    return kpi_rows.select(*by, kpi_order, "kpi", "actual", "budget", *variance())
