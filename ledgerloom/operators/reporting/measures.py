"""Row preparation and aggregate expressions shared by all reports.

All reports follow three rules. Duplicate rows are included, because deduplication is a bookkeeping decision. Null
amounts count as zero. A scenario with no rows in a group is null, while one that only lacks an account is zero.

Every report partially aggregates the ledger before its first shuffle, so data skew on an entity or account adds no
extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    last_day,
    lit,
    map_from_entries,
    month,
    struct,
    try_element_at,
    when,
    year,
)

from ledgerloom.functions.accounts import (
    ACTUAL,
    BUDGET,
    KPI_RANGES,
    SCENARIOS,
    account_number,
    in_kpi_range,
)
from ledgerloom.functions.expressions import alias_columns
from ledgerloom.functions.money import (
    MONEY_TYPE,
    variance_columns,
    null_to_zero,
    sum_cents,
    to_cents,
)
from ledgerloom.functions.periods import quarter_name
from ledgerloom.operators.model.dimensions import explode_months
from ledgerloom.operators.model.standard import with_normalized_scenario

ALL_KPIS = tuple(KPI_RANGES)
HEADLINE_KPIS = ("revenue", "ebitda")


def prepare_reporting_rows(
    fact: DataFrame, scenarios: Sequence[str] = SCENARIOS
) -> DataFrame:
    """Filter to dated rows of the given scenarios and derive the columns that reports group by and sum.

    Adds ``year``, ``quarter``, ``month_number``, ``month_end``, ``account_number`` and ``cents``. Spark prunes any
    that a report does not use. The input amounts may be pre-aggregated.
    """
    date_col = col("month_end_date")
    rows = with_normalized_scenario(fact).filter(
        date_col.isNotNull() & col("scenario").isin(*scenarios)
    )
    return rows.withColumns(
        {
            "year": year(date_col),
            "quarter": quarter_name(date_col),
            "month_number": month(date_col),
            "month_end": last_day(date_col),
            "account_number": account_number(col("account_code")),
            "cents": null_to_zero(
                to_cents(
                    col("amount"), is_total=dict(fact.dtypes)["amount"] != MONEY_TYPE
                )
            ),
        }
    )


def sum_amount(scenario: str | None = None, covers: Column | None = None) -> Column:
    """Sum the amounts of reporting rows, optionally limited to one scenario and to rows where ``covers`` is true."""
    cents = col("cents") if covers is None else when(covers, col("cents")).otherwise(0)
    return sum_cents(
        cents if scenario is None else when(col("scenario") == scenario, cents)
    )


def sum_kpi(kpi: str, scenario: str | None = None) -> Column:
    """Sum the amounts of reporting rows in the KPI's account range."""
    return sum_amount(scenario, in_kpi_range(col("account_number"), kpi))


def actual_and_budget_aggs() -> list[Column]:
    """Return the ``actual`` and ``budget`` aggregates over reporting rows, across all accounts."""
    return alias_columns(actual=sum_amount(ACTUAL), budget=sum_amount(BUDGET))


def kpi_scenario_aggs(
    kpis: Sequence[str], scenarios: Sequence[str] = SCENARIOS
) -> list[Column]:
    """Return one aggregate over reporting rows per KPI and scenario, aliased like ``revenue_actual``."""
    return [
        sum_kpi(kpi, scenario).alias(f"{kpi}_{scenario.lower()}")
        for kpi in kpis
        for scenario in scenarios
    ]


def variance() -> list[Column]:
    """Derive ``variance`` and ``variance_pct`` from the ``actual`` and ``budget`` columns."""
    return variance_columns(col("actual"), col("budget"), "variance")


def kpi_variance_columns(kpis: Sequence[str]) -> list[Column]:
    """Derive ``<kpi>_variance`` and ``<kpi>_variance_pct`` from the output of :func:`kpi_scenario_aggs`."""
    col_pairs = (
        variance_columns(col(f"{kpi}_actual"), col(f"{kpi}_budget"), f"{kpi}_variance")
        for kpi in kpis
    )
    return [column for pair in col_pairs for column in pair]


def unpivot_kpis(
    kpis: Sequence[str], measures: Sequence[str] = ("actual", "budget")
) -> Column:
    """Return a generator expression that unpivots ``<kpi>_<measure>`` columns to ``kpi`` and one column per measure."""
    structs = (
        struct(
            lit(kpi).alias("kpi"),
            *(col(f"{kpi}_{measure}").alias(measure) for measure in measures),
        )
        for kpi in kpis
    )
    return inline(array(*structs))


def fill_missing_months(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Zero-fill the missing months of each year in totals keyed by ``by``, ``year`` and ``month_number``."""
    measures = [
        name for name in monthly.columns if name not in (*by, "year", "month_number")
    ]
    month_entries = collect_list(
        struct("month_number", struct(*measures))
    )  # At most 12 per group and year
    yearly = monthly.groupBy(*by, "year").agg(
        map_from_entries(month_entries).alias("months")
    )
    month_values = try_element_at("months", "month_number")
    filled_cols = (
        null_to_zero(month_values[measure]).alias(measure) for measure in measures
    )
    return explode_months(yearly).select(*by, "year", "month_number", *filled_cols)


def union_and_sum(
    dfs: Sequence[DataFrame], key_cols: Sequence[str], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Union aggregated DataFrames and sum every non-key column, grouped by ``key_cols``.

    Unlike full outer joins, this matches null keys and needs only one shuffle. If a window partitioned by a subset of
    the key follows, pass that subset as ``spread_by`` so the window can reuse the partitioning.
    """
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    if spread_by:
        unioned = unioned.repartition(*spread_by)
    return unioned.groupBy(*key_cols).agg(*sum_non_key_columns(unioned, key_cols))


def sum_non_key_columns(totals: DataFrame, key_cols: Sequence[str]) -> list[Column]:
    """Return a sum aggregate for each column not in ``key_cols``, preserving its name and data type."""
    measure_fields = (field for field in totals.schema if field.name not in key_cols)
    return [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in measure_fields
    ]
