"""Time-based KPI reports: year-over-year comparisons, running totals and full-year projections.

The prior year is always last year's Actual for the same calendar period. It is matched by date rather than by row
offset, so missing months cannot misalign it. Windows run over aggregated data, at most one row per month and group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    when,
)

from ledgerloom.functions.accounts import (
    ACTUAL,
    BUDGET,
    FORECAST,
    KPI_GROUPS,
    in_kpi_range,
)
from ledgerloom.functions.expressions import first_match, alias_columns
from ledgerloom.functions.money import (
    MONEY_TOTAL_TYPE,
    variance_columns,
    difference,
    null_to_zero,
    safe_ratio,
)
from ledgerloom.functions.periods import month_end
from ledgerloom.operators.model.dimensions import (
    explode_months,
    explode_years,
    distinct_years,
)
from ledgerloom.operators.reporting.kpis import aggregate_kpis
from ledgerloom.operators.reporting.measures import (
    ALL_KPIS,
    HEADLINE_KPIS,
    fill_missing_months,
    sum_kpi,
    prepare_reporting_rows,
    unpivot_kpis,
    union_and_sum,
    sum_amount,
    variance,
)


def with_prior_year(
    totals: DataFrame, by: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Add prior-year values to totals that have one row per ``by`` and ``year``.

    ``columns`` maps each source column to the name of its prior-year column.
    """
    window = Window.partitionBy(*by).orderBy("year")
    has_prior = lag("year").over(window) == col("year") - 1
    return totals.withColumns(
        {
            name: when(has_prior, lag(column).over(window))
            for column, name in columns.items()
        }
    )


def pair_with_prior_year(fact: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Return monthly Actual KPIs with their prior-year (``_py``) values.

    A month is included if either year has rows for it, limited to the years present in ``fact``.
    """
    actuals = prepare_reporting_rows(fact, [ACTUAL]).groupBy(
        *by, "year", "month_number"
    )
    monthly = actuals.agg(*(sum_kpi(kpi).alias(kpi) for kpi in ALL_KPIS))
    shifted = (
        monthly.withColumn("years_back", explode(lit([0, 1])))
        .withColumn("year", col("year") + col("years_back"))
        .join(distinct_years(fact), "year", "left_semi")
    )
    pivot_aggs = (
        F.max(when(col("years_back") == years_back, col(kpi))).alias(name)
        for kpi in ALL_KPIS
        for years_back, name in enumerate([kpi, f"{kpi}_py"])
    )
    return shifted.groupBy(*by, _month_end()).agg(*pivot_aggs)


def compute_quarterly_growth(
    fact: DataFrame, by: Sequence[str] = ("entity",)
) -> DataFrame:
    """Compare each quarter's Actual revenue and EBITDA with the same quarter of the prior year."""
    actuals = prepare_reporting_rows(fact, [ACTUAL]).groupBy(*by, "year", "quarter")
    quarterly = actuals.agg(*(sum_kpi(kpi).alias(kpi) for kpi in HEADLINE_KPIS))
    paired = with_prior_year(
        quarterly, [*by, "quarter"], {kpi: f"{kpi}_py" for kpi in HEADLINE_KPIS}
    )
    measures = []
    for kpi in HEADLINE_KPIS:
        measures += [
            kpi,
            f"{kpi}_py",
            *variance_columns(col(kpi), col(f"{kpi}_py"), f"{kpi}_yoy"),
        ]
    return paired.select(*by, "year", "quarter", *measures)


def compute_yearly_margins(
    fact: DataFrame, by: Sequence[str] = ("entity", "product")
) -> DataFrame:
    """Compute gross margin (a ratio of sums) for Actual, Budget and prior year, with variances in percentage points."""

    def margin(scenario: str) -> Column:
        return safe_ratio(
            sum_kpi("gross_profit", scenario), sum_kpi("revenue", scenario)
        )

    gross_profit_rows = prepare_reporting_rows(fact).filter(
        in_kpi_range(col("account_number"), "gross_profit")
    )
    margins = gross_profit_rows.groupBy(*by, "year").agg(
        *alias_columns(margin_actual=margin(ACTUAL), margin_budget=margin(BUDGET))
    )
    paired = with_prior_year(margins, by, {"margin_actual": "margin_py"})
    return paired.withColumns(margin_gap_columns())


def margin_gap_columns() -> dict[str, Column]:
    """Return ``margin_actual`` minus each of ``margin_budget`` and ``margin_py``, in percentage points."""
    baselines = {"variance_pp": "margin_budget", "yoy_pp": "margin_py"}
    return {
        name: 100 * (col("margin_actual") - col(baseline))
        for name, baseline in baselines.items()
    }


def compute_running_kpis(fact: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Compute year-to-date revenue and EBITDA versus budget, and Actual for the last twelve calendar months (LTM)."""
    monthly = aggregate_kpis(fact, [*by, "year", "month_number"], HEADLINE_KPIS)
    # Repartition by group once so that gap filling and both windows share a single shuffle.
    filled = fill_missing_months(monthly.repartition(*by) if by else monthly, by)
    ytd_window = (
        Window.partitionBy(*by, "year")
        .orderBy("month_number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ltm_window = (
        Window.partitionBy(*by)
        .orderBy(col("year") * 12 + col("month_number"))
        .rangeBetween(-11, 0)
    )
    running_totals = {}
    for kpi in HEADLINE_KPIS:
        running_totals[f"{kpi}_actual_ytd"] = (
            F.sum(f"{kpi}_actual").over(ytd_window).cast(MONEY_TOTAL_TYPE)
        )
        running_totals[f"{kpi}_budget_ytd"] = (
            F.sum(f"{kpi}_budget").over(ytd_window).cast(MONEY_TOTAL_TYPE)
        )
        running_totals[f"{kpi}_actual_ltm"] = (
            F.sum(f"{kpi}_actual").over(ltm_window).cast(MONEY_TOTAL_TYPE)
        )
    unpivot_expr = unpivot_kpis(
        HEADLINE_KPIS, ("actual_ytd", "budget_ytd", "actual_ltm")
    )
    kpi_rows = filled.withColumns(running_totals).select(
        *by, _month_end(), unpivot_expr
    )
    variance_ytd = difference(col("actual_ytd"), col("budget_ytd")).alias(
        "variance_ytd"
    )
    return kpi_rows.select(
        *by, "month_end", "kpi", "actual_ytd", "budget_ytd", variance_ytd, "actual_ltm"
    )


def project_full_year(
    fact: DataFrame, closed_through: date, by: Sequence[str] = ("entity",)
) -> DataFrame:
    """Project revenue and EBITDA for the year of ``closed_through`` and compare them with the full-year budget.

    Months ending on or before that date use Actual. In open months, revenue, COGS and OPEX each use their Forecast,
    falling back to Budget. ``forecast_months`` counts the open months in which any Forecast contributes to the KPI.
    """
    is_closed = col("month_end") <= closed_through
    forecast = col("forecast")
    budget = col("budget")
    in_year = col("month_end_date").between(
        date(closed_through.year, 1, 1), date(closed_through.year, 12, 31)
    )
    scenarios = (ACTUAL, BUDGET, FORECAST)
    account_group = first_match(
        (in_kpi_range(col("account_number"), kpi), kpi) for kpi in KPI_GROUPS
    )
    in_kpi = col("account_group") == when(
        col("kpi") == "ebitda", col("account_group")
    ).otherwise(col("kpi"))
    forecast_month = when(in_kpi & ~is_closed & forecast.isNotNull(), col("month_end"))

    def sum_in_kpi(amount: Column) -> Column:
        return null_to_zero(F.sum(when(in_kpi, amount))).cast(MONEY_TOTAL_TYPE)

    return (
        prepare_reporting_rows(fact.filter(in_year), scenarios)
        .filter(col("amount").isNotNull() | (col("scenario") != FORECAST))
        .groupBy(*by, "month_end", account_group.alias("account_group"))
        .agg(*(sum_amount(scenario).alias(scenario.lower()) for scenario in scenarios))
        .withColumn("kpi", explode(lit(list(HEADLINE_KPIS))))
        .groupBy(*by, "kpi")
        .agg(
            sum_in_kpi(when(is_closed, col("actual"))).alias("booked"),
            sum_in_kpi(when(~is_closed, coalesce(forecast, budget))).alias("to_come"),
            count_distinct(forecast_month).alias("forecast_months"),
            when(count(budget) > 0, sum_in_kpi(budget)).alias("budget"),
        )
        .withColumn("outlook", (col("booked") + col("to_come")).cast(MONEY_TOTAL_TYPE))
        .select("*", *variance_columns(col("outlook"), budget, "variance"))
    )


def build_month_spine(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group, ``year`` and ``month_number``, covering every year present anywhere in ``rows``."""
    spine = explode_months(
        explode_years(rows.select(*by).distinct(), distinct_years(rows))
    )
    return spine.select(*by, "year", "month_number")


def build_monthly_measures(
    fact: DataFrame, by: Sequence[str], *count_dfs: DataFrame
) -> DataFrame:
    """Compare every KPI with budget and prior year, for each group and each month of the reported years.

    ``count_dfs`` supply additional count columns per group, ``year`` and ``month_number``. Missing counts default to 0.
    """
    key_cols = [*by, "year", "month_number"]
    count_cols = [
        name for df in count_dfs for name in df.columns if name not in key_cols
    ]
    monthly = union_and_sum(
        [
            aggregate_kpis(fact, key_cols),
            build_month_spine(prepare_reporting_rows(fact), by),
            *count_dfs,
        ],
        key_cols,
    )
    kpi_rows = monthly.select(*key_cols, *count_cols, unpivot_kpis(ALL_KPIS))
    return with_prior_year(
        kpi_rows, [*by, "month_number", "kpi"], {"actual": "prior_year"}
    ).select(
        *by,
        _month_end(),
        "kpi",
        "actual",
        "budget",
        "prior_year",
        *variance(),
        *variance_columns(col("actual"), col("prior_year"), "yoy"),
        *(null_to_zero(col(name)).alias(name) for name in count_cols),
    )


def _month_end() -> Column:
    return month_end(col("year"), col("month_number")).alias("month_end")
