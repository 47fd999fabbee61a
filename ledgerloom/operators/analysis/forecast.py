"""Forecast next year's monthly revenue from the trend and seasonality of past sales, as a budget proposal.

Each series' log revenue is modelled as level + growth * time + monthly seasonality. All three are estimated with
medians, making them robust to missing and duplicate loads. An entity's products tend to grow and peak together, so
each series' growth and seasonality are shrunk halfway toward the entity mean. A series has one value per month and is
fitted within a single row using array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    map_entries,
    map_filter,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    zip_with,
)

from ledgerloom.functions.expressions import array_median, evaluate_once, alias_columns
from ledgerloom.functions.money import null_to_zero, safe_ratio
from ledgerloom.functions.periods import month_end, month_numbers
from ledgerloom.operators.posting.rollups import SALES_KEY, total_sales

_SERIES_KEY = ["entity", "product"]

# Half-life of the exponential decay applied to each month's weight when estimating the level.
_HALF_LIFE_MONTHS = 12


def forecast_revenue(sales: DataFrame, year: int, min_months: int = 24) -> DataFrame:
    """Forecast revenue for the twelve months of ``year`` for each series with enough history.

    A series needs at least ``min_months`` months before ``year``, including one in the prior year. The model is fitted
    only on months before ``year``. ``actual`` and ``prior_year`` are included with each forecast for comparison.
    """
    # The time index is the month offset from January of the forecast year, so it is negative for history.
    month_end_date = col("month_end_date")
    time_index = (
        (F.year(month_end_date) - year) * 12 + F.month(month_end_date) - 1
    ).alias("time")
    monthly = (
        sales.dropna(subset=SALES_KEY)
        .groupBy(*_SERIES_KEY, time_index)
        .agg(total_sales().alias("revenue"))
    )
    revenue_by_time = map_from_entries(
        sort_array(collect_list(struct("time", "revenue")))
    )
    series = monthly.groupBy(*_SERIES_KEY).agg(
        revenue_by_time.alias("revenue"),
        count_if(col("time") < 0).alias("past_months"),
        bool_or(col("time").between(-12, -1)).alias("is_active"),
    )
    fits = _shrink_to_entity_estimates(
        _fit_trend_and_seasonality(
            series.filter((col("past_months") >= min_months) & col("is_active"))
        )
    )
    month = col("month_number")
    fits_with_level = fits.withColumn("level", _weighted_median_level())
    return fits_with_level.withColumn("month_number", explode(month_numbers())).select(
        *_SERIES_KEY,
        month_end(lit(year), month).alias("month_end"),
        null_to_zero(exp(col("level") + _trend_and_season(month - 1))).alias(
            "forecast"
        ),
        try_element_at("revenue", month - 1).alias("actual"),
        try_element_at("revenue", month - 13).alias("prior_year"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of a seasonal naive baseline, over months that have both."""
    model_error = F.sum(F.abs(col("forecast") - col("actual")))
    baseline_error = F.sum(F.abs(col("prior_year") - col("actual"))).cast("double")
    metrics = alias_columns(
        months=count("*"),
        model_error=model_error,
        baseline_error=baseline_error,
        error_ratio=safe_ratio(model_error, baseline_error),
    )
    return forecasts.dropna(subset=["actual", "prior_year"]).agg(*metrics)


def _fit_trend_and_seasonality(series: DataFrame) -> DataFrame:
    """Add ``history`` (log revenue by time), monthly ``growth`` and the twelve ``season`` offsets."""
    positive_history = map_filter(
        "revenue", lambda time, revenue: (time < 0) & (revenue > 0)
    )
    points = map_entries("history")
    yoy_changes = transform(
        points,
        lambda point: point["value"] - try_element_at("history", point["key"] - 12),
    )

    def detrended_median(month: Column) -> Column:
        month_points = F.filter(
            points, lambda point: pmod(point["key"], lit(12)) == month - 1
        )
        return array_median(
            transform(
                month_points,
                lambda point: point["value"] - col("growth") * point["key"],
            )
        )

    def subtract_median(levels: Column) -> Column:
        median_expr = array_median(F.filter(levels, isnotnull))
        return evaluate_once(
            median_expr, lambda median: transform(levels, lambda level: level - median)
        )

    return (
        series.withColumn(
            "history",
            transform_values(positive_history, lambda _, revenue: log(revenue)),
        )
        .withColumn(
            "growth", null_to_zero(array_median(F.filter(yoy_changes, isnotnull))) / 12
        )
        .withColumn(
            "season",
            evaluate_once(
                transform(month_numbers(), detrended_median), subtract_median
            ),
        )
    )


def _shrink_to_entity_estimates(fits: DataFrame) -> DataFrame:
    def deterministic_mean(value: Column) -> Column:
        # Decimal addition is order-independent, which keeps reruns deterministic.
        return avg(value.cast("decimal(18,10)")).cast("double")

    def shrink(series_value: Column, entity_value: Column) -> Column:
        return coalesce((series_value + entity_value) / 2, entity_value, lit(0.0))

    entity_means = fits.groupBy("entity").agg(
        deterministic_mean(col("growth")).alias("entity_growth"),
        array(*(deterministic_mean(col("season")[index]) for index in range(12))).alias(
            "entity_season"
        ),
    )
    return fits.join(entity_means, "entity", "left").withColumns(
        {
            "growth": shrink(col("growth"), col("entity_growth")),
            "season": zip_with("season", "entity_season", shrink),
        }
    )


def _trend_and_season(time_index: Column) -> Column:
    return col("growth") * time_index + col("season")[pmod(time_index, lit(12))]


def _weighted_median_level() -> Column:
    """Return the weighted median of the levels implied by each month, found by minimizing weighted absolute error."""

    def to_weighted_level(point: Column) -> Column:
        weight = F.pow(2, point["key"] / _HALF_LIFE_MONTHS)
        return struct(
            *alias_columns(
                level=point["value"] - _trend_and_season(point["key"]), weight=weight
            )
        )

    def weighted_median(weighted_levels: Column) -> Column:
        def weighted_error(level: Column) -> Column:
            return aggregate(
                weighted_levels,
                lit(0.0),
                lambda acc, x: acc + x["weight"] * F.abs(x["level"] - level),
            )

        candidates = transform(
            weighted_levels["level"],
            lambda level: struct(
                *alias_columns(error=weighted_error(level), level=level)
            ),
        )
        return array_min(candidates)["level"]

    return evaluate_once(
        transform(map_entries("history"), to_weighted_level), weighted_median
    )
