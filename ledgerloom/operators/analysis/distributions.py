"""Distribution profiling and outlier detection for amounts and budget variances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    percentile_approx,
    size,
    struct,
    transform,
    when,
    xxhash64,
    year,
)

from ledgerloom.functions.accounts import ACTUAL
from ledgerloom.functions.expressions import array_median, alias_columns
from ledgerloom.functions.money import from_cents, safe_ratio, to_cents
from ledgerloom.operators.model.quality import row_count_aggregates
from ledgerloom.operators.model.standard import standardize
from ledgerloom.operators.reporting.kpis import compare_scenarios
from ledgerloom.operators.reporting.measures import prepare_reporting_rows, sum_amount
from ledgerloom.sources.spreading import repartition_by_size

# These sketch sizes give a standard error of 0.6% for distinct counts and a rank error of about 0.1% for quantiles.
_HLL_PRECISION_BITS = 15
_AMOUNT_SKETCH_SIZE = 4096
_QUANTILE_ACCURACY = 2000


def profile_ledger(fact: DataFrame) -> DataFrame:
    """Compute exact row counts, approximate distinct counts and approximate amount quantiles per year and scenario.

    Each task emits fixed-size sketches, so the ledger is scanned once and no raw rows are shuffled.
    """
    # Sketch integer cents so that each quantile is an exact booked amount, even beyond double precision.
    cents_sketch = kll_sketch_agg_bigint(to_cents(col("amount")), _AMOUNT_SKETCH_SIZE)
    probabilities = {"amount_p01": 0.01, "amount_p50": 0.5, "amount_p99": 0.99}
    quantiles = when(
        count("amount") > 0,
        kll_sketch_get_quantile_bigint(cents_sketch, lit(list(probabilities.values()))),
    )
    distinct_counts = alias_columns(
        entities=_approx_distinct_count("entity"),
        accounts=_approx_distinct_count("account_code"),
        amounts=_approx_distinct_count("amount"),
    )
    return (
        standardize(fact, keep=["entity"])
        .groupBy("year", "scenario")
        .agg(*row_count_aggregates(), *distinct_counts, quantiles.alias("quantiles"))
        .withColumns(
            {
                name: from_cents(get("quantiles", index))
                for index, name in enumerate(probabilities)
            }
        )
        .drop("quantiles")
    )


def budget_variance_percentiles(fact: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the entities' monthly budget variance per year and account."""
    month_end_date = col("month_end_date")
    valid_rows = repartition_by_size(
        fact.dropna(subset=["entity", "account_code"]),
        "entity",
        year(month_end_date),
        month(month_end_date),
    )
    variances = compare_scenarios(
        valid_rows, ["year", "account_code", "entity", "month_number"]
    )
    return (
        variances.dropna(subset="variance_pct")
        .groupBy("year", "account_code")
        .agg(
            count("*").alias("observations"),
            *_approx_quantiles("variance_pct", p05=0.05, p50=0.5, p95=0.95),
        )
    )


def find_outliers(
    fact: DataFrame, min_months: int = 12, threshold: int = 10
) -> DataFrame:
    """Return monthly Actual amounts more than ``threshold`` median absolute deviations (MAD) from their series' median.

    A series is one entity and account. It has one value per month, so the exact median and MAD are cheap to compute,
    and unlike the mean they are robust to the outliers being detected.
    """
    series_key = ["entity", "account_code"]
    actuals = prepare_reporting_rows(
        fact.dropna(subset=[*series_key, "amount"]), [ACTUAL]
    )
    monthly = actuals.groupBy(*series_key, "month_end").agg(
        sum_amount().alias("amount")
    )
    series = monthly.groupBy(*series_key).agg(
        collect_list(struct("month_end", "amount")).alias("months")
    )
    median, mad = col("median"), col("mad")
    abs_deviations = transform("months.amount", lambda amount: F.abs(amount - median))
    deviation = col("amount") - median
    return (
        series.filter(size("months") >= min_months)
        .withColumn("median", array_median(col("months.amount")))
        .withColumn("mad", array_median(abs_deviations))
        .select(*series_key, median, mad, inline("months"))
        .filter(when(mad > 0, F.abs(deviation) > mad * threshold))
        .select(
            *series_key,
            "month_end",
            "amount",
            median.cast("double"),
            mad.cast("double"),
            safe_ratio(deviation, mad).alias("score"),
        )
    )


def _approx_distinct_count(column: str) -> Column:
    value_hash = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(value_hash, _HLL_PRECISION_BITS))


def _approx_quantiles(column: str, **probabilities: float) -> list[Column]:
    estimates = percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
