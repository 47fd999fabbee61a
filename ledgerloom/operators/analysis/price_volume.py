"""Price-volume analysis of revenue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from ledgerloom.functions.money import difference, divide_to_cents
from ledgerloom.operators.posting.rollups import SALES_KEY, total_sales
from ledgerloom.operators.reporting.over_time import with_prior_year


def decompose_revenue_change(sales: DataFrame) -> DataFrame:
    """Split the year-over-year revenue change into volume and price effects, per entity and product sold in both years.

    The volume effect is the change in units at the prior year's price. The price effect is the remainder, so the two
    sum to the total change.
    """
    group_cols = ["entity", "product"]
    yearly = (
        sales.dropna(subset=[*SALES_KEY, "units"])
        .groupBy(*group_cols, year("month_end_date").alias("year"))
        .agg(F.sum("units").alias("units"), total_sales().alias("revenue"))
    )
    units, units_py, revenue, revenue_py = map(
        col, ("units", "units_py", "revenue", "revenue_py")
    )
    scaled_units_py = (units_py * 100).cast("decimal(28,0)")
    return (
        with_prior_year(
            yearly, group_cols, {"units": "units_py", "revenue": "revenue_py"}
        )
        .filter((units > 0) & (units_py > 0))
        .select(*group_cols, "year", units, units_py, revenue, revenue_py)
        .withColumn(
            "volume_effect",
            divide_to_cents((units - units_py) * revenue_py * 100, scaled_units_py),
        )
        .withColumn(
            "price_effect", difference(revenue - revenue_py, col("volume_effect"))
        )
    )
