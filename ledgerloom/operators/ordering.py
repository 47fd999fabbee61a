"""Distributed window functions for groups that are too large for one task.

A window sorts each group in a single task. These helpers range-partition the rows into buckets of similar size, sort
each bucket independently, and combine the results using a one-row summary per bucket. The ordering must have no ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from ledgerloom.functions.expressions import typed_literal
from ledgerloom.sources.scratch import stage


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``output_col`` with a global, 1-based row number in the given order."""
    bucketed_df = _with_range_bucket(df, order_by)
    bucket_sizes = dict(bucketed_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (bucket_sizes.get(n, 0) for n in range(max(bucket_sizes, default=0))),
            initial=0,
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return bucketed_df.withColumn(
        output_col,
        typed_literal(offsets, "array<bigint>")[col("_range")] + local_row_number,
    ).drop("_range")


def with_lag(
    df: DataFrame,
    output_col: str,
    value_col: str,
    by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col`` within each ``by`` group. Inputs must not be null."""
    bucketed_df = _with_range_bucket(df, [*by, *order_by])
    last_values_df = bucketed_df.groupBy(*by, "_range").agg(
        max_by(value_col, struct(*order_by)).alias("_last")
    )
    cross_bucket_window = Window.partitionBy(*by).orderBy("_range")
    boundary_values_df = last_values_df.select(
        *by, "_range", lag("_last").over(cross_bucket_window).alias("_carried")
    )
    bucket_window = Window.partitionBy(*by, "_range").orderBy(*order_by)
    previous_value = coalesce(lag(value_col).over(bucket_window), "_carried")
    return bucketed_df.join(boundary_values_df, [*by, "_range"], "left").select(
        *df.columns, previous_value.alias(output_col)
    )


def _with_range_bucket(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a ``_range`` bucket ID, non-decreasing in sort order, with at most one value per shuffle partition."""
    # Range boundaries are sampled. Materialize the result so that all downstream reads see the same buckets.
    return stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
