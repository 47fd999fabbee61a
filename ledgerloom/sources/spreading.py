"""Repartitioning that scales the partition count with input size to keep per-task memory bounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# Roughly one million ledger rows stored as Parquet.
BYTES_PER_TASK = 8 << 20

_MAX_PARTITIONS = 20_000
_UNKNOWN_SIZE = 2**63 - 1


def repartition_by_size(
    df: DataFrame, *partition_cols: Column | str, weight: int = 1
) -> DataFrame:
    """Hash-partition ``df`` by ``partition_cols``, with one partition per :data:`BYTES_PER_TASK` of source data.

    A subsequent aggregation whose grouping keys include these columns needs no further shuffle. When there are nearly
    as many groups as rows, this avoids partial aggregation over a whole input split, which fills memory without
    reducing the data. ``weight`` multiplies the partition count for rows that are more expensive to process than
    their stored size suggests.
    """
    spark = df.sparkSession
    source_bytes = _estimate_source_bytes(df)
    if source_bytes >= _UNKNOWN_SIZE:
        return df.repartition(*partition_cols)
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_PARTITIONS
    )
    num_partitions = min(weight * source_bytes // BYTES_PER_TASK + 1, max_partitions)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *partition_cols
    )


def _estimate_source_bytes(df: DataFrame) -> int:
    # Sum the leaf nodes because Spark's estimate for the full plan multiplies the sizes of joined tables.
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
