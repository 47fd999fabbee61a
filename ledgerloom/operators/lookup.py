"""Skew-tolerant joins of unaggregated rows to a table that grows with the data, where one key may hold most rows.

Both joins salt the join key with a hash of other columns. Salting is lazy and deterministic, so predicate pushdown
still works and retried tasks assign the same salts. Rows that are equal in all those columns share a salt bucket,
which adaptive query execution splits if needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_MIN_SALT_BUCKETS = 16


def look_up(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a much smaller table, equivalent to a left, inner, semi or anti ``rows.join(dimension, key, how)``.

    The dimension is broadcast if it is within the session's threshold. Otherwise it is replicated to every salt bucket,
    with the bucket count chosen to keep the replicas at about a quarter of the size of ``rows``.
    """
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), key, how)
    num_buckets = min(
        max(
            _estimate_size_bytes(rows) // (4 * _estimate_size_bytes(dimension) + 1),
            _MIN_SALT_BUCKETS,
        ),
        _get_shuffle_partitions(rows),
    )
    salted = rows.withColumn("_lane", pmod(F.hash(*spread_by), lit(num_buckets)))
    replicated = dimension.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return salted.join(replicated, [key, "_lane"], how).drop("_lane")


def join_salted(
    rows: DataFrame, per_key: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left ``rows.join(per_key, key, how)`` when ``per_key`` is too large to replicate in full.

    Only hot keys, those with more than one shuffle partition's share of ``rows``, are split across salt buckets.
    There are always fewer hot keys than partitions, so they are broadcast.
    """
    partitions_per_key = (
        col("count") / rows.groupBy().count().scalar() * _get_shuffle_partitions(rows)
    )
    key_counts = rows.groupBy(col(key).alias("_hot_key")).count()
    hot_keys = broadcast(
        key_counts.select("_hot_key", ceil(partitions_per_key).alias("_lanes")).filter(
            "_lanes > 1"
        )
    )
    is_hot_key = col(key).eqNullSafe(col("_hot_key"))
    num_buckets = coalesce("_lanes", lit(1))
    salted = rows.join(hot_keys, is_hot_key, "left").withColumn(
        "_lane", pmod(xxhash64(spread_by), num_buckets)
    )
    replicated = per_key.join(hot_keys, is_hot_key, "left").withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [key, "_lane"], how).drop(
        "_hot_key", "_lanes", "_lane"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
