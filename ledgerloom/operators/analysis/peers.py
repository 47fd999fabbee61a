"""Cluster entities into peer groups by cost structure, using k-means with deterministic initialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, struct, transform, var_pop

from ledgerloom.functions.accounts import ACTUAL
from ledgerloom.functions.expressions import typed_literal, alias_columns
from ledgerloom.functions.money import safe_ratio
from ledgerloom.operators.ordering import with_global_row_number
from ledgerloom.operators.reporting.measures import sum_kpi, prepare_reporting_rows
from ledgerloom.sources.scratch import stage

COST_SHARE_COLUMNS = ("cogs_share", "opex_share")


def cost_shares(fact: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute COGS and OPEX as shares of all-time Actual revenue for known entities with positive revenue."""
    kpi_sums = (sum_kpi(kpi).alias(kpi) for kpi in ("revenue", "cogs", "opex"))
    totals = prepare_reporting_rows(fact, [ACTUAL]).groupBy("entity").agg(*kpi_sums)
    revenue = col("revenue")
    shares = alias_columns(
        cogs_share=safe_ratio(-col("cogs"), revenue),
        opex_share=safe_ratio(-col("opex"), revenue),
    )
    return (
        totals.filter(revenue > 0)
        .join(entities.select("entity"), "entity")
        .select("entity", *shares)
    )


def assign_peer_groups(
    shares: DataFrame, num_groups: int = 4, min_improvement: float = 0.01
) -> DataFrame:
    """Add ``peer_group``, the index of the nearest of up to ``num_groups`` centroids.

    Centroids are initialized from equal-sized buckets ordered by ``cogs_share``, so no random seed is needed. A k-means
    iteration never increases inertia, so the result is never worse than that initial split. Each iteration collects
    only the centroids to the driver. The loop stops once the relative drop in inertia is at most ``min_improvement``.
    """
    points = stage(shares, "cost-shares")
    centroids, inertia = _compute_centroids_and_inertia(
        _assign_ntiles(points, num_groups)
    )
    while True:
        previous_inertia = inertia
        centroids, inertia = _compute_centroids_and_inertia(
            points.withColumn("peer_group", _nearest_centroid(centroids))
        )
        if inertia >= previous_inertia * (1 - max(min_improvement, 0)):
            break
    return points.withColumn("peer_group", _nearest_centroid(centroids))


def summarize_peer_groups(assignments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each peer group's centroid and size. Shares are summed as decimals to be independent of row order."""
    centroid_cols = (
        safe_ratio(F.sum(col(share).cast("decimal(38,12)")), count("*")).alias(share)
        for share in COST_SHARE_COLUMNS
    )
    return assignments.groupBy("peer_group").agg(
        *centroid_cols, count("*").alias("entities"), *extra_aggs
    )


def _compute_centroids_and_inertia(assignments: DataFrame) -> tuple[list[Row], float]:
    """Return the centroids sorted by group, and the inertia (within-cluster sum of squared distances)."""
    group_inertia = count("*") * sum(var_pop(share) for share in COST_SHARE_COLUMNS)
    centroids = sorted(
        summarize_peer_groups(assignments, group_inertia.alias("scatter")).collect()
    )
    return centroids, sum(centroid.scatter for centroid in centroids)


def _assign_ntiles(points: DataFrame, num_groups: int) -> DataFrame:
    """Assign buckets like ``ntile``, with the larger buckets first, but without a single-partition sort."""
    bucket_size, remainder = divmod(points.count(), num_groups)
    offsets = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(num_groups)
    ]
    ranked = with_global_row_number(points, "position", ["cogs_share", "entity"])
    return ranked.withColumn(
        "peer_group",
        sum((col("position") > offset).cast("int") for offset in offsets) - 1,
    )


def _nearest_centroid(centroids: Sequence[Row]) -> Column:
    vectors = typed_literal(
        [[centroid[share] for share in COST_SHARE_COLUMNS] for centroid in centroids],
        "array<array<double>>",
    )

    def squared_distance(vector: Column) -> Column:
        return sum(
            (col(share) - vector[axis]) ** 2
            for axis, share in enumerate(COST_SHARE_COLUMNS)
        )

    candidates = transform(
        vectors,
        lambda vector, group: struct(
            *alias_columns(distance=squared_distance(vector), group=group)
        ),
    )
    return array_min(candidates)["group"]
