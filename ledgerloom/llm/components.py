"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ledgerloom.sources.scratch import StagingTables


def connected_components(edges_df: DataFrame, staging: StagingTables) -> DataFrame:
    """Return ``node, root`` for every node in the undirected edge list ``a, b``. Connected nodes share a root.

    Each iteration draws a new pseudo-random order and maps every node to the first among itself and its neighbours.
    This removes a constant fraction of the nodes on average, regardless of graph shape, and never adds an edge.
    High-degree nodes are pre-aggregated map-side, and adaptive query execution splits their skewed join partitions.
    Each iteration is materialized in ``staging``, which must outlive the result.
    """
    mappings = []
    while True:
        canonical_df = edges_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df = staging.stage(canonical_df.filter("a < b").distinct(), "links")
        if edges_df.isEmpty():
            break
        mappings.append(_select_min_neighbours(edges_df, seed=len(mappings)))
        for endpoint in ("a", "b"):
            edges_df = (
                edges_df.join(
                    mappings[-1].withColumnRenamed("node", endpoint), endpoint
                )
                .drop(endpoint)
                .withColumnRenamed("target", endpoint)
            )

    roots_df = edges_df.toDF("node", "root")
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            roots_df.withColumnRenamed("node", "target"), "target", "left"
        )
        roots_df = joined_df.select("node", coalesce("root", "target").alias("root"))
    return roots_df


def _select_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash among itself and its neighbours.

    Hashing a single long is a permutation, so there are no ties.
    """
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("first_end"),
        least(rank_a, rank_b).alias("rank"),
    )
    return endpoints_df.groupBy("node").agg(min_by("first_end", "rank").alias("target"))
