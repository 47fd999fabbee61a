"""Roll up totals over the entity ownership hierarchy.

The full transitive closure would grow quadratically with the length of an ownership chain. Instead, pointer doubling
finds each entity's ancestors at distances 1, 2, 4, 8, ..., and totals are propagated once per distance. The number of
iterations is logarithmic in the longest chain, and each is linear in the number of entities.

Entities that own each other form a cycle, identified by the ``ring`` column. Each member of a cycle owns the whole
cycle and all of its descendants.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    when,
)

from ledgerloom.functions.money import MONEY_TOTAL_TYPE, null_to_zero
from ledgerloom.operators.lookup import join_salted
from ledgerloom.operators.model.quality import validate_unique_dimension_keys
from ledgerloom.operators.reporting.measures import (
    HEADLINE_KPIS,
    sum_kpi,
    prepare_reporting_rows,
    sum_non_key_columns,
)
from ledgerloom.sources.scratch import stage


@dataclass(frozen=True)
class OwnershipHierarchy:
    """The resolved ownership hierarchy of all entities.

    ``links`` has an ``owners`` array per ``entity_key``, where element n is the ancestor at distance 2**n, for n from
    0 to ``levels``. The last element is null unless the chain ends in a cycle, in which case ``ring`` holds the
    cycle's minimum key.
    """

    links: DataFrame
    levels: int


def resolve_ownership(entities: DataFrame) -> OwnershipHierarchy:
    """Resolve ancestors by pointer doubling until every chain has reached its root or traversed its whole cycle."""
    validate_unique_dimension_keys({"entity_key": entities})
    links = entities.select(
        "entity_key",
        array("parent_key").alias("owners"),
        col("parent_key").alias("least"),
    )
    levels = 0
    while True:
        ancestor_links = links.select(
            col("entity_key").alias("via"),
            col("owners")[levels].alias("owner_ahead"),
            col("least").alias("least_ahead"),
        )
        frontier = links.withColumn("via", col("owners")[levels])
        next_links = join_salted(
            frontier, ancestor_links, "via", spread_by="entity_key", how="left"
        ).select(
            "entity_key",
            array_append("owners", col("owner_ahead")).alias("owners"),
            least("least", "least_ahead").alias("least"),
            when(col("owner_ahead").isNotNull(), col("least_ahead")).alias("ring"),
        )
        links = stage(next_links, "ownership")
        levels = levels + 1
        # Only a cycle's minimum key can be the minimum of its own ancestors. Once those keys are the only values
        # in ``ring``, every unterminated chain has reached a cycle and the loop has converged.
        candidate_cycle_count, confirmed_cycle_count = links.agg(
            count_distinct("ring"), count_if(col("least") == col("entity_key"))
        ).first()
        if candidate_cycle_count == confirmed_cycle_count:
            return OwnershipHierarchy(links, levels)


def roll_up_hierarchy(
    values: DataFrame, ownership: OwnershipHierarchy, by: Sequence[str]
) -> DataFrame:
    """Sum the non-key columns of ``values`` over each entity and its descendants, per ``entity_key`` and ``by``."""
    links, levels = ownership.links, ownership.levels
    sum_aggs = sum_non_key_columns(values, ["entity_key", *by])
    cycle_members = (
        links.dropna(subset="ring")
        .select(col("owners")[levels].alias("entity_key"), "ring")
        .distinct()
    )

    # After level n, each entity's total includes all descendants at a distance of less than 2**(n + 1).
    totals = values
    for level in range(levels):
        self_and_ancestor = explode(array("entity_key", col("owners")[level]))
        propagated = totals.join(links, "entity_key", "left").withColumn(
            "entity_key", self_and_ancestor
        )
        totals = (
            propagated.dropna(subset="entity_key")
            .groupBy("entity_key", *by)
            .agg(*sum_aggs)
        )

    cycle_totals = (
        values.join(links.dropna(subset="ring"), "entity_key")
        .groupBy("ring", *by)
        .agg(*sum_aggs)
    )
    cycle_member_totals = join_salted(
        cycle_members, cycle_totals, "ring", spread_by="entity_key"
    ).drop("ring")
    return totals.join(cycle_members, "entity_key", "left_anti").unionByName(
        cycle_member_totals
    )


def consolidate_groups(fact: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each entity's consolidated yearly revenue and EBITDA, group member count and standalone EBITDA.

    Each member is counted once and fully consolidated, with no intercompany eliminations.
    """
    period_cols = ["year", "scenario"]
    entity_keys = entities.select("entity", "entity_key")
    yearly = (
        prepare_reporting_rows(fact)
        .groupBy("entity", *period_cols)
        .agg(*(sum_kpi(kpi).alias(kpi) for kpi in HEADLINE_KPIS))
    )
    standalone = stage(
        yearly.join(entity_keys, "entity").drop("entity"), "entity-totals"
    )
    # Add one row per entity with a null period, so members are counted in the same rollup as the amounts.
    membership = entity_keys.select(
        "entity_key", lit(1).cast("bigint").alias("members")
    )
    consolidated = roll_up_hierarchy(
        standalone.unionByName(membership, allowMissingColumns=True),
        resolve_ownership(entities),
        period_cols,
    )
    standalone_ebitda = standalone.select(
        "entity_key", *period_cols, col("ebitda").alias("own_ebitda")
    )
    return (
        consolidated.withColumn(
            "members", F.max("members").over(Window.partitionBy("entity_key"))
        )
        .dropna(subset="year")
        .join(standalone_ebitda, ["entity_key", *period_cols], "left")
        .join(entity_keys, "entity_key")
        .withColumn(
            "own_ebitda", null_to_zero(col("own_ebitda")).cast(MONEY_TOTAL_TYPE)
        )
        .select("entity", *period_cols, "members", *HEADLINE_KPIS, "own_ebitda")
    )
