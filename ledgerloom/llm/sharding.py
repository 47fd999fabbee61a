"""Balance shards by byte size using Karmarkar-Karp differencing, keeping identical texts in the same shard.

Groups of identical texts are hashed into buckets (the ``lot`` column), and one task balances each bucket across all
shards. Buckets are balanced independently, so on its own this would overload the shard that receives a very large
group. Large groups are therefore assigned first, using the same algorithm, and each bucket then starts from its
proportional share of the resulting shard loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from ledgerloom.llm.row_keys import number_duplicates, unique_column_name
from ledgerloom.llm.texts import to_utf8_bytes
from ledgerloom.operators.lookup import join_salted
from ledgerloom.sources.scratch import StagingTables, stage

# A group is large if it exceeds this multiple of the mean size, so at most 1 / factor of all groups can be large.
_LARGE_GROUP_FACTOR = 16


def assign_shards(
    docs_df: DataFrame,
    num_shards: int,
    row_overhead: int = 8,
    lot_groups_per_shard: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a manifest with each input row's id, ``size``, ``text_crc32``, ``group``, ``shard`` and ``slot``.

    The size is the text's UTF-8 byte length plus ``row_overhead``, and null text is treated as empty. Identical texts,
    including duplicate rows, form a group and share a shard even if they overload it. Slots number a shard's rows
    consecutively from 0, and rows with the same id and text get adjacent slots. Ties are broken by text hash. The text
    column is never shuffled, and each task holds about ``lot_groups_per_shard`` group sizes per shard.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sizes_df = docs_df.select(
        col(id_col).alias("id"),
        _content_hash(text_col),
        *_size_and_checksum_columns(text_col),
    )
    rows_df = stage(sizes_df.withColumn("size", col("size") + row_overhead), "sizes")
    with StagingTables(docs_df.sparkSession) as staging:
        groups_df = staging.stage(
            rows_df.groupBy("group").agg(F.sum("size").alias("size")), "groups"
        )
        assignments_df = _assign_groups_to_shards(
            groups_df, num_shards, num_shards * lot_groups_per_shard, staging
        )
        assignments_df = stage(assignments_df.select("group", "shard"), "placed-groups")
    manifest_df = _with_slots(
        join_salted(rows_df, assignments_df, "group", spread_by="id")
    )
    return manifest_df.select(
        col("id").alias(id_col), "size", "text_crc32", "group", "shard", "slot"
    )


def write_shards(
    docs_df: DataFrame,
    manifest_df: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the documents, with their ``slot``, to a new Parquet table partitioned by ``shard``.

    Each file holds a sorted range of slots, so multiple tasks can write one large shard. Rows with the same id and
    text are assigned slots in order of a hash of their other columns.
    """
    docs_df, key_col, row_number_col = (
        docs_df.drop("shard", "slot"),
        unique_column_name(docs_df, "key"),
        unique_column_name(docs_df, "copy"),
    )
    manifest_by_key = manifest_df.groupBy(struct(id_col, "group").alias(key_col))
    first_slots_df = manifest_by_key.agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    # Match the manifest's key type exactly so the join needs no cast and can reuse the window's shuffle.
    join_key = struct(id_col, _content_hash(text_col)).cast(
        first_slots_df.schema[key_col].dataType
    )
    joined_df = number_duplicates(
        docs_df, join_key, key_col, row_number_col, text_col
    ).join(first_slots_df, key_col)
    output_df = joined_df.withColumn(
        "slot", col("slot") + col(row_number_col) - 1
    ).drop(key_col, row_number_col)
    output_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, None, "shard")


def partition_by_largest_differencing(
    sizes: Sequence[int], initial_loads: Sequence[int]
) -> list[int]:
    """Return the shard index for each size, given that shard ``i`` already holds ``initial_loads[i]``.

    Each size starts as its own partial partition, and the initial loads form one more. The two partitions with the
    largest spread are repeatedly merged, pairing the largest subset with the smallest, until one remains. A partition
    stores only its non-empty subsets, in ascending order, as ``(sum, representative member)`` pairs.
    """
    num_shards = len(initial_loads)
    num_items = len(sizes)
    parent = list(range(num_items + num_shards))

    def make_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, int, list[tuple[int, int]]]:
        min_load = subsets[0][0] if len(subsets) == num_shards else 0
        return min_load - subsets[-1][0], subsets[-1][1], subsets

    heap = [make_heap_entry([(size, member)]) for member, size in enumerate(sizes)]
    heap.append(
        make_heap_entry(
            sorted(
                (load, num_items + shard) for shard, load in enumerate(initial_loads)
            )
        )
    )
    heapify(heap)
    while len(heap) > 1:
        first = heappop(heap)[-1]
        second = heappop(heap)[-1]
        overlap = max(len(first) + len(second) - num_shards, 0)
        subsets = first[overlap:] + second[overlap:]
        for (load, member), (other_load, other_member) in zip(
            first[:overlap], reversed(second[:overlap])
        ):
            parent[min(member, other_member)] = max(member, other_member)
            subsets.append((load + other_load, max(member, other_member)))
        heappush(heap, make_heap_entry(sorted(subsets)))
    # Parents always have higher indices, so one reverse pass resolves each member to its root, which is its shard.
    for member in reversed(range(num_items)):
        parent[member] = parent[parent[member]]
    return [root - num_items for root in parent[:num_items]]


def _content_hash(text_col: str) -> Column:
    return xxhash64(to_utf8_bytes(text_col)).alias("group")


def _size_and_checksum_columns(text_col: str) -> list[Column]:
    return [
        octet_length(to_utf8_bytes(text_col)).cast("long").alias("size"),
        crc32(to_utf8_bytes(text_col)).alias("text_crc32"),
    ]


def _assign_groups_to_shards(
    groups_df: DataFrame,
    num_shards: int,
    groups_per_bucket: int,
    staging: StagingTables,
) -> DataFrame:
    """Add a ``shard`` column to ``group, size`` rows."""
    num_groups, total_bytes = groups_df.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    num_buckets = max(ceil(num_groups / groups_per_bucket), 1)
    shard_loads = [0] * num_shards
    is_large = (
        col("size") > _LARGE_GROUP_FACTOR * total_bytes // num_groups
        if num_buckets > 1
        else lit(False)
    )
    large_assignments_df = groups_df.filter(is_large).withColumn("shard", lit(0))
    if num_buckets > 1:
        large_assignments_df = staging.stage(
            _assign_groups_to_shards(
                groups_df.filter(is_large), num_shards, groups_per_bucket, staging
            ),
            "large-groups",
        )
        for shard, load in large_assignments_df.groupBy("shard").sum("size").collect():
            shard_loads[shard] = load
    remaining_bytes = max(total_bytes - sum(shard_loads), 1)

    def balance_bucket(bucket: pa.Table) -> pa.Table:
        # Rotate the shard order per bucket so that residual imbalance does not accumulate in one shard.
        rotation = bucket["lot"][0].as_py() % num_shards
        bucket = bucket.select(["group", "size"]).sort_by("group")
        sizes = bucket["size"].to_pylist()
        bucket_bytes = sum(sizes)
        assignments = partition_by_largest_differencing(
            sizes,
            [
                load * bucket_bytes // remaining_bytes
                for load in shard_loads[rotation:] + shard_loads[:rotation]
            ],
        )
        return bucket.append_column(
            "shard",
            pa.array(
                [(shard + rotation) % num_shards for shard in assignments], pa.int32()
            ),
        )

    bucketed_df = groups_df.filter(~is_large).withColumn(
        "lot", pmod("group", lit(num_buckets))
    )
    return large_assignments_df.union(
        bucketed_df.groupBy("lot").applyInArrow(
            balance_bucket, "group long, size long, shard int"
        )
    )


def _with_slots(df: DataFrame) -> DataFrame:
    """Add ``slot`` by numbering rows within each shard's hash buckets (``run``) and adding cumulative offsets."""
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("run", pmod(xxhash64("id", "group"), lit(num_buckets)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - col("count")
    offsets_df = (
        df.groupBy("shard", "run")
        .count()
        .select("shard", "run", preceding_count.alias("offset"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("shard", "run").orderBy("id", "group")
    )
    return df.join(offsets_df, ["shard", "run"]).withColumn(
        "slot", col("offset") + bucket_row_number - 1
    )
