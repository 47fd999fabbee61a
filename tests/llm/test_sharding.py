import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.sharding import (
    assign_shards,
    partition_by_largest_differencing,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows


def compute_shard_sizes(sizes, assignments, num_shards) -> list[int]:
    return [
        sum(
            size
            for size, assigned_shard in zip(sizes, assignments)
            if assigned_shard == shard
        )
        for shard in range(num_shards)
    ]


def validate_and_get_shard_sizes(manifest_df, num_shards: int) -> list[int]:
    """Assert that slots are contiguous and duplicate texts share a shard, then return the sorted shard sizes in bytes."""
    rows = manifest_df.collect()
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    ) and set(slots_by_shard) <= {*range(num_shards)}
    assert len({(row.text_crc32, row.size, row.shard) for row in rows}) == len(
        {(r.text_crc32, r.size) for r in rows}
    )
    return sorted(
        compute_shard_sizes(
            [row.size for row in rows], [row.shard for row in rows], num_shards
        )
    )


def test_largest_differencing_matches_known_examples():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(
        compute_shard_sizes(sizes, partition_by_largest_differencing(sizes, [0, 0]), 2)
    ) == [14, 16]
    assert sorted(
        compute_shard_sizes(
            sizes, partition_by_largest_differencing(sizes, [0, 0, 0]), 3
        )
    ) == [8, 11, 11]
    assert partition_by_largest_differencing([3, 2], [0, 9, 1]) == [0, 2]


@given(st.lists(st.integers(1, 1000), min_size=1, max_size=30))
def test_two_shard_imbalance_matches_karmarkar_karp_residual(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    first_size, second_size = compute_shard_sizes(
        sizes, partition_by_largest_differencing(sizes, [0, 0]), 2
    )
    assert abs(first_size - second_size) == remaining[0]


def test_sample_shards_are_balanced(spark, sample_dir):
    shard_sizes = validate_and_get_shard_sizes(
        queries.balanced_shards(spark, sample_dir), queries.NUM_SHARDS
    )
    assert shard_sizes[-1] - shard_sizes[0] < 0.001 * shard_sizes[0]


@pytest.mark.parametrize(("copies", "overfull"), [(400, 0), (1500, 1)])
def test_balances_multiple_batches_around_a_skewed_duplicate_group(
    spark, copies, overfull
):
    rng = random.Random(copies)
    docs_df = create_documents_df(
        spark,
        [f"{n}" + "x" * rng.randrange(200) for n in range(3000)] + ["y" * 100] * copies,
    )
    manifest_df = assign_shards(docs_df, 6, lot_groups_per_shard=40)
    shard_sizes = validate_and_get_shard_sizes(manifest_df, 6)
    assert shard_sizes[-1 - overfull] - shard_sizes[0] < 0.005 * shard_sizes[0]
    assert (shard_sizes[-1] == 108 * copies) == bool(overfull)
    assert collect_sorted_rows(
        assign_shards(docs_df.repartition(3), 6, lot_groups_per_shard=40)
    ) == collect_sorted_rows(manifest_df)


def test_edge_case_rows_are_sized_checksummed_and_written(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "x" * 3_000_000, "twice", "twice"]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), None, None]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, ids))
    manifest_df = assign_shards(docs_df, 24)
    validate_and_get_shard_sizes(manifest_df, 24)
    contents = [(text or "").encode() for text in texts]
    expected = Counter(
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in zip(ids, contents)
    )
    assert (
        Counter(collect_sorted_rows(manifest_df, "doc_id", "size", "text_crc32"))
        == expected
    )
    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df, "doc_id", "shard", "slot"
    ) == collect_sorted_rows(manifest_df, "doc_id", "shard", "slot")
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "key"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "key")


def test_texts_with_colliding_id_and_checksum_are_written_to_separate_shards(
    spark, tmp_path
):
    texts = ["plumless", "buckeroo"]
    assert zlib.crc32(texts[0].encode()) == zlib.crc32(texts[1].encode())
    docs_df = spark.createDataFrame(
        [(1, texts[n % 2], n) for n in range(20)], "doc_id long, text string, extra int"
    )
    write_shards(docs_df, assign_shards(docs_df, 2), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(set(collect_sorted_rows(written_df, "shard", "text"))) == 2
    assert collect_sorted_rows(written_df, "shard", "slot") == [
        (shard, slot) for shard in range(2) for slot in range(10)
    ]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 3).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(create_documents_df(spark, []), 0)
