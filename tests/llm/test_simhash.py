import random
import re
from itertools import combinations

import pytest
import xxhash

from ledgerloom.llm import queries
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.hamming import bitmask
from ledgerloom.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from ledgerloom.sources.scratch import StagingTables
from ledgerloom.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import get_physical_plan, collect_sorted_rows

UINT64_MASK = (1 << 64) - 1


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(hash_bits))) for bits in zip(*hash_bits)
        ),
        2,
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return set(components.values())


def is_within_hamming_distance(a: int, b: int, max_distance: int) -> bool:
    return ((a ^ b) & UINT64_MASK).bit_count() <= max_distance


def test_near_duplicate_groups_match_brute_force(spark, small_dir, tmp_path):
    sample_df = queries.read_corpus_table(spark, small_dir, "documents").select(
        "doc_id", "text"
    )
    near_duplicates_df = create_documents_df(
        spark,
        [generate_text("a", 300) + generate_text(n, 4) for n in range(200)],
        range(1000, 1200),
    )
    sample_df.union(near_duplicates_df).write.parquet(table_path(tmp_path, "documents"))
    docs = queries.read_corpus_table(spark, tmp_path, "documents").collect()
    fingerprints = {doc.doc_id: plain_simhash(doc.text) for doc in docs}
    groups = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*map(fingerprints.get, pair), 2)
        ),
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, tmp_path)) == expected
    )
    assert len(groups) < len(set(fingerprints.values())) < len(docs)


@pytest.mark.parametrize(
    ("limit", "crowd"),
    [(0, 64), (1, 2), (2, 2), (2, 64), (2, 10_000), (3, 8), (4, 10_000)],
)
def test_linked_components_match_brute_force_with_or_without_oversized_buckets(
    spark, limit, crowd
):
    rng = random.Random(limit)
    centres = [0, -1, *(rng.getrandbits(64) - (1 << 63) for _ in range(3))]
    bit_sets = (range(64), range(32), range(40, 64), (0, 1, 2, 30, 31, 32, 33, 62, 63))
    flip_masks = [
        bitmask(tuple(rng.sample(bits, rng.randint(1, 7))))
        for bits in bit_sets
        for _ in range(70)
    ]
    fingerprints = {centre ^ mask for centre in centres for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, limit, crowd).distinct().collect()
    assert all(is_within_hamming_distance(*edge, limit) for edge in edges)
    brute_force_edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, limit)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_edges
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, -n) for n in range(1, 500)]
        + [(2000, 2001), (2001, 2000)]
    )
    with StagingTables(spark) as staging:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), staging
            ).collect()
        )
    actual = {
        frozenset(node for node in roots if roots[node] == root)
        for root in set(roots.values())
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_fingerprints_and_groups_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "école École\u00a0😀 中文\x00\x1f",
        generate_text(1, 200_000),
    ]
    actual = collect_sorted_rows(
        group_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, texts))
        )
    )
    assert [fingerprint & UINT64_MASK for _, fingerprint, _ in actual] == list(
        map(plain_simhash, texts)
    )
    assert [component for *_, component in actual] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
        3,
        10,
        11,
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    texts = [
        "first text",
        "first text",
        "First  text",
        "second text",
        "first text",
        "third text",
        "third text",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[4, 4, None, 9, 9, None, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "third text"),
        (4, "first text"),
        (9, "second text"),
    ]
    expected = [(None, None), (None, None), (None, 4), (4, 4), (4, 4), (9, 4), (9, 9)]
    assert (
        collect_sorted_rows(group_near_duplicates(docs_df), "doc_id", "component_id")
        == expected
    )


def test_shuffles_text_once_when_broadcast_is_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        drop_near_duplicates(create_documents_df(spark, ["a text"]))
    )
    assert len(re.findall(r"\) Exchange\nInput .*text#", plan)) == 1


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0
