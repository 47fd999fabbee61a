import random
from collections import Counter
from itertools import product

import pytest
import regex
import xxhash
from pyspark.sql.functions import lit

from ledgerloom.llm import decontamination, queries
from ledgerloom.llm.decontamination import (
    WINDOW_SIZES,
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from ledgerloom.llm.window_hashes import with_window_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows

UINT64_MASK = (1 << 64) - 1


def create_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def compute_bitwise_majority(hashes) -> int:
    bit_strings = [f"{value & UINT64_MASK:064b}" for value in hashes]
    return int(
        "".join(
            str(int(2 * bits.count("1") > len(bit_strings)))
            for bits in zip(*bit_strings)
        ),
        2,
    )


def find_leaks_brute_force(
    docs: list[list[str]], items: list[list[str]], config: ContaminationConfig
) -> dict:
    """Return the best similarity per (document, item) pair by comparing every window with every indexed item window."""

    def simhash(words):
        return compute_bitwise_majority(
            xxhash.xxh64_intdigest(word.encode(), 42) for word in words
        )

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    shingle_freq = Counter(shingle for item in items for shingle in shingles(item))
    best_scores = {}
    for item_id, item in enumerate(items):
        *_, smaller_size, size = (size for size in WINDOW_SIZES if size <= len(item))
        offsets = {size: {*range(0, len(item) - size, size // 8 + 1), len(item) - size}}
        offsets |= (
            {smaller_size: {0, len(item) - smaller_size}}
            if smaller_size >= decontamination.MIN_END_WINDOW_SIZE
            else {}
        )
        for size, (doc_id, doc) in product(offsets, enumerate(docs)):
            item_hashes = {
                offset: simhash(item[offset : offset + size])
                for offset in offsets[size]
            }
            for position in range(len(doc) - size + 1):
                window_hash = simhash(doc[position : position + size])
                for start in (
                    position - offset
                    for offset in item_hashes
                    if (window_hash ^ item_hashes[offset]).bit_count() <= config.radius
                ):
                    shared = shingles(item) & shingles(
                        doc[max(start, 0) : start + len(item)]
                    )
                    similarity = sum(1 / shingle_freq[s] for s in shared) / sum(
                        1 / shingle_freq[s] for s in shingles(item)
                    )
                    best_scores[doc_id, item_id] = max(
                        similarity, best_scores.get((doc_id, item_id), 0)
                    )
    return {
        pair: similarity
        for pair, similarity in best_scores.items()
        if similarity >= config.min_similarity
    }


def test_window_fingerprints_match_bitwise_majority(spark):
    hashes = [random.Random(n).getrandbits(64) - (1 << 63) for n in range(70)]
    positions_df = spark.createDataFrame(
        [(hashes, pos) for pos in range(70)], "hashes array<long>, position int"
    )
    actual = collect_sorted_rows(
        with_window_fingerprints(positions_df, WINDOW_SIZES),
        "position",
        "size",
        "fingerprint",
    )
    expected = [
        (pos, n, compute_bitwise_majority(hashes[pos : pos + n]))
        for pos in range(70)
        for n in WINDOW_SIZES
        if pos + n <= 70
    ]
    assert [
        (pos, size, fingerprint & UINT64_MASK) for pos, size, fingerprint in actual
    ] == expected


@pytest.mark.parametrize(
    "search",
    [
        ContaminationConfig(),
        ContaminationConfig(radius=3, min_similarity=0.31),
        ContaminationConfig(9, 5, 0.31, max_index_rows=8000),
    ],
)
def test_indexed_search_matches_brute_force(spark, search):
    rng = random.Random(5)
    common_prefix = generate_words("common", 9)
    items = [generate_words(n, n) for n in (5, 14, 60, 100)] + [
        common_prefix + generate_words(n, n) for n in (20, 30)
    ]
    docs = []
    for doc_id in range(36):
        passage = list(items[doc_id % len(items)])
        for _ in range(doc_id // 12):
            passage[rng.randrange(len(passage))] = "changed"
        prefix, suffix = (
            generate_words((doc_id, side), rng.choice([0, 7])) for side in "ab"
        )
        docs.append(prefix + passage[doc_id // 6 % 2 :] + suffix)
    matches_df = find_contamination(
        create_documents_df(spark, [*map(" ".join, docs)]),
        create_benchmark_df(spark, map(" ".join, items)),
        search,
    )
    expected = find_leaks_brute_force(docs, items, search)
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches_df.collect()
    } == pytest.approx(expected)
    assert min(expected.values()) < 1


def test_detects_most_long_items_with_one_word_changed(spark):
    items = [generate_words(n, 30 + n) for n in range(60)]
    edited_items = [
        [*item[: n // 2], "changed", *item[n // 2 + 1 :]]
        for n, item in enumerate(items)
    ]
    docs_df = create_documents_df(
        spark,
        [
            f"{generate_text('a', 20)} {' '.join(words)} {generate_text('b', 20)}"
            for words in edited_items
        ],
    )
    assert (
        find_contamination(docs_df, create_benchmark_df(spark, map(" ".join, items)))
        .filter("doc_id = item_id")
        .count()
        >= 54
    )


def test_detects_items_truncated_by_one_seventh_at_either_end(spark):
    items = [generate_words(n, n) for n in range(21, 120)]
    truncated_items = [
        item[len(item) // 7 :] if n % 2 else item[: -(len(item) // 7)]
        for n, item in enumerate(items)
    ]
    matches_df = find_contamination(
        create_documents_df(spark, [*map(" ".join, truncated_items)]),
        create_benchmark_df(spark, map(" ".join, items)),
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (n, n) for n in range(len(items))
    ]


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        rows = queries.read_corpus_table(spark, sample_dir, table_name).collect()
        return {
            row[0]: " ".join(
                ["", *regex.findall(r"[\p{L}\p{N}]+", row.text.lower()), ""]
            )
            for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = sorted(
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(contaminated for _, contaminated in expected)


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = generate_text("item", 20)
    benchmark_df = with_conflicting_columns(
        create_benchmark_df(spark, [*EDGE_CASE_TEXTS, item, item.upper()])
    )
    reformatted_item = item.upper().replace(" ", "!!\n")
    long_text = f"{generate_text('long', 150_000)} {item} and {item}"
    texts = [
        *EDGE_CASE_TEXTS,
        reformatted_item,
        reformatted_item,
        "clean",
        item,
        "clean too",
        long_text,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, texts, [*range(len(EDGE_CASE_TEXTS)), 20, 20, 20, None, None, 30]
        )
    )
    item_id = len(EDGE_CASE_TEXTS)
    assert collect_sorted_rows(find_contamination(docs_df, benchmark_df)) == [
        (None, item_id, 1.0, 0),
        (20, item_id, 1.0, 0),
        (30, item_id, 1.0, 150_000),
    ]
    clean_df = drop_contaminated(
        docs_df, benchmark_df.withColumn("item_id", lit(None).cast("long"))
    )
    assert clean_df.columns == docs_df.columns
    assert Counter(row.text for row in clean_df.collect()) == Counter(
        [*EDGE_CASE_TEXTS, "clean", "clean too"]
    )


def test_handles_empty_inputs(spark):
    text = generate_text(1, 20)
    assert collect_sorted_rows(
        flag_contaminated(
            create_documents_df(spark, [text]), create_benchmark_df(spark, [])
        )
    ) == [(0, False, 0, 0.0)]
    assert (
        flag_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, [text])
        ).count()
        == 0
    )
