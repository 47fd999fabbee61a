import numpy as np
import pytest

from ledgerloom.llm.minhash import MinHasher, fingerprint_to_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    values,
    with_conflicting_columns,
)


def jaccard_similarity(left: list[str], right: list[str]) -> float:
    left_shingles, right_shingles = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimate_similarities(spark, hasher, pairs) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "doc_id long, a string, b string"
    )
    fingerprinted_df = hasher.add_fingerprints(
        hasher.add_fingerprints(pairs_df, "a", "a"), "b", "b"
    )
    return values(
        fingerprinted_df.withColumn("likeness", hasher.likeness("a", "b")), "likeness"
    )


@pytest.mark.parametrize(
    "hasher", [MinHasher(), MinHasher(bins=512, bits=1), MinHasher(bins=200, bits=16)]
)
@pytest.mark.parametrize("length", [12, 100, 3000])
def test_estimates_are_unbiased_with_or_without_empty_bins(spark, hasher, length):
    originals = [generate_words(n, length) for n in range(80)]
    pairs = [
        (words, words[: length * 3 // 4] + generate_words(words[:3], length // 4))
        for words in originals
    ]
    errors = np.array(
        estimate_similarities(
            spark, hasher, [tuple(map(" ".join, pair)) for pair in pairs]
        )
    )
    errors -= [jaccard_similarity(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.06


def test_short_unrelated_texts_have_near_zero_similarity(spark):
    pairs = [(f"word{n}", f"other{n}") for n in range(100)] + [("", "word")]
    similarities = estimate_similarities(spark, MinHasher(), pairs)
    assert (
        min(similarities) == 0
        and max(similarities) < 0.08
        and np.mean(similarities) < 0.015
    )


def test_equivalent_and_blank_texts_have_similarity_one(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, ""),
        ("", " \n"),
        ("A b  C d e f", "a B c\nd e f"),
    ]
    assert estimate_similarities(spark, MinHasher(), pairs) == [1.0] * len(pairs)


def test_long_text_is_not_truncated(spark):
    common_prefix = generate_words("start", 200_000)
    pair = tuple(
        " ".join(common_prefix + generate_words(seed, 100_000)) for seed in "ab"
    )
    assert estimate_similarities(spark, MinHasher(), [pair]) == [
        pytest.approx(0.5, abs=0.1)
    ]


def test_preserves_input_rows_and_columns(spark):
    fingerprinted_df = MinHasher().add_fingerprints(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    )
    hex_strings = values(
        fingerprinted_df.withColumn("hex", fingerprint_to_hex("fingerprint")).filter(
            "size = 'theirs'"
        ),
        "hex",
    )
    assert [len(hex_string) for hex_string in hex_strings] == [256] * len(
        EDGE_CASE_TEXTS
    )
    assert MinHasher().add_fingerprints(create_documents_df(spark, [])).count() == 0


def test_null_fingerprint_returns_null_similarity(spark):
    df = spark.createDataFrame([(None, [0] * 16)], "a array<long>, b array<long>")
    assert df.select(MinHasher().likeness("a", "b")).first()[0] is None


def test_rejects_bin_count_not_aligned_to_64_bits():
    with pytest.raises(ValueError, match="whole longs"):
        MinHasher(bins=10)
