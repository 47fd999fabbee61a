from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, when

from ledgerloom.llm import language, queries
from ledgerloom.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    values,
    with_conflicting_columns,
)

ALPHABETS = {"low": "abcdeé", "high": "eüvwxyz"}


def create_labelled_df(spark, rows):
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 50, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_labelled_df(spark, [*rows, (None, "mute"), ("qqq", None)])
        )
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs_df = queries.read_corpus_table(spark, small_dir, "documents")
    mislabelled_df = docs_df.withColumn(
        "lang", when(queries.is_held_out(), "xx").otherwise(col("lang"))
    )
    baseline_model = queries.train_language_model(docs_df)
    retrained_model = queries.train_language_model(mislabelled_df.repartition(5))
    assert baseline_model.languages == retrained_model.languages
    assert np.array_equal(
        baseline_model.log_probabilities, retrained_model.log_probabilities
    )


def test_counts_ngrams_of_padded_words_across_block_boundaries(monkeypatch):
    texts = ["Abab, ÉCOLE 12 x", "", "?!", "école abab ab" * 3]
    monkeypatch.setattr(language, "_CHARACTERS_PER_BLOCK", 7)
    bucket_counts = [Counter() for _ in texts]
    for block in language._ngram_blocks(texts, 4, 30):
        for row_index, buckets in zip(
            block.rows, np.split(block.buckets, block.starts[1:])
        ):
            bucket_counts[row_index].update(buckets.tolist())
    for text, buckets in zip(texts, bucket_counts):
        words = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
        ngrams = Counter(
            word[i : i + n]
            for word in words
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        )
        del ngrams[" "]
        assert sorted(buckets.values()) == sorted(ngrams.values())


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("high", "low")
    rows = (
        identify_language(
            with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows if row.lang_pred == "und"] == [
        None,
        "",
        " \t\n",
        "12 + 34 = 46",
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.key == "theirs"
        for row in rows
    )
    assert rows[-1].score == rows[-2].score


def test_long_text_is_not_truncated(spark, model):
    text = (
        generate_text(1, 100_000, ALPHABETS["low"])
        + " "
        + generate_text(2, 200_000, ALPHABETS["high"])
    )
    assert values(
        identify_language(create_documents_df(spark, [text]), model), "lang_pred"
    ) == ["high"]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_labelled_df(spark, [("same words", "second"), ("same words", "first")])
    )
    row = identify_language(create_documents_df(spark, ["same"]), tied_model).first()
    assert (row.lang_pred, row.score) == ("first", 0.5)


def test_handles_empty_inputs(spark, model):
    assert identify_language(create_documents_df(spark, []), model).count() == 0
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert values(
        identify_language(create_documents_df(spark, ["abc"]), empty_model), "lang_pred"
    ) == ["und"]
    assert values(
        filter_by_language(
            create_documents_df(spark, ["abc", "12", None]), empty_model
        ),
        "text",
    ) == ["abc"]


def test_filter_drops_non_alphabetic_texts_and_unknown_or_excluded_languages(
    spark, model
):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ["abc déca", "wüv xyz", "привет мир", "123", None])
    )
    filtered_df = filter_by_language(docs_df, model)
    assert (values(filtered_df, "text"), filtered_df.columns) == (
        ["abc déca", "wüv xyz"],
        docs_df.columns,
    )
    assert values(filter_by_language(docs_df, model, languages=["high"]), "text") == [
        "wüv xyz"
    ]


def test_sampling_caps_rows_per_language_without_changing_priors(spark):
    rows = [(generate_text(n, 5), "many") for n in range(300)] + [("zz", "few")]
    full_model, sampled_model = (
        fit_language_model(create_labelled_df(spark, rows), rows_per_language=n)
        for n in (300, 10)
    )
    assert sampled_model.languages == ("few", "many")
    assert sampled_model.seen.sum() < full_model.seen.sum() / 4
    assert np.array_equal(sampled_model.log_priors, full_model.log_priors)


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            create_labelled_df(spark, [("a", str(n)) for n in range(5)]), bucket_bits=24
        )
