import random
import struct
from hashlib import sha256

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from ledgerloom.llm import bpe, queries, token_counts
from ledgerloom.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    values,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's  <|endoftext|> they'LL say<|endoftext|><|endoftext|> \n\n  x <|endoftext",
    "<s> </s> <unk> <0x41> ▁ ▁▁x" + " " * 40 + "𓀀𓀁\r\n",
    "a" * 100_001,
    generate_text(1, 1000) * 200,
]
# Appending these protobuf bytes to a SentencePiece model sets the model type in its trainer spec to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return queries.load_bpe_vocabulary(tokenizer_dir)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe._BpeEncoder(vocabulary, bpe._unsupported_unicode_ranges())


def build_unigram_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    """Build the equivalent Hugging Face tokenizer. Reserved pieces get the lowest score, as text should not match them."""
    min_score = min(vocabulary.scores.values())
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, min_score) for piece in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return tokenizer


@pytest.mark.parametrize("at_once", [False, True])
def test_bpe_matches_huggingface_and_round_trips_on_edge_cases(
    spark, vocabulary, library, at_once
):
    docs_df = with_conflicting_columns(create_documents_df(spark, TEXTS))
    decoded_df = (
        bpe.round_trip(docs_df, vocabulary)
        if at_once
        else bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    )
    rows = sorted(decoded_df.collect(), key=lambda row: row.doc_id)
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    assert [row.token_ids for row in rows] == expected
    assert [row.decoded for row in rows] == [text or "" for text in TEXTS]


@settings(max_examples=300, deadline=None)
@given(
    st.text(
        st.one_of(
            st.characters(codec="utf-8"), st.sampled_from(" \n\t'sta01.=\x1c\x85\xa0")
        )
    )
)
def test_bpe_encode_matches_huggingface_on_arbitrary_text(encoder, library, text):
    assert (
        encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_unicode_letter_and_digit_classification_matches_huggingface(encoder, library):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in [*range(0x3000), *range(0x10000, 0x40000, 97)]
    )
    assert (
        encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_bpe_decode_matches_huggingface_on_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(upper_bound) for _ in range(12)]
        for upper_bound in (256, 50_257, 60_000)
        for _ in range(50)
    ]
    tokens_df = spark.createDataFrame(
        enumerate([*id_lists, None, [], [None, -4, 64]]),
        "doc_id long, token_ids array<long>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert values(bpe.decode(tokens_df, vocabulary), "decoded") == [
        *expected,
        "",
        "",
        "a",
    ]


def test_bpe_digests_match_huggingface_on_sample(spark, small_dir, library):
    texts = values(queries.read_corpus_table(spark, small_dir, "documents"), "text")
    ids = [
        ",".join(map(str, encoding.ids))
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    result_df = queries.bpe_round_trip(spark, small_dir)
    for column, expected in (("ids_sha256", ids), ("decoded_sha256", texts)):
        assert values(result_df, column) == [
            sha256(text.encode()).hexdigest() for text in expected
        ]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeVocabulary.from_file(tokenizer_dir / "word_bpe_49k.json")


def test_handles_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    assert (
        count_tokens(
            create_documents_df(spark, []), UnigramVocabulary({"a": -1.0})
        ).collect()
        == []
    )


def test_unigram_tie_break_prefers_longest_last_piece_over_fewest_pieces(spark):
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "b": -5.0, "c": -1.0}
    assert values(
        count_tokens(create_documents_df(spark, ["abc"]), UnigramVocabulary(scores)),
        "n_tokens",
    ) == [3]


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=20,
    ),
    st.booleans(),
    st.lists(st.text("abé😀 ", max_size=14), min_size=5, max_size=5),
)
def test_unigram_counts_match_huggingface_with_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    expected = [
        len(encoding)
        for encoding in map(build_unigram_tokenizer(vocabulary).encode, texts)
    ]
    assert (
        list(map(token_counts._UnigramTokenCounter(vocabulary).count, texts))
        == expected
    )


def test_unigram_counts_match_huggingface_on_edge_cases(spark, tokenizer_dir):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_dir / "piece_bpe_32k.model"
    )
    expected = [
        len(encoding)
        for encoding in map(
            build_unigram_tokenizer(vocabulary).encode, (text or "" for text in TEXTS)
        )
    ]
    assert (
        values(
            count_tokens(
                with_conflicting_columns(create_documents_df(spark, TEXTS)), vocabulary
            ),
            "n_tokens",
        )
        == expected
    )


def test_unigram_counts_match_huggingface_on_sample(spark, sample_dir, tokenizer_dir):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_dir / "piece_bpe_32k.model"
    )
    texts = values(queries.read_corpus_table(spark, sample_dir, "documents"), "text")
    expected = [
        len(encoding)
        for encoding in build_unigram_tokenizer(vocabulary).encode_batch(texts)
    ]
    assert (
        values(queries.unigram_token_counts(spark, sample_dir), "n_tokens") == expected
    )


def test_unigram_counts_match_sentencepiece_per_line(
    spark, sample_dir, tokenizer_dir, tmp_path
):
    # SentencePiece sums scores in float32, where this vocabulary's -1e9 scores would round away all the others.
    model_bytes = (tokenizer_dir / "piece_bpe_32k.model").read_bytes()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
        + UNIGRAM_MODEL_TYPE_PROTO
    )
    texts = values(queries.read_corpus_table(spark, sample_dir, "documents"), "text")
    lines = [line for text in texts for line in text.splitlines()]
    expected = [
        len(ids)
        for ids in sentencepiece.SentencePieceProcessor(str(path)).encode(lines)
    ]
    assert (
        list(
            map(
                token_counts._UnigramTokenCounter(
                    UnigramVocabulary.from_sentencepiece(path)
                ).count,
                lines,
            )
        )
        == expected
    )
