"""Predefined ``(spark, data_dir)`` queries that each apply one operator to a full table with standard settings.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from ledgerloom.functions.expressions import alias_columns
from ledgerloom.llm import bpe
from ledgerloom.llm.decontamination import flag_contaminated
from ledgerloom.llm.language import LanguageModel, fit_language_model, identify_language
from ledgerloom.llm.main_text import extract_main_text, fit_weights, label_by_markup
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.simhash import group_near_duplicates
from ledgerloom.llm.token_counts import UnigramVocabulary, count_tokens
from ledgerloom.llm.url_rules import ALLOW, BLOCK, evaluate_url_rules
from ledgerloom.sources.tables import table_path

NUM_SHARDS = 24

# The (host, path, verdict) rules applied by `url_verdicts`.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Brute-force DuckDB SQL equivalent of `url_verdicts`: it tests every rule against every URL.
URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))})
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the one third of documents held out from language model training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_language_model(docs_df: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents' labels, excluding the held-out set."""
    return fit_language_model(docs_df.filter(~is_held_out()))


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> bpe.BpeVocabulary:
    """Load the byte-level BPE vocabulary of 50,257 tokens."""
    return bpe.BpeVocabulary.from_file(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_language(docs_df, train_language_model(docs_df))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "known_share"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, using weights fitted on pages with article markup."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, fit_weights(label_by_markup(pages_df)))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles in hex, and the smallest id in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of 2.
    """
    groups_df = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, how many, and the best match score."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return flag_contaminated(docs_df, benchmark_df)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"),
        load_bpe_vocabulary(tokenizer_dir),
    )
    return round_trip_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict (allow by default)."""
    rules = [
        struct(*alias_columns(host=lit(h), path=lit(p), verdict=lit(v)))
        for h, p, v in URL_RULES
    ]
    return evaluate_url_rules(
        read_corpus_table(spark, data_dir, "pages"), spark.tvf.inline(array(*rules))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of nearly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires a full reassignment.
    """
    manifest_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    balance_metric, grown_shard = alias_columns(
        law=lit("bytes"), grown_shard=lit(None).cast("int")
    )
    return manifest_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, using a 32,000-piece SentencePiece vocabulary as a unigram model."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "n_tokens")


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"give tokenizer_dir, or set TOKENIZER_DIR, as the folder that holds {filename}"
        )
    return Path(directory, filename)
