"""Corpus preprocessing pipeline: language filtering, near-duplicate removal, decontamination and BPE encoding.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents`` and ``benchmark`` tables. All stages but the last only filter ``docs`` and pass
extra columns through. Texts are never truncated, duplicate rows remain until the second stage, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from ledgerloom.llm import bpe
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.language import fit_language_model, filter_by_language
from ledgerloom.llm.queries import load_bpe_vocabulary, read_corpus_table
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.session import build_session
from ledgerloom.sources.scratch import StagingTables, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the documents' labels and drop documents that match no language with confidence.

    Null texts and texts without letters are always dropped. Missing labels never cause a document to be dropped,
    even if the whole table is unlabeled.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the smallest id per group. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and add ``n_tokens`` and the round-trip check ``restores_text``.

    Null text is treated as empty. Existing columns with these names are overwritten.
    """
    round_trip_df = bpe.round_trip(docs, load_bpe_vocabulary())
    checks = {
        "n_tokens": size("token_ids").cast("long"),
        "restores_text": expr("decoded = coalesce(text, '')"),
    }
    return round_trip_df.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage is materialized as Parquet in the shared directory and read back, so losing an executor only recomputes
    part of one stage. The final table is kept there as the result, and the intermediate tables are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_transform) = STAGES
    with StagingTables(spark) as staging:
        for name, transform in filter_stages:
            docs = staging.stage(transform(spark, docs, sf_dir), name)
        return stage(final_transform(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet table for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
