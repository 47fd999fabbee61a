"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "12 + 34 = 46",
    "ÉCOLE école\u00a0😀 中文\x00\x1f",
    "same",
    "same",
]

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "a b key copy words hashes position size fingerprint count id group shard slot host path rule token verdict item "
    "similarity section window turns order tokens before score lang_pred n_tokens token_ids _lane _lanes odd.name"
).split()


def generate_words(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(generate_words(seed, num_words, alphabet))


def create_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def values(df: DataFrame, column: str, order_by: str = "doc_id") -> list:
    """Collect one column as a list, sorted by the ``order_by`` column."""
    return [
        row[1]
        for row in sorted(df.select(order_by, column).collect(), key=lambda row: row[0])
    ]
