"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from each lower-cased word, padded with a space on both sides. Digits and punctuation act only
as word separators. Tasks count and score n-grams as sparse matrices with a row per text and a column per hash bucket.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)

from ledgerloom.llm.texts import decoded, slice_batches, to_utf8_bytes

UNDETERMINED = "und"

_CHARACTERS_PER_BLOCK = 1 << 17
_MAX_MODEL_CELLS = 1 << 26
_SMOOTHING = 0.1
# Log-probabilities are fixed-point multiples of 1 / _LOG_PROB_SCALE, so their sums do not depend on batch boundaries.
_LOG_PROB_SCALE = 1 << 16
_FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_COLUMNS = ("lang_pred", "score", "known_share")


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: sorted languages, log priors, scaled per-bucket log-probabilities and a mask of seen buckets."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    seen: np.ndarray
    longest_ngram: int


class _SparseBlock(NamedTuple):
    """A CSR-style block of a count matrix: row ``rows[i]`` has a 1 for each of ``buckets[starts[i]:starts[i + 1]]``."""

    rows: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    rows_per_language: int = 20_000,
    longest_ngram: int = 4,
    bucket_bits: int = 18,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the rows that have both a text and a label. If there are none, the model has no languages.

    Priors are computed from all labels. N-grams are counted over the full texts of up to roughly ``rows_per_language``
    rows per language, sampled by a hash of id and text. The model has ``2 ** bucket_bits`` cells per language, and
    ``ValueError`` is raised if it would be too large to broadcast.
    """
    num_buckets = 1 << bucket_bits
    label = col(label_col).cast("string").alias("label")
    max_languages = _MAX_MODEL_CELLS // num_buckets
    label_counts = dict(
        labelled_df.select(label)
        .dropna()
        .groupBy("label")
        .count()
        .take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )
    languages = sorted(label_counts)
    counts = np.zeros((len(languages), num_buckets))
    if languages:
        sample_hash = xxhash64(id_col, text_col).alias("draw")
        indexed_df = labelled_df.select(
            (array_position(lit(languages), label) - 1).alias("language"),
            sample_hash,
            to_utf8_bytes(text_col),
        )
        label_count = get(
            array(*(lit(label_counts[language]) for language in languages)), "language"
        )
        sample = (
            indexed_df.filter(pmod("draw", label_count) < rows_per_language)
            .drop("draw")
            .toDF("language", "text")
        )
        count_table = _count_ngrams(sample, longest_ngram, bucket_bits).toArrow()
        counts[count_table["language"].to_numpy(), count_table["bucket"].to_numpy()] = (
            count_table["count"].to_numpy()
        )

    has_ngrams = counts.any(axis=1)
    languages, counts = [
        name for name, keep in zip(languages, has_ngrams) if keep
    ], counts[has_ngrams]
    doc_counts = np.array([label_counts[name] for name in languages], float)
    smoothed = counts + _SMOOTHING
    # Zero out buckets unseen in every language: they carry no signal, and smoothing would favour the smallest language.
    seen = counts.any(axis=0)
    scaled_log_probs = np.rint(
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) * _LOG_PROB_SCALE * seen
    ).astype(np.int32)
    return LanguageModel(
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        scaled_log_probs,
        seen,
        longest_ngram,
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add three prediction columns, based only on each row's full text. Keeps duplicates and does not shuffle.

    ``lang_pred`` is the most likely language, with ties broken by name, and ``score`` is its posterior probability.
    ``known_share`` is the fraction of the text's n-grams seen in training, which is low for an unseen script.
    Null texts and texts without letters get ``und`` and zeros, as do all texts if the model has no languages.
    """
    prediction = _make_predictor(docs_df, model)(to_utf8_bytes(text_col))
    return docs_df.withColumns({name: prediction[name] for name in _PREDICTION_COLUMNS})


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    min_known_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, confidently identified as one of ``languages`` (by default, any in the model).

    If the model has no languages and ``languages`` is not given, only texts without letters are dropped, so that an
    empty model does not discard the whole corpus.
    """
    if not model.languages and languages is None:
        return docs_df.filter(col(text_col).rlike(r"\p{L}"))
    prediction = _make_predictor(docs_df, model)(to_utf8_bytes(text_col))
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_confident = (prediction["score"] >= min_score) & (
        prediction["known_share"] >= min_known_share
    )
    return docs_df.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages)) & is_confident
    )


def _count_ngrams(sample: DataFrame, longest_ngram: int, bucket_bits: int) -> DataFrame:
    """Return n-gram counts as ``language, bucket, count``, pre-aggregating each partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(1 << bucket_bits, np.int64))
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = decoded(
                    batch["text"].filter(pc.equal(batch["language"], language))
                )
                for block in _ngram_blocks(texts, longest_ngram, bucket_bits):
                    np.add.at(counts_by_language[language], block.buckets, 1)
        for language, counts in counts_by_language.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(buckets), language),
                    "bucket": buckets,
                    "count": counts[buckets],
                }
            )

    partial_counts_df = sample.mapInArrow(
        count_partition, "language long, bucket long, count long"
    )
    return partial_counts_df.groupBy("language", "bucket").agg(
        F.sum("count").alias("count")
    )


def _make_predictor(docs_df: DataFrame, model: LanguageModel):
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double, known_share double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            yield pa.StructArray.from_arrays(
                _predict(decoded(texts), LanguageModel(**broadcast_model.value)),
                _PREDICTION_COLUMNS,
            )

    return predict


def _predict(texts: list[str], model: LanguageModel) -> list[np.ndarray]:
    if not model.languages:
        return [
            np.full(len(texts), UNDETERMINED),
            np.zeros(len(texts)),
            np.zeros(len(texts)),
        ]
    sums = np.zeros((len(model.languages) + 1, len(texts)), np.int64)
    ngram_counts = np.zeros(len(texts), np.int64)
    for block in _ngram_blocks(
        texts, model.longest_ngram, len(model.seen).bit_length() - 1
    ):
        ngram_counts[block.rows] += np.diff(block.starts, append=len(block.buckets))
        for total, weights in zip(sums, [*model.log_probabilities, model.seen]):
            total[block.rows] += np.add.reduceat(
                weights.take(block.buckets), block.starts, dtype=np.int64
            )
    # Every n-gram length covers the same characters, so average the log-likelihood over the lengths.
    log_joint = model.log_priors[:, None] + sums[:-1] / (
        _LOG_PROB_SCALE * model.longest_ngram
    )
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
    predicted = np.where(
        has_letter, np.array(model.languages)[log_joint.argmax(axis=0)], UNDETERMINED
    )
    return [
        predicted,
        posterior * has_letter,
        sums[-1] / np.maximum(ngram_counts, 1) * has_letter,
    ]


def _ngram_blocks(
    texts: list[str], longest_ngram: int, bucket_bits: int
) -> Iterator[_SparseBlock]:
    """Yield sparse blocks that sum to the n-gram count matrix, one per n-gram length and bounded character chunk."""
    joined = " ".join(["", *texts, " " * longest_ngram])
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    for offset in range(0, text_starts[-1], _CHARACTERS_PER_BLOCK):
        width = min(_CHARACTERS_PER_BLOCK, text_starts[-1] - offset)
        code_points = _letter_code_points(
            joined[offset : offset + width + longest_ngram]
        )
        is_letter = code_points != 0
        hashes = np.ones(width, np.uint32)
        first_row, last_row = (
            np.searchsorted(text_starts, [offset, offset + width - 1], "right") - 1
        )
        for length in range(1, longest_ngram + 1):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[length - 1 :][:width]
            ) * _FIBONACCI_HASH_MULTIPLIER
            if length <= 2:
                in_word = is_letter[:width] | is_letter[length - 1 :][:width]
            else:
                in_word &= is_letter[length - 2 :][:width]
            positions = np.flatnonzero(in_word)
            row_bounds = np.searchsorted(
                positions, text_starts[first_row : last_row + 2] - offset
            )
            rows = np.flatnonzero(np.diff(row_bounds))
            yield _SparseBlock(
                first_row + rows,
                row_bounds[rows],
                (hashes[positions] >> 32 - bucket_bits).astype(np.intp),
            )


def _letter_code_points(text: str) -> np.ndarray:
    """Return the lower-case code point of each letter or combining mark, and 0 for any other character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    unique_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(unique_points[-1] + 1, np.uint32)
    lookup_table[unique_points] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in map(chr, unique_points)
    ]
    return lookup_table.take(code_points)
