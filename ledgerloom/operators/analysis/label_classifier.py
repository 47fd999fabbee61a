"""Predict a statement line's P&L group from its label, for rows with a missing or unknown account code.

A label seen in training is assigned its most frequent group. An unseen label, usually a misspelling, is classified
by naive Bayes on character trigrams. The model is stored as two tables, so it can be of any size, and all work after
the first aggregation is per distinct label rather than per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    min_by,
    regexp_extract_all,
    struct,
    transform_values,
    try_element_at,
)

from ledgerloom.functions.expressions import alias_columns
from ledgerloom.functions.money import null_to_zero, safe_ratio
from ledgerloom.functions.text import trim_to_null
from ledgerloom.operators.lookup import look_up
from ledgerloom.operators.statements.cleaning import filter_account_rows
from ledgerloom.sources.scratch import stage

_NGRAM_LENGTH = 3
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A trained label classifier.

    ``labels`` holds the training row count (``rows``) per ``label`` and ``pnl_group``.
    ``grams`` holds, per ``gram``, a map from each group to the n-gram's log-likelihood in that group's labels.
    """

    labels: DataFrame
    grams: DataFrame


def build_labelled_lines(statement_rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return labelled account rows with a lowercased ``label`` and any ``known_group`` from the chart of accounts."""
    lines = (
        filter_account_rows(statement_rows)
        .withColumn("label", lower(trim_to_null(col("line_item"))))
        .dropna(subset="label")
    )
    account_groups = accounts.select(
        col("account_code").alias("account"), col("pnl_group").alias("known_group")
    )
    lines_with_group = lines.join(account_groups, "account", "left")
    return lines_with_group.select(
        "workbook_id", "sheet", "row_idx", "year", "label", "known_group"
    )


def count_labels(lines: DataFrame) -> DataFrame:
    """Build the model's ``labels`` table from the lines that have a known group."""
    training_lines = lines.dropna(subset="known_group")
    return training_lines.groupBy("label", col("known_group").alias("pnl_group")).agg(
        count("*").alias("rows")
    )


def compute_ngram_weights(labels: DataFrame) -> DataFrame:
    """Build the model's ``grams`` table. Row counts are log-scaled so that frequent labels do not dominate."""
    occurrences = labels.select(
        "pnl_group",
        log1p("rows").cast("decimal(12,6)").alias("weight"),
        _explode_ngrams(),
    )
    ngram_weights = occurrences.groupBy("gram", "pnl_group").agg(
        F.sum("weight").alias("weight")
    )
    weight_by_group = map_from_entries(collect_list(struct("pnl_group", "weight")))
    group_weights = (
        ngram_weights.groupBy("pnl_group")
        .agg(F.sum("weight").alias("weight"))
        .agg(weight_by_group)
        .scalar()
    )
    vocabulary_size = ngram_weights.agg(count_distinct("gram")).scalar()

    def log_likelihood(group: Column, group_weight: Column) -> Column:
        weight = null_to_zero(try_element_at("weights", group))
        return log(
            (weight + _SMOOTHING) / (group_weight + _SMOOTHING * col("vocabulary"))
        )

    ngrams = ngram_weights.groupBy("gram").agg(weight_by_group.alias("weights"))
    ngrams = ngrams.withColumns(
        {"group_weights": group_weights, "vocabulary": vocabulary_size}
    )
    return ngrams.select(
        "gram",
        transform_values("group_weights", log_likelihood).alias("log_likelihoods"),
    )


def predict_groups(lines: DataFrame, model: LabelModel) -> DataFrame:
    """Add ``predicted_group``. Labels sharing no n-gram with the training data fall back to the most frequent group."""
    seen_labels = model.labels.groupBy("label").agg(
        _argmax_group("rows").alias("remembered")
    )
    labels = lines.select("label").distinct().join(seen_labels, "label", "left")
    group_scores = (
        labels.filter(col("remembered").isNull())
        .select("label", _explode_ngrams())
        .join(model.grams, "gram")
        .select("label", explode("log_likelihoods").alias("pnl_group", "evidence"))
        .groupBy("label", "pnl_group")
        .agg(F.sum(col("evidence").cast("decimal(12,6)")).alias("evidence"))
    )
    inferred_groups = group_scores.groupBy("label").agg(
        _argmax_group("evidence").alias("inferred")
    )
    most_frequent_group = (
        model.labels.groupBy("pnl_group")
        .agg(F.sum("rows").alias("rows"))
        .agg(_argmax_group("rows"))
        .scalar()
    )
    candidates = labels.join(inferred_groups, "label", "left").withColumn(
        "commonest", most_frequent_group
    )
    predictions = candidates.select(
        "label",
        coalesce("remembered", "inferred", "commonest").alias("predicted_group"),
    )
    predicted_lines = look_up(
        lines, stage(predictions, "label-groups"), "label", spread_by=lines.columns
    )
    return predicted_lines.select(*lines.columns, "predicted_group")


def prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """Count the predictions that have a known group and compute the accuracy over them."""
    checked = count("known_group")
    correct = count_if(col("known_group") == col("predicted_group"))
    return predictions.agg(
        *alias_columns(
            checked=checked, correct=correct, accuracy=safe_ratio(correct, checked)
        )
    )


def _explode_ngrams() -> Column:
    """Explode ``label`` into its distinct character n-grams, padding both ends with a space."""
    padded = concat(lit(" "), "label", lit(" "))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))"), 1)
    return explode(array_distinct(ngrams)).alias("gram")


def _argmax_group(score_col: str) -> Column:
    """Return an aggregate that selects the highest-scoring group, breaking ties alphabetically."""
    return min_by("pnl_group", struct(-col(score_col), "pnl_group"))
