"""Jobs that train models on historical data and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.operators.analysis import label_classifier as classifier
from ledgerloom.operators.analysis.forecast import forecast_errors, forecast_revenue
from ledgerloom.operators.analysis.peers import (
    assign_peer_groups,
    cost_shares,
    summarize_peer_groups,
)
from ledgerloom.operators.statements.cleaning import extract_statement_rows
from ledgerloom.sources.releases import Release, get_latest_release, publish


def propose_budget(sales: DataFrame, year: int, location: str) -> Release:
    """Publish a year's revenue ``forecasts`` and their ``errors``, compared with a naive prior-year baseline."""
    with publish(sales.sparkSession, location) as draft:
        draft.add_table("forecasts", forecast_revenue(sales, year))
        draft.add_table("errors", forecast_errors(draft.table("forecasts")))
    return draft.release


def train_label_model(
    grid: DataFrame, accounts: DataFrame, holdout_from: int, location: str
) -> Release:
    """Train a P&L group classifier on statements before the year ``holdout_from`` and evaluate it on the rest.

    Publishes the model as ``labels`` and ``grams``, along with the holdout ``predictions`` and their ``accuracy``.
    """
    is_training = col("year") < holdout_from
    with publish(grid.sparkSession, location) as draft:
        lines = draft.stage(
            classifier.build_labelled_lines(extract_statement_rows(grid), accounts),
            "lines",
        )
        draft.add_table("labels", classifier.count_labels(lines.filter(is_training)))
        draft.add_table(
            "grams", classifier.compute_ngram_weights(draft.table("labels"))
        )
        model = classifier.LabelModel(draft.table("labels"), draft.table("grams"))
        draft.add_table(
            "predictions",
            classifier.predict_groups(lines.filter(~is_training).drop("year"), model),
        )
        draft.add_table(
            "accuracy", classifier.prediction_accuracy(draft.table("predictions"))
        )
    return draft.release


def load_label_model(spark: SparkSession, location: str) -> classifier.LabelModel:
    """Load the latest model published at ``location``, for scoring new uploads with ``predict_groups``."""
    release = get_latest_release(spark, location)
    return classifier.LabelModel(release.table("labels"), release.table("grams"))


def cluster_entity_peers(
    fact: DataFrame, entities: DataFrame, location: str, num_groups: int = 4
) -> Release:
    """Publish each entity's peer group in ``members``, and each group's centroid and size in ``groups``."""
    members = assign_peer_groups(cost_shares(fact, entities), num_groups)
    with publish(fact.sparkSession, location) as draft:
        draft.add_table("members", members)
        draft.add_table("groups", summarize_peer_groups(members))
    return draft.release
