"""Test approximate aggregates against exact results, and ML models against holdout data and simple baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.analysis import label_classifier
from ledgerloom.operators.analysis.forecast import forecast_revenue
from ledgerloom.operators.analysis.peers import assign_peer_groups
from ledgerloom.plans import learning
from ledgerloom.queries import analysis
from ledgerloom.queries.catalog import load_equivalent_sql
from ledgerloom.sources.tables import read_table, read_tables
from tests.support.building import create_df, make_statement_row, sheet, table
from tests.support.comparing import assert_matches_sql, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    estimates, probabilities, sorted_values: list, slack: float
) -> None:
    """Assert that each estimate is in ``sorted_values`` with a relative rank error within ``slack``."""
    for estimate, probability in zip(estimates, probabilities):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        margin = slack * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - margin <= probability * len(sorted_values) <= max_rank + margin
        )


def test_approx_ledger_profile_is_close_to_exact(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_sql(load_equivalent_sql("exact/ledger_profile"), data_dir)[1]
    }
    approx = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(analysis.approx_ledger_profile(spark, data_dir))
    }
    assert approx.keys() == exact.keys()
    for key, (*counts, amounts) in exact.items():
        assert list(approx[key][:2]) == counts[:2]
        assert list(approx[key][2:5]) == pytest.approx(counts[2:], rel=0.03, abs=1)
        if amounts:
            assert_quantiles(approx[key][5:], (0.01, 0.5, 0.99), amounts, slack=0.002)
        else:
            assert approx[key][5:] == (None, None, None)


def test_variance_percentiles_are_close_to_exact(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in run_sql(load_equivalent_sql("exact/budget_misses"), data_dir)[1]
    }
    approx = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(analysis.variance_percentiles(spark, data_dir))
    }
    assert approx.keys() == exact.keys()
    for key, (observations, *percentiles) in approx.items():
        assert observations == len(exact[key])
        assert_quantiles(
            np.round(percentiles, 9),
            (0.05, 0.5, 0.95),
            list(np.round(exact[key], 9)),
            slack=0.002,
        )


def test_forecasts_cover_expected_series(spark, data_dir):
    forecasts = analysis.revenue_forecast(spark, data_dir)
    assert (
        assert_matches_sql(
            forecasts.drop("forecast"),
            load_equivalent_sql("exact/forecast_months"),
            data_dir,
        )
        > 0
    )
    assert all(
        0 <= forecast < math.inf
        for (forecast,) in collect_sorted_rows(forecasts, "forecast")
    )


def test_forecasts_beat_prior_year_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    sales = read_table(spark, sample_dir, "sales_ops")
    release = learning.propose_budget(sales, 2024, str(tmp_path))
    holdout = np.array(
        collect_sorted_rows(
            release.table("forecasts").dropna(), "forecast", "prior_year", "actual"
        ),
        dtype=float,
    )
    model_error, baseline_error = abs(holdout[:, :2] - holdout[:, 2:]).sum(axis=0)
    assert model_error < 0.8 * baseline_error
    assert release.table("errors").first().error_ratio == pytest.approx(
        model_error / baseline_error
    )
    history_only_forecasts = forecast_revenue(
        sales.filter(F.year("month_end_date") < 2024).repartition(5), 2024
    )
    columns = ("entity", "product", "month_end", "forecast")
    assert collect_sorted_rows(history_only_forecasts, *columns) == collect_sorted_rows(
        release.table("forecasts"), *columns
    )


def test_forecast_recovers_trend_and_seasonality_despite_outliers(spark):
    def true_revenue(year: int, month: int) -> float:
        return round(
            1000 * 1.01 ** ((year - 2020) * 12 + month) * (1.5 if month == 12 else 1), 2
        )

    months = [(year, month) for year in range(2020, 2024) for month in range(1, 13)]
    outlier_factors = {(2023, 5): 100, (2022, 7): 0, (2021, 2): -1}
    series = {
        "Growing": lambda *period: round(
            true_revenue(*period) * outlier_factors.get(period, 1), 2
        ),
        "Only returns": lambda *period: -5,
    }
    sales = [
        dict(
            month_end_date=f"{year}-{month:02}-15",
            entity=name,
            product="Core",
            revenue=revenue_fn(year, month),
        )
        for name, revenue_fn in series.items()
        for year, month in months
    ]
    forecasts = collect_sorted_rows(
        forecast_revenue(table(spark, "sales_ops", sales), 2024),
        "entity",
        "month_end",
        "forecast",
    )
    expected = [true_revenue(2024, month) for month in range(1, 13)] + [0] * 12
    assert [forecast for *_, forecast in forecasts] == pytest.approx(
        expected, rel=0.001
    )


def test_classifier_is_at_least_as_accurate_as_lookup_baseline(
    spark, data_dir, tmp_path
):
    sheet_rows, accounts = read_tables(spark, data_dir, "sheet_rows", "dim_account")
    release = learning.train_label_model(sheet_rows, accounts, 2024, str(tmp_path))
    lines_sql = load_equivalent_sql("exact/labelled_lines")
    holdout_sql = f"SELECT * EXCLUDE (year) FROM ({lines_sql}) WHERE year >= 2024"
    assert_matches_sql(
        release.table("predictions").drop("predicted_group"), holdout_sql, data_dir
    )

    group_counts = defaultdict(Counter)
    training_sql = f"SELECT label, known_group FROM ({lines_sql}) WHERE year < 2024 AND known_group IS NOT NULL ORDER BY 2"
    for label, group in run_sql(training_sql, data_dir)[1]:
        group_counts[label][group] += 1
        group_counts[None][group] += 1
    holdout = collect_sorted_rows(
        release.table("predictions").dropna(), "label", "known_group", "predicted_group"
    )
    baseline_correct = sum(
        group_counts.get(label, group_counts[None]).most_common(1)[0][0] == known
        for label, known, _ in holdout
    )
    model_correct = sum(known == predicted for _, known, predicted in holdout)
    assert model_correct >= baseline_correct
    assert release.table("accuracy").first().accuracy == pytest.approx(
        model_correct / len(holdout)
    )


def test_saved_model_classifies_misspelled_and_unseen_labels(spark, tmp_path):
    rows = [
        make_statement_row("4001", "Goods sold", "1"),
        make_statement_row("6001", "Office wages", "1"),
        make_statement_row("6001", "Office rent", "1"),
    ]
    sheet_rows = table(spark, "sheet_rows", sheet("Actual P&L 2023", rows))
    account_rows = [
        {"account_code": "4001", "pnl_group": "Revenue"},
        {"account_code": "6001", "pnl_group": "Opex"},
    ]
    accounts = table(spark, "dim_account", account_rows)
    # The misspellings are synthetic test data.
    labels = create_df(
        spark, "label string", [("godos sold",), ("ofice wage",), ("§",)]
    )

    learning.train_label_model(sheet_rows, accounts, 2024, str(tmp_path))
    predictions = label_classifier.predict_groups(
        labels, learning.load_label_model(spark, str(tmp_path))
    )
    assert collect_sorted_rows(predictions) == [
        ("godos sold", "Revenue"),
        ("ofice wage", "Opex"),
        ("§", "Opex"),
    ]
    untrained_release = learning.train_label_model(
        sheet_rows, accounts, 2023, str(tmp_path)
    )
    assert (
        collect_sorted_rows(untrained_release.table("predictions"), "predicted_group")
        == [(None,)] * 3
    )


def scatter(clusters: list[np.ndarray]) -> float:
    return sum(
        ((points - points.mean(axis=0)) ** 2).sum()
        for points in clusters
        if len(points)
    )


def test_peer_group_inertia_does_not_exceed_equal_split_baseline(
    spark, data_dir, tmp_path
):
    release = learning.cluster_entity_peers(
        *read_tables(spark, data_dir, "fact_pnl", "dim_entity"), str(tmp_path)
    )
    members = release.table("members")
    assert (
        assert_matches_sql(
            members.drop("peer_group"),
            load_equivalent_sql("exact/cost_shares"),
            data_dir,
        )
        > 0
    )
    rows = collect_sorted_rows(
        members, "cogs_share", "entity", "opex_share", "peer_group"
    )
    points = np.array([(row[0], row[2]) for row in rows])
    groups = np.array([row[3] for row in rows])
    assert set(groups) <= {0, 1, 2, 3}
    assert (
        scatter([points[groups == group] for group in range(4)])
        <= scatter(np.array_split(points, 4)) + 1e-12
    )
    for group, cogs_share, opex_share, size in collect_sorted_rows(
        release.table("groups")
    ):
        assert size == (groups == group).sum()
        assert [cogs_share, opex_share] == pytest.approx(
            points[groups == group].mean(axis=0)
        )


def test_peer_groups_recover_separated_clusters_regardless_of_partitioning(spark):
    points = (
        [(0.2, 0.1)] * 30 + [(0.3, 0.9)] * 20 + [(0.7, 0.2)] * 15 + [(0.9, 0.8)] * 25
    )
    rows = [(f"E{n}", cogs, opex) for n, (cogs, opex) in enumerate(points)]
    shares = create_df(
        spark, "entity string, cogs_share double, opex_share double", rows
    )
    assignments = collect_sorted_rows(assign_peer_groups(shares))
    assert (
        len({row[1:] for row in assignments})
        == len({row[3] for row in assignments})
        == 4
    )
    assert collect_sorted_rows(assign_peer_groups(shares.repartition(7))) == assignments
    assert assign_peer_groups(shares.limit(0)).isEmpty()
