"""Tests that jobs with high-cardinality aggregations keep tasks small to avoid spills and out-of-memory errors."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.operators.analysis.distributions import budget_variance_percentiles
from ledgerloom.plans import ledger as posting
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import ledger as streaming
from ledgerloom.streaming.arrivals import read_table_stream
from ledgerloom.streaming.merged_table import MergedTable
from tests.support import building
from tests.support.comparing import get_physical_plan, collect_sorted_rows

POSTED_AT = datetime(2025, 2, 1)


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Lower the target task size so that a table with only a few rows is treated as large."""
    monkeypatch.setattr(
        "ledgerloom.sources.spreading.BYTES_PER_TASK",
        1600 // spark.sparkContext.defaultParallelism,
    )


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame written during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda *args: written_dfs.append(args[1]) or original_init(*args),
    )
    return written_dfs


@pytest.fixture
def inputs(spark) -> posting.PostingInputs:
    rows_by_table = {
        "sales_ops": [
            dict(month_end_date="2024-01-31", entity="North", product=name, revenue=5)
            for name in "AB"
        ],
        "headcount_ops": [],
        "dim_entity": [dict(entity="North", rent_base=1)],
        "dim_product": [dict(product=name, revenue_account="4001") for name in "AB"],
        "dim_cost_center": [],
        "dim_account": [],
    }
    return posting.PostingInputs(
        *(building.table(spark, name, rows_by_table[name]) for name in rows_by_table)
    )


def count_partitions_before_aggregation(df) -> int:
    """Return the partition count of the repartition before the first aggregation, or 0 if there is none."""
    pre_aggregation_plan = get_physical_plan(df).partition(") HashAggregate")[0]
    repartition_match = re.search(r"(\d+)\), REPARTITION_BY_NUM", pre_aggregation_plan)
    return int(repartition_match[1]) if repartition_match else 0


def test_publish_model_repartitions_before_netting_without_changing_spark_conf(
    spark, inputs, tmp_path, written
):
    original_conf = spark.conf.getAll
    balance_df = posting.publish_model(inputs, str(tmp_path), POSTED_AT).table(
        "trial_balance"
    )
    assert collect_sorted_rows(
        balance_df.filter("account_code = '4001' AND scenario = 'ACTUAL'"), "credit"
    ) == [(10,)]
    assert [
        count_partitions_before_aggregation(df) > 0
        for df in written
        if "net_amount" in df.columns
    ] == [True]
    assert spark.conf.getAll == original_conf


def test_trial_balance_merge_partition_count_scales_with_table_size(
    spark, inputs, tmp_path, tiny_tasks, written
):
    accounts_df = building.table(spark, "dim_account", [dict(account_code="4001")])
    target_table = MergedTable(spark, str(tmp_path / "table"))
    partition_counts = []
    for amount in (1, 2, -7):
        rows = [
            building.make_ledger_row(
                "2024-01-31", "Actual", "4001", amount, cost_center=None
            )
        ]
        building.write_table(tmp_path / "inbox", "fact_pnl", rows, f"load{amount}")
        stream_df = read_table_stream(spark, tmp_path / "inbox", "fact_pnl")
        balance_df = streaming.update_trial_balance(
            stream_df, inputs.entities, accounts_df, target_table
        )
        partition_counts.append(count_partitions_before_aggregation(balance_df))
    assert collect_sorted_rows(balance_df, "cost_center", "postings", "debit") == [
        (None, 3, 4)
    ]
    assert partition_counts[1] < partition_counts[2]
    assert [
        count_partitions_before_aggregation(df) > 0
        for df in written
        if "postings" in df.columns
    ] == [True] * 3


def test_monthly_variance_partition_count_scales_with_ledger_size(
    spark, tmp_path, tiny_tasks
):
    rows = [
        building.make_ledger_row("2024-01-31", "Actual", "4001", 3),
        building.make_ledger_row("2024-01-15", "Budget", "4001", 2),
    ]
    partition_counts = []
    for name in ("first", "second"):
        building.write_table(tmp_path / "fact_pnl.parquet", "fact_pnl", rows, name)
        percentiles_df = budget_variance_percentiles(
            read_table(spark, str(tmp_path), "fact_pnl")
        )
        partition_counts.append(count_partitions_before_aggregation(percentiles_df))
    assert partition_counts[0] < partition_counts[1]
    assert get_physical_plan(percentiles_df).count(") Exchange") == 2
    assert collect_sorted_rows(percentiles_df, "observations", "p50") == [(1, 0.5)]


@pytest.mark.parametrize("job", [posting.publish_ledger, posting.publish_model])
def test_postings_are_partitioned_by_year_and_scenario_without_sorting(
    spark, inputs, tmp_path, job
):
    job(inputs, str(tmp_path), POSTED_AT)
    partition_dirs = tmp_path.glob("*/fact_pnl.parquet/year=2024/scenario=*")
    assert sorted(path.name for path in partition_dirs) == [
        "scenario=ACTUAL",
        "scenario=BUDGET",
    ]
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    recent_executions = status_store.executionsList(
        max(status_store.executionsCount() - 30, 0), 30
    )
    plans = (
        recent_executions.apply(n).physicalPlanDescription()
        for n in range(recent_executions.size())
    )
    (write_plan,) = (
        plan
        for plan in plans
        if re.search(rf"Arguments: file:{re.escape(str(tmp_path))}/\S+/fact_pnl", plan)
    )
    assert not re.search(r"year#\d+ ASC", write_plan)


def test_postings_are_repartitioned_before_counting_within_and_across_batches(
    spark, tmp_path, tiny_tasks, written
):
    sale_row = building.make_ledger_row(
        None, "Actual", "4001", 5, None, cost_center=None
    )
    building.write_table(
        tmp_path / "inbox",
        "fact_pnl",
        [sale_row, sale_row, sale_row | {"cost_center": ""}],
        "first",
    )
    building.write_table(
        tmp_path / "inbox", "fact_pnl", [sale_row | {"scenario": " actual"}], "second"
    )
    stream_df = read_table_stream(
        spark, tmp_path / "inbox", "fact_pnl", files_per_batch=1
    )
    duplicates_df = streaming.update_repeated_postings(
        stream_df, MergedTable(spark, str(tmp_path / "table"))
    )
    assert [
        count_partitions_before_aggregation(df) > 0 for df in (*written, duplicates_df)
    ] == [True] * 3
    assert get_physical_plan(duplicates_df).count(") Exchange") == 1
    assert collect_sorted_rows(
        duplicates_df, "cost_center", "copies", "excess_amount"
    ) == [(None, 3, 10)]
