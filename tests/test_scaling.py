"""Scalability tests for query plans and results on very large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from ledgerloom.operators.lookup import join_salted, look_up
from ledgerloom.operators.ordering import with_global_row_number, with_lag
from ledgerloom.operators.reporting.regions import aggregate_ledger_by_region
from ledgerloom.operators.sheets.grid import BLOCK_ROWS
from ledgerloom.operators.statements.checks import reconcile_subtotals
from ledgerloom.operators.statements.cleaning import extract_statement_rows
from ledgerloom.queries.catalog import QUERIES, load_equivalent_sql
from ledgerloom.sources.tables import read_tables
from tests.support.comparing import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "name",
    [
        "clean_wide_statement",
        "column_profile",
        "coverage_report",
        "kpi_cards",
        "missing_months",
        "pnl_layout",
        "pnl_statement",
        "post_cogs",
        "post_fixed_costs",
        "statement_ledger_reconciliation",
        "subtotal_reconciliation",
        "year_to_date_kpis",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, small_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow|Pandas",
        get_physical_plan(QUERIES[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name", ["enrich_fact", "star_slice", "dashboard_refresh", "stream_trial_balance"]
)
def test_results_match_sql_with_broadcast_disabled(spark, awkward_dir, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), load_equivalent_sql(name), awkward_dir
    )


@pytest.mark.parametrize("name", ["enrich_fact", "star_slice"])
def test_query_is_lazy_and_pushes_down_filters_with_broadcast_disabled(
    spark, small_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=None)
    plan = get_physical_plan(
        QUERIES[name](spark, small_dir).where("month_end_date = '2024-03-31'")
    )
    assert max(get_job_ids(), default=None) == last_job_id
    assert plan.count("fact_pnl.parquet") == 1
    assert re.search(r"PushedFilters: .*EqualTo\(month_end_date,2024-03-31\)", plan)
    assert not re.search("Broadcast|Cartesian|Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_dashboard_aggregates_ledger_before_shuffle(
    spark, small_dir, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    plan = get_physical_plan(
        aggregate_ledger_by_region(
            *read_tables(spark, small_dir, "fact_pnl", "dim_entity")
        )
    )
    assert (
        plan.index("fact_pnl.parquet")
        < plan.index("partial_sum")
        < plan.index(") Exchange")
    )


@pytest.mark.parametrize(
    ("name", "source", "scans"),
    [
        ("kpi_pack", "fact_pnl", 2),
        ("dashboard_refresh", "fact_pnl", 1),
        ("build_ledger", "sales_ops", 1),
    ],
)
def test_job_avoids_redundant_source_scans(
    spark, small_dir, monkeypatch, name, source, scans
):
    output_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda *args: output_dfs.append(args[1]) or original_init(*args),
    )
    output_dfs.append(QUERIES[name](spark, small_dir))
    assert (
        sum(get_physical_plan(df).count(f"{source}.parquet") for df in output_dfs)
        == scans
    )


@pytest.mark.parametrize("name", ["month_snapshot", "drill_through", "star_slice"])
def test_query_pushes_down_period_filter_and_prunes_columns(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert re.search(r"PushedFilters: .*\(month_end_date,2024-12-31\)", plan)
    assert "loaded_at" not in plan


@pytest.mark.parametrize(
    "name",
    ["kpi_measures", "trial_balance", "variance_bridge", "approx_ledger_profile"],
)
def test_report_scans_ledger_once_and_shuffles_only_partial_aggregates(
    spark, small_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert (
        plan.count("fact_pnl.parquet")
        == len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == 1
    )
    assert "partial_" in plan


def test_large_sheet_is_distributed_across_partitions(spark, configure):
    # This sheet compresses to a few hundred kilobytes, so AQE would otherwise coalesce its partitions.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    num_rows = 40 * BLOCK_ROWS
    is_total = col("id") % 100 == 99
    amount = when(is_total, "99").otherwise("1")
    grid_df = spark.range(num_rows).select(
        lit(1).alias("workbook_id"),
        lit(0).alias("sheet_idx"),
        lit("Actual P&L 2024").alias("sheet"),
        col("id").cast("int").alias("row_idx"),
        array(when(~is_total, "4001"), lit("Total"), *[amount] * 12).alias("cells"),
    )
    subtotals_df = reconcile_subtotals(
        extract_statement_rows(grid_df.checkpoint())
    ).withColumn("task", spark_partition_id())
    partition_stats = (
        subtotals_df.groupBy("task")
        .agg(count("*").alias("rows"), F.max(F.abs("difference")).alias("gap"))
        .collect()
    )
    assert sum(stats.rows for stats in partition_stats) == num_rows // 100 * 12
    assert max(stats.rows for stats in partition_stats) < num_rows // 100 * 12 / 3
    assert {stats.gap for stats in partition_stats} == {0}


@pytest.mark.parametrize(
    ("join", "spread_by", "how"),
    [
        (look_up, ["id"], "left"),
        (look_up, ["id"], "left_semi"),
        (join_salted, "id", "left"),
        (join_salted, "id", "inner"),
    ],
)
def test_skewed_key_is_salted_when_dimension_is_too_large_to_broadcast(
    spark, configure, join, spread_by, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.shuffle.partitions": "36",
        }
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    dim_df = spark.range(4000).select(
        col("id").alias("key"), (col("id") % 7).alias("region")
    )
    # A third of the rows share one join key, and another third have a null key.
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 5000)
    fact_df = spark.range(60_000, numPartitions=24).select(join_key.alias("key"), "id")
    joined_df = join(fact_df, dim_df, "key", spread_by, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )
    assert (
        max(
            size
            for (size,) in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        < 20_000 / 2
    )


def test_range_partitioned_row_number_and_lag_match_window_functions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).select(
        (col("id") % 3).alias("group"), F.hash("id").alias("value")
    )
    numbered_df = with_global_row_number(df, "position", ["value"])
    assert len(numbered_df.inputFiles()) == 8
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df.withColumn("position", row_number().over(Window.orderBy("value")))
    )
    expected_lag_df = df.withColumn(
        "previous", lag("value").over(Window.partitionBy("group").orderBy("value"))
    )
    assert collect_sorted_rows(
        with_lag(df, "previous", "value", ["group"], ["value"])
    ) == collect_sorted_rows(expected_lag_df)
