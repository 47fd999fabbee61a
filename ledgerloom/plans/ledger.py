"""Jobs that post the ledger from sales and headcount data and publish its dimensional model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from ledgerloom.functions.periods import timestamp_ntz_literal
from ledgerloom.operators.model.dimensions import build_calendar, distinct_years
from ledgerloom.operators.model.standard import union_by_name
from ledgerloom.operators.posting.postings import post_ledger
from ledgerloom.operators.posting.rollups import total_sales_by_key
from ledgerloom.operators.posting.rules import DEFAULT_RULES, PostingRules
from ledgerloom.operators.reporting.income_statement import build_statements
from ledgerloom.operators.reporting.trial_balance import compute_net_balances
from ledgerloom.plans.reporting import add_standard_layout
from ledgerloom.session import changed_settings
from ledgerloom.sources.releases import Draft, Release, publish
from ledgerloom.sources.spreading import repartition_by_size
from ledgerloom.sources.tables import read_tables

_LEDGER_PARTITION_COLUMNS = ("year", "scenario")

# Concurrent writers keep one file open per year and scenario in each task, avoiding a sort that would spill every
# row. Small row groups limit the memory those writers buffer. They also allow small input splits, which the ledger
# needs because each row takes only a few bytes on disk.
_LEDGER_SPARK_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    "parquet.block.size": str(8 << 20),
    "spark.sql.files.maxPartitionBytes": "16m",
}


@dataclass(frozen=True)
class PostingInputs:
    """Input tables for posting a ledger."""

    sales: DataFrame
    headcount: DataFrame
    entities: DataFrame
    products: DataFrame
    cost_centers: DataFrame
    accounts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> PostingInputs:
        """Read the input tables from ``folder``."""
        table_names = (
            "sales_ops",
            "headcount_ops",
            "dim_entity",
            "dim_product",
            "dim_cost_center",
            "dim_account",
        )
        return cls(*read_tables(spark, folder, *table_names))


def publish_ledger(
    inputs: PostingInputs,
    location: str,
    posted_at: datetime,
    rules: PostingRules = DEFAULT_RULES,
) -> Release:
    """Post the Actual and Budget ledger and publish it as ``fact_pnl``.

    The table is partitioned by year and scenario, with ``loaded_at`` set to ``posted_at``.
    """
    spark = inputs.sales.sparkSession
    with changed_settings(spark, _LEDGER_SPARK_CONF), publish(spark, location) as draft:
        _add_ledger(draft, inputs, posted_at, rules)
    return draft.release


def publish_model(
    inputs: PostingInputs,
    location: str,
    posted_at: datetime,
    rules: PostingRules = DEFAULT_RULES,
) -> Release:
    """Post the ledger and publish the full model.

    Publishes the fact tables ``fact_pnl``, ``trial_balance``, ``sales_ops`` and ``headcount_ops``, partitioned by year
    and, where present, scenario; five ``dim_`` tables; a ``report_layout``; and the consolidated ``statements``.
    """
    spark = inputs.sales.sparkSession
    with changed_settings(spark, _LEDGER_SPARK_CONF), publish(spark, location) as draft:
        _add_ledger(draft, inputs, posted_at, rules)
        add_standard_layout(draft)
        draft.add_table("dim_account", inputs.accounts)
        draft.add_table("dim_entity", inputs.entities)
        draft.add_table("dim_cost_center", inputs.cost_centers)
        draft.add_table("dim_product", inputs.products)
        ops_tables = {"sales_ops": inputs.sales, "headcount_ops": inputs.headcount}
        for name, df in ops_tables.items():
            draft.add_table(
                name,
                df.withColumn("year", year("month_end_date")),
                partition_by=["year"],
            )
        month_end_dates = union_by_name(
            [df.select("month_end_date") for df in ops_tables.values()]
        )
        draft.add_table("dim_date", build_calendar(distinct_years(month_end_dates)))

        ledger = draft.table("fact_pnl")
        # The number of postings per entity is bounded by the calendar and the dimensions, which limits skew.
        by_entity = repartition_by_size(ledger, "entity", weight=3)
        draft.add_table(
            "trial_balance",
            compute_net_balances(by_entity, inputs.accounts),
            _LEDGER_PARTITION_COLUMNS,
        )
        draft.add_table("statements", build_statements(ledger, inputs.accounts))
    return draft.release


def _add_ledger(
    draft: Draft, inputs: PostingInputs, posted_at: datetime, rules: PostingRules
) -> None:
    sales_totals = draft.stage(total_sales_by_key(inputs.sales), "sales-totals")
    dimensions = (
        inputs.entities,
        inputs.products,
        inputs.cost_centers,
        inputs.accounts,
    )
    ledger = post_ledger(sales_totals, inputs.headcount, *dimensions, rules)
    draft.add_table(
        "fact_pnl",
        ledger.withColumn("loaded_at", timestamp_ntz_literal(posted_at)),
        _LEDGER_PARTITION_COLUMNS,
    )
