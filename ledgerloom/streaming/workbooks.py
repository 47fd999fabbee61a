"""Incrementally update the model and the dashboard from a stream of workbook files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.operators.model.quality import month_coverage, row_count_aggregates
from ledgerloom.plans.reporting import refresh_dashboard
from ledgerloom.plans.statements import add_dimensions, extract_latest_facts
from ledgerloom.sources.releases import Draft, Release, get_latest_release, publish
from ledgerloom.sources.storage import join_path
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.merged_table import ROWS_TABLE_NAME, MergedTable, MergeRule

# If a file was delivered more than once, keep only the latest delivery.
_LATEST_VERSIONS_SQL = """
SELECT facts.*
FROM {rows} facts
LEFT SEMI JOIN (
    SELECT scenario, year, max(struct(loaded_at, file_id, delivery)) AS version
    FROM (SELECT DISTINCT entity, scenario, year, loaded_at, file_id, delivery FROM {rows})
    GROUP BY entity, scenario, year
) latest
ON facts.scenario = latest.scenario AND facts.year = latest.year
    AND facts.file_id = version.file_id AND facts.delivery = version.delivery
"""


def get_facts_table(spark: SparkSession, location: str) -> MergedTable:
    """Return the statement fact table of the model at ``location``."""
    return MergedTable(spark, join_path(location, "facts"))


def update_model(files_df: DataFrame, location: str, refreshed_at: datetime) -> Release:
    """Merge new workbook files from a stream into the model, and publish the same tables as a full rebuild.

    Only new files are read, each once. A statement fully replaces its earlier versions. Versions are ordered by
    arrival time rather than by batch, so ``fact_pnl`` and its dimensions always match a full rebuild from all
    files. ``unreadable_files`` and ``unusable_sheets`` accumulate all rejected inputs, and ``coverage`` reports the
    completeness of each month and scenario.
    """

    def extract_batch_facts(batch_df: DataFrame, draft: Draft) -> DataFrame:
        return (
            extract_latest_facts(draft, batch_df)
            .distinct()
            .withColumn("delivery", lit(draft.release.name))
        )

    table = get_facts_table(files_df.sparkSession, location)
    fact_df = table.update_from(
        files_df, MergeRule(extract_batch_facts, _LATEST_VERSIONS_SQL)
    )
    facts_release = get_latest_release(table.spark, table.location)
    with publish(table.spark, location) as draft:
        for name in facts_release.outputs:
            draft.link(
                "fact_pnl" if name == ROWS_TABLE_NAME else name, facts_release, name
            )
        add_dimensions(draft, fact_df)
        counts_df = fact_df.groupBy("month_end_date", "scenario").agg(
            *row_count_aggregates()
        )
        draft.add_table(
            "coverage", month_coverage(counts_df, draft.table("dim_date"), refreshed_at)
        )
    return draft.release


def update_dashboard(
    files_df: DataFrame,
    entities_df: DataFrame,
    accounts_df: DataFrame,
    location: str,
    refreshed_at: datetime,
) -> Release:
    """Update the model at ``location`` with new files, and publish its dashboard to the ``dashboard`` subdirectory.

    ``entities_df`` provides the regions and ``accounts_df`` the account hierarchy. Because statements arrive
    incrementally, the measures also include the number of entities that have reported for each month.
    """
    model = update_model(files_df, location, refreshed_at)
    fact_df = read_table(model.spark, model.folder, "fact_pnl")
    return refresh_dashboard(
        fact_df,
        entities_df,
        accounts_df,
        join_path(location, "dashboard"),
        refreshed_at,
        count_entities=True,
    )
