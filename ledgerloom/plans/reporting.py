"""Jobs that prepare the booked ledger for analysts and for the dashboard."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.model import quality
from ledgerloom.operators.model.dimensions import build_calendar, distinct_years
from ledgerloom.operators.model.standard import standardize
from ledgerloom.operators.model.star import with_region
from ledgerloom.operators.reporting import report_layout, variances
from ledgerloom.operators.reporting.kpi_pack import (
    build_kpi_pack,
    aggregate_kpis_by_scenario,
)
from ledgerloom.operators.reporting.kpis import build_cards, build_trend, aggregate_kpis
from ledgerloom.operators.reporting.over_time import build_monthly_measures
from ledgerloom.operators.reporting.regions import (
    aggregate_ledger_by_region,
    count_reporting_entities,
)
from ledgerloom.sources.releases import Draft, Release, publish
from ledgerloom.sources.tables import resolve_release, read_tables

STANDARD_VIEW = "vw_fact_pnl"
PACK_VIEW = "vw_kpi_pack"

_MODEL_TABLES = ("fact_pnl", "dim_entity", "dim_account")

_log = logging.getLogger(__name__)


def register_standard_view(fact: DataFrame) -> DataFrame:
    """Register the standardised fact table as the temp view ``vw_fact_pnl`` and return it."""
    standardized = standardize(fact)
    standardized.createOrReplaceTempView(STANDARD_VIEW)
    return standardized


def check_ledger(fact: DataFrame, location: str) -> Release:
    """Publish the ledger's ``duplicate_keys`` and ``missing_months``. Counts are logged and added to the release notes.

    The ledger is scanned twice: once for duplicate keys, and once for ``monthly_kpis``, the small aggregate used to
    find missing months.
    """
    with publish(fact.sparkSession, location) as draft:
        draft.add_table("monthly_kpis", aggregate_kpis_by_scenario(standardize(fact)))
        draft.add_table("duplicate_keys", quality.find_duplicate_keys(fact))
        monthly = draft.table("monthly_kpis")
        draft.add_table(
            "missing_months",
            quality.find_missing_months(
                monthly, build_calendar(distinct_years(monthly))
            ),
        )
        issue_counts = {
            name: draft.table(name).count()
            for name in ("duplicate_keys", "missing_months")
        }
        draft.release.notes.update(issue_counts)
    _log.log(
        logging.WARNING if any(issue_counts.values()) else logging.INFO,
        "the ledger checks found %s",
        issue_counts,
    )
    return draft.release


def prepare_kpi_pack(fact: DataFrame, location: str) -> DataFrame:
    """Register ``vw_fact_pnl`` and ``vw_kpi_pack``, run the ledger's data quality checks, and return the KPI pack.

    The check results are published at ``location``. They are warnings only and never change the KPI pack.
    """
    register_standard_view(fact)
    kpi_pack = build_kpi_pack(check_ledger(fact, location).table("monthly_kpis"))
    kpi_pack.createOrReplaceTempView(PACK_VIEW)
    return kpi_pack


def refresh_dashboard(
    fact: DataFrame,
    entities: DataFrame,
    accounts: DataFrame,
    location: str,
    refreshed_at: datetime,
    count_entities: bool = False,
) -> Release:
    """Publish the dashboard's overview tables.

    Publishes ``measures``, ``cards``, ``trend``, ``bridge``, ``level1_bridge``, ``matrix``, ``top_variances`` and
    ``coverage``. All are derived from ``regional_ledger``, an aggregate that takes one scan of the ledger and does not
    grow with the number of entities. ``count_entities`` adds the number of reporting entities to the measures, at the
    cost of a second scan. Fails if a dimension has duplicate keys, since the join would double-count amounts.
    """
    with publish(fact.sparkSession, location) as draft:
        entity_counts = (
            [count_reporting_entities(fact, entities)] if count_entities else []
        )
        _add_overview(draft, fact, entities, accounts, refreshed_at, *entity_counts)
    return draft.release


def publish_pnl_pages(
    spark: SparkSession,
    model_path: str,
    layout: DataFrame,
    location: str,
    refreshed_at: datetime,
) -> Release:
    """Publish the full dashboard (overview and P&L pages) for ``model_path``, a folder of tables or a release.

    ``report_lines`` has every line of the layout with its margins, per region and month. To drill through, join a
    line's rows in ``line_accounts`` to ``account_detail``. The release also includes the ``report_layout`` and links
    to the model's tables, so reports can be run against it.
    """
    fact, entities, accounts = read_tables(spark, model_path, *_MODEL_TABLES)
    with publish(spark, location) as draft:
        draft.add_table("report_layout", layout)
        detail = report_layout.account_detail(
            fact, accounts, ["year", "month_end", "entity", "cost_center"]
        )
        draft.add_table(
            "account_detail",
            with_region(detail, entities, ["month_end", "account_code"]),
            ["year"],
        )
        ledger = _add_overview(draft, fact, entities, accounts, refreshed_at)
        ranges = report_layout.resolve_layout(layout)
        draft.add_table(
            "report_lines",
            report_layout.build_monthly_lines(ledger, layout, ranges, ["region"]),
        )
        draft.add_table("line_accounts", report_layout.line_accounts(ranges, ledger))
        for name in _MODEL_TABLES:
            draft.link(name, resolve_release(spark, model_path, name), name)
    return draft.release


def add_standard_layout(draft: Draft) -> None:
    """Add the default ``report_layout``, which the model's reports use unless given another layout."""
    draft.add_table(
        "report_layout", report_layout.build_standard_layout(draft.release.spark)
    )


def _add_overview(
    draft: Draft,
    fact: DataFrame,
    entities: DataFrame,
    accounts: DataFrame,
    refreshed_at: datetime,
    *entity_counts: DataFrame,
) -> DataFrame:
    """Start writing the overview tables and return the regional ledger."""
    draft.add_table("regional_ledger", aggregate_ledger_by_region(fact, entities))
    quality.validate_unique_dimension_keys(
        {"entity": entities, "account_code": accounts}
    )
    ledger = draft.table("regional_ledger")
    calendar = build_calendar(distinct_years(ledger))
    draft.add_table(
        "measures", build_monthly_measures(ledger, ["region"], *entity_counts)
    )
    draft.add_table("cards", build_cards(aggregate_kpis(ledger, ["year", "region"])))
    draft.add_table("trend", build_trend(ledger, calendar))
    draft.add_table(
        "bridge", variances.build_bridge(ledger, accounts, by=["region", "year"])
    )
    draft.add_table(
        "level1_bridge",
        variances.build_level_bridge(ledger, accounts, by=["region", "year"]),
    )
    draft.add_table("matrix", variances.build_matrix(ledger, accounts))
    draft.add_table("top_variances", variances.find_top_variances(ledger, accounts))
    draft.add_table("coverage", quality.month_coverage(ledger, calendar, refreshed_at))
    return ledger
