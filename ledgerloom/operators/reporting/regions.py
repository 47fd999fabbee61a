"""Regional ledger aggregates, whose size is independent of the number of entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from ledgerloom.functions.accounts import SCENARIOS
from ledgerloom.functions.money import sum_cents, to_cents
from ledgerloom.operators.lookup import fits_broadcast
from ledgerloom.operators.model.quality import row_count_aggregates
from ledgerloom.operators.model.standard import with_normalized_scenario
from ledgerloom.operators.model.star import with_region
from ledgerloom.operators.reporting.measures import (
    prepare_reporting_rows,
    sum_non_key_columns,
)

_GRAIN = ["month_end_date", "scenario", "account_code"]


def aggregate_ledger_by_region(fact: DataFrame, entities: DataFrame) -> DataFrame:
    """Aggregate ``amount``, ``row_count`` and ``null_amounts`` by region, date, scenario and account.

    Raw ledger rows are never shuffled. If the entity dimension is too large to broadcast, the ledger is
    pre-aggregated by entity before the region join.
    """
    rows = with_normalized_scenario(fact)
    aggs = [sum_cents(to_cents(col("amount"))).alias("amount"), *row_count_aggregates()]
    if not fits_broadcast(entities.select("entity", "region")):
        rows = rows.groupBy("entity", *_GRAIN).agg(*aggs)
        aggs = sum_non_key_columns(rows, ["entity", *_GRAIN])
    return with_region(rows, entities, _GRAIN).groupBy("region", *_GRAIN).agg(*aggs)


def count_reporting_entities(fact: DataFrame, entities: DataFrame) -> DataFrame:
    """Count distinct entities with a non-null amount per region, ``year`` and ``month_number``.

    The counts are returned per scenario, as ``actual_entities`` and ``budget_entities``.
    """
    month_cols = ["year", "month_number"]
    reported = (
        prepare_reporting_rows(fact.dropna(subset=["entity", "amount"]))
        .select("entity", *month_cols, "scenario")
        .distinct()
    )
    count_aggs = (
        count_if(col("scenario") == name).alias(f"{name.lower()}_entities")
        for name in SCENARIOS
    )
    return (
        with_region(reported, entities, month_cols)
        .groupBy("region", *month_cols)
        .agg(*count_aggs)
    )
