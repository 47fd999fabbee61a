"""Statement versioning. Entities resubmit the same scenario and year, and the latest version takes precedence.

A *version* is all usable sheets of one workbook for one scenario and year. Versions are ordered by arrival time, then
by workbook ID. ``uploads`` is always a DataFrame with the columns ``workbook_id, entity, arrived_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    posexplode,
    rank,
    struct,
    when,
)

from ledgerloom.functions.accounts import normalize_scenario
from ledgerloom.functions.expressions import alias_columns
from ledgerloom.functions.periods import MONTH_NAMES, month_end
from ledgerloom.operators.ordering import with_lag
from ledgerloom.operators.sheets.headers import find_statement_headers
from ledgerloom.operators.statements.cleaning import (
    filter_account_rows,
    first_account_row,
    is_usable,
    to_long_format,
    filter_statement_sheets,
    extract_statement_rows,
    with_period_attributes,
)
from ledgerloom.sources.scratch import stage

STATEMENT_KEY = ["entity", "scenario", "year"]
ARRIVAL_ORDER = ["arrived_at", "workbook_id"]


def build_versions(statements: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the usable statement layouts with ``entity``, ``arrived_at`` and a normalised ``scenario``."""
    usable = statements.filter(is_usable()).join(
        uploads.select("workbook_id", "entity", "arrived_at"), "workbook_id"
    )
    return usable.withColumn("scenario", normalize_scenario(col("scenario")))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the layouts of each statement's latest version. Each task drops older versions before the shuffle."""
    newest_first = Window.partitionBy(*STATEMENT_KEY).orderBy(*map(desc, ARRIVAL_ORDER))
    return (
        versions.withColumn("age", rank().over(newest_first))
        .filter(col("age") == 1)
        .drop("age")
    )


def build_version_facts(grid: DataFrame, versions: DataFrame) -> DataFrame:
    """Build fact rows for the given versions, with ledger column names and lineage to the source cells."""
    return with_period_attributes(
        to_long_format(extract_statement_rows(grid, versions))
    ).select(
        "entity",
        "workbook_id",
        "arrived_at",
        "sheet",
        "sheet_idx",
        "row_idx",
        "month_end_date",
        "year",
        "month_number",
        "quarter",
        "year_month",
        "scenario",
        col("account").alias("account_code"),
        "line_item",
        "amount",
    )


def find_restatements(grid: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each account and month that was ``added``, ``removed`` or ``changed`` since the previous version.

    A version takes part in up to two comparisons, once as the new side and once as the old. Its rows are parsed
    once and exploded per comparison, so a single aggregation replaces a full outer self-join of the facts.
    """
    versions = stage(versions, "versions")
    compared_versions = versions.join(
        _build_version_comparisons(versions), ["workbook_id", "scenario", "year"]
    )
    rows = filter_account_rows(extract_statement_rows(grid, compared_versions)).select(
        "*", inline("comparisons")
    )
    is_new = col("workbook_id") == col("new_workbook_id")
    by_account = rows.groupBy(
        *STATEMENT_KEY, "new_workbook_id", "previous_workbook_id", "account"
    ).agg(
        bool_or(~is_new).alias("in_old"),
        bool_or(is_new).alias("in_new"),
        _monthly_sums_agg(~is_new).alias("old"),
        _monthly_sums_agg(is_new).alias("new"),
    )
    by_month = by_account.select(
        "*", posexplode(arrays_zip("old", "new")).alias("position", "amount")
    )
    old = col("amount.old")
    new = col("amount.new")
    kind = (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when(~old.eqNullSafe(new), "changed")
    )
    return by_month.select(
        "entity",
        col("new_workbook_id").alias("workbook_id"),
        "previous_workbook_id",
        "scenario",
        month_end(col("year"), col("position") + 1).alias("month_end_date"),
        col("account").alias("account_code"),
        *alias_columns(old_amount=old, new_amount=new, change_kind=kind),
    ).filter(col("change_kind").isNotNull())


def summarize_templates(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return usage counts and first/last seen times per statement template (width, header row and start row)."""
    layouts = find_statement_headers(
        filter_statement_sheets(grid), start_row=first_account_row()
    )
    return (
        layouts.join(uploads, "workbook_id")
        .groupBy("width", "header_row", "start_row", is_usable().alias("usable"))
        .agg(
            count("*").alias("sheets"),
            count_distinct("entity").alias("entities"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def _build_version_comparisons(versions: DataFrame) -> DataFrame:
    """Collect the one or two (new, previous) workbook pairs that each version belongs to into ``comparisons``."""
    version_keys = versions.select(*STATEMENT_KEY, *ARRIVAL_ORDER).distinct()
    pairs = with_lag(
        version_keys,
        "previous_workbook_id",
        "workbook_id",
        STATEMENT_KEY,
        ARRIVAL_ORDER,
    ).dropna()
    id_cols = ("new_workbook_id", "previous_workbook_id")
    exploded = pairs.withColumnRenamed("workbook_id", id_cols[0]).withColumn(
        "workbook_id", explode(array(*id_cols))
    )
    return exploded.groupBy("workbook_id", "scenario", "year").agg(
        collect_list(struct(*id_cols)).alias("comparisons")
    )


def _monthly_sums_agg(condition: Column) -> Column:
    return array(
        *(
            F.sum(when(condition, col("amounts")[month_idx]))
            for month_idx in range(len(MONTH_NAMES))
        )
    )
