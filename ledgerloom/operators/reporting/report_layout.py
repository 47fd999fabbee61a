"""The configurable management report, whose lines cover account ranges and may include other lines.

A layout is first resolved to *ranges*: the disjoint account number intervals, from ``first`` to ``last``, that each
``line_code`` covers. Totals are then range-joined to those intervals, so each amount is counted once per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from ledgerloom.functions.accounts import KPI_RANGES, MAX_ACCOUNT_NUMBER, account_number
from ledgerloom.functions.expressions import typed_literal, alias_columns
from ledgerloom.functions.money import MONEY_TOTAL_TYPE, safe_ratio
from ledgerloom.functions.periods import month_end
from ledgerloom.operators.model.star import with_account_attributes
from ledgerloom.operators.reporting.kpis import compare_scenarios
from ledgerloom.operators.reporting.measures import prepare_reporting_rows, variance
from ledgerloom.operators.reporting.over_time import (
    build_month_spine,
    margin_gap_columns,
    with_prior_year,
)
from ledgerloom.sources.scratch import StagingTables, stage
from ledgerloom.sources.tables import SCHEMAS

# Default layout for models that define none. Each entry is (code, label, type, account range, included lines).
STANDARD_LINES = (
    ("revenue", "Revenue", "Account", KPI_RANGES["revenue"], []),
    ("cogs", "COGS", "Account", KPI_RANGES["cogs"], []),
    ("gross_profit", "Gross Profit", "Calc", (None, None), ["revenue", "cogs"]),
    ("opex", "Operating Expenses", "Account", KPI_RANGES["opex"], []),
    ("ebitda", "EBITDA", "Calc", (None, None), ["gross_profit", "opex"]),
    (
        "other",
        "Other Income / (Expense)",
        "Account",
        (KPI_RANGES["ebitda"][1] + 1, MAX_ACCOUNT_NUMBER),
        [],
    ),
    ("unclassified", "Unclassified", "Account", (0, KPI_RANGES["ebitda"][0] - 1), []),
    (
        "net_income",
        "Net Income",
        "Calc",
        (None, None),
        ["ebitda", "other", "unclassified"],
    ),
)

_LINE_COLUMNS = ["line_code", "line_order", "label", "line_type"]
_SCENARIO_COLUMNS = ("actual", "budget")
# Range joins use buckets of 1,000 account numbers as the join key. One row per group also joins to every line
# through the sentinel bucket -1.
_BUCKET_SIZE, _EVERY_LINE = 1000, -1


def build_standard_layout(spark: SparkSession) -> DataFrame:
    """Build a ``report_layout`` table from :data:`STANDARD_LINES`."""
    fields = (
        "line_order",
        "line_code",
        "label",
        "line_type",
        "account_from",
        "account_to",
        "includes",
    )
    lines = [
        dict(zip(fields, (order, code, label, line_type, *account_range, includes)))
        for order, (code, label, line_type, account_range, includes) in enumerate(
            STANDARD_LINES, 1
        )
    ]
    return spark.tvf.inline(
        typed_literal(lines, f"array<struct<{SCHEMAS['report_layout']}>>")
    )


def resolve_layout(layout: DataFrame) -> DataFrame:
    """Resolve every line to its account ranges.

    Includes may be nested to any depth, duplicated or cyclic, and may reference unknown lines. Their transitive
    closure is computed by doubling the search depth on each iteration.
    """
    self_edges = layout.selectExpr("line_code", "line_code AS reached", "0 AS steps")
    closure = self_edges.union(layout.selectExpr("line_code", "explode(includes)", "1"))
    depth = 1
    with StagingTables(layout.sparkSession) as staging:
        while True:
            frontier = closure.filter(col("steps") == depth).selectExpr(
                "line_code", "reached AS via"
            )
            extended = frontier.join(
                closure.withColumnRenamed("line_code", "via"), "via"
            )
            paths = closure.union(
                extended.select("line_code", "reached", col("steps") + depth)
            )
            closure = staging.stage(
                paths.groupBy("line_code", "reached").agg(
                    F.min("steps").alias("steps")
                ),
                "includes",
            )
            depth *= 2
            if closure.filter(col("steps") == depth).isEmpty():
                break
        direct_ranges = layout.select(
            col("line_code").alias("reached"), "account_from", "account_to"
        ).dropna()
        return stage(
            _merge_overlapping_ranges(closure.join(direct_ranges, "reached")),
            "line-ranges",
        )


def line_accounts(ranges: DataFrame, rows: DataFrame) -> DataFrame:
    """Build the ``line_code, account_code`` bridge table for the account codes present in ``rows``."""
    account_codes = rows.select("account_code").distinct()
    return _range_join(account_codes, ranges).select("line_code", "account_code")


def evaluate_lines(
    fact: DataFrame,
    layout: DataFrame,
    ranges: DataFrame,
    by: Sequence[str] = ("entity", "year"),
) -> DataFrame:
    """Return Actual, Budget and variance for each group and report line."""
    totals = compare_scenarios(fact, [*by, "account_number"])
    return _aggregate_by_line(totals, layout, ranges, by).select("*", *variance())


def build_monthly_lines(
    fact: DataFrame, layout: DataFrame, ranges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compare each line's amount and share of revenue with budget and prior year, per group and reported month."""
    key_cols = [*by, "year", "month_number"]
    totals = compare_scenarios(fact, [*key_cols, "account_number"])
    totals = totals.unionByName(
        build_month_spine(prepare_reporting_rows(fact), by), allowMissingColumns=True
    )
    is_revenue = col("account_number").between(*KPI_RANGES["revenue"])
    revenue_aggs = {
        f"revenue_{scenario}": F.sum(when(is_revenue, col(scenario)))
        for scenario in _SCENARIO_COLUMNS
    }
    margin_cols = {
        f"margin_{scenario}": safe_ratio(col(scenario), col(f"revenue_{scenario}"))
        for scenario in _SCENARIO_COLUMNS
    }
    lines = _aggregate_by_line(
        totals, layout, ranges, key_cols, **revenue_aggs
    ).withColumns(margin_cols)
    prior_year_cols = {"actual": "prior_year", "margin_actual": "margin_py"}
    return with_prior_year(
        lines, [*by, "month_number", "line_code"], prior_year_cols
    ).select(
        *by,
        month_end(col("year"), col("month_number")).alias("month_end"),
        *_LINE_COLUMNS,
        *_SCENARIO_COLUMNS,
        "prior_year",
        *variance(),
        *margin_cols,
        "margin_py",
        *alias_columns(**margin_gap_columns()),
    )


def account_detail(
    fact: DataFrame, accounts: DataFrame, by: Sequence[str] = ("entity", "cost_center")
) -> DataFrame:
    """Return Actual, Budget and variance per ``by`` and account, including the account name."""
    enriched = with_account_attributes(
        compare_scenarios(fact, [*by, "account_code"]), accounts, "account_name"
    )
    return enriched.select(
        *by, "account_code", "account_name", *_SCENARIO_COLUMNS, *variance()
    )


def drill_down_line(detail: DataFrame, ranges: DataFrame, line_code: str) -> DataFrame:
    """Filter :func:`account_detail` output to one line's accounts. An unknown ``line_code`` returns no rows."""
    return _range_join(detail, ranges.filter(col("line_code") == line_code)).select(
        *detail.columns
    )


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Clamp each line's ranges to valid account numbers and merge those that overlap or are adjacent."""
    bounds = alias_columns(
        first=greatest("account_from", lit(0)),
        last=least("account_to", lit(MAX_ACCOUNT_NUMBER)),
    )
    line_window = Window.partitionBy("line_code").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        line_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.select("line_code", *bounds)
        .filter("first <= last")
        .withColumn("after_gap", col("first") > prev_max_end + 1)
        .withColumn("run", count_if("after_gap").over(line_window))
        .groupBy("line_code", "run")
        .agg(*alias_columns(first=F.min("first"), last=F.max("last")))
        .drop("run")
    )


def _bucket(col_name: str) -> Column:
    return (col(col_name) / _BUCKET_SIZE).cast("int")


def _explode_range_buckets(ranges: DataFrame) -> DataFrame:
    return ranges.withColumn(
        "bucket", explode(sequence(_bucket("first"), _bucket("last")))
    )


def _in_range() -> Column:
    return col("account_number").between(col("first"), col("last"))


def _range_join(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    numbered = rows.withColumn("account_number", account_number(col("account_code")))
    bucketed = numbered.withColumn("bucket", _bucket("account_number"))
    return bucketed.join(_explode_range_buckets(ranges), "bucket").filter(_in_range())


def _aggregate_by_line(
    totals: DataFrame,
    layout: DataFrame,
    ranges: DataFrame,
    by: Sequence[str],
    **group_aggs: Column,
) -> DataFrame:
    """Roll up totals keyed by ``by`` and ``account_number`` to report lines, adding group-level ``group_aggs``.

    A line with no matching accounts is 0 if its group has any total for the scenario, and null otherwise.
    """
    lines = layout.select(*_LINE_COLUMNS)
    bridge = _explode_range_buckets(ranges).join(lines, "line_code")
    bridge = bridge.unionByName(
        lines.withColumn("bucket", lit(_EVERY_LINE)), allowMissingColumns=True
    )
    # A group has one row per account number. Once these share a partition, summing by line needs no further shuffle.
    group_window = Window.partitionBy(*by)
    zero_defaults = {
        f"zero_{scenario}": F.min(when(isnotnull(scenario), 0))
        for scenario in _SCENARIO_COLUMNS
    }
    windowed = totals.withColumns(
        {
            name: agg.over(group_window)
            for name, agg in (zero_defaults | group_aggs).items()
        }
    )
    windowed = windowed.withColumn(
        "leads", row_number().over(group_window.orderBy("account_number")) == 1
    )
    buckets = array(_bucket("account_number"), when(col("leads"), _EVERY_LINE))
    joined = windowed.withColumn("bucket", explode(buckets)).join(bridge, "bucket")
    line_aggs = {
        scenario: coalesce(
            F.sum(when(_in_range(), col(scenario))), F.min(f"zero_{scenario}")
        )
        for scenario in _SCENARIO_COLUMNS
    }
    line_aggs |= {name: F.min(name) for name in group_aggs}
    by_line = joined.filter(_in_range() | (col("bucket") == _EVERY_LINE)).groupBy(
        *by, *_LINE_COLUMNS
    )
    return by_line.agg(
        *(agg.cast(MONEY_TOTAL_TYPE).alias(name) for name, agg in line_aggs.items())
    )
