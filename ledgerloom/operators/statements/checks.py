"""Whether statements add up. A blanked cell lowers a KPI silently, but the sheet's own totals still show it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    when,
)

from ledgerloom.functions.accounts import ACCOUNT_CODE_PATTERN
from ledgerloom.functions.expressions import alias_columns
from ledgerloom.functions.labels import (
    is_profit_label,
    is_subtotal_label,
    is_total_label,
)
from ledgerloom.functions.money import (
    MONEY_TOTAL_TYPE,
    difference,
    null_to_zero,
    sum_money_array,
)
from ledgerloom.functions.text import trimmed
from ledgerloom.operators.sheets.grid import BLOCK_ROWS, SHEET
from ledgerloom.operators.statements.cleaning import (
    WIDTH_WITH_TOTAL,
    filter_account_rows,
)

# Twelve months and a total, each rounded to a whole unit, can be this far apart.
ROUNDING_TOLERANCE = Decimal("6.50")

_RUNNING_METRICS = ("computed", "null_cells")
_BLOCK_MONTH_KEY = [*SHEET, "block", "position"]


def check_row_totals(
    rows: DataFrame, tolerance: Decimal = ROUNDING_TOLERANCE
) -> DataFrame:
    """Account rows whose Total cell is unreadable or further than ``tolerance`` from the sum of their months."""
    measures = alias_columns(
        months_sum=sum_money_array(col("amounts")),
        null_months=size(F.filter("amounts", isnull)),
        stated_total=col("total"),
    )
    with_total = filter_account_rows(rows).filter(col("width") == WIDTH_WITH_TOTAL)
    # Coming out of a generator, the measures are not copied into the filter, which would parse the row again.
    totals = with_total.select(
        "workbook_id", "sheet", "row_idx", "account", inline(array(struct(*measures)))
    )
    checked = totals.withColumn(
        "difference", difference(col("stated_total"), col("months_sum"))
    )
    return checked.filter(
        col("stated_total").isNull() | (F.abs("difference") > tolerance)
    )


def find_uncoded_amounts(rows: DataFrame) -> DataFrame:
    """Rows that carry amounts but are neither accounts nor subtotals, with the ``months_sum`` that the fact lacks.

    Their code is missing or damaged. Where the first cell still holds one run of digits of a code's length, as
    ``4001.0`` does, that is given as ``likely_code``.
    """
    runs = regexp_extract_all(
        "account", lit(f"(?<![0-9]){ACCOUNT_CODE_PATTERN}(?![0-9])"), 0
    )
    uncoded = rows.filter(~col("is_account_row") & ~is_subtotal_label(col("line_item")))
    return uncoded.filter(exists("amounts", isnotnull)).select(
        "workbook_id",
        "sheet",
        "row_idx",
        "account",
        "line_item",
        when(size(runs) == 1, runs[0]).alias("likely_code"),
        sum_money_array(col("amounts")).alias("months_sum"),
    )


def reconcile_subtotals(rows: DataFrame) -> DataFrame:
    """Each stated subtotal and month beside the sum of the account rows that it covers.

    A profit line covers all accounts above it, and a ``Total`` line those since the previous ``Total`` line. Sums
    run within blocks of rows, and a block takes over what earlier blocks left, so no task sorts a whole sheet.
    """
    carried = _compute_block_offsets(
        _with_running_totals(rows.filter(col("height") > BLOCK_ROWS))
    )
    subtotals = (
        _with_running_totals(rows)
        .filter(~col("is_account_row"))
        .join(carried, _BLOCK_MONTH_KEY, "left")
    )

    def covered(tally: str) -> Column:
        before_block = null_to_zero(col(f"{tally}_before_block"))
        at_last_total = coalesce(
            before_block + col(f"{tally}_at_total"), f"{tally}_at_earlier_total", lit(0)
        )
        return (
            before_block
            + col(f"{tally}_so_far")
            - when(col("is_total"), at_last_total).otherwise(0)
        )

    computed = covered("computed").cast(MONEY_TOTAL_TYPE)
    return subtotals.select(
        "workbook_id",
        "sheet",
        "row_idx",
        (col("position") + 1).alias("month_number"),
        "label",
        col("amount").alias("stated"),
        computed.alias("computed"),
        difference(col("amount"), computed).alias("difference"),
        covered("null_cells").alias("null_cells"),
    )


def _with_running_totals(rows: DataFrame) -> DataFrame:
    """Account and subtotal cells with each tally from the top of the block: ``_so_far`` and ``_at_total`` before."""
    is_account = col("is_account_row")
    label = col("line_item")
    lines = rows.filter(
        is_account | is_total_label(label) | is_profit_label(label)
    ).select(
        *SHEET,
        "block",
        "row_idx",
        is_account,
        (~is_account & is_total_label(label)).alias("is_total"),
        when(~is_account, trimmed(label)).alias("label"),
        "amounts",
    )
    cells = lines.select(
        "*", posexplode_outer("amounts").alias("position", "amount")
    ).drop("amounts")
    down_the_block = Window.partitionBy(*_BLOCK_MONTH_KEY).orderBy("row_idx")
    so_far = down_the_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = down_the_block.rowsBetween(Window.unboundedPreceding, -1)
    shares = {
        "computed": null_to_zero(col("amount")),
        "null_cells": col("amount").isNull().cast("int"),
    }
    running = {
        f"{tally}_so_far": F.sum(when(is_account, shares[tally]).otherwise(0))
        for tally in _RUNNING_METRICS
    }
    at_total = {
        f"{tally}_at_total": last(_when_total_line(f"{tally}_so_far"), True)
        for tally in _RUNNING_METRICS
    }
    cells = cells.withColumns(
        {name: value.over(so_far) for name, value in running.items()}
    )
    return cells.withColumns(
        {name: value.over(above) for name, value in at_total.items()}
    )


def _compute_block_offsets(cells: DataFrame) -> DataFrame:
    """Per block and month, each tally from the top of the sheet: ``_before_block`` and ``_at_earlier_total``."""
    blocks = cells.groupBy(*_BLOCK_MONTH_KEY).agg(
        *(
            max_by(f"{tally}_so_far", "row_idx").alias(f"{tally}_at_end")
            for tally in _RUNNING_METRICS
        ),
        *(
            max_by(f"{tally}_so_far", _when_total_line("row_idx")).alias(
                f"{tally}_closed"
            )
            for tally in _RUNNING_METRICS
        ),
    )
    earlier = (
        Window.partitionBy(*SHEET, "position")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = {
        f"{tally}_before_block": null_to_zero(F.sum(f"{tally}_at_end").over(earlier))
        for tally in _RUNNING_METRICS
    }
    closed_at = {
        tally: col(f"{tally}_before_block") + col(f"{tally}_closed")
        for tally in _RUNNING_METRICS
    }
    at_total = {
        f"{tally}_at_earlier_total": last(closed_at[tally], True).over(earlier)
        for tally in _RUNNING_METRICS
    }
    return blocks.withColumns(before).select(
        *_BLOCK_MONTH_KEY, *before, *alias_columns(**at_total)
    )


def _when_total_line(column: str) -> Column:
    return when(col("is_total"), col(column))
