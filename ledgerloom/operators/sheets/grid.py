"""Helpers for the grid, a single DataFrame that holds any number of sheets of any width.

The grid schema is ``workbook_id, sheet_idx, sheet, row_idx, cells``. Indexes are zero-based, ``cells`` is an array of
nullable strings that may be shorter than the sheet's width, and an empty sheet is one placeholder row with a null
``row_idx``.

Sheet-level values are computed in two steps. :func:`describe_sheets` aggregates each sheet to one
*layout* row, and :func:`join_layouts` joins that row back to the sheet's rows. Neither step collects a whole
sheet in one task, so both tolerate heavily skewed sheet sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.expressions import alias_columns

SHEET = ["workbook_id", "sheet_idx", "sheet"]
BLOCK_ROWS = 4096


def cell_at(position: Column | int) -> Column:
    """Return the cell at ``position``, or null if the index is out of bounds."""
    return get("cells", position)


def padded_cells(width: Column | int) -> Column:
    """Return a row's cells, truncated or null-padded to exactly ``width``."""
    padding = array_repeat(lit(None).cast("string"), lit(width) - size("cells"))
    return F.slice(concat("cells", padding), 1, width)


def has_value() -> Column:
    """Check whether a row has any non-null cell. Whitespace counts as a value."""
    return array_max("cells").isNotNull()


def block_index(row_idx: Column) -> Column:
    """Return the index of a row's block of :data:`BLOCK_ROWS` rows. Long sheets are partitioned by block."""
    return (coalesce(row_idx, lit(0)) / BLOCK_ROWS).cast("int")


def first_row_where(condition: Column, max_rows: int) -> Column:
    """Build a :func:`describe_sheets` expression that finds the first matching row within the top ``max_rows``."""
    return when((col("row_idx") < max_rows) & condition, col("row_idx"))


def describe_sheets(grid: DataFrame, **min_exprs: Column) -> DataFrame:
    """Aggregate to one row per sheet with its ``height``, ``width`` and the minimum of each named expression."""
    rows = grid.select(
        *SHEET, "row_idx", size("cells").alias("width"), *alias_columns(**min_exprs)
    )
    return rows.groupBy(*SHEET).agg(
        coalesce(F.max("row_idx") + 1, lit(0)).alias("height"),
        F.max("width").alias("width"),
        *(F.min(name).alias(name) for name in min_exprs),
    )


def join_layouts(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Inner-join grid rows, including empty-sheet placeholders, to their sheet's layout and add ``block``.

    Each layout is replicated per block and ``block`` is part of the join key, which spreads long sheets across tasks
    at no cost to short ones. Grouping the result by sheet and block needs no further shuffle.
    """
    blocks = sequence(lit(0), block_index(col("height")))
    # Without the hint, Spark's size estimates would make it sort the whole grid, or broadcast one that compresses well.
    block_layouts = layouts.withColumn("block", explode(blocks)).hint("shuffle_hash")
    return grid.withColumn("block", block_index(col("row_idx"))).join(
        block_layouts, [*SHEET, "block"]
    )


def collect_ordered(order_by: str, value: Column) -> Column:
    """Aggregate non-null values into an array sorted by ``order_by``. Use only on groups of bounded size."""
    entry = when(value.isNotNull(), struct(order_by, value.alias("value")))
    return sort_array(collect_list(entry))["value"]
