"""Header row detection for statements and plain tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    least,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from ledgerloom.functions.expressions import evaluate_once, alias_columns
from ledgerloom.functions.headers import header_score, keyword_count
from ledgerloom.functions.text import normalized
from ledgerloom.operators.sheets.grid import SHEET, describe_sheets, padded_cells

# Number of rows to search for a header, and the minimum keyword count for a table header.
STATEMENT_HEADER_ROWS = 60
TABLE_HEADER_ROWS = 30
MIN_KEYWORDS = 2


def score_rows(grid: DataFrame, max_rows: int = STATEMENT_HEADER_ROWS) -> DataFrame:
    """Return the top ``max_rows`` rows of each sheet with their statement header ``score``."""
    return grid.filter(col("row_idx") < max_rows).withColumn(
        "score", header_score(col("cells"))
    )


def rank_header_candidates(
    grid: DataFrame, layouts: DataFrame, top_n: int = 10, preview_width: int = 15
) -> DataFrame:
    """Rank each sheet's top-scoring rows, breaking ties by row order, and preview their first cells, trimmed."""
    rank_window = Window.partitionBy(*SHEET).orderBy(desc("score"), "row_idx")
    scored = score_rows(grid).filter(col("score") > 0)
    ranked = scored.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )
    preview = transform(padded_cells(least("width", lit(preview_width))), normalized)
    return ranked.join(layouts, SHEET).select(
        *SHEET, "rank", "row_idx", "score", preview.alias("preview")
    )


def find_statement_headers(
    grid: DataFrame,
    min_score: int = 1,
    max_rows: int = STATEMENT_HEADER_ROWS,
    **min_exprs: Column,
) -> DataFrame:
    """Return layouts with ``header_row``, ``header_score`` and ``header_cells``, all null if no header is found.

    The header is the earliest row with the highest score. At the default ``min_score``, one month name in a data
    row is enough; 9 requires at least account, line item and a month. ``min_exprs`` are aggregated in the same pass.
    """

    def build_candidate(score: Column) -> Column:
        fields = alias_columns(
            negated_score=-score, row_idx=col("row_idx"), cells=col("cells")
        )
        return when(score >= min_score, struct(*fields))

    header = when(
        col("row_idx") < max_rows,
        evaluate_once(header_score(col("cells")), build_candidate),
    )
    header_columns = {
        "header_row": col("header.row_idx"),
        "header_score": -col("header.negated_score"),
        "header_cells": col("header.cells"),
    }
    return (
        describe_sheets(grid, header=header, **min_exprs)
        .withColumns(header_columns)
        .drop("header")
    )


def find_table_headers(
    grid: DataFrame, max_rows: int = TABLE_HEADER_ROWS, **min_exprs: Column
) -> DataFrame:
    """Return layouts with ``header_row`` and ``header_cells``: the first row with enough table keywords, or row 0."""
    row_idx, cells = col("row_idx"), col("cells")
    keyword_row = when(
        (row_idx < max_rows) & (keyword_count(cells) >= MIN_KEYWORDS),
        struct(row_idx, cells),
    )
    layouts = describe_sheets(
        grid, keyword_row=keyword_row, top_cells=when(row_idx == 0, cells), **min_exprs
    )
    header_columns = {
        "header_row": coalesce("keyword_row.row_idx", lit(0)),
        "header_cells": coalesce("keyword_row.cells", "top_cells", array()),
    }
    return layouts.withColumns(header_columns).drop("keyword_row", "top_cells")
