"""Extract and profile the table below a statement header.

A table's *body* is the non-empty rows below the header. A column is *blank* if its body cells are all null or all
whitespace. Columns differ between sheets, so they are stored as data, not in the schema, and accessed by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerloom.functions.accounts import is_account_code
from ledgerloom.functions.expressions import alias_columns
from ledgerloom.functions.headers import (
    ACCOUNT,
    LINE_ITEM,
    header_word,
    parse_month_number,
)
from ledgerloom.functions.labels import is_section_label, is_subtotal_label
from ledgerloom.functions.text import is_blank, trimmed
from ledgerloom.operators.sheets.grid import (
    BLOCK_ROWS,
    SHEET,
    cell_at,
    has_value,
    collect_ordered,
    padded_cells,
    join_layouts,
)
from ledgerloom.operators.sheets.inventory import sheet_fill_count_aggs

_COLUMN_KEY = [*SHEET, "col_idx"]
_COLUMN_HEADER_KEY = [*_COLUMN_KEY, "height", "header_row", "heading"]


def find_tables(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Return layouts of the sheets that have a body, with ``table_rows`` and the non-blank ``columns`` in order."""
    return build_table_layouts(
        _cells(grid, headers).groupBy(*_COLUMN_HEADER_KEY).agg(*_fill_count_aggs())
    )


def build_table_layouts(column_stats: DataFrame) -> DataFrame:
    """Build the same layouts as :func:`find_tables` from the output of :func:`describe_columns`."""
    non_blank_column = when(
        _is_non_blank_column(),
        struct("col_idx", trimmed(col("heading")).alias("column_name")),
    )
    return (
        column_stats.filter("rows > 0")
        .groupBy(*SHEET)
        .agg(
            F.max("height").alias("height"),
            F.max("header_row").alias("header_row"),
            F.max("rows").alias("table_rows"),
            sort_array(collect_list(non_blank_column)).alias("columns"),
        )
    )


def month_columns() -> Column:
    """Return the non-blank columns of a table layout whose header is a month."""
    return F.filter(
        "columns",
        lambda column: parse_month_number(
            header_word(column["column_name"])
        ).isNotNull(),
    )


def assign_column_roles(tables: DataFrame) -> DataFrame:
    """Assign each non-blank column a ``role``: account, line_item, month or other.

    Duplicate month headers all get the month role. For account and line_item, only the leftmost match does.
    """
    columns = _with_label_columns(tables).select("*", inline("columns"))
    month_number = parse_month_number(header_word(col("column_name")))
    role = (
        when(col("col_idx") == col("account_col"), "account")
        .when(col("col_idx") == col("line_item_col"), "line_item")
        .when(month_number.isNotNull(), "month")
        .otherwise("other")
    )
    return columns.select(
        *_COLUMN_KEY,
        "header_row",
        "column_name",
        role.alias("role"),
        month_number.alias("month_number"),
    )


def extract_table_cells(grid: DataFrame, tables: DataFrame) -> DataFrame:
    """Return table contents in long format, with one row per body row and non-blank column."""
    cells = _get_body_rows(grid, tables).select(
        *SHEET, "row_idx", "cells", inline("columns")
    )
    return cells.withColumn("value", cell_at(col("col_idx"))).drop("cells")


def count_row_types(grid: DataFrame, tables: DataFrame) -> DataFrame:
    """Count account, section and subtotal rows in each table that has an account and a line-item column.

    The types overlap: ``EBITDA`` is uppercase and names a profit line, so it counts as both section and subtotal.
    """
    labeled_tables = _with_label_columns(tables).dropna(
        subset=["account_col", "line_item_col"]
    )
    rows = _get_body_rows(grid, labeled_tables).select(
        *SHEET,
        is_account_code(cell_at(col("account_col"))).alias("is_account"),
        cell_at(col("line_item_col")).alias("label"),
    )
    is_account = col("is_account")
    label = col("label")
    return rows.groupBy(*SHEET).agg(
        count("*").alias("rows_total"),
        count_if(is_account).alias("rows_account"),
        count_if(~is_account & is_section_label(label)).alias("rows_section"),
        count_if(~is_account & is_subtotal_label(label)).alias("rows_subtotal"),
        count_if(~is_account).alias("rows_non_account"),
    )


def describe_columns(
    grid: DataFrame, headers: DataFrame, examples: int = 3
) -> DataFrame:
    """Compute counts and example values for each column of the sheets with a header, in one pass over their cells.

    Each block of rows is aggregated within its partition. Values are only shuffled for sheets that span several
    blocks, to get an exact distinct count.
    """
    value = col("body_value")

    def take_distinct(values: Column) -> Column:
        return F.slice(array_distinct(values), 1, examples)

    block_stats = (
        _cells(grid, headers)
        .groupBy(*_COLUMN_HEADER_KEY, "block")
        .agg(
            *_fill_count_aggs(),
            *sheet_fill_count_aggs(),
            array_distinct(collect_ordered("row_idx", value)).alias("values"),
        )
        .withColumn(
            "examples",
            take_distinct(
                F.filter(transform("values", trimmed), lambda text: text != "")
            ),
        )
    )
    column_stats = block_stats.groupBy(*_COLUMN_HEADER_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("rows", "filled", "white", "sheet_filled", "sheet_white")
        ),
        F.sum(size("values")).alias("distinct_in_block"),
        take_distinct(flatten(collect_ordered("block", col("examples")))).alias(
            "examples"
        ),
    )
    multi_block_cells = _cells(grid, headers.filter(col("height") > BLOCK_ROWS))
    multi_block_counts = multi_block_cells.groupBy(*_COLUMN_HEADER_KEY).agg(
        count_distinct(value).alias("distinct_in_sheet")
    )
    distinct_count = coalesce("distinct_in_sheet", "distinct_in_block")
    return column_stats.join(multi_block_counts, _COLUMN_HEADER_KEY, "left").withColumn(
        "distinct_count", distinct_count
    )


def build_column_profiles(column_stats: DataFrame) -> DataFrame:
    """Profile each non-blank column in the output of :func:`describe_columns`.

    Returns ``null_fraction``, an exact ``distinct_count`` and the first ``examples``. Counts use the raw values,
    while examples are trimmed, deduplicated and never blank.
    """
    return column_stats.filter(_is_non_blank_column()).select(
        *_COLUMN_KEY,
        trimmed(col("heading")).alias("column_name"),
        ((col("rows") - col("filled")) / col("rows")).alias("null_fraction"),
        "distinct_count",
        "examples",
    )


def _is_body_row() -> Column:
    return (col("row_idx") > col("header_row")) & has_value()


def _get_body_rows(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    return join_layouts(grid, layouts).filter(_is_body_row())


def _cells(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Explode sheets with a header to one row per cell. ``body_value`` is ``value`` in body rows and null elsewhere."""
    rows = join_layouts(grid, headers.dropna(subset="header_row")).withColumn(
        "in_body", _is_body_row()
    )
    cells = rows.select(
        "*", posexplode(padded_cells(col("width"))).alias("col_idx", "value")
    )
    header_name = coalesce(get("header_cells", "col_idx"), lit(""))
    return cells.withColumns(
        {"heading": header_name, "body_value": when(col("in_body"), col("value"))}
    )


def _fill_count_aggs() -> list[Column]:
    value = col("body_value")
    return alias_columns(
        rows=count_if("in_body"), filled=count(value), white=count_if(is_blank(value))
    )


def _is_non_blank_column() -> Column:
    return (col("filled") > 0) & (col("white") < col("rows"))


def _with_label_columns(tables: DataFrame) -> DataFrame:
    def find_column_index(keyword: str) -> Column:
        return get(
            F.filter(
                "columns", lambda column: header_word(column["column_name"]) == keyword
            ),
            0,
        )["col_idx"]

    return tables.withColumns(
        {
            "account_col": find_column_index(ACCOUNT),
            "line_item_col": find_column_index(LINE_ITEM),
        }
    )
