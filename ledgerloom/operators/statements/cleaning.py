"""Parse raw wide-format statements into typed rows and long-format facts.

Statements often arrive with a title in place of their header, so they are parsed by position: code, label,
January to December and an optional Total. A sheet is *usable* this way if it has exactly that width and an account
row near the top. :func:`unpivot_by_headers` handles the other sheets, provided they have a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count_if,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    trunc,
    when,
)

from ledgerloom.functions.accounts import is_account_code
from ledgerloom.functions.expressions import alias_columns
from ledgerloom.functions.headers import (
    ACCOUNT,
    LINE_ITEM,
    MONTHS,
    header_word,
    index_of,
)
from ledgerloom.functions.labels import (
    is_section_label,
    is_statement_name,
    is_subtotal_label,
    parse_statement_name,
)
from ledgerloom.functions.money import parse_amount
from ledgerloom.functions.periods import (
    MONTH_COLUMNS,
    MONTH_NAMES,
    month_end,
    month_name,
    quarter_name,
    year_month,
)
from ledgerloom.functions.text import trimmed
from ledgerloom.operators.sheets.grid import (
    SHEET,
    cell_at,
    describe_sheets,
    has_value,
    collect_ordered,
    padded_cells,
    first_row_where,
    join_layouts,
)
from ledgerloom.operators.sheets.headers import find_statement_headers

# Positional schema of a statement, and the number of rows to search for its first account row.
STATEMENT_COLUMNS = ("Account", "Line Item", *MONTH_NAMES, "Total")
FIRST_MONTH_CELL = 2
WIDTH_WITHOUT_TOTAL = 14
WIDTH_WITH_TOTAL = 15
START_SEARCH_ROWS = 80

_ROW_LABEL_COLUMNS = ("workbook_id", "sheet", "row_idx", "account", "line_item")


def filter_statement_sheets(grid: DataFrame) -> DataFrame:
    """The part of a grid whose sheets are named like ``Actual P&L 2024``."""
    return grid.filter(is_statement_name(col("sheet")))


def first_account_row() -> Column:
    """Build a ``describe_sheets`` expression that finds the first account row, where the preamble ends."""
    return first_row_where(is_account_code(cell_at(0)), START_SEARCH_ROWS)


def has_statement_width() -> Column:
    """Check whether a layout has the width of a statement, with or without the Total column."""
    return col("width").isin(WIDTH_WITHOUT_TOTAL, WIDTH_WITH_TOTAL)


def is_usable() -> Column:
    """Check whether a statement layout can be parsed by position."""
    return has_statement_width() & col("start_row").isNotNull()


def find_statements(grid: DataFrame) -> DataFrame:
    """Return layouts of all statement sheets, usable or not, with ``start_row``, ``scenario`` and ``year``."""
    layouts = describe_sheets(
        filter_statement_sheets(grid), start_row=first_account_row()
    )
    return layouts.withColumns(parse_statement_name(col("sheet")))


def find_unusable_statements(statements: DataFrame) -> DataFrame:
    """Return the statement sheets that cannot be parsed by position, with the ``reason``."""
    reason = (
        when(col("height") == 0, "the sheet is empty")
        .when(
            col("start_row").isNull(),
            f"no account row among the first {START_SEARCH_ROWS} rows",
        )
        .otherwise(
            concat(
                "width",
                lit(f" columns instead of {WIDTH_WITHOUT_TOTAL} or {WIDTH_WITH_TOTAL}"),
            )
        )
    )
    return statements.filter(~is_usable()).select(
        "workbook_id", "sheet", reason.alias("reason")
    )


def assign_column_names(statements: DataFrame) -> DataFrame:
    """Name columns by position. In sheets of unexpected width, those after code and label are ``Col3`` and so on."""
    positions = when(col("width") > 0, sequence(lit(0), col("width") - 1))
    position = col("col_idx")
    is_known = has_statement_width() | (position < FIRST_MONTH_CELL)
    name = when(is_known, get(lit(list(STATEMENT_COLUMNS)), position))
    columns = statements.withColumn("col_idx", explode(positions))
    return columns.select(
        *SHEET,
        "col_idx",
        name.otherwise(concat(lit("Col"), position + 1)).alias("column_name"),
    )


def parse_amount_cells(grid: DataFrame) -> DataFrame:
    """Return each non-null statement cell after the code and label columns, as ``raw_text`` and parsed ``amount``."""
    exploded_cell = posexplode("cells").alias("col_idx", "raw_text")
    cells = filter_statement_sheets(grid).select(
        "workbook_id", "sheet", "row_idx", exploded_cell
    )
    amount_cells = cells.filter(
        (col("col_idx") >= FIRST_MONTH_CELL) & col("raw_text").isNotNull()
    )
    return amount_cells.withColumn("amount", parse_amount(col("raw_text")))


def extract_statement_rows(
    grid: DataFrame, statements: DataFrame | None = None
) -> DataFrame:
    """Return the non-empty rows of usable statements from the start row onward, joined to their layout.

    Reads all statement sheets unless ``statements`` is given. Adds the raw ``account`` and ``line_item``,
    ``is_account_row``, the twelve ``amounts`` and ``total``.
    """
    layouts = find_statements(grid) if statements is None else statements
    return _parse_rows(
        join_layouts(grid, layouts.filter(is_usable())).filter(
            col("row_idx") >= col("start_row")
        )
    )


def extract_rows_with_preamble(grid: DataFrame) -> DataFrame:
    """Like :func:`extract_statement_rows`, but include the preamble and sheets of valid width with no start row."""
    return _parse_rows(
        join_layouts(grid, find_statements(grid).filter(has_statement_width()))
    )


def filter_account_rows(rows: DataFrame) -> DataFrame:
    """Filter to statement rows with an account code and trim ``account``. Only these rows are safe to sum."""
    return rows.filter("is_account_row").withColumn("account", trimmed(col("account")))


def wide_rows(rows: DataFrame) -> DataFrame:
    """Return statement rows with one column per month."""
    return rows.select(
        *_ROW_LABEL_COLUMNS,
        *_month_amount_columns(),
        "total",
        "is_account_row",
        "scenario",
        "year",
    )


def filter_non_account_rows(rows: DataFrame) -> DataFrame:
    """Filter to section headings, subtotals and notes, adding ``is_section`` and ``is_subtotal`` based on the label."""
    label = col("line_item")
    flags = alias_columns(
        is_section=is_section_label(label), is_subtotal=is_subtotal_label(label)
    )
    return rows.filter(~col("is_account_row")).select(
        *_ROW_LABEL_COLUMNS, *flags, *_month_amount_columns(), "total"
    )


def to_long_format(rows: DataFrame) -> DataFrame:
    """Unpivot account rows to one row per month, with ``month_number`` and ``amount``. Null amounts are kept."""
    # posexplode_outer stops Spark from inferring a size filter that would parse every amount a second time.
    monthly_rows = filter_account_rows(rows).select(
        "*", posexplode_outer("amounts").alias("position", "amount")
    )
    return monthly_rows.withColumn("month_number", col("position") + 1).drop(
        "position", "amounts", "total"
    )


def with_period_attributes(rows: DataFrame) -> DataFrame:
    """Derive the month name, start and end dates, quarter and year-month from ``year`` and ``month_number``."""
    month_end_date = col("month_end_date")
    return rows.withColumn(
        "month_end_date", month_end(col("year"), col("month_number"))
    ).withColumns(
        {
            "month": month_name(col("month_number")),
            "month_start_date": trunc(month_end_date, "month"),
            "quarter": quarter_name(month_end_date),
            "year_month": year_month(month_end_date),
        }
    )


def build_long_facts(rows: DataFrame) -> DataFrame:
    """Build one fact table from statement rows of all years, scenarios and versions, without deduplicating."""
    return with_period_attributes(to_long_format(rows)).select(
        *_ROW_LABEL_COLUMNS,
        "scenario",
        "year",
        "month",
        "month_number",
        "month_start_date",
        "month_end_date",
        "quarter",
        "amount",
    )


def unpivot_by_headers(grid: DataFrame) -> DataFrame:
    """Unpivot statement sheets of any width and column order into facts, using the leftmost match for each header."""
    header_words = col("words")
    month_positions = transform(
        lit(list(MONTHS)), lambda month: index_of(header_words, month)
    )
    layouts = (
        find_statement_headers(filter_statement_sheets(grid))
        .withColumn("words", transform("header_cells", header_word))
        .withColumns(
            {
                "account_col": index_of(header_words, ACCOUNT),
                "line_item_col": index_of(header_words, LINE_ITEM),
                "month_cols": month_positions,
                **parse_statement_name(col("sheet")),
            }
        )
    )
    account_code = cell_at(col("account_col"))
    monthly_rows = (
        join_layouts(grid, layouts)
        .filter((col("row_idx") > col("header_row")) & is_account_code(account_code))
        .withColumns(
            {
                "account": trimmed(account_code),
                "line_item": cell_at(col("line_item_col")),
            }
        )
        .select("*", posexplode_outer("month_cols").alias("position", "month_col"))
        .filter(col("month_col") >= 0)
        .withColumns(
            {
                "month_number": col("position") + 1,
                "amount": parse_amount(cell_at(col("month_col"))),
            }
        )
    )
    return with_period_attributes(monthly_rows).select(
        "workbook_id",
        "sheet",
        "row_idx",
        "month_end_date",
        "quarter",
        "year_month",
        "scenario",
        "account",
        "line_item",
        "amount",
    )


def summarize_structure(
    grid: DataFrame, statements: DataFrame, sample_size: int = 5
) -> DataFrame:
    """Summarize each statement sheet: shape, row counts, first accounts, and an ``error`` if it has no start row."""
    start_row = col("start_row")
    is_account = col("is_account_row")
    layout_columns = [*SHEET, "height", "width", "start_row"]
    labels = when(
        is_account, struct(*alias_columns(account=cell_at(0), line_item=cell_at(1)))
    )
    sheet_stats = (
        join_layouts(grid, statements)
        .withColumn("is_account_row", is_account_code(cell_at(0)))
        .groupBy(*layout_columns, "block")
        .agg(
            count_if((col("row_idx") >= start_row) & has_value()).alias(
                "rows_after_start"
            ),
            count_if(is_account).alias("account_rows"),
            F.slice(collect_ordered("row_idx", labels), 1, sample_size).alias("sample"),
        )
        .groupBy(*layout_columns)
        .agg(
            *(F.sum(name).alias(name) for name in ("rows_after_start", "account_rows")),
            F.slice(
                flatten(collect_ordered("block", col("sample"))), 1, sample_size
            ).alias("sample"),
        )
    )
    details = {
        "rows_after_start": col("rows_after_start"),
        "account_rows": col("account_rows"),
        "non_account_rows": col("rows_after_start") - col("account_rows"),
        "month_cols": when(has_statement_width(), len(MONTH_NAMES)).otherwise(0),
        "has_total": col("width") == WIDTH_WITH_TOTAL,
        "sample_accounts": array_join("sample.account", "|", ""),
        "sample_lines": array_join("sample.line_item", "|", ""),
    }
    return sheet_stats.select(
        "workbook_id",
        "sheet",
        col("height").alias("n_rows"),
        col("width").alias("n_cols"),
        "start_row",
        *(
            when(start_row.isNotNull(), detail).alias(name)
            for name, detail in details.items()
        ),
        when(start_row.isNull(), "no_account_row").alias("error"),
    )


def _parse_rows(rows: DataFrame) -> DataFrame:
    month_cells = F.slice(
        padded_cells(WIDTH_WITHOUT_TOTAL), FIRST_MONTH_CELL + 1, len(MONTH_NAMES)
    )
    parsed_columns = {
        "account": cell_at(0),
        "line_item": cell_at(1),
        "is_account_row": is_account_code(cell_at(0)),
        "amounts": transform(month_cells, parse_amount),
        "total": parse_amount(cell_at(WIDTH_WITH_TOTAL - 1)),
    }
    return rows.filter(has_value()).withColumns(parsed_columns).drop("cells")


def _month_amount_columns() -> list[Column]:
    return [
        col("amounts")[position].alias(name)
        for position, name in enumerate(MONTH_COLUMNS)
    ]
