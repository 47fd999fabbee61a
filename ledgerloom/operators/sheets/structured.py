"""Load tabular sheets using a declared schema."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat,
    get,
    lit,
    lower,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from ledgerloom.functions.expressions import typed_literal, first_match
from ledgerloom.functions.headers import index_of
from ledgerloom.functions.money import parse_number
from ledgerloom.functions.text import trimmed, trim_to_null
from ledgerloom.operators.sheets.grid import cell_at, has_value, join_layouts
from ledgerloom.operators.sheets.headers import find_table_headers

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Parsers by type name. Each takes trimmed text and returns null for malformed input.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "date": lambda text: when(
        text.rlike(_DATE_PATTERN), substring(text, 1, 10).try_cast("date")
    ),
    "money": parse_number,
    "int": lambda text: when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")),
    "bigint": lambda text: when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")),
    "boolean": lambda text: text.try_cast("boolean"),
}


@dataclass(frozen=True)
class SheetTableSpec:
    """Schema of a table loaded from a sheet with a fixed name.

    ``columns`` maps each column name to a type in :data:`PARSERS`. Headers are matched case-insensitively against
    the column name with underscores removed, so ``cost_center`` matches ``CostCenter``.
    """

    name: str
    sheet: str
    columns: Mapping[str, str]


MODEL_TABLES = (
    SheetTableSpec(
        "fact_pnl",
        "FactPnL_Monthly",
        {
            "month_end_date": "date",
            "scenario": "string",
            "entity": "string",
            "cost_center": "string",
            "product": "string",
            "account_code": "string",
            "amount": "money",
        },
    ),
    SheetTableSpec(
        "sales_ops",
        "FactSales_Operational",
        {
            "month_end_date": "date",
            "entity": "string",
            "product": "string",
            "units": "money",
            "avg_price": "money",
            "revenue": "money",
        },
    ),
    SheetTableSpec(
        "headcount_ops",
        "FactHeadcount",
        {
            "month_end_date": "date",
            "entity": "string",
            "cost_center": "string",
            "headcount": "money",
            "avg_monthly_salary": "money",
        },
    ),
    SheetTableSpec(
        "dim_date",
        "DimDate",
        {
            "month_end_date": "date",
            "year": "int",
            "month_name": "string",
            "close_due": "date",
            "working_days": "int",
            "locked": "boolean",
        },
    ),
    SheetTableSpec(
        "dim_account",
        "DimAccount",
        {"account_code": "string", "account_name": "string", "pnl_group": "string"},
    ),
    SheetTableSpec("dim_entity", "DimEntity", {"entity": "string", "sites": "int"}),
    SheetTableSpec(
        "dim_cost_center",
        "DimCostCenter",
        {"cost_center_key": "bigint", "cost_center": "string"},
    ),
    SheetTableSpec(
        "dim_product",
        "DimProduct",
        {"product_key": "bigint", "product": "string", "base_price": "money"},
    ),
)


def sheet_pattern(tables: Sequence[SheetTableSpec]) -> str:
    """Build an unanchored regex matching the tables' sheet names, so that a scan can skip other sheets."""
    return "|".join(re.escape(table.sheet) for table in tables)


def align_rows(grid: DataFrame, tables: Sequence[SheetTableSpec]) -> DataFrame:
    """Align the data rows of all tables to their schemas in one pass, regardless of source column order.

    ``values`` holds a row's trimmed text in schema order, with nulls for blank cells and missing columns.
    ``malformed`` lists the columns whose text cannot be parsed as the declared type.
    """
    schemas_by_sheet = {
        table.sheet: [
            {"name": name, "heading": name.replace("_", "").lower(), "type": type_name}
            for name, type_name in table.columns.items()
        ]
        for table in tables
    }
    fields = typed_literal(
        schemas_by_sheet,
        "map<string, array<struct<name string, heading string, type string>>>",
    )[col("sheet")]
    sheets = grid.filter(col("sheet").isin(list(schemas_by_sheet)))
    header_names = transform("header_cells", lambda cell: lower(trimmed(cell)))
    positions = transform(
        fields, lambda field: index_of(header_names, field["heading"])
    )
    layouts = find_table_headers(sheets).withColumn("positions", positions)

    def name_if_malformed(text: Column, field: Column) -> Column:
        parse_failed = first_match(
            (field["type"] == type_name, parse(text).isNull())
            for type_name, parse in PARSERS.items()
        )
        return when(text.isNotNull() & parse_failed, field["name"])

    return (
        join_layouts(sheets, layouts)
        .filter((col("row_idx") > col("header_row")) & has_value())
        .withColumn(
            "values",
            transform("positions", lambda position: trim_to_null(cell_at(position))),
        )
        .withColumn(
            "malformed", array_compact(zip_with("values", fields, name_if_malformed))
        )
        .select("workbook_id", "sheet", "row_idx", "cells", "values", "malformed")
    )


def parse_typed_rows(aligned_rows: DataFrame, table: SheetTableSpec) -> DataFrame:
    """Parse one table's rows into its declared columns. Malformed cells become null and set ``valid`` to false."""
    columns = [
        PARSERS[type_name](get("values", position)).alias(name)
        for position, (name, type_name) in enumerate(table.columns.items())
    ]
    rows = aligned_rows.filter(col("sheet") == table.sheet)
    return rows.select(
        "workbook_id", "row_idx", *columns, (size("malformed") == 0).alias("valid")
    )


def find_malformed_rows(aligned_rows: DataFrame) -> DataFrame:
    """Return the rows that fail to parse, with their raw cells and the names of the malformed columns."""
    return aligned_rows.filter(size("malformed") > 0).drop("values")


def rejection_reason(
    tables: Sequence[SheetTableSpec], required_columns: Mapping[str, Sequence[str]]
) -> Column:
    """Return why an aligned row is rejected (a malformed cell or a missing required value), or null if it is valid."""
    malformed_check = (
        size("malformed") > 0,
        concat(lit("malformed "), array_join("malformed", ", ")),
    )
    null_checks = (
        (
            (col("sheet") == table.sheet)
            & get("values", list(table.columns).index(name)).isNull(),
            f"no {name}",
        )
        for table in tables
        for name in required_columns[table.name]
    )
    return first_match([malformed_check, *null_checks])
