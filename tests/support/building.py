"""Helpers for building input tables from Python rows."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.tables import SCHEMAS, table_path

MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
HEADER = ["Account", "Line Item", *MONTHS, "Total"]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create the named input table. Omitted columns are null, and dates, timestamps and decimals may be strings."""
    return spark.createDataFrame(_build_arrow_table(SCHEMAS[name], rows), SCHEMAS[name])


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the given DDL schema, casting values as in :func:`table`."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _build_arrow_table(schema, [dict(zip(column_names, row)) for row in rows]),
        schema,
    )


def write_table(
    output_dir: Path, name: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write an input table, or one of its files, as Parquet. Requires an active SparkSession."""
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _build_arrow_table(SCHEMAS[name], rows),
        table_path(str(output_dir), file_name or name),
    )


def make_ledger_row(day, scenario, code, amount, entity="North", **overrides) -> dict:
    """Build a ledger row, using defaults for the columns not given."""
    row = {
        "month_end_date": day,
        "scenario": scenario,
        "account_code": code,
        "amount": amount,
        "entity": entity,
    }
    return {
        "cost_center": "Sales",
        "product": "",
        "loaded_at": "2024-02-05 08:00:00",
        **row,
        **overrides,
    }


def sheet(
    name: str, rows: list[list], workbook_id: int = 1, sheet_idx: int = 0
) -> list[dict]:
    """Build the grid rows for one sheet, or a single placeholder row if the sheet is empty."""
    key = {"workbook_id": workbook_id, "sheet": name, "sheet_idx": sheet_idx}
    return [{**key, "row_idx": n, "cells": cells} for n, cells in enumerate(rows)] or [
        {**key, "cells": []}
    ]


def make_statement_row(
    code: str | None, label: str | None, monthly: str | None, total: str | None = "0"
) -> list:
    """Build a statement row with the same value in all twelve month columns."""
    return [code, label, *[monthly] * 12, total]


def _build_arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    columns = {
        field.name: [_cast_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    }
    return pa.Table.from_pydict(columns, schema)


def _cast_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value
