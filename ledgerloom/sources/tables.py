"""Input table schemas and readers. Each table is stored at ``<folder>/<name>.parquet``, as a file or a folder."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerloom.sources.releases import Release, open_release
from ledgerloom.sources.storage import Storage, join_path

SCHEMAS = {
    "fact_pnl": (
        "month_end_date date, scenario string, entity string, cost_center string, product string, "
        "account_code string, amount decimal(18,2), loaded_at timestamp_ntz"
    ),
    "sales_ops": (
        "month_end_date date, entity string, product string, "
        "units decimal(18,2), avg_price decimal(18,2), revenue decimal(18,2)"
    ),
    "headcount_ops": (
        "month_end_date date, entity string, cost_center string, "
        "headcount decimal(18,2), avg_monthly_salary decimal(18,2)"
    ),
    "workbook_files": "file_id bigint, entity string, file_name string, arrived_at timestamp_ntz, content binary",
    "sheet_uploads": "workbook_id bigint, entity string, file_name string, arrived_at timestamp_ntz",
    "sheet_rows": "workbook_id bigint, sheet string, sheet_idx int, row_idx int, cells array<string>",
    "dim_entity": (
        "entity string, entity_key bigint, parent_key bigint, region string, "
        "rent_base decimal(18,2), software_base decimal(18,2)"
    ),
    "dim_account": (
        "account_code string, account_name string, pnl_group string, level1 string, level2 string, "
        "sort_order int, natural_sign int"
    ),
    "dim_cost_center": "cost_center string, cost_center_key bigint",
    "dim_product": (
        "product string, product_key bigint, base_price decimal(18,2), cogs_rate decimal(9,6), revenue_account string"
    ),
    "report_layout": (
        "line_code string, line_order int, label string, line_type string, "
        "account_from int, account_to int, includes array<string>"
    ),
}

# Columns that a source table may omit.
OPTIONAL_COLUMNS = {
    "fact_pnl": ("cost_center", "product"),
    "dim_entity": ("parent_key", "region", "rent_base", "software_base"),
    "dim_account": ("level1", "level2", "sort_order", "natural_sign"),
    "dim_product": ("base_price", "cogs_rate", "revenue_account"),
}


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table."""
    return join_path(folder, f"{name}.parquet")


def is_table_path(path: str) -> bool:
    """Return whether a path ends in ``.parquet``, which marks a table rather than a folder of raw files."""
    return str(path).rstrip("/").endswith(".parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether a plain folder or a release contains the named table."""
    release = open_release(spark, folder)
    return (
        name in release.outputs
        if release
        else Storage(spark).exists(table_path(folder, name))
    )


def read_table(
    spark: SparkSession, folder: str, name: str, period: tuple[date, date] | None = None
) -> DataFrame:
    """Read an input table from a plain folder or a release, selecting exactly its declared columns.

    Missing :data:`OPTIONAL_COLUMNS` are filled with nulls, and any other missing column raises an error. ``period``
    filters rows to an inclusive date range, and also prunes partitions if the table is partitioned by year.
    """
    release = resolve_release(spark, folder, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    df = release.table(name)
    if missing := [
        column
        for column in schema.names
        if column not in (*df.columns, *OPTIONAL_COLUMNS.get(name, ()))
    ]:
        raise ValueError(
            f"the table {name} in {folder} lacks the columns {', '.join(missing)}"
        )
    if period:
        df = df.filter(col("month_end_date").between(*period))
    if period and "year" in df.columns:
        df = df.filter(col("year").between(*(day.year for day in period)))
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return (df.withColumns(null_columns) if null_columns else df).select(*schema.names)


def resolve_release(spark: SparkSession, folder: str, name: str) -> Release:
    """Open the release in ``folder``, or wrap the named table in a ``Release`` if it is a plain folder."""
    if release := open_release(spark, folder):
        if name not in release.outputs:
            raise FileNotFoundError(
                f"{folder} has no table {name}, only {', '.join(release.outputs)}"
            )
        return release
    storage, schema = Storage(spark), StructType.fromDDL(SCHEMAS[name])
    folder = storage.qualified(folder)
    if not storage.exists(path := table_path(folder, name)):
        raise FileNotFoundError(f"there is no table at {path}")
    if first_file := next(storage.data_files(path), None):
        partition_columns = re.findall(r"/(\w+)=", first_file.removeprefix(path))
        stored_columns = {
            column.lower()
            for column in (*storage.parquet_columns(first_file), *partition_columns)
        }
        schema = StructType([field for field in schema if field.name in stored_columns])
        if "year" in partition_columns:
            schema.add("year", "integer")
    return Release(
        spark, folder, {name: {"format": "parquet", "schema": schema.jsonValue()}}
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]
