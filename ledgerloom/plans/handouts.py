"""Job that exports each entity's statements as a workbook, in the format that the ingestion jobs read."""

from __future__ import annotations

import sys
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    left,
    lit,
    md5,
    raise_error,
    when,
    xxhash64,
)

from ledgerloom.functions.text import safe_name
from ledgerloom.operators.reporting.income_statement import (
    AMOUNT_COLUMNS,
    build_statement_lines,
)
from ledgerloom.operators.sheets.grid import cell_at
from ledgerloom.operators.statements.cleaning import FIRST_MONTH_CELL, STATEMENT_COLUMNS
from ledgerloom.sources import xlsx_writer
from ledgerloom.sources.releases import Release, publish
from ledgerloom.sources.storage import join_path
from ledgerloom.sources.workbooks import read_raw_files, scan_workbooks, write_raw_files

WORKBOOKS_FOLDER = "workbooks"

_COLUMN_WIDTHS = (10, 42, *[14] * len(AMOUNT_COLUMNS))
_HEADER_ROW = 1

# Pickle the writer code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx_writer)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def export_statements(fact: DataFrame, accounts: DataFrame, location: str) -> Release:
    """Publish one workbook per entity as ``workbooks/<name>/<name>.xlsx``, with a sheet per year and scenario.

    The ``files`` table maps each entity to its ``name``, which is unique and safe on any file system.
    """
    with publish(fact.sparkSession, location) as draft:
        lines = _format_cells(build_statement_lines(fact, accounts, by=["entity"]))
        workbooks = lines.groupBy("entity").applyInArrow(
            _render_workbook, "entity string, content binary"
        )
        files = draft.stage(
            workbooks.withColumn("name", _unique_file_name(col("entity"))), "workbooks"
        )
        draft.add_table("files", files.select("entity", "name"))
        write_raw_files(files, join_path(draft.release.folder, WORKBOOKS_FOLDER))
    return draft.release


def read_exported_statements(release: Release) -> DataFrame:
    """Read back the lines below the header of every exported sheet. A missing or corrupt file raises an error."""
    files = read_raw_files(
        release.table("files"), join_path(release.folder, WORKBOOKS_FOLDER)
    )
    metadata_cols = {
        "file_id": xxhash64("name"),
        "file_name": col("name"),
        "arrived_at": lit(None).cast("timestamp_ntz"),
    }
    scan = scan_workbooks(files.withColumns(metadata_cols))
    error = col("error")
    is_data_row = when(error.isNotNull(), raise_error(error)).otherwise(
        col("row_idx") > _HEADER_ROW
    )
    return scan.filter(is_data_row).select(
        "entity",
        "sheet",
        (col("row_idx") - _HEADER_ROW).alias("line_order"),
        *(
            coalesce(cell_at(idx), lit("")).alias(name)
            for idx, name in enumerate(("account", "line_item"))
        ),
        *(
            cell_at(idx).cast("double").alias(name)
            for idx, name in enumerate(AMOUNT_COLUMNS, FIRST_MONTH_CELL)
        ),
    )


def _unique_file_name(entity: Column) -> Column:
    return coalesce(
        concat(left(safe_name(entity), lit(40)), lit("-"), md5(entity)),
        lit("no_entity"),
    )


def _format_cells(lines: DataFrame) -> DataFrame:
    """Format amounts as strings in Spark, since creating a Python object for each costs more than writing the file."""
    amounts = array_join(array(*AMOUNT_COLUMNS).cast("array<string>"), ",", "").alias(
        "amounts"
    )
    bold = col("row_style").isin("section", "total").alias("bold")
    return lines.select(
        "entity",
        "year",
        "scenario",
        "line_order",
        "account",
        "line_item",
        amounts,
        bold,
    )


def _render_workbook(lines: pa.Table) -> pa.Table:
    """Render one entity's lines as an XLSX file. The group size is bounded by the calendar and chart of accounts."""
    entity, sheets = lines["entity"][0].as_py(), {}
    sorted_lines = sorted(
        zip(
            *(
                column.to_numpy().tolist()
                for column in lines.drop_columns("entity").columns
            )
        )
    )
    for (year, scenario), statement in groupby(sorted_lines, itemgetter(0, 1)):
        name = f"{scenario.title()} P&L {year:04d}"
        rows = [
            ((account, label), amounts.split(","), bold)
            for *_, account, label, amounts, bold in statement
        ]
        sheets[name] = [
            ([f"{entity or 'No entity'}: {name}"], (), True),
            (STATEMENT_COLUMNS, (), True),
            *rows,
        ]
    content = xlsx_writer.write_workbook(sheets, _COLUMN_WIDTHS)
    return pa.table(
        {
            "entity": pa.array([entity], pa.string()),
            "content": pa.array([content], pa.binary()),
        }
    )
