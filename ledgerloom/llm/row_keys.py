"""Helpers for joining results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, to_json, xxhash64


def row_key(id_col: str, text_col: str) -> Column:
    """Build a null-safe join key that distinguishes documents even when ids are duplicated or null."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def number_duplicates(
    docs_df: DataFrame,
    key_expr: Column,
    key_col: str,
    row_number_col: str,
    text_col: str,
) -> DataFrame:
    """Add ``key_expr`` as ``key_col`` and number each key's rows from 1, ordered by a hash of the non-text columns."""
    non_text_hash = xxhash64(to_json(struct("*").dropFields(text_col)))
    keyed_df = docs_df.withColumns({key_col: key_expr, row_number_col: non_text_hash})
    return keyed_df.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(row_number_col)),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
