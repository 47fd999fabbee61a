"""Conform tables from many workbooks, which may duplicate or correct each other, into one star schema.

Input rows have their table's columns plus the lineage columns ``workbook_id``, ``row_idx`` and ``arrived_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, rank, upper, xxhash64

from ledgerloom.operators.statements.versions import ARRIVAL_ORDER

# The natural key of each dimension.
DIMENSION_KEYS = {
    "dim_date": "month_end_date",
    "dim_account": "account_code",
    "dim_entity": "entity",
    "dim_cost_center": "cost_center",
    "dim_product": "product",
}
# The overwrite key of each fact table. A later file replaces all rows that share a key.
FACT_OVERWRITE_KEYS = {
    "fact_pnl": ("month_end_date", "scenario", "entity"),
    "sales_ops": ("month_end_date", "entity"),
    "headcount_ops": ("month_end_date", "entity"),
}
# The columns a row must have to be loaded into the model.
REQUIRED_COLUMNS = {
    **{name: (key,) for name, key in DIMENSION_KEYS.items()},
    **FACT_OVERWRITE_KEYS,
    "fact_pnl": (*FACT_OVERWRITE_KEYS["fact_pnl"], "account_code"),
}


def conform_table(table_name: str, df: DataFrame) -> DataFrame:
    """Build the named model table from all rows ingested for it.

    Dimensions are deduplicated by natural key, keeping the entire last row from the latest file with that key. Facts
    keep all rows from the latest file containing each overwrite key, so a file that omits a month does not delete it.
    """
    if table_name == "fact_pnl":
        ledger_columns = {"scenario": upper("scenario"), "loaded_at": col("arrived_at")}
        df = df.withColumns(ledger_columns).fillna({"product": ""})
    if table_name == "dim_entity":
        df = df.withColumn("entity_key", xxhash64("entity"))
    if table_name in FACT_OVERWRITE_KEYS:
        return _get_latest_records(df, FACT_OVERWRITE_KEYS[table_name], ARRIVAL_ORDER)
    return _get_latest_records(
        df, [DIMENSION_KEYS[table_name]], [*ARRIVAL_ORDER, "row_idx"]
    )


def _get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest rows per key, including ties. Each task drops its older rows before the shuffle."""
    newest_first = Window.partitionBy(*key_cols).orderBy(*map(desc, order_cols))
    return (
        df.withColumn("age", rank().over(newest_first))
        .filter("age = 1")
        .drop("age", "arrived_at")
    )
