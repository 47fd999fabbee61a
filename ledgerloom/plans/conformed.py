"""Job that builds a star schema and its dashboard from workbooks of normalised sheets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.model.conforming import (
    DIMENSION_KEYS,
    REQUIRED_COLUMNS,
    conform_table,
)
from ledgerloom.operators.model.quality import validate_unique_dimension_keys
from ledgerloom.operators.sheets.structured import (
    MODEL_TABLES,
    align_rows,
    rejection_reason,
    sheet_pattern,
    parse_typed_rows,
)
from ledgerloom.plans.intake import stage_grid
from ledgerloom.plans.reporting import add_standard_layout, refresh_dashboard
from ledgerloom.sources.releases import Release, publish
from ledgerloom.sources.storage import join_path
from ledgerloom.sources.tables import read_tables
from ledgerloom.sources.workbooks import (
    rename_to_file_id,
    read_workbook_files,
    get_upload_metadata,
)


def conform_model(
    spark: SparkSession,
    workbooks: DataFrame | str,
    location: str,
    refreshed_at: datetime,
) -> Release:
    """Publish the five dimensions, deduplicated by key, and the three facts from the latest files that contain them.

    Rows that are malformed or lack a key go to ``quarantine`` with a rejection reason. Files that cannot be read are
    listed in ``unreadable_files``. The dashboard is then refreshed from the published tables only, and written to
    ``dashboard`` under ``location``.
    """
    files = read_workbook_files(spark, workbooks)
    uploads = get_upload_metadata(files).select("workbook_id", "arrived_at")
    with publish(spark, location) as draft:
        aligned = align_rows(
            stage_grid(draft, files, sheet_pattern(MODEL_TABLES)), MODEL_TABLES
        )
        checked = draft.stage(
            aligned.withColumn(
                "reason", rejection_reason(MODEL_TABLES, REQUIRED_COLUMNS)
            ),
            "rows",
        )
        draft.add_table(
            "quarantine",
            rename_to_file_id(
                checked.dropna(subset="reason").drop("values", "malformed")
            ),
        )
        for table in MODEL_TABLES:
            valid_rows = (
                parse_typed_rows(checked.filter("reason IS NULL"), table)
                .drop("valid")
                .join(uploads, "workbook_id")
            )
            draft.add_table(
                table.name, rename_to_file_id(conform_table(table.name, valid_rows))
            )
        add_standard_layout(draft)
        validate_unique_dimension_keys(
            {key: draft.table(name) for name, key in DIMENSION_KEYS.items()}
        )
    model_tables = read_tables(
        spark, draft.release.folder, "fact_pnl", "dim_entity", "dim_account"
    )
    refresh_dashboard(*model_tables, join_path(location, "dashboard"), refreshed_at)
    return draft.release
