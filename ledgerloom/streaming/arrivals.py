"""Streaming readers for the input tables."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.sources.releases import open_release
from ledgerloom.sources.scratch import StagingTables
from ledgerloom.sources.storage import Storage
from ledgerloom.sources.tables import SCHEMAS, is_table_path, read_table, table_path
from ledgerloom.sources.workbooks import RAW_FILE_OPTIONS, normalize_binary_files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default Spark silently ignores files over a week older than the newest one. Late accounting data must still load.
_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, regardless of age, using the input table's declared schema."""
    return _create_stream_reader(spark, SCHEMAS[table], files_per_batch).parquet(
        str(folder)
    )


def read_workbook_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream workbook files from a ``.parquet`` table, or recursively from a folder of .xlsx files.

    Each path is processed only once, so a restatement needs a new file name.
    """
    if is_table_path(folder):
        return read_table_stream(spark, folder, "workbook_files", files_per_batch)
    files = _create_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).load(
        str(folder), "binaryFile", **RAW_FILE_OPTIONS
    )
    return normalize_binary_files(files, str(folder))


@contextmanager
def replay_table(
    spark: SparkSession, folder: str, table: str, batches: int = 3
) -> Iterator[DataFrame]:
    """Replay a stored input table as a stream of about ``batches`` micro-batches, to backfill a streaming job.

    Micro-batches consist of whole files. A table in a plain folder with enough files is streamed in place. Any other
    table is streamed from a temporary copy that lasts until the ``with`` block exits.
    """
    df = read_table(spark, folder, table)
    path = table_path(folder, table)
    storage = Storage(spark)
    if (
        open_release(spark, folder) is None
        and len(list(islice(storage.data_files(path), batches))) == batches
    ):
        batch_bytes = math.ceil(storage.size(path) / batches)
        yield _create_stream_reader(spark, SCHEMAS[table]).option(
            "maxBytesPerTrigger", batch_bytes
        ).parquet(path)
        return
    with StagingTables(spark) as staging:
        staging_path = staging.new_folder(f"{table}-arrivals")
        file_count = _write_ordered_files(
            df, staging_path, batches * spark.sparkContext.defaultParallelism
        )
        yield read_table_stream(
            spark, staging_path, table, math.ceil(file_count / batches)
        )


def _write_ordered_files(df: DataFrame, path: str, target_file_count: int) -> int:
    """Write about ``target_file_count`` files, timestamped to stream in stored row order, and return the file count."""
    df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / target_file_count)
    ).parquet(path)
    storage = Storage(df.sparkSession)
    files = sorted(storage.data_files(path), reverse=True)
    now = datetime.now(UTC)
    for age_seconds, file in enumerate(files):
        storage.set_modified_at(file, now - timedelta(seconds=age_seconds))
    return len(files)


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.schema(schema).options(
        **_FILE_AGE_OPTIONS, **rate_limit_options
    )
