"""Read and write workbook files, and decode them into a grid of cell text on the executors."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    get,
    least,
    length,
    lit,
    overlay,
    regexp_replace,
    replace,
    size,
    split,
    timestamp_add,
    unix_micros,
    url_decode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources import xlsx
from ledgerloom.sources.spreading import repartition_by_size
from ledgerloom.sources.storage import Storage, join_path
from ledgerloom.sources.tables import SCHEMAS, is_table_path

RAW_FILE_OPTIONS = {"pathGlobFilter": "*.[xX][lL][sS][xX]", "recursiveFileLookup": True}

_SCAN_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("sheet_idx", pa.int32()),
        ("sheet", pa.string()),
        ("row_idx", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)
_UPLOAD_COLUMNS = ["entity", "file_name", "arrived_at"]
_ROWS_PER_BATCH = 4096
_MAX_BUFFERED_BATCHES = 16
_FILES_PER_BATCH = 256
_MAX_PARALLEL_RENAMES = 16

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbook_files(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read workbook files as ``file_id, entity, file_name, arrived_at, content``.

    ``source`` is a DataFrame with that schema, a table path ending in ``.parquet``, an .xlsx file, or a folder that is
    searched recursively for .xlsx files. See :func:`normalize_binary_files` for how raw file metadata is derived.
    """
    if isinstance(source, DataFrame):
        return source
    path = str(source)
    if not Storage(spark).exists(path):
        raise FileNotFoundError(f"there are no workbook files at {path}")
    if is_table_path(path):
        return spark.read.schema(SCHEMAS["workbook_files"]).parquet(path)
    return normalize_binary_files(
        _include_empty_files(spark.read.load(path, "binaryFile", **RAW_FILE_OPTIONS)),
        path,
    )


def normalize_binary_files(files: DataFrame, root: str) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to the ``workbook_files`` schema.

    ``entity`` is the name of the first folder below ``root``, or of the file's parent folder if there is none.
    ``arrived_at`` is the file's modification time in UTC, and ``file_id`` is the hash of its path.
    """
    path_segments = split("path", "/")
    root_depth = Storage(files.sparkSession).qualified(root).rstrip("/").count("/") + 1
    epoch_micros = unix_micros("modificationTime")
    return files.select(
        xxhash64("path").alias("file_id"),
        get(path_segments, least(lit(root_depth), size(path_segments) - 2)).alias(
            "entity"
        ),
        element_at(path_segments, -1).alias("file_name"),
        timestamp_add(
            "MICROSECOND", epoch_micros, lit("1970-01-01").cast("timestamp_ntz")
        ).alias("arrived_at"),
        "content",
    )


def write_raw_files(files: DataFrame, folder: str) -> None:
    """Write each ``content``, a zip archive with no comment, to ``<name>/<name>.xlsx`` in a new folder.

    On a local or mounted file system, tasks write each file directly. Other file systems go through Spark's text
    writer, whose output files are renamed afterwards. That writer appends a newline to each record, so in both cases
    the archive gets a newline as its zip comment.
    """
    archive = overlay("content", lit(b"\x01\x00"), length("content") - 1).alias(
        "content"
    )
    local_dir = _resolve_local_path(files.sparkSession, folder)
    if local_dir is None:
        _write_as_text(files.select("name", archive.cast("string")), folder)
        return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                _write_atomically(
                    _raw_file_path(local_dir, name.as_py()), content.as_py() + b"\n"
                )
            yield batch.select(["name"])

    local_dir.mkdir(parents=True)
    files.select("name", archive).mapInArrow(write_partition, "name string").write.save(
        format="noop", mode="append"
    )


def read_raw_files(files: DataFrame, folder: str) -> DataFrame:
    """Add the ``content`` that :func:`write_raw_files` wrote for each ``name``, or null if the file is missing.

    On a local or mounted file system, tasks open the files by name, which avoids listing the folder.
    """
    spark = files.sparkSession
    local_dir = _resolve_local_path(spark, folder)
    if local_dir is None:
        return files.join(
            read_workbook_files(spark, folder).selectExpr("entity AS name", "content"),
            "name",
            "left",
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                paths = (
                    _raw_file_path(local_dir, name)
                    for name in chunk["name"].to_pylist()
                )
                contents = [
                    path.read_bytes() if path.exists() else None for path in paths
                ]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    return repartition_by_size(files, "name").mapInArrow(
        read_partition, StructType([*files.schema]).add("content", "binary")
    )


def scan_workbooks(
    files: DataFrame, sheet_pattern: str | None = None, max_rows: int | None = None
) -> DataFrame:
    """Decode files to ``workbook_id, sheet_idx, sheet, row_idx, cells, error``, one row per sheet row.

    Each row also carries its file's ``entity, file_name, arrived_at`` to avoid reading the files again. An empty sheet
    produces one placeholder row with a null ``row_idx``. An unreadable file produces one row with an ``error`` and a
    null sheet instead of failing the job. Spark cannot push filters down into the decoder, so they are arguments:
    ``sheet_pattern`` is a case-insensitive regex searched in sheet names, and ``max_rows`` limits the rows per sheet.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content, *metadata in zip(*batch.columns):
                for decoded in _decode_file(
                    file_id.as_py(), content.as_py(), sheet_pattern, max_rows
                ):
                    metadata_columns = [
                        pa.repeat(value, decoded.num_rows) for value in metadata
                    ]
                    yield pa.record_batch(
                        [*decoded.columns, *metadata_columns],
                        [*_SCAN_SCHEMA.names, *_UPLOAD_COLUMNS],
                    )

    # Decoding costs far more than shuffling the compressed bytes, so rebalance into evenly sized partitions first.
    rebalanced = files.select("file_id", "content", *_UPLOAD_COLUMNS).hint(
        "rebalance", "file_id"
    )
    return rebalanced.mapInArrow(
        decode_partition,
        StructType([*from_arrow_schema(_SCAN_SCHEMA), *rebalanced.schema[2:]]),
    )


def filter_readable_rows(scan: DataFrame) -> DataFrame:
    """Return the successfully decoded rows of a scan, in the schema that the sheet operators expect."""
    return scan.where(col("error").isNull()).drop("error", *_UPLOAD_COLUMNS)


def unreadable_files(scan: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with their upload metadata and the failure ``reason``."""
    return rename_to_file_id(scan.dropna(subset="error")).select(
        "file_id", *_UPLOAD_COLUMNS, col("error").alias("reason")
    )


def get_upload_metadata(files: DataFrame) -> DataFrame:
    """Return each file's entity, name and arrival time, keyed by ``workbook_id`` like the sheet rows."""
    return files.select(
        col("file_id").alias("workbook_id"), "entity", "file_name", "arrived_at"
    )


def rename_to_file_id(rows: DataFrame) -> DataFrame:
    """Rename ``workbook_id`` to ``file_id`` in rows derived from a scan, to match the ``workbook_files`` table."""
    return rows.withColumnRenamed("workbook_id", "file_id")


def _resolve_local_path(spark: SparkSession, folder: str) -> Path | None:
    """Return the folder's local path, or None if it is only accessible through Hadoop."""
    match = re.fullmatch("file:(/[^/].*)", Storage(spark).qualified(folder))
    return Path(match[1]) if match else None


def _raw_file_path(folder: Path, name: str) -> Path:
    return folder / name / f"{name}.xlsx"


def _write_atomically(path: Path, content: bytes) -> None:
    """Write via a hidden temp file, so that readers never see a partial file even if a task fails or runs twice."""
    path.parent.mkdir(exist_ok=True)
    temp_path = path.with_name(f".{uuid.uuid4().hex}.draft")
    temp_path.write_bytes(content)
    temp_path.replace(path)


def _write_as_text(files: DataFrame, folder: str) -> None:
    files.write.partitionBy("name").text(folder, compression="none")
    storage = Storage(files.sparkSession)

    def rename_output(name: str) -> None:
        partition_dir = join_path(folder, f"name={name}")
        storage.rename(
            next(storage.data_files(partition_dir)),
            join_path(partition_dir, f"{name}.xlsx"),
        )
        storage.rename(partition_dir, join_path(folder, name))

    names = (name for (name,) in files.select("name").toLocalIterator())
    with ThreadPoolExecutor(_MAX_PARALLEL_RENAMES) as pool:
        while name_batch := list(islice(names, _FILES_PER_BATCH)):
            list(pool.map(rename_output, name_batch))


def _include_empty_files(files: DataFrame) -> DataFrame:
    """Add rows for zero-byte files, which Spark lists but skips, so that they are reported as unreadable."""
    # Keep the listing in the JVM. Only the empty files' paths are collected, to look up their modification times.
    spark = files.sparkSession
    input_files = files._jdf.inputFiles()
    if files.count() == len(input_files):
        return files
    jvm = spark.sparkContext._jvm
    storage = Storage(spark)
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uri_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files)
    uris = DataFrame(
        spark._jsparkSession.createDataset(uri_seq, string_encoder).toDF(), spark
    )
    path = regexp_replace(
        url_decode(replace("value", lit("+"), lit("%2B"))), "^([^/]*):///", "$1:/"
    )
    skipped_paths = uris.select(path).subtract(files.select("path")).collect()
    empty_files = [
        (path, storage.modified_at(path), 0, b"") for (path,) in skipped_paths
    ]
    return files.union(spark.createDataFrame(empty_files, files.schema))


def _decode_file(
    file_id: int, content: bytes | None, sheet_pattern: str | None, max_rows: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield all rows of a file as record batches, or a single error row if it is unreadable.

    Corruption may only surface at the end, so the whole file is read before anything is yielded. That pass buffers
    only the first few batches, and any remaining rows are streamed from a second pass.
    """
    try:
        workbook = xlsx.Workbook(content)
        rows = _iter_file_rows(file_id, workbook, sheet_pattern, max_rows)
        buffered_batches = list(islice(_iter_batches(rows), _MAX_BUFFERED_BATCHES))
        remaining_count = sum(1 for _ in rows)
    except xlsx.CORRUPT_FILE_ERRORS as error:
        yield _to_record_batch(
            [(file_id, None, None, None, None, f"{type(error).__name__}: {error}")]
        )
        return
    yield from buffered_batches
    if remaining_count:
        second_pass = _iter_file_rows(file_id, workbook, sheet_pattern, max_rows)
        yield from _iter_batches(
            islice(second_pass, _MAX_BUFFERED_BATCHES * _ROWS_PER_BATCH, None)
        )


def _iter_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    return map(_to_record_batch, iter(lambda: list(islice(rows, _ROWS_PER_BATCH)), []))


def _iter_file_rows(
    file_id: int,
    workbook: xlsx.Workbook,
    sheet_pattern: str | None,
    max_rows: int | None,
) -> Iterator[tuple]:
    if sheet_pattern is not None or max_rows is not None:
        workbook.verify()
    for sheet_idx, sheet in enumerate(workbook.sheet_names):
        if sheet_pattern is not None and not re.search(
            sheet_pattern, sheet, re.IGNORECASE
        ):
            continue
        row_idx = None
        for row_idx, cells in enumerate(islice(workbook.rows(sheet_idx), max_rows)):
            yield file_id, sheet_idx, sheet, row_idx, cells, None
        if row_idx is None:
            yield file_id, sheet_idx, sheet, None, [], None


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), _SCAN_SCHEMA)
    ]
    return pa.record_batch(columns, schema=_SCAN_SCHEMA)
