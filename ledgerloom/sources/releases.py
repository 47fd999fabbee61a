"""Atomic publishing of job outputs.

Each run writes its tables and exports to a new directory, ``<location>/release-NNNNNN/``, and commits by writing a
manifest last. Readers use the latest release that has a manifest. A rerun therefore replaces all outputs atomically,
an interrupted run has no visible effect, and no files are deleted while they are being read.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.sources.scratch import StagingTables
from ledgerloom.sources.spreading import repartition_by_size
from ledgerloom.sources.storage import Storage, join_path

# Use standard quoting and disable trimming so exports preserve commas, quotes, line breaks and indentation.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": False},
}
# Use a null marker that never appears in exports, so an empty field reads as null and a quoted empty field as ''.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "lineSep": "\n", "nullValue": "\0"},
    "json": {},
}

_MANIFEST_FILE = "_manifest.json"
_STARTED_MARKER = "_started"
_RELEASE_NAME_PATTERN = re.compile(r"release-(\d+)")
_MAX_PARALLEL_WRITES = 6

_log = logging.getLogger(__name__)


@dataclass
class Release:
    """The outputs of one run: its directory, each output's format and schema, and any job metadata (``notes``)."""

    spark: SparkSession
    folder: str
    outputs: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The base name of the release directory."""
        return self.folder.rpartition("/")[2]

    @property
    def _location(self) -> str:
        return self.folder.rpartition("/")[0]

    def path(self, name: str) -> str:
        """Return an output's path. Tables follow the input naming convention, so a release can feed another job."""
        return join_path(self.folder, f"{name}.{self.outputs[name]['format']}")

    def schema(self, name: str) -> StructType:
        """Return the schema an output was written with."""
        return StructType.fromJson(self.outputs[name]["schema"])

    def segments(self, name: str) -> list[str]:
        """Return an output's data directories: its own path, unless it shares segments with other releases."""
        segment_paths = self.outputs[name].get("segments")
        if segment_paths is None:
            return [self.path(name)]
        return [
            self._location + path.removeprefix(".") if path.startswith("./") else path
            for path in segment_paths
        ]

    def set_segments(
        self, name: str, paths: Sequence[str], merge_sql: str | None = None
    ) -> None:
        """Set an output's data directories. If there are several, ``merge_sql`` merges their ``{rows}`` on read.

        Paths under the release's location are stored as relative paths so the whole location can be moved.
        """
        prefix = f"{self._location}/"
        segment_paths = [
            f"./{path.removeprefix(prefix)}" if path.startswith(prefix) else path
            for path in paths
        ]
        self.outputs[name] = {
            **self.outputs[name],
            "segments": segment_paths,
            "merge": merge_sql,
        }

    def table(self, name: str) -> DataFrame:
        """Read all segments of an output using the schema it was written with, even if it is empty."""
        schema = self.schema(name)
        file_format = self.outputs[name]["format"]
        paths = self.segments(name)
        options = _READ_OPTIONS[file_format] | self.outputs[name].get("options", {})
        df = self.spark.read.load(paths, file_format, schema, **options).select(
            *schema.names
        )
        merge_sql = self.outputs[name].get("merge")
        repartition_cols = self.outputs[name].get("spread_by")
        if not merge_sql or len(paths) < 2:
            return df
        return self.spark.sql(
            merge_sql,
            rows=repartition_by_size(df, *repartition_cols) if repartition_cols else df,
        )

    def register_views(self) -> None:
        """Register each output as a temporary view with the same name."""
        for name in self.outputs:
            self.table(name).createOrReplaceTempView(name)


class Draft:
    """An uncommitted release. Outputs are written concurrently so that straggler tasks do not leave cores idle."""

    def __init__(
        self, release: Release, executor: Executor, staging_tables: StagingTables
    ) -> None:
        self.release = release
        self._working_tables = staging_tables
        self._writers = executor
        self._writes: dict[str, Future] = {}

    def add_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a Parquet table asynchronously."""
        self._start(name, df, "parquet", partition_by)

    def add_csv(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ) -> None:
        """Export as CSV with a header row. ``order_by`` sorts the rows within each file."""
        if order_by:
            df = df.sortWithinPartitions(*partition_by, *order_by)
        self._start(name, df, "csv", partition_by)

    def add_json(self, name: str, df: DataFrame) -> None:
        """Export as JSON Lines."""
        self._start(name, df, "json")

    def add_ragged_csv(
        self,
        name: str,
        df: DataFrame,
        cells_col: str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        """Export as headerless CSV: the ``order_by`` columns, then one field per element of the ``cells_col`` array.

        ``cells_col`` is omitted when the export is read back as a table.
        """
        fields = concat(
            array(*(col(column).cast("string") for column in order_by)), cells_col
        )
        csv_line = array_join(transform(fields, _quote_csv_field), ",", "")
        lines_df = df.sortWithinPartitions(*partition_by, *order_by).select(
            *partition_by, csv_line
        )
        schema = df.select(*order_by, *partition_by).schema
        self._submit(name, "csv", schema, lines_df.write.format("text"), partition_by)
        self.release.outputs[name]["options"] = {"header": False}

    def link(self, name: str, source: Release, source_name: str) -> None:
        """Publish a table from another release by reference, without copying its data."""
        self.release.outputs[name] = source.outputs[source_name]
        self.release.set_segments(
            name, source.segments(source_name), source.outputs[source_name].get("merge")
        )

    def table(self, name: str) -> DataFrame:
        """Wait for a table's write to finish and read it back, so downstream steps do not recompute it."""
        self._writes[name].result()
        return self.release.table(name)

    def stage(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize a DataFrame shared by several outputs. It is not published and is deleted when the draft ends."""
        return self._working_tables.stage(df, purpose)

    def wait(self) -> None:
        """Wait for all writes to finish, raising the first error encountered."""
        for future in self._writes.values():
            future.result()

    def _start(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
        self._submit(name, file_format, df.schema, writer, partition_by)

    def _submit(
        self,
        name: str,
        file_format: str,
        schema: StructType,
        writer: DataFrameWriter,
        partition_by: Sequence[str],
    ) -> None:
        self.release.outputs[name] = {
            "format": file_format,
            "schema": schema.jsonValue(),
        }
        save = inheritable_thread_target(self.release.spark)(
            writer.partitionBy(*partition_by).save
        )
        self._writes[name] = self._writers.submit(save, self.release.path(name))


@contextmanager
def publish(spark: SparkSession, location: str) -> Iterator[Draft]:
    """Write a new release, committing it as the current one only if the ``with`` block and all writes succeed."""
    storage = Storage(spark)
    release = Release(
        spark,
        _release_path(
            location, max(_list_release_numbers(storage, location), default=0) + 1
        ),
    )
    # If concurrent runs pick the same release number, the second fails here instead of writing to the same directory.
    storage.create_text(
        join_path(release.folder, _STARTED_MARKER), spark.sparkContext.applicationId
    )
    with StagingTables(spark) as staging_tables, ThreadPoolExecutor(
        _MAX_PARALLEL_WRITES
    ) as executor:
        draft = Draft(release, executor, staging_tables)
        yield draft
        draft.wait()
    manifest = json.dumps({"outputs": release.outputs, "notes": release.notes})
    storage.commit_text(join_path(release.folder, _MANIFEST_FILE), manifest)
    _log.info("published %s in %s", ", ".join(release.outputs), release.folder)


def iter_releases(spark: SparkSession, location: str) -> Iterator[Release]:
    """Iterate over the committed releases at ``location``, newest first."""
    release_numbers = sorted(
        _list_release_numbers(Storage(spark), location), reverse=True
    )
    return filter(
        None,
        (
            open_release(spark, _release_path(location, number))
            for number in release_numbers
        ),
    )


def open_release(spark: SparkSession, release_dir: str) -> Release | None:
    """Load the release in ``release_dir``, or return None if it has no manifest."""
    storage = Storage(spark)
    manifest_path = join_path(release_dir, _MANIFEST_FILE)
    if not storage.exists(manifest_path):
        return None
    return Release(
        spark, join_path(release_dir), **json.loads(storage.read_text(manifest_path))
    )


def get_latest_release(spark: SparkSession, location: str) -> Release:
    """Return the latest committed release at ``location``."""
    release = next(iter_releases(spark, location), None)
    if release is None:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return release


def _quote_csv_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r"\A[\w.-]+\z"), text).otherwise(quoted)


def _list_release_numbers(storage: Storage, location: str) -> list[int]:
    matches = map(_RELEASE_NAME_PATTERN.fullmatch, storage.names_in(location))
    return [int(match[1]) for match in matches if match]


def _release_path(location: str, release_number: int) -> str:
    return join_path(location, f"release-{release_number:06d}")
