"""A table that merges streaming micro-batches exactly once, at a cost proportional to the batch size.

Each batch is reduced independently and appended as a *segment*. Segments are merged on read, using SQL stored in the
manifest. Once the newer segments together are much larger than an older one, they are compacted with it. This keeps
the segment count low and write amplification logarithmic in the table size.

Each batch is published as a release. Its manifest records the batch ID and all segments, so data and progress are
committed atomically.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.releases import (
    Draft,
    Release,
    get_latest_release,
    publish,
    iter_releases,
)
from ledgerloom.sources.storage import Storage, join_path

ROWS_TABLE_NAME = "rows"

_COMPACTION_RATIO = 3


@dataclass(frozen=True)
class MergeRule:
    """Defines how batches are merged into a table with a ``month_end_date`` column.

    ``changes_of`` transforms a batch into the table it would produce on its own, and may add log tables to the batch's
    release. ``merge`` is SQL that reduces ``{rows}``, the union of several such tables, to one table. If the merge
    barely reduces the row count, set ``spread_by`` to a subset of its key to repartition the rows into small tasks first.
    """

    changes_of: Callable[[DataFrame, Draft], DataFrame]
    merge: str
    spread_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table at ``location``, published as ``rows`` in each release."""

    spark: SparkSession
    location: str

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.read_log(ROWS_TABLE_NAME)

    def read_log(self, name: str) -> DataFrame:
        """Read an append-only table, such as a quarantine table, across all batches."""
        return get_latest_release(self.spark, self.location).table(name)

    def replaced_segments(self) -> list[str]:
        """Return the segment paths superseded by compaction. They can be expired once no reader uses an older release."""
        latest_release = get_latest_release(self.spark, self.location)
        storage = Storage(self.spark)
        active_segments = {
            path
            for name in latest_release.outputs
            for path in latest_release.segments(name)
        }
        release_names = (
            name
            for name in storage.names_in(self.location)
            if "release-" < name <= latest_release.name
        )
        release_dirs = [join_path(self.location, name) for name in release_names]
        paths = (
            join_path(release_dir, name)
            for release_dir in release_dirs
            for name in storage.names_in(release_dir)
        )
        return [
            path
            for path in paths
            if path.endswith(".parquet") and path not in active_segments
        ]

    def update_from(self, stream_df: DataFrame, rule: MergeRule) -> DataFrame:
        """Ingest all data that arrived since the last call and return the table. Resumes after a stop or a crash."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            replace(self, spark=batch_df.sparkSession).apply(batch_df, batch_id, rule)

        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            availableNow=True
        )
        writer.option(
            "checkpointLocation", join_path(self.location, "_checkpoint")
        ).start().awaitTermination()
        if self._last_release() is None:
            # No data has arrived yet, so write an empty batch to initialize the schema.
            process_batch(self.spark.createDataFrame([], stream_df.schema), -1)
        return self.read()

    def apply(self, batch_df: DataFrame, batch_id: int, rule: MergeRule) -> None:
        """Commit one batch idempotently: a replay of the last committed batch is skipped."""
        last_release = self._last_release()
        if last_release and batch_id == last_release.notes["batch"]:
            return
        if last_release and batch_id < last_release.notes["batch"]:
            raise RuntimeError(
                f"the stream's checkpoint is older than the table at {self.location}"
            )
        if last_release and "segments" not in last_release.outputs[ROWS_TABLE_NAME]:
            raise RuntimeError(
                f"the table at {self.location} has an older format: stream into a new location"
            )
        with publish(self.spark, self.location) as draft:
            draft.add_table(
                ROWS_TABLE_NAME, _sort_by_date(rule.changes_of(batch_df, draft))
            )
            draft.wait()
            draft.release.outputs[ROWS_TABLE_NAME]["spread_by"] = rule.spread_by
            for name in draft.release.outputs:
                self._append(
                    draft.release,
                    last_release,
                    name,
                    rule.merge if name == ROWS_TABLE_NAME else None,
                )
            draft.release.notes["batch"] = batch_id

    def _append(
        self,
        release: Release,
        last_release: Release | None,
        name: str,
        merge_sql: str | None,
    ) -> None:
        """Append the new segment to the existing ones, and compact from the oldest that meets the compaction ratio."""
        segments = [
            *(last_release.segments(name) if last_release else []),
            release.path(name),
        ]
        sizes = list(map(Storage(self.spark).size, segments))
        compactable_indices = [
            i
            for i, size in enumerate(sizes)
            if _COMPACTION_RATIO * size < sum(sizes[i + 1 :])
        ]
        if compactable_indices:
            release.set_segments(name, segments[compactable_indices[0] :], merge_sql)
            segments[compactable_indices[0] :] = [
                join_path(release.folder, f"{name}.compacted.parquet")
            ]
            compacted_df = release.table(name)
            (_sort_by_date(compacted_df) if merge_sql else compacted_df).write.parquet(
                segments[-1]
            )
        release.set_segments(name, segments, merge_sql)

    def _last_release(self) -> Release | None:
        return next(iter_releases(self.spark, self.location), None)


def _sort_by_date(df: DataFrame) -> DataFrame:
    """Sort each partition by date so that queries for one period can skip most of each file."""
    return df.sortWithinPartitions("month_end_date")
