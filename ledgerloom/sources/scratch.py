"""Scratch directories on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.storage import Storage, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can read and write"
        )
    return _get_process_temp_dir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory, grouped by application so old runs are easy to clean up."""
    app_dir = f"ledgerloom-{spark.sparkContext.applicationId}"
    return join_path(
        get_scratch_dir(spark), app_dir, f"{purpose}-{uuid.uuid4().hex[:12]}"
    )


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in the scratch directory and read it back to truncate lineage. The files are not deleted."""
    return _materialize(df, new_folder(df.sparkSession, purpose))


class StagingTables:
    """Context manager for temporary staging tables that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folders: list[str] = []

    def new_folder(self, purpose: str) -> str:
        """Return a unique path for the caller to write a table to, and register it for cleanup."""
        self._own_folders.append(path := new_folder(self._spark, purpose))
        return path

    def stage(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``df`` in a new staging directory and read it back."""
        return _materialize(df, self.new_folder(purpose))

    def __enter__(self) -> StagingTables:
        return self

    def __exit__(self, *_) -> None:
        storage = Storage(self._spark)
        for path in self._own_folders:
            file_system, hadoop_path = storage.resolve(path)
            file_system.delete(hadoop_path, True)


@cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
