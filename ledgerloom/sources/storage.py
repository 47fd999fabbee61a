"""File listing and small text file I/O on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


class Storage:
    """File operations that the DataFrame API lacks, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        file_system, hadoop_path = self.resolve(path)
        return file_system.exists(hadoop_path)

    def modified_at(self, path: str) -> datetime:
        """Return a file's modification time in UTC."""
        file_system, hadoop_path = self.resolve(path)
        return datetime.fromtimestamp(
            file_system.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
        )

    def set_modified_at(self, path: str, modified_at: datetime) -> None:
        """Set a file's modification time, which determines its processing order in a file stream."""
        file_system, hadoop_path = self.resolve(path)
        file_system.setTimes(hadoop_path, round(modified_at.timestamp() * 1000), -1)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
        file_system, hadoop_path = self.resolve(folder)
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )

    def data_files(self, path: str) -> Iterator[str]:
        """Lazily list a table's data files, recursing into subfolders and skipping marker and checksum files."""
        file_system, hadoop_path = self.resolve(path)
        statuses = file_system.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            child_path = status.getPath().toString()
            if not child_path.rpartition("/")[2].startswith(("_", ".")):
                yield from (
                    self.data_files(child_path)
                    if status.isDirectory()
                    else [child_path]
                )

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        file_system, hadoop_path = self.resolve(path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path as Spark reports it: absolute and including the scheme."""
        file_system, hadoop_path = self.resolve(path)
        return file_system.makeQualified(hadoop_path).toString()

    def parquet_columns(self, path: str) -> list[str]:
        """Read the column names from a Parquet file's footer. Unlike schema inference, this triggers no Spark job."""
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path_class(path), self._settings
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return [
                column.getName()
                for column in reader.getFileMetaData().getSchema().getFields().toArray()
            ]

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder within the same file system."""
        file_system, hadoop_path = self.resolve(path)
        if not file_system.rename(hadoop_path, self._path_class(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        file_system, hadoop_path = self.resolve(path)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file, failing if it already exists."""
        file_system, hadoop_path = self.resolve(path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def commit_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so that readers never see a partial write."""
        temp_path = f"{path}.draft"
        self.create_text(temp_path, text)
        self.rename(temp_path, path)

    def resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path
