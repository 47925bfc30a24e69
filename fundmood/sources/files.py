"""File utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import secrets
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for new files of any age. By default Spark skips files a week late."""
    reader = spark.readStream.option("maxFileAge", "100000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that appends ``df`` without committing a killed job's leftover output.

    By default all jobs use attempt ID 0, so a commit would also include the killed job's
    completed tasks.
    """
    attempt_id = secrets.randbelow(2**31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class Folder:
    """A directory identified by a path or URI. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_hadoop = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_hadoop(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return (
            self._files.makeQualified(self._as_hadoop(self.path))
            .toUri()
            .toASCIIString()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in the directory."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._as_hadoop(self.child(name)))

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree at this path."""
        return self._files.getContentSummary(self._as_hadoop(self.path)).getLength()

    def matches(self, pattern: str) -> bool:
        """Return whether any entry in the directory matches a glob pattern."""
        return bool(self._files.globStatus(self._as_hadoop(self.child(pattern))))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._as_hadoop(self.path))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._as_hadoop(self.path))
        return sorted(status.getPath().getName() for status in statuses)

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self.write_text(name, "")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(
            self._files.create(self._as_hadoop(self.child(name)), False)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._as_hadoop(self.child(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the directory, failing if the target already exists."""
        source = self._as_hadoop(self.child(name))
        target = self._as_hadoop(self.child(new_name))
        if self.exists(new_name) or not self._files.rename(source, target):
            raise OSError(f"cannot rename {self.child(name)} to {new_name}")
