"""Idempotent Parquet writes that make failed jobs safe to retry.

No operation deletes data. A *published* table is replaced by writing a new version alongside the
old one, and appends skip rows or batches that the table already contains.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmood.session import run_concurrently
from fundmood.sources.files import Folder, append_writer
from fundmood.sources.scratch import cached

_VERSION_PATTERN = re.compile(r"v\d{8}")
_COMPLETION_MARKER = "_PUBLISHED"


class VersionedTable:
    """A table, or a set of tables, that a single writer replaces atomically.

    Readers see the latest version with a completion marker, so an interrupted run leaves the
    previous version current, and a job can read the table that it is replacing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current() is not None

    def location(self) -> str:
        """Return the current version's directory, for use by external readers."""
        current_version = self._current()
        if current_version is None:
            raise FileNotFoundError(f"nothing is published in {self._folder.path}")
        return self._folder.child(current_version)

    def read(self, table_name: str = "") -> DataFrame:
        """Read the current version of the table, or of the named table in a set."""
        return self._spark.read.parquet(f"{self.location()}/{table_name}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the new version and read it back."""
        return self.replace_all({"": df})[""]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish the named tables atomically as one version and read them back."""
        with self.new_version() as version_dir:
            writes = (
                partial(_write_parquet, df, f"{version_dir}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(self._spark, *writes)
        return {
            name: self._spark.read.schema(df.schema).parquet(f"{version_dir}/{name}")
            for name, df in tables.items()
        }

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without error."""
        versions = self._versions()
        next_number = int(versions[-1].removeprefix("v")) + 1 if versions else 1
        version = f"v{next_number:08d}"
        yield self._folder.child(version)
        self._folder.touch(f"{version}/{_COMPLETION_MARKER}")

    def superseded(self) -> list[str]:
        """List directories older than the current version, which a retention policy may expire."""
        current_version = self._current() or ""
        return [
            self._folder.child(name)
            for name in self._versions()
            if name < current_version
        ]

    def _versions(self) -> list[str]:
        return [
            name for name in self._folder.names() if _VERSION_PATTERN.fullmatch(name)
        ]

    def _current(self) -> str | None:
        newest_first = reversed(self._versions())
        return next(
            (
                v
                for v in newest_first
                if self._folder.exists(f"{v}/{_COMPLETION_MARKER}")
            ),
            None,
        )


def append_missing(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose keys are not already in the table, and return the full table.

    Keys must be non-null. The anti join only considers existing rows within the range of the
    first key in ``df``, so the cost scales with the incoming data rather than the table.
    """
    spark = df.sparkSession

    def read_target() -> DataFrame:
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def append(rows: DataFrame) -> None:
        if partition_by:
            # Rebalance to write few files per partition and split skewed partitions across tasks.
            rows = rows.hint("rebalance", *partition_by)
        append_writer(rows).partitionBy(*partition_by).parquet(
            path, compression="snappy"
        )

    if not Folder(spark, path).exists():
        append(df)
        return read_target()
    with cached(df):
        existing_keys = read_target().filter(in_range_of(df, keys[0])).select(*keys)
        with cached(
            df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
        ) as new_rows:
            if not new_rows.isEmpty():
                append(new_rows)
    return read_target()


def in_range_of(df: DataFrame, key: str) -> Column:
    """Build a predicate from the min and max of ``key`` in ``df`` to prune Parquet row groups."""
    return F.col(key).between(*df.agg(F.min(key), F.max(key)).first())


def append_batch_idempotent(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Atomically append a micro-batch as its own partition and read it back.

    The write is skipped for a replayed batch.
    """
    table_dir = Folder(df.sparkSession, path)
    partition_name = _batch_name(batch_id)
    if not table_dir.exists(partition_name):
        staging_name = f"_draft_{uuid.uuid4().hex}"
        _write_parquet(df, table_dir.child(staging_name))
        table_dir.rename(staging_name, partition_name)
    return df.sparkSession.read.schema(df.schema).parquet(
        table_dir.child(partition_name)
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all batches written by ``append_batch_idempotent``."""
    return spark.read.parquet(path, recursiveFileLookup=True)


def update_running_totals(
    sums: DataFrame, keys: Sequence[str], path: str, batch_id: int
) -> DataFrame:
    """Add a batch's per-key sums to the previous batch's totals, then write and return them."""
    if batch_id > 0:
        previous_path = f"{path}/{_batch_name(batch_id - 1)}"
        sums = sum_by_keys(
            sums.union(
                sums.sparkSession.read.schema(sums.schema).parquet(previous_path)
            ),
            keys,
        )
    return append_batch_idempotent(sums, path, batch_id)


def sum_by_keys(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sum_exprs = (
        F.sum(name).alias(name) for name in partial_sums.columns if name not in keys
    )
    return partial_sums.groupBy(*keys).agg(*sum_exprs)


def _batch_name(batch_id: int) -> str:
    return f"batch={batch_id:08d}"


def _write_parquet(df: DataFrame, new_path: str) -> None:
    df.write.parquet(new_path, compression="snappy")
