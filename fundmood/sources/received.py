"""Helpers for incoming files: file discovery, delivery metadata and line numbering."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmood.operators.lookup import Lookup
from fundmood.session import clone_session
from fundmood.sources.files import file_stream_reader
from fundmood.sources.scratch import checkpoint

# A directory path or a list of file paths.
Paths = str | list[str]

_FILE_LABEL_PATTERN = r".*(?<![\d-])(-?\d+)_at_(\d{8}T\d{6}(?:\.\d{1,6})?Z)"
_LABEL_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_LISTING_TASKS_PER_CORE = 4


class FileFeed(NamedTuple):
    """A stream of new ``files`` and the batch reader that loads each micro-batch of them.

    This lets batch and streaming jobs share one reader, which can split files, number their
    lines and inspect them.
    """

    files: DataFrame
    read: Callable[[SparkSession, Paths], DataFrame]


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that pack many small files into each task.

    By default Spark launches one listing task per path, up to 10,000, and assumes a 4 MB open
    cost per file when planning a scan. Scheduling then takes far longer than reading.
    """
    listing_parallelism = (
        _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }


def stream_new_files(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new non-empty file without opening it."""
    # A file source uses the settings of the session that defined it, not those of its query.
    # Define it in a cloned session and expose it to the caller through a global temp view.
    reader = file_stream_reader(
        clone_session(spark, small_file_settings(spark)), files_per_batch
    )
    files = reader.load(
        input_dir, "binaryFile", _LISTING_SCHEMA, recursiveFileLookup=True
    )
    view_name = f"new_files_{uuid.uuid4().hex}"
    files.select("path").createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def collect_file_paths(batch_df: DataFrame) -> list[str]:
    """Collect the paths in a ``stream_new_files`` micro-batch, escaping glob characters."""
    paths = batch_df.select("path").toArrow()["path"].to_pylist()
    return [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]


def file_id() -> Column:
    """Return the fetch or delivery ID of the source file.

    A label such as ``17_at_20240131T030007Z`` in the file or directory name supplies the ID and
    timestamp, so redelivered files can be deduplicated. Otherwise the ID is a hash of the path,
    modification time and size, so an overwritten file counts as a new delivery.
    """
    label_id = F.regexp_extract("_metadata.file_path", _FILE_LABEL_PATTERN, 1).try_cast(
        "bigint"
    )
    metadata_columns = (
        f"_metadata.file_{name}" for name in ("path", "modification_time", "size")
    )
    return F.coalesce(label_id, F.xxhash64(*metadata_columns))


def file_time() -> Column:
    """Return the timestamp in the source file's label, falling back to its modification time."""
    label_time = F.regexp_extract("_metadata.file_path", _FILE_LABEL_PATTERN, 2)
    parsed = F.when(
        label_time != "", F.try_to_timestamp(label_time, F.lit(_LABEL_TIME_FORMAT))
    )
    return F.coalesce(parsed, "_metadata.file_modification_time")


def number_lines(scan: DataFrame, **file_columns: Column) -> DataFrame:
    """Return each ``value`` of a text scan with its zero-based ``line`` and the per-file columns.

    Large files stay split: lines are numbered within each split, then offset by the line count
    of the file's preceding splits.
    """
    lines = checkpoint(
        scan.select("_metadata", "value", F.monotonically_increasing_id())
    )
    lines = lines.toDF("_metadata", "value", "serial")
    file_window = Window.partitionBy("_metadata.file_path").orderBy(
        "_metadata.file_block_start"
    )
    line_offset = F.sum("lines").over(file_window) - 1 - F.col("last_serial")
    splits = (
        lines.groupBy("_metadata")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumns({"shift": line_offset, **file_columns})
    )
    lines_with_offsets = Lookup(splits, "_metadata").join_onto(lines, spread_by=None)
    line_number = (F.col("serial") + F.col("shift")).cast("int").alias("line")
    return lines_with_offsets.select("value", line_number, *file_columns)
