"""The standard Parquet tables. Each is a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmood.schemas import AMOUNT_COLUMNS, SCORED_COLUMNS, TABLES
from fundmood.sources.files import Folder, file_stream_reader
from fundmood.sources.published import VersionedTable

_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_files(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a directory using a standard table's schema."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(TABLES[table_name])
        .parquet(path)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a standard table as a stream."""
    # A file stream source only accepts a single file through a glob pattern.
    return stream_files(
        spark, f"{data_dir}/{{{table_name}.parquet}}", table_name, files_per_batch
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table, falling back to plain Parquet at ``path``."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def read_funding(spark: SparkSession, path: str) -> DataFrame:
    """Read a funding table and normalize its numeric types, which can vary by exporter."""
    column_types = {"founded_year": "int", **dict.fromkeys(AMOUNT_COLUMNS, "double")}
    return read_stored(spark, path).withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def read_sentiment(spark: SparkSession, path: str) -> DataFrame:
    """Read the scored table written by either the batch or the streaming job."""
    return read_stored(spark, path).select(*SCORED_COLUMNS)


def write_sentiment(scored: DataFrame, path: str) -> DataFrame:
    """Replace the scored table with a new Snappy Parquet version and read it back."""
    return VersionedTable(scored.sparkSession, path).replace(
        scored.select(*SCORED_COLUMNS)
    )


def repartition_small_scan(scan: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan of a few small files across all cores before CPU-heavy text processing.

    Larger tables already have enough splits and are returned unchanged, without a shuffle.
    For a stream, the input size is taken from ``like``, a batch scan of the same files.
    """
    spark = scan.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = (scan if like is None else like).inputFiles()
    if not 0 < 2 * len(files) <= parallelism:
        return scan
    total_bytes = sum(Folder(spark, unquote(file)).size() for file in files)
    return (
        scan.repartition(parallelism)
        if total_bytes <= parallelism * _MIN_SPLIT_BYTES
        else scan
    )
