"""Readers for the corpus tables. Each table is a Parquet file or directory named ``<table>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality
- ``benchmark``: item_id, text
- ``pages``: page_id, url, html
- ``conversations``: conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmood.sources.tables import repartition_small_scan


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for CPU-heavy text processing, repartitioning small scans to use all cores."""
    return repartition_small_scan(read_corpus_table(spark, data_dir, name))
