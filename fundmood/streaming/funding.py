"""Streaming funding rollup by sector and country, updated from incoming CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundmood.jobs.live_funding import LiveFunding
from fundmood.sources.published import VersionedTable
from fundmood.streaming.runner import Source, start

_ROLLUP_COLUMNS = (
    "sector",
    "country_code",
    "startup_count",
    "total_funding",
    "avg_funding",
)


def stream_funding_rollup(
    lines: Source,
    funding_df: DataFrame,
    store_dir: str,
    trigger_interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of CSV lines into the funding table and publish its rollup.

    A correction can move a startup between groups, and streaming aggregations do not support
    retractions. The table itself therefore serves as the state, and each batch rewrites only
    the ``buckets`` containing its startup names.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table = LiveFunding(batch_df.sparkSession, store_dir, buckets)
        table.apply(batch_df, funding_df)
        rollup_df = table.by_sector_country().select(*_ROLLUP_COLUMNS)
        _rollup_table(batch_df.sparkSession, store_dir).replace(rollup_df)

    return start(lines, upsert_batch, store_dir, trigger_interval)


def read_funding_rollup(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the latest published version of the rollup."""
    return _rollup_table(spark, store_dir).read()


def _rollup_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{store_dir}/rollup")
