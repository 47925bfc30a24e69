"""Job that materializes the dashboard rollups so that filtering does not rescan source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmood.operators.estimates import startup_sketches
from fundmood.operators.funding import Selection
from fundmood.operators.reports import Rollups, compute_rollups, report_tables
from fundmood.sources.published import VersionedTable
from fundmood.sources.scratch import cached


def materialize_rollups(
    funding: DataFrame, scored: DataFrame, rollups_dir: str
) -> Rollups:
    """Atomically replace the five rollup tables and return the persisted results."""
    rollups = compute_rollups(funding, scored)
    store = VersionedTable(funding.sparkSession, rollups_dir)
    # The headline total is derived from the sentiment distribution; cache it to avoid a rescan.
    with cached(rollups.sentiment):
        return Rollups(**store.replace_all(rollups._asdict()))


def load_rollups(spark: SparkSession, rollups_dir: str) -> Rollups:
    """Load a consistent snapshot of the five rollup tables."""
    version_dir = VersionedTable(spark, rollups_dir).location()
    return Rollups(
        *(spark.read.parquet(f"{version_dir}/{name}") for name in Rollups._fields)
    )


def run_report(
    spark: SparkSession, rollups_dir: str, report_dir: str, sectors: Selection = None
) -> dict[str, DataFrame]:
    """Publish all dashboard datasets for the selected sectors, using only the stored rollups."""
    tables = report_tables(load_rollups(spark, rollups_dir), sectors)
    return VersionedTable(spark, report_dir).replace_all(tables)


def materialize_sketches(funding: DataFrame, sketches_dir: str) -> DataFrame:
    """Replace the stored sketches used to estimate distinct startup counts."""
    return VersionedTable(funding.sparkSession, sketches_dir).replace(
        startup_sketches(funding)
    )
