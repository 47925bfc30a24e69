"""Jobs that load funding deliveries and merge them into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmood.operators.deliveries import (
    funding_history,
    latest_records,
    upsert_funding,
)
from fundmood.session import run_concurrently
from fundmood.sources.bucketed import Bucketed
from fundmood.sources.funding_csv import LINE_KEY, parse_funding_lines, unusable_lines
from fundmood.sources.published import VersionedTable, append_missing
from fundmood.sources.scratch import checkpoint


def run_csv_load(lines: DataFrame, records_dir: str, rejects_dir: str) -> DataFrame:
    """Parse CSV lines, idempotently append the records to a Parquet table, and return the table.

    Malformed lines are written to ``rejects_dir`` with their file and line number.
    """
    records, _ = run_concurrently(
        lines.sparkSession,
        lambda: append_missing(
            parse_funding_lines(lines.distinct()), records_dir, LINE_KEY
        ),
        lambda: append_missing(_filter_malformed_lines(lines), rejects_dir, LINE_KEY),
    )
    return records


def run_upsert(funding: DataFrame, lines: DataFrame, store_dir: str) -> DataFrame:
    """Upsert deliveries into the funding table, publish it as ``merged`` and return it.

    ``funding`` is the base table, before any deliveries are applied.
    """
    merged = upsert_funding(funding, upsert_latest_records(lines, store_dir))
    return VersionedTable(funding.sparkSession, f"{store_dir}/merged").replace(merged)


def upsert_latest_records(lines: DataFrame, store_dir: str) -> DataFrame:
    """Publish and return the ``latest`` table: the latest record per name across all deliveries.

    The table persists between runs, so out-of-order and duplicate deliveries are safe. Lines
    that are malformed or missing a name are written to ``rejects``.
    """
    spark = lines.sparkSession
    latest_table = VersionedTable(spark, f"{store_dir}/latest")
    records = parse_funding_lines(lines)
    if latest_table.exists():
        records = records.unionByName(latest_table.read())
    latest, _ = run_concurrently(
        spark,
        lambda: latest_table.replace(latest_records(records)),
        lambda: append_missing(unusable_lines(lines), f"{store_dir}/rejects", LINE_KEY),
    )
    return latest


def run_history(
    lines: DataFrame, store_dir: str, buckets: int | None = None
) -> DataFrame:
    """Update and return the per-name version history stored under ``store_dir``.

    Unchanged records are also stored, since a late-arriving delivery can turn one into a new
    version. Both datasets are bucketed by name, and a run rebuilds only the affected buckets.
    """
    store = Bucketed(lines.sparkSession, f"{store_dir}/history", "name", buckets)
    append_missing(_filter_malformed_lines(lines), f"{store_dir}/rejects", LINE_KEY)
    records = parse_funding_lines(lines)
    affected_buckets = store.touched_by(records.dropna(subset="name"))
    if store.exists():
        records = records.unionByName(store.read("records", affected_buckets))
    records = checkpoint(latest_records(records, "delivered_at"))
    datasets = {"records": records, "versions": funding_history(records)}
    store.replace(
        affected_buckets, {name: store.with_bucket(df) for name, df in datasets.items()}
    )
    return store.read("versions")


def _filter_malformed_lines(lines: DataFrame) -> DataFrame:
    return unusable_lines(lines).filter(F.col("reason") == "malformed")
