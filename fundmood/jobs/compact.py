"""Job that compacts small landed files into a columnar archive partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmood.functions.times import parse_iso_timestamp, utc_day
from fundmood.session import temporary_settings
from fundmood.sources.published import append_missing
from fundmood.sources.scratch import cached, checkpoint

# A daily partition is split into multiple files only if it exceeds this size.
_COMPACTION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512m"}


def run_compaction(headlines: DataFrame, archive_dir: str) -> DataFrame:
    """Archive deduplicated rows under ``ingest_day=<day>`` and return daily archive statistics.

    Only rows not yet archived are written: a late-arriving file adds one file to its partition
    and a rerun adds none. ``repeats_dropped`` counts the duplicates dropped from ``headlines``.
    """
    dated = headlines.withColumn(
        "ingest_day", utc_day(parse_iso_timestamp("ingested_at"))
    )
    with cached(dated.groupBy(*dated.columns).count()) as distinct_rows:
        with temporary_settings(headlines.sparkSession, _COMPACTION_CONF):
            archive = append_missing(
                distinct_rows.drop("count"),
                archive_dir,
                ["fetch_id", "pos"],
                ["ingest_day"],
            )
        duplicate_count = F.sum(F.col("count") - 1).alias("repeats_dropped")
        duplicates_by_day = checkpoint(
            distinct_rows.groupBy("ingest_day").agg(duplicate_count)
        )
    return (
        archive.select("ingest_day", "fetch_id")
        .unionByName(duplicates_by_day, allowMissingColumns=True)
        .groupBy("ingest_day")
        .agg(
            F.count_distinct("fetch_id").alias("fetch_count"),
            F.count("fetch_id").alias("headline_count"),
            F.zeroifnull(F.sum("repeats_dropped")).alias("repeats_dropped"),
        )
    )
