"""Queries that run a job in a new scratch directory on shared storage and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmood.jobs import enrich, funding, ingest, rollups, titles
from fundmood.operators import deliveries, reports
from fundmood.operators.sentiment import enrich_headlines
from fundmood.plans.inputs import EXAMPLE_SELECTION, JOB_TIME, Inputs
from fundmood.schemas import LANDED_FIELDS, LANDED_TYPES
from fundmood.sources.landing import read_headlines
from fundmood.sources.scratch import new_workspace
from fundmood.sources.tables import write_sentiment


def ingest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw responses and return the landed headlines."""
    landing_dir = new_workspace(spark, "landing")
    ingest.run_ingest(Inputs(spark, data_dir).table("news_responses"), landing_dir)
    return read_headlines(spark, landing_dir, list(LANDED_TYPES))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and return each fetch's received and saved counts, location and timestamp."""
    landing_dir = new_workspace(spark, "landing")
    ingest.run_ingest(Inputs(spark, data_dir).table("news_responses"), landing_dir)
    return ingest.read_ledger(spark, landing_dir).drop("failed_body")


def backfill_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill headlines from the archive's latest matching articles for each fetch."""
    landing_dir = new_workspace(spark, "landing")
    ingest.run_backfill(Inputs(spark, data_dir).table("news_articles"), landing_dir)
    landed_df = read_headlines(
        spark, landing_dir, ["fetch_id", "pos", "article_id", *LANDED_FIELDS]
    )
    fetch_time = F.timestamp_seconds(-F.col("fetch_id")).alias("fetch_time")
    return landed_df.select(fetch_time, *landed_df.columns[1:])


def rejected_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of records rejected at ingestion, with rejection reasons."""
    responses_df = Inputs(spark, data_dir).table("news_responses")
    return ingest.run_quarantine(responses_df, new_workspace(spark, "quarantine"))


def write_headline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON array file per fetch and return the file names and contents."""
    responses_df = Inputs(spark, data_dir).table("news_responses")
    return ingest.run_array_export(responses_df, new_workspace(spark, "export"))


def load_funding_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV deliveries as typed records."""
    lines_df = Inputs(spark, data_dir).table("funding_lines")
    root = new_workspace(spark, "load")
    return funding.run_csv_load(lines_df, f"{root}/records", f"{root}/rejects")


def upsert_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the funding table and return the updated table."""
    inputs = Inputs(spark, data_dir)
    store_dir = new_workspace(spark, "funding")
    return funding.run_upsert(inputs.funding, inputs.table("funding_lines"), store_dir)


def funding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated version history of each startup in the deliveries."""
    lines_df = Inputs(spark, data_dir).table("funding_lines")
    num_buckets = spark.sparkContext.defaultParallelism
    return funding.run_history(lines_df, new_workspace(spark, "history"), num_buckets)


def funding_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered startup counts and funding per sector as of the end of each delivery day."""
    return deliveries.funding_as_of(funding_history(spark, data_dir))


def merge_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new fetches into the table of distinct titles and return the updated table."""
    inputs = Inputs(spark, data_dir)
    table_dir = new_workspace(spark, "titles")
    titles.create_title_table(inputs.headlines, inputs.lexicon, table_dir)
    return titles.run_title_merge(
        inputs.table("news_responses"), inputs.lexicon, table_dir
    )


def rescore_after_lexicon_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending lexicon updates and return the titles whose stored score changes."""
    inputs = Inputs(spark, data_dir)
    root = new_workspace(spark, "rescore")
    write_sentiment(
        enrich_headlines(inputs.texts, inputs.lexicon, JOB_TIME), f"{root}/scored"
    )
    updates_df = inputs.table("lexicon_updates")
    return enrich.run_lexicon_update(
        inputs.lexicon, updates_df, f"{root}/lexicon", f"{root}/scored"
    )


def materialize_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the dashboard rollups and return the row count and control total of each."""
    return reports.control_totals(_stored_rollups(spark, data_dir))


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measures charted on the dashboard for ``EXAMPLE_SELECTION``."""
    tables = reports.report_tables(_stored_rollups(spark, data_dir), EXAMPLE_SELECTION)
    return reports.report_measures(tables)


def _stored_rollups(spark: SparkSession, data_dir: str) -> reports.Rollups:
    inputs = Inputs(spark, data_dir)
    return rollups.materialize_rollups(
        inputs.funding, inputs.scored, new_workspace(spark, "rollups")
    )
