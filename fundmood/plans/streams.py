"""Queries that run a streaming job over all available input and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmood.plans.inputs import Inputs
from fundmood.schemas import LANDED_TYPES
from fundmood.sources.landing import read_headlines
from fundmood.sources.published import VersionedTable
from fundmood.sources.scratch import new_workspace
from fundmood.sources.tables import stream_table
from fundmood.streaming import bursts, funding, indexes, ingest, titles


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the response stream and return the landed headlines."""
    landing_dir = new_workspace(spark, "landing")
    responses = stream_table(spark, data_dir, "news_responses")
    ingest.stream_ingest(responses, landing_dir).awaitTermination()
    return read_headlines(spark, landing_dir, list(LANDED_TYPES))


def stream_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment stream and return the latest published label distribution and index."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_workspace(spark, "index")
    headlines = inputs.headline_stream
    indexes.stream_sentiment_index(
        headlines, inputs.lexicon, output_dir
    ).awaitTermination()
    return VersionedTable(spark, output_dir).read()


def stream_sector_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the windowed stream and return each sector's rolling 24-hour index."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_workspace(spark, "windows")
    headlines = inputs.headline_stream
    indexes.stream_sector_windows(
        headlines, inputs.lexicon, output_dir
    ).awaitTermination()
    return VersionedTable(spark, output_dir).read()


def stream_market_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the divergence stream and return the latest comparison of sentiment and funding."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_workspace(spark, "divergence")
    headlines = inputs.headline_stream
    indexes.stream_market_divergence(
        headlines, inputs.lexicon, inputs.funding, inputs.crosswalk, output_dir
    ).awaitTermination()
    return VersionedTable(spark, output_dir).read()


def stream_dedupe_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the headline stream and return one row per title."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_workspace(spark, "titles")
    headlines = stream_table(spark, data_dir, "headlines")
    titles.stream_dedupe_titles(
        headlines,
        inputs.lexicon,
        output_dir,
        state_partitions=_default_parallelism(spark),
    ).awaitTermination()
    return titles.read_deduped_titles(spark, output_dir)


def stream_coverage_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the coverage stream and return each startup's bursts of three or more headlines."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_workspace(spark, "bursts")
    headlines = stream_table(spark, data_dir, "headlines")
    bursts.stream_coverage_bursts(
        headlines,
        inputs.lexicon,
        inputs.funding,
        output_dir,
        buckets=_default_parallelism(spark),
    ).awaitTermination()
    return bursts.read_bursts(spark, output_dir)


def stream_funding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the delivery stream and return funding by sector and country."""
    inputs = Inputs(spark, data_dir)
    store_dir = new_workspace(spark, "funding")
    lines = stream_table(spark, data_dir, "funding_lines")
    query = funding.stream_funding_rollup(
        lines, inputs.funding, store_dir, buckets=_default_parallelism(spark)
    )
    query.awaitTermination()
    return funding.read_funding_rollup(spark, store_dir)


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
