"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmood.jobs.rollups import materialize_sketches
from fundmood.operators import estimates, terms
from fundmood.plans.inputs import Inputs
from fundmood.sources.scratch import new_workspace
from fundmood.sources.tables import repartition_small_scan


def approx_startup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct startup counts per sector, per country and for the default selection."""
    funding = Inputs(spark, data_dir).funding
    sketches = materialize_sketches(funding, new_workspace(spark, "sketches"))
    return estimates.estimate_startups(sketches)


def approx_funding_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate funding quantiles per sector and stage."""
    return estimates.approx_funding_quantiles(Inputs(spark, data_dir).funding)


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct title counts per sector."""
    return estimates.approx_distinct_titles(Inputs(spark, data_dir).texts)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms appear in at least 1% of a sector's headlines."""
    return terms.frequent_terms(Inputs(spark, data_dir).texts)


def sampled_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sector's sentiment index from a sample of 2,000 of its headlines."""
    row_id = F.struct("_metadata.file_name", "_metadata.row_index", "fetch_id", "pos")
    inputs = Inputs(spark, data_dir)
    headlines = repartition_small_scan(inputs.headlines.withColumn("row_id", row_id))
    return estimates.sampled_sentiment_index(headlines, inputs.lexicon, "row_id")
