"""Temporary SQL views over the funding table and scored headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmood.functions.reshape import explode_rows
from fundmood.operators.reports import Rollups, compute_rollups
from fundmood.schemas import FUNDING_COLUMNS, SCORED_COLUMNS

FUNDING_VIEW = "startup_funding"
SENTIMENT_VIEW = "news_sentiment"


def register_views(funding: DataFrame, scored: DataFrame) -> None:
    """Create or replace both temporary views in the DataFrames' Spark session."""
    funding.select(*FUNDING_COLUMNS).createOrReplaceTempView(FUNDING_VIEW)
    scored.select(*SCORED_COLUMNS).createOrReplaceTempView(SENTIMENT_VIEW)


def rollups_from_views(spark: SparkSession) -> Rollups:
    """Compute the dashboard's five base rollups from the currently registered views."""
    return compute_rollups(spark.table(FUNDING_VIEW), spark.table(SENTIMENT_VIEW))


def describe_views(spark: SparkSession) -> DataFrame:
    """Return the data type, row count and non-null count for every column in both views."""

    def describe_view(view_name: str) -> DataFrame:
        df = spark.table(view_name)
        column_stats = (
            {
                "table_name": view_name,
                "column_name": name,
                "data_type": data_type,
                "row_count": F.count("*"),
                "filled_count": F.count(name),
            }
            for name, data_type in df.dtypes
        )
        return df.agg(explode_rows(column_stats))

    return describe_view(FUNDING_VIEW).union(describe_view(SENTIMENT_VIEW))
