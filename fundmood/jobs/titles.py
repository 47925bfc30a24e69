"""Job that maintains a table with one scored row per distinct title."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundmood.functions.times import parse_iso_timestamp
from fundmood.operators.articles import ingest_headlines
from fundmood.operators.titles import merge_title_history, title_history
from fundmood.sources.published import VersionedTable
from fundmood.sources.responses import decode_responses


def create_title_table(
    headlines: DataFrame, lexicon: DataFrame, table_dir: str
) -> DataFrame:
    """Build and publish the title table from the headlines landed so far."""
    fetches = headlines.select(
        "fetch_id", parse_iso_timestamp("ingested_at").alias("fetched_at")
    )
    datasets = {
        "titles": title_history(headlines, lexicon),
        "merged_fetches": fetches.distinct(),
    }
    return VersionedTable(headlines.sparkSession, table_dir).replace_all(datasets)[
        "titles"
    ]


def run_title_merge(
    responses: DataFrame, lexicon: DataFrame, table_dir: str
) -> DataFrame:
    """Merge new responses into the title table and return the persisted result.

    The ID and timestamp of every merged fetch, including the initial load, are committed
    together with the titles to prevent double counting.
    """
    table = VersionedTable(responses.sparkSession, table_dir)
    titles = table.read("titles")
    merged_fetches = table.read("merged_fetches")
    new_fetches = decode_responses(
        responses, skip=merged_fetches, known_by=merged_fetches.columns
    )
    if new_fetches.isEmpty():
        return titles
    datasets = {
        "titles": merge_title_history(titles, ingest_headlines(new_fetches), lexicon),
        "merged_fetches": merged_fetches.union(
            new_fetches.select(*merged_fetches.columns)
        ),
    }
    return table.replace_all(datasets)["titles"]
