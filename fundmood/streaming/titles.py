"""Streaming deduplication of headline titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmood.operators.sentiment import classify_titles
from fundmood.operators.titles import usable_titles
from fundmood.session import get_shuffle_partitions
from fundmood.sources.published import append_batch_idempotent, read_batches
from fundmood.sources.scratch import checkpoint
from fundmood.streaming.runner import LARGE_STATE_SETTINGS, start


def stream_dedupe_titles(
    headlines_df: DataFrame,
    lexicon_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Score and append each trimmed title once, in the micro-batch where it first appears.

    State never expires. ``dropDuplicates`` would send every duplicate of a hot key to one task,
    so this uses an aggregation, which combines duplicates before the shuffle. A title is new if
    it has appeared in only one batch. ``state_partitions`` is fixed when the query first starts
    and defaults to the session's shuffle partition count.
    """
    title_state_df = (
        usable_titles(headlines_df)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("title")
        .agg(
            F.min("fetch_id").alias("fetch_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def append_batch(new_titles_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the state, so it must happen exactly once, even on replay.
        append_batch_idempotent(
            classify_titles(checkpoint(new_titles_df), lexicon_df), output_dir, batch_id
        )

    num_partitions = state_partitions or get_shuffle_partitions(
        headlines_df.sparkSession
    )
    settings = LARGE_STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(num_partitions)
    }
    return start(
        title_state_df.filter("is_new").drop("is_new"),
        append_batch,
        output_dir,
        trigger_interval,
        settings,
    )


def read_deduped_titles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all deduplicated titles written by the stream."""
    return read_batches(spark, output_dir)
