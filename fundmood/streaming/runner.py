"""Shared trigger, checkpoint and state store configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundmood.session import temporary_settings
from fundmood.sources.received import FileFeed, collect_file_paths, small_file_settings

REFRESH_INTERVAL = "3 hours"

# Use RocksDB for state that grows with the data and must therefore be stored off-heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A streaming DataFrame, or a stream of files paired with a reader.
Source = DataFrame | FileFeed


def start(
    source: Source,
    process_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    trigger_interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch(df, batch_id)`` for each micro-batch.

    Without a ``trigger_interval``, the query processes all available data and then stops.
    The checkpoint is stored under ``output_dir`` so that progress and output stay together.
    ``settings`` apply only to this query, which copies the session configuration at startup.
    """

    def process_files(files_df: DataFrame, batch_id: int) -> None:
        process_batch(
            source.read(files_df.sparkSession, collect_file_paths(files_df)), batch_id
        )

    stream_df, batch_handler = (
        (source.files, process_files)
        if isinstance(source, FileFeed)
        else (source, process_batch)
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .trigger(**trigger)
    )
    file_settings = (
        small_file_settings(stream_df.sparkSession)
        if isinstance(source, FileFeed)
        else {}
    )
    with temporary_settings(
        stream_df.sparkSession, {**file_settings, **(settings or {})}
    ):
        return writer.start(checkpointLocation=f"{output_dir}/_checkpoint")
