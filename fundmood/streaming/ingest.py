"""Streaming ingestion of news responses."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from fundmood.jobs.ingest import run_ingest
from fundmood.streaming.runner import Source, start


def stream_ingest(
    responses: Source, landing_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest headlines from a stream of responses into the landing directory.

    Each micro-batch runs the ingest job. Its ledger deduplicates replayed batches and repeated
    fetches, however far apart they arrive, so the stream needs neither state nor a watermark.
    """
    return start(
        responses,
        lambda batch_df, _: run_ingest(batch_df, landing_dir),
        landing_dir,
        trigger_interval,
    )
