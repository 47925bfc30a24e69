"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import queue
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundmood.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, a small cached result keeps one task, and one file, per shuffle partition.
_COALESCE_CACHED = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
_PERSIST_LOCK = threading.Lock()
_EVENT_TIMEOUT_SECONDS = 5


def shared_root(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="fundmood-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/fundmood/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and truncate its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_sum(df: DataFrame, measure: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with the sum of ``measure``, computed in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, F.sum(measure).alias("total")))
    # The sum arrives as a listener event, which Spark may drop when its event queue is full.
    result_queue: queue.Queue = queue.Queue()
    threading.Thread(
        target=lambda: result_queue.put(observation.get["total"]), daemon=True
    ).start()
    try:
        total = result_queue.get(timeout=_EVENT_TIMEOUT_SECONDS)
    except queue.Empty:
        total = checkpointed.agg(F.sum(measure)).first()[0]
    return checkpointed, total or 0


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Blocks lost with an executor are recomputed."""
    with _PERSIST_LOCK, temporary_settings(df.sparkSession, _COALESCE_CACHED):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
