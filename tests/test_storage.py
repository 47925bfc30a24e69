"""Tests for versioned tables, append-only tables and the shared scratch directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fundmood.session import temporary_settings
from fundmood.sources.published import (
    VersionedTable,
    append_batch_idempotent,
    append_missing,
    read_batches,
)
from fundmood.sources.scratch import CHECKPOINT_SETTING, new_workspace, shared_root
from fundmood.sources.tables import repartition_small_scan
from tests.support import assert_same_rows, read_folder_contents, make_dataframe


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace_all({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(F.raise_error("stop").cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        table.replace_all({"a": spark.range(2), "b": failing_df})
    assert (table.read("a").count(), table.superseded()) == (1, [])

    table.replace_all({"a": table.read("a").union(table.read("b"))})
    assert (table.read("a").count(), len(table.superseded())) == (2, 2)


def test_append_inserts_only_missing_keys(spark, tmp_path):
    def append(*rows):
        df = make_dataframe(spark, "a long, b int, value string", rows)
        return append_missing(df, str(tmp_path / "table"), ["a", "b"])

    append((1, 1, "x"), (5, 1, "x"))
    expected = [(1, 1, "x"), (5, 1, "x"), (5, 2, None)]
    assert_same_rows(append((5, 1, "ignored"), (5, 2, None)), expected)
    files_before = read_folder_contents(tmp_path)
    assert_same_rows(append(), expected)
    assert_same_rows(append((1, 1, "x")), expected)
    assert read_folder_contents(tmp_path) == files_before


def test_append_ignores_task_output_from_uncommitted_job(spark, tmp_path):
    df = make_dataframe(spark, "a long", [(1,)])
    df.write.parquet(str(tmp_path / "_temporary" / "0" / "task_1_0000_m_000000"))
    assert_same_rows(append_missing(df, str(tmp_path), ["a"]), [(1,)])


def test_small_scan_is_repartitioned_only_with_fewer_files_than_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in (1, num_cores):
        path = str(tmp_path / f"{num_files} at 100%")
        spark.range(num_cores, numPartitions=num_files).write.parquet(path)
        scan_df = spark.read.parquet(path)
        assert (repartition_small_scan(scan_df) is scan_df) == (num_files == num_cores)


def test_batch_append_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        append_batch_idempotent(spark.range(3), str(tmp_path), batch_id)
    assert read_batches(spark, str(tmp_path)).count() == 6


def make_session_stub(master: str, settings: dict):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_workspaces_are_unique_paths_under_configured_directory():
    session = make_session_stub("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_path = new_workspace(session, "x")
    second_path = new_workspace(session, "x")
    assert (
        first_path.startswith("hdfs:///shared/fundmood/x-")
        and first_path != second_path
    )


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(make_session_stub("yarn", {}))


def test_temporary_settings_are_reverted_on_exit(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.made.up": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.made.up", None) is None
