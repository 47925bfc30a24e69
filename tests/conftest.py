"""Shared fixtures for the Spark session and sample data directories."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from fundmood.operators.lookup import BROADCAST_SETTING
from fundmood.plans.catalog import named_queries
from fundmood.schemas import TABLES
from fundmood.session import build_session, temporary_settings
from tests.awkward_rows import copy_with_edge_case_rows
from tests.support import LEXICON, append_parquet_file


@pytest.fixture(scope="session")
def spark():
    # A zone far from UTC that observes DST exposes any dependence on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir, spark) -> str:
    """Copy the sample tables and add a file of edge-case rows to each."""
    return copy_with_edge_case_rows(
        Path(sample_dir), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def result_of(spark, awkward_dir):
    """Return a function that runs a named query on ``awkward_dir``, cached across tests."""
    return cache(lambda name: named_queries()[name](spark, awkward_dir).toArrow())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_parquet_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, TABLES["sentiment_lexicon"]).cache()


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins so that every lookup uses the large-table code path."""
    settings = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def filters_only(spark):
    """Set a broadcast threshold that fits a Bloom filter of a few hundred keys but few tables."""
    settings = {BROADCAST_SETTING: "400", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
