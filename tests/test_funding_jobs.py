"""Test the load, upsert and history jobs for CSV deliveries. Malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from fundmood.jobs import funding as jobs
from tests.support import (
    assert_same_rows,
    count_buckets_per_version,
    make_delivery_rows,
    make_dataframe,
    collect_rows,
    utc_datetime,
)


def make_csv_record(name: str, funding_total: object) -> str:
    return f"{name},Fintech,USA,2010,{funding_total},0,0,0,0,0"


def test_csv_load_is_idempotent_for_records_and_rejects(spark, tmp_path):
    paths = str(tmp_path / "records"), str(tmp_path / "rejects")
    first_delivery = make_delivery_rows(
        1, 1, make_csv_record("a", 1), "too,short", None, "", make_csv_record("", 2)
    )
    second_delivery = make_delivery_rows(
        2, 2, make_csv_record("a", 1), make_csv_record('b"', 1)
    )
    jobs.run_csv_load(
        make_dataframe(spark, "funding_lines", first_delivery * 2), *paths
    )
    records_df = jobs.run_csv_load(
        make_dataframe(spark, "funding_lines", first_delivery + second_delivery), *paths
    )
    assert_same_rows(
        records_df.select("delivery_id", "line_no"), [(1, 2), (1, 6), (2, 2)]
    )
    rejects_df = spark.read.parquet(paths[1])
    assert_same_rows(rejects_df.select("delivery_id", "line_no"), [(1, 3), (2, 3)])


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_upsert_is_independent_of_delivery_order(spark, tmp_path, either_join, order):
    names = ["a", "a", "A", None, None]
    existing_rows = [(n, name, None, None, None, 1.0) for n, name in enumerate(names)]
    deliveries = [
        make_delivery_rows(
            9,
            1,
            make_csv_record("a", 2),
            make_csv_record("b", 3),
            make_csv_record("b", 4),
            make_csv_record("", 5),
            "short",
        ),
        make_delivery_rows(1, 2, make_csv_record("a", "-")),
    ]
    for n in order:
        lines_df = make_dataframe(spark, "funding_lines", deliveries[n])
        merged_df = jobs.run_upsert(
            make_dataframe(spark, "startup_funding", existing_rows),
            lines_df,
            str(tmp_path),
        )
    assert_same_rows(
        merged_df.select("name", "funding_total_usd", "outcome"),
        [
            ("a", None, "updated"),
            ("b", 4.0, "inserted"),
            *((n, 1.0, "kept") for n in names[2:]),
        ],
    )
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert_same_rows(
        rejects_df.select("line_no", "reason"), [(5, "nameless"), (6, "malformed")]
    )


def test_late_arriving_delivery_splits_validity_interval(spark, tmp_path):
    def update_history(lines):
        history_df = jobs.run_history(
            make_dataframe(spark, "funding_lines", lines), str(tmp_path)
        )
        return history_df.select(
            "version_no", "valid_from", "valid_to", "funding_total_usd"
        )

    jan_1, jan_2, jan_3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    on_time_rows = make_delivery_rows(
        1, 1, make_csv_record("a", "-")
    ) + make_delivery_rows(2, 3, make_csv_record("a", "-"))
    assert collect_rows(update_history(on_time_rows)) == [(1, jan_1, None, None)]
    assert_same_rows(
        update_history(make_delivery_rows(3, 2, make_csv_record("a", 7))),
        [(1, jan_1, jan_2, None), (2, jan_2, jan_3, 7.0), (3, jan_3, None, None)],
    )


def test_single_row_update_rewrites_one_history_bucket(spark, tmp_path):
    initial_delivery = make_delivery_rows(
        1, 1, *(make_csv_record(f"name{n}", 1) for n in range(100))
    )
    for lines in (
        initial_delivery,
        make_delivery_rows(2, 2, make_csv_record("name7", 2)),
    ):
        history_df = jobs.run_history(
            make_dataframe(spark, "funding_lines", lines), str(tmp_path), buckets=4
        )
    assert history_df.count() == 101
    assert count_buckets_per_version(tmp_path / "history") == [4, 1]
