"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundmood.schemas import FUNDING_COLUMNS, TABLES

LEXICON = [
    ("good", "word", 2.0),
    ("great", "word", 3.0),
    ("wins", "word", 2.5),
    ("steady", "word", 0.1),
    ("bad", "word", -2.0),
    ("loss", "word", -1.5),
    (":)", "word", 1.7),
    ("très", "word", 1.0),
    ("very", "booster", None),
    ("slightly", "dampener", None),
    ("not", "negator", None),
    ("isn't", "negator", None),
    ("never", "negator", None),
]


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, treating missing keys as null.

    ``schema`` is either a DDL string or a table name from ``TABLES``.
    """
    fields = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Add one Parquet file to a table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def headline(title: str | None, pos: int = 0, **fields: object) -> dict:
    defaults = {"fetch_id": 1, "ingested_at": "2024-01-02T03:00:00+00:00"}
    return {**defaults, "pos": pos, "title": title, **fields}


def make_api_response(fetch_id: int, *titles: str) -> tuple:
    return (
        fetch_id,
        utc_datetime(2024, 2, 1),
        json.dumps({"articles": [{"title": t} for t in titles]}),
    )


def make_delivery_rows(delivery_id: int, day: int, *lines: str | None) -> list[tuple]:
    """Build the rows, header included, of a CSV file delivered on ``day`` of January 2024."""
    numbered_lines = enumerate([",".join(FUNDING_COLUMNS), *lines], start=1)
    return [
        (delivery_id, line_no, utc_datetime(2024, 1, day), line)
        for line_no, line in numbered_lines
    ]


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def count_buckets_per_version(table_dir: Path) -> list[int]:
    """Return the number of buckets in each version of a bucketed table."""
    versions = sorted(table_dir.glob("v*"))
    return [
        len({bucket.name for bucket in version.glob("*/bucket=*")})
        for version in versions
    ]


def simulate_failure(*_: object) -> None:
    """Raise ``InterruptedError`` in place of a job step to simulate an interrupted run."""
    raise InterruptedError("stopped by the test")


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, converting timestamps to naive UTC."""
    table = _as_arrow(result)

    def to_naive_utc(value: object) -> object:
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    selected = table.select(list(columns) or table.column_names)
    return [tuple(map(to_naive_utc, row.values())) for row in selected.to_pylist()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row: tuple) -> list:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return [
            exact_values,
            [float(f"{value:.9g}") for value in row if isinstance(value, float)],
        ]

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    left = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=repr
    )
    left, right = sorted(left, key=sort_key), sorted(
        sorted(expected, key=repr), key=sort_key
    )
    mismatches = [
        (a, b)
        for a, b in zip(left, right)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert not mismatches and len(left) == len(
        right
    ), f"{len(left)} vs {len(right)} rows: {mismatches[:2]}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table,
    data_dir: str,
    sql: str,
    ignored_columns: Iterable[str] = (),
) -> None:
    """Assert that the result, without ``ignored_columns``, matches the query's schema and rows."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = _as_arrow(result).drop_columns(list(ignored_columns))
    expected = run_sql(data_dir, sql)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} vs {get_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result
