"""A small lookup table for higher-order function lambdas, where joins are not available."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmood.functions.sql_text import let

# Most lookups are misses. A low load factor lets them return immediately on an empty slot.
_SLOTS_PER_KEY = 8


@contextmanager
def inline_lookup(
    spark: SparkSession, pairs: DataFrame, row_count: int
) -> Iterator[Callable[[str], str]]:
    """Yield a function that builds the lookup SQL for a key expression. Missing keys return null.

    ``pairs`` has a unique ``key`` and a ``value``. The caller must check that ``row_count`` is
    small, because the table is serialized with the tasks of every plan built inside the block.
    """
    num_slots = _SLOTS_PER_KEY * row_count + 1
    with _session_variable(spark, _build_hash_table(pairs, num_slots)) as table:
        yield lambda key: f"get({table}, pmod(hash({key}), {num_slots}))[{key}]"


def _build_hash_table(pairs: DataFrame, num_slots: int) -> DataFrame:
    """Build an array with a map at each occupied hash slot, avoiding a linear scan of one large map."""
    gap = "bucket.slot - coalesce(get(buckets, n - 1).slot + 1, 0)"
    padded = f"concat(array_repeat(NULL, {gap}), array(map_from_entries(bucket.held)))"
    table = let(
        f"flatten(transform(buckets, (bucket, n) -> {padded}))",
        buckets="sort_array(collect_list(struct(slot, held)))",
    )
    return (
        pairs.coalesce(1)
        .groupBy(F.pmod(F.hash("key"), num_slots).alias("slot"))
        .agg(F.collect_list(F.struct("key", "value")).alias("held"))
        .select(F.expr(table).alias("table"))
    )


@contextmanager
def _session_variable(spark: SparkSession, single_value: DataFrame) -> Iterator[str]:
    """Store ``single_value`` in a temporary session variable and yield the variable's name.

    Lambdas cannot contain subqueries, and a literal of this size would bloat the query plan.
    """
    name = f"lookup_{uuid.uuid4().hex}"
    # Use a global view because streaming micro-batches run in a separate session.
    single_value.createGlobalTempView(name)
    try:
        spark.sql(f"DECLARE {name} {single_value.dtypes[0][1]}")
        spark.sql(f"SET VAR {name} = (SELECT * FROM global_temp.{name})")
        yield name
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE IF EXISTS {name}")
        spark.catalog.dropGlobalTempView(name)
