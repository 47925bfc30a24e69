"""Raw news API responses, as rows of ``fetch_id``, ``fetched_at`` and ``body``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmood.functions.strict_json import decode_object
from fundmood.schemas import RESPONSE_FIELDS
from fundmood.sources.received import Paths, file_id, file_time


def read_responses(spark: SparkSession, path: Paths) -> DataFrame:
    """Read saved responses, one per file, using ``file_id`` as the fetch ID."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(file_id(), file_time(), "value").toDF(
        "fetch_id", "fetched_at", "body"
    )


def parse_response(body: Column | str) -> Column:
    """Parse a response body, returning null unless it is exactly one complete JSON object."""
    return decode_object(body, RESPONSE_FIELDS)


def decode_responses(
    responses: DataFrame,
    skip: DataFrame | None = None,
    known_by: Sequence[str] = ("fetch_id",),
) -> DataFrame:
    """Deduplicate responses by ``fetch_id`` and parse their bodies.

    Rows that match ``skip`` on the ``known_by`` join keys are excluded. ``response`` holds the
    parsed body; where it is null, ``failed_body`` holds the raw text.
    """
    fetches = responses.dropDuplicates(["fetch_id"])
    if skip is not None:
        fetches = fetches.join(skip, list(known_by), "left_anti")
    decoded = fetches.withColumn("response", parse_response("body"))
    failed_body = F.when(F.isnull("response"), F.col("body")).alias("failed_body")
    return decoded.select("fetch_id", "fetched_at", "response", failed_body)
