"""Data quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.functions.reshape import explode_rows
from fundmood.functions.text import is_usable_title, null_to_empty, strip_text
from fundmood.functions.times import parse_iso_timestamp
from fundmood.operators.funding import CATCH_ALL_SECTOR, FIRST_YEAR, LAST_YEAR
from fundmood.schemas import FUNDING_COLUMNS, STAGE_COLUMNS


def validate_funding(funding: DataFrame) -> DataFrame:
    """Report the row count and funding affected by each dashboard filter or data quality rule."""
    total_funding = _positive_part("funding_total_usd")
    year = F.col("founded_year")
    row_count = F.col("count")
    failure_conditions = {
        "no_name": null_to_empty("name") == "",
        "no_country": null_to_empty("country_code") == "",
        "no_sector": F.isnull("sector"),
        "other_sector": F.col("sector") == CATCH_ALL_SECTOR,
        "no_funding": total_funding == 0,
        "year_outside": year.isNull() | ~year.between(FIRST_YEAR, LAST_YEAR),
        "negative_stage": F.least(*STAGE_COLUMNS) < 0,
        "stages_exceed_total": (total_funding > 0)
        & (sum(map(_positive_part, STAGE_COLUMNS)) > total_funding),
    }
    failure_counts = {
        rule: F.when(condition, row_count)
        for rule, condition in failure_conditions.items()
    }
    failure_counts["repeated_record"] = row_count - 1
    report_rows = (
        {
            "rule_name": rule,
            "failed_rows": _sum_or_zero(failure_count),
            "failed_funding": _sum_or_zero(failure_count * total_funding),
            "total_rows": _sum_or_zero(row_count),
        }
        for rule, failure_count in failure_counts.items()
    )
    return funding.groupBy(*FUNDING_COLUMNS).count().agg(explode_rows(report_rows))


def validate_headlines(headlines: DataFrame) -> DataFrame:
    """Count rows per outlet with each data quality issue that would distort the sentiment index."""
    published_at = parse_iso_timestamp("published_at")
    failure_conditions = {
        "bad_title": ~is_usable_title(strip_text("title")),
        "bad_time": published_at.isNull(),
        "dated_ahead": published_at > parse_iso_timestamp("ingested_at"),
        "no_url": null_to_empty("url") == "",
    }
    row_count = F.col("count")
    return (
        headlines.withColumns({"source": null_to_empty("source"), **failure_conditions})
        .groupBy("fetch_id", "pos", "source", *failure_conditions)
        .count()
        .groupBy("source")
        .agg(
            _sum_or_zero(row_count).alias("headline_count"),
            *(
                _sum_or_zero(F.when(F.col(rule), row_count)).alias(rule)
                for rule in failure_conditions
            ),
            _sum_or_zero(row_count - 1).alias("repeated_rows"),
        )
    )


def _positive_part(amount: str) -> Column:
    return F.greatest(amount, F.lit(0.0))


def _sum_or_zero(value: Column) -> Column:
    return F.zeroifnull(F.sum(value))
