"""Entity resolution for reprints of a story and spelling variants of a startup name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.text import fingerprint, words
from fundmood.operators.components import connected_components
from fundmood.operators.lookup import Lookup
from fundmood.operators.titles import usable_titles
from fundmood.sources.scratch import checkpoint

LEGAL_SUFFIXES = ("inc", "ltd")

# Shorter names produce too many false matches at edit distance 1.
MIN_FUZZY_LENGTH = 8

_MAX_UNHASHED_KEY_BYTES = 64


def story_groups(headlines: DataFrame) -> DataFrame:
    """Assign each distinct title to a story, transitively grouping titles that share a URL."""
    grouped = usable_titles(headlines).groupBy(
        "title", F.nullif("url", F.lit("")).alias("url")
    )
    title_urls = checkpoint(grouped.count().withColumn("node", fingerprint("title")))

    # Link titles that share a URL to one hub title, so edges never outnumber (title, url) pairs.
    shared_urls = (
        title_urls.dropna(subset="url")
        .groupBy("url")
        .agg(F.min("node").alias("hub"), F.count("*").alias("titles"))
        .filter(F.col("titles") > 1)
        .drop("titles")
    )
    node_hubs = Lookup(shared_urls, "url").join_onto(
        title_urls.select("url", "node"), "node"
    )
    edges = node_hubs.filter(F.col("node") != F.col("hub")).select("node", "hub")
    stories = connected_components(edges.toDF("a", "b"))

    # A URL is counted once per title, so subtract one per edge to get the distinct count.
    url_counts = title_urls.withColumn("urls", F.isnotnull("url").cast("long"))
    url_corrections = edges.select("node", F.lit(-1).alias("urls"))
    titles = checkpoint(
        url_counts.unionByName(url_corrections, allowMissingColumns=True)
        .unionByName(stories, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("title").alias("title"),
            F.max("component").alias("component"),
            F.sum("urls").alias("urls"),
            F.sum("count").alias("rows"),
        )
    )
    totals = (
        titles.dropna(subset="component")
        .groupBy("component")
        .agg(
            F.min("title").alias("story_title"),
            F.count("*").alias("title_count"),
            F.sum("urls").alias("url_count"),
            F.sum("rows").alias("headline_count"),
        )
    )
    singleton_defaults = {
        "story_title": F.col("title"),
        "title_count": F.lit(1),
        "url_count": F.col("urls"),
        "headline_count": F.col("rows"),
    }
    joined = Lookup(totals, "component").join_onto(titles, spread_by="node", how="left")
    return joined.select(
        "title",
        *(F.coalesce(c, default).alias(c) for c, default in singleton_defaults.items()),
    )


def startup_name_groups(funding: DataFrame) -> DataFrame:
    """Return each record's ``group_id`` (the group's lowest ``record_id``) and ``group_size``.

    Records in the same country match if their normalized names are equal, or are one edit apart
    and at least ``MIN_FUZZY_LENGTH`` characters long. Matches are grouped transitively.
    """
    name_tokens = F.filter(words("name"), lambda word: ~word.isin(*LEGAL_SUFFIXES))
    normalized_name = F.when(
        F.col("country_code") != "", F.array_join(name_tokens, " ")
    )
    records = checkpoint(
        funding.select("record_id", "country_code", normalized_name.alias("plain"))
    )
    spellings = checkpoint(
        records.filter(F.col("plain") != "")
        .groupBy("country_code", "plain")
        .agg(F.min("record_id").alias("node"), F.count("*").alias("records"))
    )
    components = connected_components(_build_fuzzy_match_edges(spellings))
    grouped = checkpoint(
        spellings.join(components, "node", "left")
        .filter(F.isnotnull("component") | (F.col("records") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    totals = grouped.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("records").alias("group_size")
    )
    groups = (
        Lookup(totals, "component")
        .join_onto(grouped, spread_by="node")
        .select("country_code", "plain", "group_id", "group_size")
    )
    return (
        Lookup(groups, "country_code", "plain")
        .join_onto(records, spread_by="record_id", how="left")
        .select(
            "record_id",
            F.coalesce("group_id", "record_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _build_fuzzy_match_edges(spellings: DataFrame) -> DataFrame:
    """Build edges connecting exactly the spellings at edit distance 1, without pairwise comparison.

    Each spelling's blocking keys are itself and all its single-character deletions. Within a block,
    the unmodified spelling is one deletion from all the others, and spellings with the same deleted
    position are one substitution apart. One edge per entry is enough to connect them.
    """
    deleted_pos = F.col("dropped")
    blocking_key = F.concat(
        F.left("plain", deleted_pos - 1), F.substr("plain", deleted_pos + 1)
    )
    is_short = F.octet_length(blocking_key) <= _MAX_UNHASHED_KEY_BYTES
    entries = (
        spellings.filter(F.length("plain") >= MIN_FUZZY_LENGTH)
        .withColumn("dropped", F.explode(F.sequence(F.lit(0), F.length("plain"))))
        .withColumn(
            "rest",
            F.when(is_short, blocking_key.cast("binary")).otherwise(
                fingerprint(blocking_key)
            ),
        )
    )
    block_window = Window.partitionBy("rest", "country_code").orderBy("dropped", "node")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    neighbour = F.when(
        F.first(deleted_pos).over(running_window) == 0,
        F.first("node").over(running_window),
    ).when(
        F.lag(deleted_pos).over(block_window) == deleted_pos,
        F.lag("node").over(block_window),
    )
    return entries.select(F.col("node").alias("a"), neighbour.alias("b")).dropna()
