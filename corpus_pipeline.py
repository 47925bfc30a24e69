"""Five-stage pipeline that builds a training mix from raw documents, persisting each stage.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
The first four filter their input and return the standard document columns; the last returns
one row per sampled copy. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmood.llm import recipe
from fundmood.llm.decontamination import drop_contaminated
from fundmood.llm.mixing import explode_copies
from fundmood.llm.near_duplicates import drop_near_duplicates
from fundmood.llm.tables import read_corpus_table
from fundmood.sources.scratch import new_workspace
from fundmood.sources.tables import repartition_small_scan

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``; keep all rows if there are none."""
    scored = recipe.with_quality_score(
        _prepare_documents(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return scored.filter(F.col("quality_score") >= recipe.MIN_QUALITY).select(
        *DOCUMENT_COLUMNS
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus."""
    is_known_language = F.col("lang_score") >= recipe.MIN_LANGUAGE_SCORE
    return (
        recipe.with_language(_prepare_documents(docs))
        .filter(is_known_language)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest ID."""
    return drop_near_duplicates(_prepare_documents(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the ``benchmark`` table."""
    return drop_contaminated(
        _prepare_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    return explode_copies(recipe.with_mix_plan(_prepare_documents(docs))).select(
        *DOCUMENT_COLUMNS, "copy_no"
    )


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared workspace."""
    workspace = new_workspace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs.select(*DOCUMENT_COLUMNS))
