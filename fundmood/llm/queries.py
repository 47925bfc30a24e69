"""Named queries: each applies one corpus operator to a full table and returns per-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmood.llm import recipe, warc
from fundmood.llm.decontamination import mark_contamination
from fundmood.llm.language_model import fit_language_model, score_documents
from fundmood.llm.main_text import extract_main_text
from fundmood.llm.near_duplicates import find_near_duplicates
from fundmood.llm.tables import read_corpus_table, read_texts
from fundmood.plans.inputs import JOB_TIME
from fundmood.sources.scratch import checkpoint, new_workspace


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return mark_contamination(read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return recipe.with_quality_score(read_texts(spark, data_dir), labels).select(
        "doc_id",
        recipe.held_out(*recipe.QUALITY_FOLD).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= recipe.MIN_QUALITY).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated WARC archives to the shared directory and read back each page's record."""
    pages = read_texts(spark, data_dir, "pages")
    path = new_workspace(spark, "archives")
    warc.write_archives(warc.captures_of_pages(pages, JOB_TIME), path)
    headers = checkpoint(warc.read_archives(spark, path, with_payloads=False))
    return warc.resolve_revisits(headers).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_texts(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the recurrent model and a unigram baseline."""
    docs = read_texts(spark, data_dir)
    is_held_out = recipe.held_out(*recipe.LIKELIHOOD_FOLD)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether its language label was held out."""
    return recipe.with_language(read_texts(spark, data_dir)).select(
        "doc_id",
        recipe.held_out(*recipe.LANGUAGE_FOLD).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = recipe.with_mix_plan(read_texts(spark, data_dir))
    return mix_plan.select("doc_id", "size", "source_size", "target", sampled_words)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups = find_near_duplicates(read_texts(spark, data_dir))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
