"""Test the named corpus queries and the corpus pipeline on sample tables and synthetic rows."""

from __future__ import annotations

import random
import re
from html import unescape
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundmood.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_DOCS, documents, replace_random_words
from tests.plain import group_rows, read_rows
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
}


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict:
    return {doc.doc_id: doc for doc in read_rows(sample_dir, "documents")}


def assign_fold(doc_id: int, n_folds: int) -> int:
    return crc32(str(doc_id).encode()) % n_folds


def write_tables(data_dir: Path, **tables: list) -> str:
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "archived_pages", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, getattr(queries_sql, name.upper()))


def test_quality_accuracy_on_held_out_documents(spark, sample_dir, docs):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        scored[doc_id].held_out == (assign_fold(doc_id, 3) == 1) for doc_id in docs
    )
    test_labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if scored[label.doc_id].held_out
    ]
    assert sum(
        scored[x.doc_id].predicted == x.quality for x in test_labels
    ) >= 0.97 * len(test_labels)


def test_language_accuracy_on_held_out_documents(spark, sample_dir, docs):
    predictions = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        doc_id for doc_id in docs if assign_fold(doc_id, 4) == 2
    }
    assert sum(
        row.lang_pred == docs[row.doc_id].lang for row in predictions
    ) >= 0.98 * len(predictions)


def test_likelihoods_of_held_out_documents(spark, sample_dir, docs):
    scored = queries.document_likelihoods(spark, sample_dir).toArrow()
    train_texts = [doc.text for doc_id, doc in docs.items() if assign_fold(doc_id, 10)]
    expected = brute_force.unigram_scores(
        train_texts, [(doc_id, doc.text) for doc_id, doc in docs.items()]
    )
    assert_same_rows(
        collect_rows(scored, "doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    train_tokens = sum(row[1] for row in expected if assign_fold(row[0], 10))
    assert set(collect_rows(scored, "train_tokens")) == {(train_tokens,)}
    held_out = [row for row in scored.to_pylist() if row["held_out"]]
    assert sum(row["score"] > row["base_score"] for row in held_out) >= 0.95 * len(
        held_out
    )


def test_source_mix_is_within_tolerance_of_targets(spark, sample_dir, docs):
    rows_by_source = group_rows(
        queries.source_mix(spark, sample_dir).collect(), lambda r: docs[r.doc_id].source
    )
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    for source, target in brute_force.capped_targets(sizes, weights, 1.5, 2).items():
        rows = rows_by_source[source]
        assert rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article_text(html: str) -> str:
        fragments = re.split(
            "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )

    pages = [
        (p.page_id, p.url, extract_article_text(p.html))
        for p in read_rows(sample_dir, "pages")
    ]
    assert_same_rows(
        queries.page_texts(spark, sample_dir), [(*p, len(p[2])) for p in pages]
    )


def test_each_stage_drops_expected_injected_documents(
    spark, sample_dir, docs, tmp_path
):
    rng = random.Random(17)
    benchmark_items = read_rows(sample_dir, "benchmark")
    labels = read_rows(sample_dir, "labels")
    high_quality_docs = [
        docs[x.doc_id] for x in labels if x.quality and docs[x.doc_id].lang == "en"
    ]
    words = " ".join(doc.text for doc in high_quality_docs).split()

    def generate_text() -> str:
        return " ".join(rng.choices(words, k=200))

    clean_text = generate_text()
    injected_by_stage = {
        "quality": ["BUY!! " * 200],
        "language": [
            re.sub(
                "[A-Za-z]",
                lambda match: chr(0x430 + ord(match[0]) % 32),
                generate_text(),
            )
        ],
        "near_duplicates": [clean_text, replace_random_words(rng, clean_text, 2)],
        "decontamination": [f"{generate_text()} {benchmark_items[0].text}"],
    }
    texts = [clean_text, *sum(injected_by_stage.values(), [])]
    rows = [vars(doc) for doc in docs.values()]
    rows += [(10**6 + n, text, None, "src0", len(text)) for n, text in enumerate(texts)]
    reference_tables = {
        "labels": map(vars, labels),
        "benchmark": map(vars, benchmark_items),
    }
    data_dir = write_tables(tmp_path, documents=rows, **reference_tables)

    mixed_df = corpus_pipeline.run(spark, data_dir)
    stages_dir = Path(mixed_df.inputFiles()[0].removeprefix("file:")).parents[1]
    remaining, input_count = dict(enumerate(texts, 10**6)), len(rows)
    for stage, dropped_texts in injected_by_stage.items():
        stage_output = pq.read_table(stages_dir / stage)
        remaining = {
            n: text
            for n, text in remaining.items()
            if n == 10**6 or text not in dropped_texts
        }
        assert {n for n in stage_output["doc_id"].to_pylist() if n >= 10**6} == set(
            remaining
        ), stage
        assert stage_output.column_names == list(corpus_pipeline.DOCUMENT_COLUMNS)
        assert len(stage_output) > 0.8 * input_count
        input_count = len(stage_output)
    words_in, words_out = (
        sum(len(t.split()) for (t,) in collect_rows(table, "text"))
        for table in (stage_output, mixed_df)
    )
    assert words_out / words_in == pytest.approx(1.5, abs=0.03)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_edge_case_rows(spark, tmp_path, stage):
    data_dir = write_tables(tmp_path, benchmark=[(1, "without an id"), (None, None)])
    fields = "lang string", "source string", "n_chars long"
    docs_df = documents(spark, [(*row, "xx") for row in EDGE_CASE_DOCS], *fields)
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[stage](spark, docs_df, data_dir)
    non_blank_rows = [row for row in EDGE_CASE_DOCS if (row[1] or "").strip()]
    expected = {
        "quality": EDGE_CASE_DOCS,
        "language": non_blank_rows,
        "near_duplicates": set(EDGE_CASE_DOCS),
        "decontamination": [
            row for row in EDGE_CASE_DOCS if row[1] != "a text without an id"
        ],
        "mixing": non_blank_rows,
    }
    first_copies_df = (
        result_df.filter("copy_no = 1") if stage == "mixing" else result_df
    )
    assert_same_rows(first_copies_df.select("doc_id", "text"), expected[stage])


def test_pipeline_on_empty_tables(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert (
        mixed_df.columns == [*corpus_pipeline.DOCUMENT_COLUMNS, "copy_no"]
        and mixed_df.isEmpty()
    )
