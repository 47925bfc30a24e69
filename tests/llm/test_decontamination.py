"""Tests comparing decontamination with a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from fundmood.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_spans,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_dataframe(spark, "item_id long, text string", items)
    )


@pytest.mark.parametrize(
    "limits, hashes_per_scan",
    [(None, 1000), ("filters_only", 1000), ("no_broadcast", 12)],
)
def test_matches_brute_force_on_random_and_edge_case_texts(
    spark, request, limits, hashes_per_scan
):
    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbÉé") + rng.choice([" ", "_", ", "]) for _ in range(num_words)
        )

    rng = random.Random(1)
    items = [(n, make_text(rng.choice([3, 4, 5, 9]))) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "An ID"),
        (22, "same row"),
        (22, "same row"),
    ]
    items += [(23, "w5 w6 w7 w8 w9 w10"), (24, "οδος"), (25, "NUL byte")]
    docs = [(n, make_text(rng.randrange(60))) for n in range(150)] + EDGE_CASE_DOCS
    if limits:
        request.getfixturevalue(limits)

    marked_df = mark_contamination(
        documents(spark, docs), make_benchmark_df(spark, items), 5, hashes_per_scan
    )
    expected = brute_force.contamination(docs, items, window=5)
    assert_same_rows(
        marked_df.select(*RESULT_COLUMNS, "salt"), [(*row, "extra") for row in expected]
    )
    assert 20 < sum(bool(row[2]) for row in expected) < 140


def test_ignores_partial_ngrams_and_removes_matched_spans(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [item[:44], f"« Intro: {item.upper()}! Middle\n{item[4:]} (end)", None]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, [(7, item)])
    cleaned_df = remove_spans(mark_contamination(docs_df, benchmark_df))
    assert sorted(collect_rows(cleaned_df, "doc_id", "spans", "text")) == [
        (0, [], texts[0]),
        (
            1,
            [{"first": 3, "last": 13}, {"first": 15, "last": 24}],
            "« Intro: Middle\nend)",
        ),
        (2, [], None),
    ]
    uncontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert uncontaminated_df.columns == docs_df.columns and sorted(
        collect_rows(uncontaminated_df, "doc_id")
    ) == [(0,), (2,)]


def test_very_long_item_fully_matches_identical_document(spark):
    docs_df = documents(spark, [(1, VERY_LONG_TEXT)])
    benchmark_df = make_benchmark_df(spark, [(2, VERY_LONG_TEXT)])
    marked_df = mark_contamination(docs_df, benchmark_df)
    assert collect_rows(remove_spans(marked_df), *RESULT_COLUMNS, "text") == [
        (1, 60_000, 60_000, [2], "")
    ]


def test_tokenizer_classifies_characters_without_regex_ranges(spark, capsys):
    code_points = [*range(300), 0x2028, 0xFFFD, 0x1F600]
    docs = [(code_point, f"x{chr(code_point)}Y") for code_point in code_points]
    items = [(1, "x y"), (2, "xay")]
    docs_df = make_dataframe(spark, "doc_id long, text string", docs)
    marked_df = mark_contamination(docs_df, make_benchmark_df(spark, items))
    assert_same_rows(
        marked_df.select(*RESULT_COLUMNS),
        brute_force.contamination(docs, items, window=10),
    )

    marked_df.explain(extended=True)
    char_classes = re.findall(r"\[\^(\\x.*?)\]", capsys.readouterr().out)
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_empty_tables(spark):
    marked_df = mark_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_rows(marked_df, *RESULT_COLUMNS) == [(1, 2, 0, [])]
    assert mark_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
