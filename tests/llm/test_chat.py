"""Tests for chat formatting and lossless round-trip parsing. All turns are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fundmood.llm.chat import ChatTemplate, format_chats, parse_turns, trained_text
from tests.llm.support import VERY_LONG_TEXT, uses_python_udf, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_rows,
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "conv_id long, turn long, role string, text string", rows)
    )


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [
        (1, 7, "assistant", "😀</s>"),
        (1, 2, "user", "Hi"),
        (1, 9, "assistant", "Bye"),
    ]
    chats_df = format_chats(make_turns_df(spark, rows))
    [(messages, formatted, spans)] = collect_rows(
        chats_df, "messages", "formatted", "loss_spans"
    )
    assert messages == [
        {"role": "user", "texts": ["Hi"]},
        {"role": "assistant", "texts": ["😀</s>", "Bye"]},
    ]
    assert (
        formatted == r"<s>user<|body|>Hi</s><s>assistant<|body|>😀<\/s><|more|>Bye</s>"
    )
    masked = [formatted[span["start"] - 1 :][: span["length"]] for span in spans]
    assert masked == [r"😀<\/s>", "Bye"]
    assert not uses_python_udf(get_physical_plan(chats_df))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("$(", "^.", "*+", "$1", ())]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(4)
    control_tokens = template.controls
    fragments = [
        *control_tokens,
        *(c[0] for c in control_tokens),
        *(c[1:] for c in control_tokens),
        *"\\\\\\\n😀",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def make_turn() -> dict[str, str]:
        return {
            "role": rng.choice(["user", "assistant", make_adversarial_text()]),
            "text": make_adversarial_text(),
        }

    chats = {n: [make_turn() for _ in range(rng.randint(1, 8))] for n in range(200)}
    rows = [
        (n, index, *t.values())
        for n, turns in chats.items()
        for index, t in enumerate(turns)
    ]
    parsed_df = format_chats(
        make_turns_df(spark, rng.sample(rows, len(rows))), template
    ).select(
        "conv_id",
        parse_turns("formatted", template),
        trained_text("formatted", "loss_spans", template),
    )
    assistant_texts = [
        "".join(t["text"] for t in chats[n] if t["role"] == "assistant") for n in chats
    ]
    assert_same_rows(
        parsed_df, [(n, turns, assistant_texts[n]) for n, turns in chats.items()]
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [(1, 0, "b", "y"), (1, 0, "a", None), (1, 0, "b", "y"), (1, None, None, "z")]
    rows += [(None, 0, "a", VERY_LONG_TEXT)]
    assert_same_rows(
        format_chats(make_turns_df(spark, rows)).select("conv_id", "part", "formatted"),
        [
            (1, 0, "<s>a<|body|></s><s>b<|body|>y<|more|>y</s>"),
            (1, None, "<s><|body|>z</s>"),
            (None, 0, f"<s>a<|body|>{VERY_LONG_TEXT}</s>"),
        ],
    )


def test_long_conversation_is_split_into_bounded_parts(spark):
    chats_df = format_chats(
        make_turns_df(spark, [(1, n, "user", "x") for n in range(1_100)])
    )
    assert sorted(
        collect_rows(chats_df.select("part", F.size(parse_turns("formatted"))))
    ) == [
        (0, 512),
        (1, 512),
        (2, 76),
    ]


def test_skewed_turn_numbers_are_split_into_ordered_shards(spark):
    rows = [(None, n % 2, f"role{n % 2}", str(n)) for n in range(2_000)]
    chats_df = format_chats(make_turns_df(spark, rows), turns_per_part=10).orderBy(
        "shard"
    )
    shards = [
        turns for (turns,) in collect_rows(chats_df.select(parse_turns("formatted")))
    ]
    turns = sum(shards, [])
    assert (
        max(map(len, shards)) <= 40 and len({turn["text"] for turn in turns}) == 2_000
    )
    assert [turn["role"] for turn in turns] == ["role0"] * 1_000 + ["role1"] * 1_000


@pytest.mark.parametrize("splits", [1, 5])
def test_split_conversation_concatenates_to_full_text(spark, splits):
    rng = random.Random(6)
    rows = [(1, 0, rng.choice("ab"), str(rng.randrange(40))) for _ in range(100)]
    rows += [(1, 0, "b", "same")] * 100 + [
        (1, n, "ab"[n // 20 % 2], "x") for n in range(1, 35)
    ]
    rows = [*sorted(rows), (1, None, "b", "last")]
    turns_df = make_turns_df(spark, rng.sample(rows, len(rows))).repartition(splits)
    chats_df = format_chats(
        turns_df, trained_roles=["b"], turns_per_part=10, standalone=False
    )
    parsed_df = chats_df.orderBy(F.asc_nulls_last("part"), "shard").select(
        "formatted",
        trained_text("formatted", "loss_spans"),
        parse_turns("formatted", first_role=F.col("messages")[0]["role"]),
    )
    formatted, trained_texts, parsed_turns = zip(*collect_rows(parsed_df))
    assert "".join(formatted) == "".join(
        f"<s>{role}<|body|>{'<|more|>'.join(row[3] for row in role_rows)}</s>"
        for role, role_rows in groupby(rows, lambda row: row[2])
    )
    assert "".join(trained_texts) == "".join(
        text for _, _, role, text in rows if role == "b"
    )
    assert [(turn["role"], turn["text"]) for turn in sum(parsed_turns, [])] == [
        row[2:] for row in rows
    ]
    assert list(map(len, parsed_turns)) == [40] * 5 + [9, 10, 10, 5, 1]


def test_empty_table(spark):
    assert format_chats(make_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize("reserved", ["x", "a\\b", "<s>x", "a<b", "<s>"])
def test_ambiguous_template_is_rejected(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))
