"""Chat formatting: convert turn rows to training text with a loss mask, and parse it back.

The turns of a conversation are collected and sorted, consecutive turns with the same role are
merged into a message, and messages are rendered with a template. Uses only Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundmood.functions.text import enclose, null_to_empty
from fundmood.llm.columns import join_by_key
from fundmood.sources.scratch import checkpoint, checkpoint_and_sum

TURNS_PER_PART = 512

# A part is split into shards when its row count exceeds this multiple of turns_per_part.
_ROWS_PER_TURN_NUMBER = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``<s>role<|body|>text</s>``, with ``<|more|>`` between merged turns.

    ``reserved`` lists additional strings that a tokenizer might treat as control tokens. Control
    tokens in the text are escaped with a backslash after the first character, as in ``<\\/s>``.
    Tokens that already have backslashes there get one more. All other text is unchanged.
    """

    message_start: str = "<s>"
    body_start: str = "<|body|>"
    turn_break: str = "<|more|>"
    message_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        first_chars = {token[0] for token in self.controls}
        can_overlap = any(first_chars & set(token[1:]) for token in self.controls)
        if can_overlap or any(
            a.startswith(b) for a, b in permutations(self.controls, 2)
        ):
            raise ValueError("control strings must not be able to overlap each other")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that require escaping."""
        delimiters = (
            self.message_start,
            self.body_start,
            self.turn_break,
            self.message_end,
        )
        return (*delimiters, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in ``text``."""
        patterns = (
            rf"{_quote_regex(c[0])}(?=\\*{_quote_regex(c[1:])})" for c in self.controls
        )
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        patterns = (
            rf"(?<={_quote_regex(c[0])})\\(?=\\*{_quote_regex(c[1:])})"
            for c in self.controls
        )
        return F.regexp_replace(text, "|".join(patterns), "")


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    standalone: bool = True,
) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into ``messages, formatted, loss_spans``.

    ``loss_spans`` holds the 1-based ``start`` and the ``length``, in code points, of each text from
    ``trained_roles``. To bound the data collected per task, the output has one row per
    ``conv_id``, ``part`` and ``shard``; sorting by these with nulls last gives conversation order.
    A part covers ``turns_per_part`` turn numbers, so most conversations have only part 0. ``shard``
    is null unless duplicate turn numbers make a part large enough to need further splitting.
    ``is_whole`` is true when a row contains the entire conversation.

    With ``standalone``, each row opens and closes all its messages, so it is a valid training
    example. Otherwise a message continues across a row boundary if the role is unchanged, and
    concatenating a conversation's rows reproduces its unsplit text exactly.

    A null role or text is treated as empty. Null turns sort last, in a null part, and rows with a
    null ``conv_id`` form one conversation. Duplicate rows are kept, and ties are broken by role and
    text. Other columns are ignored, and empty input produces empty output.
    """
    assigned_df = _assign_parts(turns_df, turns_per_part)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "copies"))
    )
    expanded_turns = F.flatten(
        F.transform(sorted_turns, lambda t: F.array_repeat(t, t["copies"]))
    )
    messages = _merge_consecutive_turns(expanded_turns).alias("messages")
    chats_df = assigned_df.groupBy("conv_id", "part", "shard", "is_whole").agg(messages)

    segments = F.transform(
        "messages", lambda msg: _message_segments(msg, template, trained_roles)
    )
    segmented_df = chats_df.withColumn("pieces", F.flatten(segments))
    if not standalone:
        segmented_df = _merge_split_messages(segmented_df, assigned_df, template)
    return segmented_df.select(
        *chats_df.columns,
        F.array_join(F.col("pieces")["text"], "").alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(
    formatted: Column | str,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    first_role: Column | None = None,
) -> Column:
    """Parse formatted text into an array of turns, each with a ``role`` and ``text``.

    If the text may start mid-message, pass that message's role as ``first_role``.
    """
    if first_role is not None:
        header = enclose(
            template.message_start, template.escape(first_role), template.body_start
        )
        with_header = F.concat(
            header, F.substr(formatted, F.lit(len(template.turn_break) + 1))
        )
        is_continuation = F.startswith(formatted, F.lit(template.turn_break))
        formatted = F.coalesce(F.when(is_continuation, with_header), formatted)

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, template.body_start, 1)
        role = template.unescape(F.substring_index(header, template.message_start, -1))
        body = F.substring_index(message, template.body_start, -1)
        return F.transform(
            F.split(body, _quote_regex(template.turn_break)),
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = F.array_remove(
        F.split(formatted, _quote_regex(template.message_end)), ""
    )
    return F.flatten(F.transform(messages, parse_message))


def trained_text(
    formatted: Column | str,
    loss_spans: Column | str,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> Column:
    """Extract, unescape and concatenate the text covered by ``loss_spans``."""

    def extract_span(span: Column) -> Column:
        return template.unescape(F.substring(formatted, span["start"], span["length"]))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``, ``shard``, ``is_whole`` and ``copies`` (input rows represented by each row)."""
    df = turns_df.select(
        "conv_id", "turn", *(null_to_empty(c).alias(c) for c in ("role", "text"))
    )
    df = df.withColumn("part", F.floor(F.col("turn") / turns_per_part))
    key = F.struct("conv_id", "part")
    shard_size = turns_per_part * _ROWS_PER_TURN_NUMBER
    parts_df = df.groupBy(key.alias("key")).agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    total_shards = F.sum("shards").over(Window.partitionBy("key.conv_id"))
    split_df = (
        parts_df.withColumn("in_all", total_shards)
        .filter(F.col("in_all") > 1)
        .drop("in_all")
    )
    is_skewed = F.zeroifnull("shards") > 1
    split_df, n_skewed = checkpoint_and_sum(split_df, is_skewed.cast("int"))

    df = join_by_key(df, key, split_df).withColumn("is_whole", F.isnull("shards"))
    unsharded_df = df.filter(~is_skewed).drop("shards")
    unsharded_df = unsharded_df.withColumns(
        {"shard": F.lit(None).cast("long"), "copies": F.lit(1)}
    )
    return (
        unsharded_df.unionByName(_assign_shards(df.filter(is_skewed), shard_size))
        if n_skewed
        else unsharded_df
    )


def _assign_shards(df: DataFrame, shard_size: int) -> DataFrame:
    """Split each part into shards of ``shard_size`` rows, ordered by turn, role and text.

    Rows are ranked within range partitions to avoid sending a whole part to one task. The
    resulting ranks are exact regardless of the partition boundaries.
    """
    sort_cols = ["turn", "role", "text"]
    counts_df = df.groupBy("conv_id", "part", *sort_cols).count()
    partitioned_df = counts_df.repartitionByRange("conv_id", "part", *sort_cols)
    partitioned_df = checkpoint(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - F.col("count")

    key = F.struct("conv_id", "part", "range")
    sizes_df = partitioned_df.groupBy(key.alias("key")).agg(
        F.sum("count").alias("count")
    )
    offset = count_preceding(
        Window.partitionBy("key.conv_id", "key.part").orderBy("key.range")
    )
    ranked_df = partitioned_df.withColumn(
        "rank", count_preceding(Window.partitionBy(key).orderBy(*sort_cols))
    )
    ranked_df = join_by_key(
        ranked_df, key, sizes_df.select("key", offset.alias("offset")), sparse=False
    )

    start = F.col("offset") + F.col("rank")
    shard = F.col("shard")
    end = start + F.col("count")
    shards = F.sequence(F.floor(start / shard_size), F.floor((end - 1) / shard_size))
    copies = F.least(end, (shard + 1) * shard_size) - F.greatest(
        start, shard * shard_size
    )
    return (
        ranked_df.withColumn("shard", F.explode(shards))
        .withColumns({"copies": copies.cast("int"), "is_whole": F.lit(False)})
        .select("conv_id", "part", "shard", "is_whole", "copies", *sort_cols)
    )


def _merge_split_messages(
    chats_df: DataFrame, turns_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Replace the end token and next header with a turn break where a message spans two rows."""
    key = F.struct("conv_id", "part", "shard")
    turn_role = F.struct("turn", "role")
    roles_df = turns_df.filter(~F.col("is_whole")).groupBy(key.alias("key"))
    roles_df = roles_df.agg(
        F.min(turn_role)["role"].alias("first"), F.max(turn_role)["role"].alias("last")
    )
    window = Window.partitionBy("key.conv_id").orderBy(
        F.asc_nulls_last("key.part"), "key.shard"
    )
    boundaries_df = roles_df.select(
        "key",
        (F.lag("last").over(window) == F.col("first")).alias("runs_in"),
        (F.lead("first").over(window) == F.col("last")).alias("runs_out"),
    )

    def replace_delimiter(segment: Column, index: Column) -> Column:
        text = F.when(F.col("runs_in") & (index == 0), template.turn_break)
        text = text.when(F.col("runs_out") & (index == F.size("pieces") - 1), "")
        return segment.withField("text", text.otherwise(segment["text"]))

    return join_by_key(chats_df, key, boundaries_df).withColumn(
        "pieces", F.transform("pieces", replace_delimiter)
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages of ``role`` and ``texts``."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        same_role = last["role"].eqNullSafe(turn["role"])
        preceding = F.slice(messages, 1, F.size(messages) - same_role.cast("int"))
        texts = F.array_append(
            F.when(same_role, last["texts"]).otherwise(F.array()), turn["text"]
        )
        message = F.struct(turn["role"].alias("role"), texts.alias("texts"))
        return F.concat(preceding, F.array(message))

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        add_turn,
    )


def _message_segments(
    message: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Render a message as alternating markup and text segments, each with a ``trained`` flag."""

    def make_segment(text: Column, is_trained: Column) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("trained"))

    role = template.escape(message["role"])
    is_trained = message["role"].isin(list(trained_roles))
    header = enclose(template.message_start, role, template.body_start)

    def add_prefix(text: Column, index: Column) -> Column:
        prefix = F.when(index == 0, header).otherwise(template.turn_break)
        return F.array(
            make_segment(prefix, F.lit(False)),
            make_segment(template.escape(text), is_trained),
        )

    end_segment = make_segment(F.lit(template.message_end), F.lit(False))
    return F.concat(
        F.flatten(F.transform(message["texts"], add_prefix)), F.array(end_segment)
    )


def _compute_loss_spans(segments: Column) -> Column:
    def make_state(start: Column, spans: Column) -> Column:
        return F.struct(start.alias("start"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.struct(acc["start"].alias("start"), length.alias("length"))
        updated_spans = F.when(
            segment["trained"], F.concat(acc["spans"], F.array(span))
        )
        return make_state(
            acc["start"] + length, F.coalesce(updated_spans, acc["spans"])
        )

    empty_spans = F.array().cast("array<struct<start:int,length:int>>")
    return F.aggregate(segments, make_state(F.lit(1), empty_spans), add_segment)[
        "spans"
    ]
