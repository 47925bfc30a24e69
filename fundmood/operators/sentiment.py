"""Scoring, labelling and tagging of headline titles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmood.functions.idioms import replace_emoji_with_names, build_idiom_word_rule
from fundmood.functions.measures import SCORE_THRESHOLD, sentiment_label
from fundmood.functions.polarity import CONTEXTUAL_VALENCE_SQL, compound_score, tokenize
from fundmood.functions.sql_text import quote_identifier, let
from fundmood.functions.text import fingerprint, null_to_empty
from fundmood.functions.times import fixed_or_current_timestamp, format_time
from fundmood.operators.inline_lookup import inline_lookup
from fundmood.operators.lookup import Lookup
from fundmood.operators.sectors import tag_title_sector
from fundmood.schemas import SCORED_COLUMNS

# A lexicon of up to this many tokens and bytes travels with the tasks; a larger one is joined.
MAX_INLINE_TOKENS = 100_000
MAX_INLINE_BYTES = 8 * 2**20

_TOKEN_EXPRESSIONS = {
    "tokens": tokenize("text"),
    "keys": "transform(tokens, token -> lower(token))",
}


def score_sentiment(
    df: DataFrame,
    lexicon: DataFrame,
    text_col: str = "title",
    word_rule: str = CONTEXTUAL_VALENCE_SQL,
    max_inline_tokens: int = MAX_INLINE_TOKENS,
) -> DataFrame:
    """Add ``sentiment_score`` to every row; a null or empty text scores 0.

    ``lexicon`` has one row per lower-case ``token``, with its ``kind`` and ``valence``. One of
    ordinary size becomes a hash table inside the plan, so scoring shuffles nothing, is blind to
    skew and also works on a stream.
    """
    is_word = F.col("kind") == "word"
    entry = F.struct(
        F.when(is_word, F.col("valence").cast("double")).alias("valence"),
        F.when(~is_word, F.col("kind")).alias("modifier"),
    )
    entries = lexicon.select(F.col("token").alias("key"), entry.alias("value"))
    text_bytes = F.zeroifnull(F.sum(F.octet_length(F.concat_ws("", "token", "kind"))))
    token_count, size = lexicon.agg(F.count("*"), text_bytes).first()
    if token_count <= max_inline_tokens and size <= MAX_INLINE_BYTES:
        return _score_inline(df, entries, token_count, text_col, word_rule)
    if df.isStreaming:
        raise ValueError(
            f"score inside foreachBatch with more than {max_inline_tokens} tokens"
        )
    return _score_by_join(df, entries, text_col, word_rule)


def score_with_full_rules(
    df: DataFrame, lexicon: DataFrame, text_col: str = "title"
) -> DataFrame:
    """Like ``score_sentiment``, but also reading idioms, special words and emoji."""
    spelled = df.withColumn("spelled_out", replace_emoji_with_names(text_col))
    return score_sentiment(
        spelled, lexicon, "spelled_out", build_idiom_word_rule()
    ).drop("spelled_out")


def label_sentiment(scored: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Add ``sentiment_label`` to scored rows."""
    label = sentiment_label(F.col("sentiment_score"), threshold)
    return scored.withColumn("sentiment_label", label)


def classify_titles(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the title's ``sentiment_score``, ``sentiment_label`` and market ``sector``."""
    return tag_title_sector(label_sentiment(score_sentiment(df, lexicon)))


def stamp_job_time(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Set ``ingested_at`` to the time of the scoring job."""
    return df.withColumn(
        "ingested_at", format_time(fixed_or_current_timestamp(at), "job")
    )


def project_sentiment(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns of the scored table, after any that the caller wants to ``keep``."""
    return df.select(*keep, *SCORED_COLUMNS)


def enrich_headlines(
    headlines: DataFrame,
    lexicon: DataFrame,
    at: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The scored table: one row per headline, with nothing cleaned or dropped."""
    return project_sentiment(
        stamp_job_time(classify_titles(headlines, lexicon), at), keep
    )


def _score_inline(
    df: DataFrame, entries: DataFrame, token_count: int, text_col: str, word_rule: str
) -> DataFrame:
    with inline_lookup(df.sparkSession, entries, token_count) as entry_of:
        score = let(
            compound_score(word_rule),
            text=f"coalesce({quote_identifier(text_col)}, '')",
            **_TOKEN_EXPRESSIONS,
            entries=f"transform(keys, key -> {entry_of('key')})",
        )
        # As a generator's output, the score is never copied into later filters and recomputed.
        return df.withColumn("sentiment_score", F.expr(f"explode(array({score}))"))


def _score_by_join(
    df: DataFrame, entries: DataFrame, text_col: str, word_rule: str
) -> DataFrame:
    """Score each distinct text once, joining its tokens with a lexicon of any size."""
    texts = df.select(null_to_empty(text_col).alias("text")).distinct()
    texts = texts.withColumn("text_id", fingerprint("text"))
    keys = F.posexplode(F.expr(let("keys", **_TOKEN_EXPRESSIONS))).alias("place", "key")
    placed_entry = F.struct("place", "value")
    known = (
        Lookup(entries, "key")
        .join_onto(texts.select("text_id", keys), spread_by="text_id")
        .groupBy("text_id")
        .agg(F.map_from_entries(F.collect_list(placed_entry)).alias("known"))
    )
    in_order = "transform(keys, (key, place) -> known[place])"
    score = F.expr(
        let(compound_score(word_rule), **_TOKEN_EXPRESSIONS, entries=in_order)
    )
    scores = texts.join(known, "text_id").select("text_id", score.alias("text_score"))
    rows = df.withColumn("text_id", fingerprint(null_to_empty(text_col)))
    return (
        Lookup(scores, "text_id")
        .join_onto(rows, spread_by="text_id", how="left")
        .withColumn(
            "sentiment_score", F.coalesce("text_score", F.lit(0.0).cast("float"))
        )
        .drop("text_id", "text_score")
    )
