"""Build a sentiment lexicon from a word list in the common tab-separated format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Word lists contain only valences, so these common English modifiers are added to the lexicon.
MODIFIERS = {
    "booster": (
        "absolutely completely deeply enormously especially exceptionally extremely greatly highly"
        " hugely incredibly really remarkably substantially totally unusually very"
    ),
    "dampener": "almost barely faintly marginally mildly partly scarcely slightly somewhat",
    "negator": (
        "aren't can't cannot couldn't didn't doesn't don't hardly hasn't haven't isn't neither"
        " never none nor not nothing shouldn't wasn't weren't without won't wouldn't"
    ),
}


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ``token<TAB>valence`` lines into a lexicon table, ignoring any extra fields.

    Valences are averaged across duplicate tokens.
    """
    entries = spark.read.csv(
        path, "token string, valence double", sep="\t", quote=""
    ).dropna()
    words = entries.groupBy(F.lower("token").alias("token")).agg(
        F.lit("word").alias("kind"), F.avg("valence").alias("valence")
    )
    kind_by_token = {
        token: kind for kind, tokens in MODIFIERS.items() for token in tokens.split()
    }
    modifiers = spark.createDataFrame(
        list(kind_by_token.items()), "token string, kind string"
    )
    sentiment_words = words.filter(~F.col("token").isin(*kind_by_token))
    return sentiment_words.unionByName(modifiers, allowMissingColumns=True)
