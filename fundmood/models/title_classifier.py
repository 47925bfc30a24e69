"""Title sentiment and sector classifiers trained on reader ratings."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.functions.measures import net_index, percent
from fundmood.functions.sql_text import hash_terms
from fundmood.functions.taxonomy import BROAD
from fundmood.functions.text import null_to_empty, words
from fundmood.functions.times import fixed_or_current_timestamp
from fundmood.operators.mood import label_counts
from fundmood.operators.sentiment import classify_titles
from fundmood.sources.published import VersionedTable
from fundmood.sources.scratch import cached

log = logging.getLogger(__name__)

# Ratings at or after this timestamp are held out for testing.
TEST_FROM = datetime(2024, 4, 1, tzinfo=timezone.utc)

TERM_BUCKETS = 2**20
SMOOTHING = 0.5
MAX_CLASSES = 1_000


class TitleClassifier:
    """Bag-of-words Naive Bayes classifier for titles. Predicts null if fitted on empty data."""

    def __init__(self, pipeline: PipelineModel):
        self._pipeline = pipeline

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target: str,
        word_pairs: bool = False,
        term_buckets: int = TERM_BUCKETS,
        max_classes: int = MAX_CLASSES,
    ) -> TitleClassifier:
        """Fit a model of ``target`` from ``title``. ``word_pairs`` adds bigrams such as "not good".

        Terms are hashed into ``term_buckets``, so none is dropped by a vocabulary size limit. The
        model has one weight per class and used bucket. Raises ``ValueError`` if there are more
        than ``max_classes`` classes.
        """
        terms = hash_terms("words_and_pairs" if word_pairs else "words", term_buckets)
        hasher = SQLTransformer(statement=f"SELECT *, {terms} AS hashed FROM __THIS__")
        with cached(
            hasher.transform(_with_terms(train_df)).select("hashed", target)
        ) as hashed:
            classes = hashed.groupBy(target).count().orderBy(F.desc("count"), target)
            class_counts = dict(classes.take(max_classes + 1))
            if len(class_counts) > max_classes:
                raise ValueError(
                    f"{target} has more than {max_classes} different values"
                )
            if not class_counts:
                return cls(PipelineModel([]))
            vectorizer = CountVectorizer(
                inputCol="hashed",
                outputCol="features",
                vocabSize=term_buckets,
                minDF=min(2, sum(class_counts.values())),
                binary=True,
            ).fit(hashed)
            labels = list(class_counts)
            indexed = hashed.withColumn(
                "label", F.array_position(F.lit(labels), F.col(target)) - 1
            )
            nb_model = NaiveBayes(smoothing=SMOOTHING).fit(
                vectorizer.transform(indexed)
            )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=labels
        )
        return cls(PipelineModel([hasher, vectorizer, nb_model, label_decoder]))

    @classmethod
    def load(cls, model_table: VersionedTable) -> TitleClassifier:
        """Load the most recently saved classifier."""
        return cls(PipelineModel.load(f"{model_table.location()}/model"))

    def save(self, model_table: VersionedTable, metrics: DataFrame) -> None:
        """Publish the classifier and its ``metrics`` as a new version."""
        with model_table.new_version() as version_dir:
            self._pipeline.save(f"{version_dir}/model")
            metrics.write.parquet(f"{version_dir}/metrics")

    @property
    def commonest_label(self) -> str | None:
        """The most frequent training label, used as the majority-class baseline."""
        return (
            self._pipeline.stages[-1].getLabels()[0] if self._pipeline.stages else None
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and its ``confidence`` for each title."""
        if not self._pipeline.stages:
            return df.selectExpr(
                "*", "string(null) AS predicted", "double(null) AS confidence"
            )
        confidence = F.array_max(vector_to_array(F.col("probability"))).alias(
            "confidence"
        )
        classified = self._pipeline.transform(_with_terms(df))
        return classified.select(*df.columns, "predicted", confidence)


def fit_sentiment_model(
    ratings: DataFrame, test_from: datetime = TEST_FROM
) -> TitleClassifier:
    """Fit a sentiment classifier on the ratings submitted before ``test_from``."""
    train_df, _ = _train_test_split(ratings, "rated_label", test_from)
    return TitleClassifier.fit(train_df, "rated_label", word_pairs=True)


def train_and_evaluate_sentiment_model(
    ratings: DataFrame, model_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit and save a sentiment model, and return its test set predictions."""
    model = fit_sentiment_model(ratings, test_from)
    _, test_df = _train_test_split(ratings, "rated_label", test_from)
    predictions = model.predict(test_df)
    _save_with_accuracy(model, model_dir, predictions, "rated_label", {})
    return predictions.selectExpr(
        "rating_id", "rated_label", "predicted AS predicted_label", "confidence"
    )


def train_and_evaluate_sector_model(
    ratings: DataFrame, model_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit and save a sector model, and return test set predictions with the keyword baseline."""
    train_df, test_df = _train_test_split(ratings, "rated_sector", test_from)
    model = TitleClassifier.fit(train_df, "rated_sector")
    tagged = test_df.withColumn("description", F.lit("")).withColumn(
        "keyword_sector", BROAD.sector()
    )
    predictions = model.predict(tagged)
    baselines = {"keyword_accuracy": F.col("keyword_sector")}
    _save_with_accuracy(model, model_dir, predictions, "rated_sector", baselines)
    return predictions.selectExpr(
        "rating_id", "rated_sector", "keyword_sector", "predicted AS predicted_sector"
    )


def with_lexicon_and_model_labels(
    headlines: DataFrame, lexicon: DataFrame, model: TitleClassifier
) -> DataFrame:
    """Add the lexicon-based ``sentiment_label`` and the ``model_label`` to each headline."""
    predicted_label = F.when(F.col("title") != "", F.col("predicted"))
    labelled = model.predict(classify_titles(headlines, lexicon))
    return labelled.withColumn(
        "model_label", F.coalesce(predicted_label, F.lit("neutral"))
    ).drop("predicted", "confidence")


def model_sentiment_index(labelled: DataFrame) -> DataFrame:
    """Compute the lexicon index, model index and label agreement rate per sector.

    Expects the output of ``with_lexicon_and_model_labels``.
    """
    label = F.col("model_label")
    total = F.col("headline_count")
    counts = labelled.groupBy("sector").agg(
        *label_counts(),
        F.count_if(label == "positive").alias("model_positive"),
        F.count_if(label == "negative").alias("model_negative"),
        F.count_if(label == F.col("sentiment_label")).alias("agreed"),
    )
    return counts.select(
        "sector",
        "headline_count",
        net_index().alias("lexicon_index"),
        "model_positive",
        "model_negative",
        percent(F.col("model_positive") - F.col("model_negative"), total).alias(
            "model_index"
        ),
        percent(F.col("agreed"), total).alias("agreement_pct"),
    )


def _train_test_split(
    ratings: DataFrame, target: str, test_from: datetime
) -> tuple[DataFrame, DataFrame]:
    labelled = ratings.filter(F.isnotnull("title") & F.isnotnull(target))
    is_training = F.col("rated_at") < fixed_or_current_timestamp(test_from)
    return labelled.filter(is_training), labelled.filter(~is_training)


def _with_terms(df: DataFrame) -> DataFrame:
    # Append an empty token to every title so the vocabulary is never empty.
    with_words = df.withColumn(
        "words", F.array_append(words(null_to_empty("title")), "")
    )
    bigrams = F.transform(
        "words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1))
    )
    return with_words.withColumn("words_and_pairs", F.concat("words", bigrams))


def _save_with_accuracy(
    model: TitleClassifier,
    model_dir: str,
    predictions: DataFrame,
    target: str,
    extra_baselines: Mapping[str, Column],
) -> None:
    pred_cols = {
        "accuracy": F.col("predicted"),
        "baseline_accuracy": F.lit(model.commonest_label),
        **extra_baselines,
    }
    metrics = predictions.agg(
        F.count("*").alias("test_rows"),
        *(
            F.avg((col == F.col(target)).cast("int")).alias(name)
            for name, col in pred_cols.items()
        ),
    )
    with cached(metrics):
        model.save(VersionedTable(predictions.sparkSession, model_dir), metrics)
        log.info("model of %s: %s", target, metrics.first().asDict())
