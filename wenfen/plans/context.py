"""Shared inputs of the jobs over one data folder: clean corpora and preparation state."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.prepare import TextPrep
from ..sources import corpus, wordlists
from ..sources.tables import Tables


class Corpus:
    """Lazily built plans and bounded reference sets for one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)

    # Clean corpora (lazy plans; Spark runs them inside each job).
    @cached_property
    def train(self) -> DataFrame:
        return corpus.clean_train(self.tables.news_train)[0]

    @cached_property
    def quarantine(self) -> DataFrame:
        return corpus.clean_train(self.tables.news_train)[1]

    @cached_property
    def test(self) -> DataFrame:
        return corpus.clean_test(self.tables.news_test)

    # Reference word sets, collected once after a size check.
    @cached_property
    def stop_lists(self) -> DataFrame:
        return wordlists.load_stop_lists(self.tables.stop_lists)

    @cached_property
    def training_stopwords(self) -> frozenset[str]:
        return wordlists.stop_words(self.spark, self.tables.stop_lists, wordlists.TRAINING_LISTS)

    @cached_property
    def serving_stopwords(self) -> frozenset[str]:
        return wordlists.stop_words(self.spark, self.tables.stop_lists, [wordlists.SERVING_LIST])

    @cached_property
    def dictionary(self) -> frozenset[str]:
        return wordlists.dictionary_words(self.tables.seg_dict)

    @cached_property
    def training_prep(self) -> TextPrep:
        return TextPrep(self.spark, self.dictionary, self.training_stopwords)

    @cached_property
    def serving_prep(self) -> TextPrep:
        return TextPrep(self.spark, self.dictionary, self.serving_stopwords)

    # Prepared token arrays, one row per document.
    def train_tokens(self) -> DataFrame:
        """Clean training rows with `tokens` after training stop-word removal."""
        return self.train.withColumn("tokens", self.training_prep.tokens("text"))

    def test_tokens(self, serving: bool = False) -> DataFrame:
        prep = self.serving_prep if serving else self.training_prep
        return self.test.withColumn("tokens", prep.tokens("text"))

    def class_names(self) -> DataFrame:
        return self.tables.class_names.select("label", "name")

    def word_vectors(self) -> DataFrame:
        return self.tables.word_vectors.select("token_id", "token", "vector")

    def prior(self, run: str | None = None) -> DataFrame:
        """Latest-scored row per (run, id) of earlier scoring runs."""
        from ..operators.evaluation import latest_predictions

        return latest_predictions(self.tables.prior_predictions, run)
