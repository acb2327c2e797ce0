"""Jobs that ingest the raw tables and prepare text for the classifiers.

Every job takes a SparkSession and the folder holding the tables and
returns a DataFrame; jobs with side effects (published tables) perform
them before returning the result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import held_out
from ..operators import prepare as P
from ..operators import vocabulary as V
from ..operators.discovery import new_words
from ..session import run_folder, stored
from ..sources import corpus, wordlists
from .context import Corpus

MAX_LEN = 32


def ingest_train_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Clean training table: one row per id, latest version; bad ids quarantined and counts reported in tables beside it."""
    c = Corpus(spark, folder)
    return corpus.ingest_train(spark, c.tables.news_train, run_folder(spark, "ingest_train")).clean


def ingest_test_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring table: exactly one row per distinct article id."""
    c = Corpus(spark, folder)
    return spark.read.parquet(corpus.ingest_test(spark, c.tables.news_test, run_folder(spark, "ingest_test")))


def load_stop_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stop-word table (list_name, token), published and read back."""
    c = Corpus(spark, folder)
    path = f"{run_folder(spark, 'stop_lists')}/stop_words"
    c.stop_lists.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_stop_lists(spark: SparkSession, folder: str) -> DataFrame:
    return wordlists.merge_stop_lists(Corpus(spark, folder).stop_lists)


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    docs = c.train.select("id", P.tokenize_column("text").alias("tokens"))
    return P.long_form(docs)


def segment_text(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    docs = c.train.select("id", c.training_prep.tokens("text", remove_stop=False).alias("tokens"))
    return P.long_form(docs)


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    return P.long_form(c.train_tokens().select("id", "tokens"))


def discover_new_words(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent Han words that the segmentation dictionary lacks, as candidates for it."""
    c = Corpus(spark, folder)
    return new_words(c.train.select("text"), wordlists.clean_dictionary(c.tables.seg_dict))


def split_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return P.split_corpus(Corpus(spark, folder).train)


def training_vocabulary(c: Corpus) -> DataFrame:
    """build_vocabulary over the training side of the split."""
    docs = c.train_tokens().filter(~held_out("text"))
    return V.build_vocabulary(docs.select("tokens"), min_count=5, max_vocab=200_000)


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return training_vocabulary(Corpus(spark, folder))


def encode_sequences(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    vocab = V.vocabulary_map(training_vocabulary(c))
    enc = V.encode_column(spark, "tokens", vocab, MAX_LEN)
    return c.train_tokens().select("id", enc.alias("e")).select("id", "e.token_ids", "e.length")


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    return V.index_labels(c.train.select("label"), c.class_names())


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    return V.document_frequency(c.train_tokens().select("id", "tokens"))


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    # prepared once for document frequencies, vocabulary and weights
    docs = stored(c.train_tokens().select("id", "tokens", held_out("text").alias("held_out")), "prepared_articles")
    vocab = V.build_vocabulary(docs.filter("NOT held_out").select("tokens"), min_count=5, max_vocab=200_000)
    return V.tfidf_vectors(docs.select("id", "tokens"), vocab)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return Corpus(spark, folder).quarantine


# Unicode White_Space plus U+FEFF as an RE2 character class, for the DuckDB reference SQL.
SQL_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"

# Reference SQL (DuckDB): the clean training table over a view named news_train.
INGEST_TRAIN_SQL = (
    r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, label ASC NULLS LAST,
                                text ASC NULLS LAST, published_at ASC NULLS LAST, feed ASC NULLS LAST) AS rn
  FROM news_train
)
SELECT id, text, label,
       lower(regexp_replace(feed, '^WS+|WS+$', '', 'g')) AS feed,
       published_at, fetched_at
FROM ranked
WHERE rn = 1 AND label BETWEEN 1 AND 10 AND text IS NOT NULL
  AND NOT regexp_full_match(text, 'WS*')
""".replace("WS", SQL_WS)
)

# Reference SQL (DuckDB): the scoring table over a view named news_test.
INGEST_TEST_SQL = (
    r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, text ASC NULLS LAST,
                                published_at ASC NULLS LAST, feed ASC NULLS LAST) AS rn
  FROM news_test
)
SELECT id, coalesce(text, '') AS text,
       lower(regexp_replace(feed, '^WS+|WS+$', '', 'g')) AS feed,
       published_at, fetched_at
FROM ranked WHERE rn = 1
""".replace("WS", SQL_WS)
)

# Reference SQL (DuckDB): the held-out flag of each clean training article.
SPLIT_CORPUS_SQL = (
    "WITH clean AS (" + INGEST_TRAIN_SQL + ")\n"
    "SELECT id, (('0x' || substr(md5(text), 1, 8))::BIGINT % 5 = 0) AS held_out FROM clean"
)

# Reference SQL (DuckDB): labels seen in training with their class positions and names.
INDEX_LABELS_SQL = (
    "WITH clean AS (" + INGEST_TRAIN_SQL + "),\n"
    "counts AS (SELECT label, count(*) AS n FROM clean GROUP BY label)\n"
    "SELECT c.label, (row_number() OVER (ORDER BY c.label) - 1)::INTEGER AS class_index, k.name, c.n\n"
    "FROM counts c LEFT JOIN class_names k ON c.label = k.label"
)
