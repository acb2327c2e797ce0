"""Text preparation: tokenize, segment unspaced Han runs, drop stop words.

All three steps run in one Arrow-batched UDF per document, so a
document's tokens stay an ordered `array<string>` in its own row and the
corpus is never exploded or shuffled to prepare it. The dictionary and
stop words travel to executors as broadcast hash sets.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..functions import text as T
from ..functions.batches import in_slices
from ..functions.columns import held_out


class TextPrep:
    """Preparation state: an optional segmentation dictionary and stop-word set."""

    def __init__(
        self,
        spark: SparkSession,
        dictionary: frozenset[str] | None = None,
        stopwords: frozenset[str] | None = None,
    ):
        self.spark = spark
        self.dictionary = dictionary
        self.stopwords = stopwords
        sc = spark.sparkContext
        max_word = max((len(w) for w in dictionary), default=0) if dictionary else 0
        self._dict_bc: Broadcast | None = sc.broadcast((dictionary, max_word)) if dictionary else None
        self._stop_bc: Broadcast | None = sc.broadcast(stopwords) if stopwords else None

    def tokens(self, text: str | Column, segment: bool = True, remove_stop: bool = True) -> Column:
        """Column of ordered tokens for each document; null text gives []."""
        return _token_udf(
            self._dict_bc if segment else None,
            self._stop_bc if remove_stop else None,
        )(text)

def _token_udf(dict_bc: Broadcast | None, stop_bc: Broadcast | None):
    @F.arrow_udf(ArrayType(StringType()))
    def prepare_tokens(texts: pa.Array) -> pa.Array:
        words, max_word = dict_bc.value if dict_bc is not None else (None, 0)
        stop = stop_bc.value if stop_bc is not None else None
        return in_slices(texts, lambda few: [T.prepare(t, words, max_word, stop) for t in few], pa.list_(pa.string()))

    return prepare_tokens


def tokenize_column(text: str | Column) -> Column:
    """Tokens only: NFKC, lower case, runs of letters and digits."""
    return _token_udf(None, None)(text)


def remove_stopwords_column(tokens: str | Column, stopwords: frozenset[str]) -> Column:
    """Drop stop words, keeping order and repeats (built-in higher-order filter)."""
    words = F.array(*[F.lit(w) for w in sorted(stopwords)]) if stopwords else F.array().cast("array<string>")
    return F.filter(tokens if isinstance(tokens, Column) else F.col(tokens), lambda t: ~F.array_contains(words, t))


def long_form(df: DataFrame, tokens: str = "tokens", key: str = "id") -> DataFrame:
    """(id, pos, token) rows, one per token occurrence; empty documents yield none."""
    return df.select(key, F.posexplode(tokens).alias("pos", "token")).select(
        key, F.col("pos").cast("int").alias("pos"), "token"
    )


def split_corpus(clean: DataFrame) -> DataFrame:
    """(id, held_out): about a fifth held out by MD5 of the text; copies stay together."""
    return clean.select("id", held_out("text").alias("held_out"))
