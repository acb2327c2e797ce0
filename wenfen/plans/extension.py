"""Vectors for new words that fit saved ones, from the words around them.

A word's surroundings are the mean vector of the saved words near its occurrences.
Over all saved words, the linear map that best turns surroundings into the word's
own vector is fitted once; applied to the surroundings of new words it gives
vectors in the same space, so saved networks can read them.

Tasks sum surroundings per word and batch of articles; the shuffle carries these
sums, never single occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import rank_within_groups
from ..operators.scoring import WordVectors
from ..session import run_folder, stored
from ..sources import stores
from .context import Corpus

#: Tokens on each side that count as near.
REACH = 5
MIN_COUNT = 5


def surroundings(docs: DataFrame, saved: WordVectors) -> DataFrame:
    """(token, n, near, total array<double>): occurrences, saved words near them, and the sum of those words' vectors."""
    shared, dim = docs.sparkSession.sparkContext.broadcast(saved), saved.dim

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(0)
            sizes = np.diff(tokens.offsets.to_numpy())
            kinds = tokens.flatten().dictionary_encode()
            names, which = kinds.dictionary.to_pylist(), kinds.indices.to_numpy()
            ids = np.array([shared.value.ids.get(t, -1) for t in names], dtype=np.int64)[which] if names else np.zeros(0, dtype=np.int64)
            # one column counts saved words, the others add up their vectors
            own = np.column_stack([ids >= 0, np.where(ids[:, None] >= 0, shared.value.matrix[ids], 0.0)])
            article = np.repeat(np.arange(len(sizes)), sizes)
            near = np.zeros_like(own)
            for d in range(1, min(REACH, len(own) - 1) + 1):
                same = (article[d:] == article[:-d])[:, None]
                near[d:] += own[:-d] * same
                near[:-d] += own[d:] * same
            sums = np.zeros((len(names), dim + 1))
            np.add.at(sums, which, near)
            n = np.bincount(which, minlength=len(names))
            columns = [pa.array(names, pa.string()), pa.array(n), pa.array(sums[:, 0].astype(np.int64)), pa.array(list(sums[:, 1:]), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["token", "n", "near", "total"])

    parts = docs.select("tokens").mapInArrow(count, "token string, n long, near long, total array<double>")
    sums = parts.groupBy("token").agg(F.sum("n").alias("n"), F.sum("near").alias("near"), *(F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(dim)))
    return sums.select("token", "n", "near", F.array(*(F.col(f"t{i}") for i in range(dim))).alias("total"))


def extend_vectors(saved: DataFrame, docs: DataFrame) -> DataFrame:
    """(token_id, token, vector, added): saved vectors as they are, and vectors for new words of `docs` (tokens).

    New words occur `MIN_COUNT` times or more with saved words near them; their ids
    follow the largest saved one, frequent words first.
    """
    vectors = WordVectors.from_frame(saved)
    near = stored(surroundings(docs, vectors).filter("near > 0"), "surroundings")
    known = near.join(saved.select("token", "vector"), "token").select("near", "total", "vector").collect()  # at most one row per saved word
    fit = np.zeros((vectors.dim, vectors.dim))
    if known:
        means = np.array([r["total"] for r in known]) / np.array([r["near"] for r in known])[:, None]
        fit = np.linalg.lstsq(means, np.array([r["vector"] for r in known]), rcond=None)[0]
    new = near.filter(F.col("n") >= MIN_COUNT).join(saved.select("token"), "token", "left_anti").withColumn("rare", -F.col("n"))
    columns = [F.array(*(F.lit(float(x)) for x in column)) for column in fit.T]
    mean = F.transform("total", lambda x: x / F.col("near"))
    vector = F.array(*(F.aggregate(F.zip_with("mean", c, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x) for c in columns))
    last = saved.agg(F.coalesce(F.max("token_id"), F.lit(1))).first()[0]
    ranked = rank_within_groups(new.withColumn("mean", mean), [], ["rare", "token"])
    added = ranked.select((F.col("rank") + last).cast("int").alias("token_id"), "token", vector.alias("vector"), F.lit(True).alias("added"))
    return saved.select("token_id", "token", "vector", F.lit(False).alias("added")).unionByName(added)


def extend_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Saved word vectors and those of new words in both corpora, written as an extended vector store."""
    c = Corpus(spark, folder)
    docs = c.train.select("text").unionByName(c.test.select("text")).select(c.serving_prep.tokens("text").alias("tokens"))
    extended = stored(extend_vectors(c.word_vectors(), docs), "extended_vectors")
    stores.save_vectors(extended, f"{run_folder(spark, 'vector_store')}/vectors")
    return extended
