"""Vocabulary, sequence encoding, label indexing and TF-IDF statistics.

Token counting explodes the per-document arrays and aggregates with a
map-side partial count, so the shuffle carries one row per distinct
token per partition rather than per occurrence. The vocabulary is capped
(`max_vocab`), which is what bounds the broadcast used for encoding.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ..functions.batches import in_slices

PAD_ID = 0
UNKNOWN_ID = 1
FIRST_ID = 2


def token_counts(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(token, n) over every occurrence."""
    return docs.select(F.explode(tokens).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def build_vocabulary(docs: DataFrame, min_count: int = 5, max_vocab: int = 200_000, tokens: str = "tokens") -> DataFrame:
    """(token, token_id, n): kept tokens ranked by count desc, token asc; ids from 2.

    The top-`max_vocab` cut is a bounded TakeOrderedAndProject, so the
    single-partition numbering only ever sees at most `max_vocab` rows.
    """
    kept = (
        token_counts(docs, tokens)
        .filter(F.col("n") >= min_count)
        .orderBy(F.col("n").desc(), F.col("token").asc())
        .limit(max_vocab)
    )
    w = Window.orderBy(F.col("n").desc(), F.col("token").asc())
    return kept.select(
        "token",
        (F.row_number().over(w) + (FIRST_ID - 1)).cast("int").alias("token_id"),
        F.col("n").cast("bigint").alias("n"),
    )


def vocabulary_map(vocab: DataFrame, limit: int = 2_000_000) -> dict[str, int]:
    """Collect a capped vocabulary as a dict for broadcast lookups."""
    rows = vocab.select("token", "token_id").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"the vocabulary exceeds the broadcast bound of {limit} tokens")
    return {r["token"]: int(r["token_id"]) for r in rows}


def encode_column(spark: SparkSession, tokens: str | Column, vocab: dict[str, int], max_len: int) -> Column:
    """struct(token_ids array<int> padded to max_len, length int) from a token array."""
    bc = spark.sparkContext.broadcast(vocab)
    schema = StructType(
        [StructField("token_ids", ArrayType(IntegerType())), StructField("length", IntegerType())]
    )

    def padded(tokens: list[str] | None) -> dict:
        ids = [bc.value.get(t, UNKNOWN_ID) for t in (tokens or [])[:max_len]]
        return {"token_ids": ids + [PAD_ID] * (max_len - len(ids)), "length": len(ids)}

    @F.arrow_udf(schema)
    def encode(arrays: pa.Array) -> pa.Array:
        kind = pa.struct([("token_ids", pa.list_(pa.int32())), ("length", pa.int32())])
        return in_slices(arrays, lambda few: [padded(a) for a in few], kind)

    return encode(tokens)


def index_labels(labelled: DataFrame, class_names: DataFrame | None = None) -> DataFrame:
    """(label, class_index, name, n): distinct labels numbered 0 upward in ascending order."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("label")  # one row per class: bounded by the number of classes
    out = counts.withColumn("class_index", (F.row_number().over(w) - 1).cast("int"))
    if class_names is not None:
        out = out.join(F.broadcast(class_names.select("label", "name")), "label", "left")
    else:
        out = out.withColumn("name", F.lit(None).cast("string"))
    return out.select("label", "class_index", "name", F.col("n").cast("bigint").alias("n"))


def term_counts(tokens: str | Column) -> Column:
    """array<struct(token, tf)>: each distinct token of a document with its occurrences."""

    @F.arrow_udf("array<struct<token: string, tf: bigint>>")
    def count(arrays: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("token", pa.string()), ("tf", pa.int64())]))
        return in_slices(arrays, lambda few: [[{"token": t, "tf": n} for t, n in Counter(a or ()).items()] for a in few], kind)

    return count(tokens)


def document_frequency(docs: DataFrame, tokens: str = "tokens", n_docs: int | None = None) -> DataFrame:
    """(token, df, cf, idf) with idf = ln((1 + N) / (1 + df)) + 1, N counting empty documents.

    Tokens are counted inside their documents first, so only partial counts by token are shuffled.
    """
    n = docs.count() if n_docs is None else n_docs
    stats = docs.select(F.inline(term_counts(tokens))).groupBy("token").agg(F.count("*").alias("df"), F.sum("tf").alias("cf"))
    return stats.select("token", "df", "cf", (F.log(F.lit(float(n + 1)) / (F.col("df") + 1)) + 1).alias("idf"))


def tfidf_vectors(docs: DataFrame, vocab: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(id, token_id, weight): tf * idf over vocabulary tokens, L2-normalised per document.

    The vocabulary (capped when it is built) is broadcast with its idf, so each
    document is weighed where it lies and no document is shuffled.
    """
    idf = document_frequency(docs, tokens).join(vocab.select("token", "token_id"), "token")
    known = docs.sparkSession.sparkContext.broadcast({r["token"]: (r["token_id"], r["idf"]) for r in idf.collect()})

    def weights(tokens: list[str] | None) -> list[dict]:
        found = [(known.value[t], n) for t, n in Counter(tokens or ()).items() if t in known.value]
        norm = math.sqrt(sum((n * idf) ** 2 for (_, idf), n in found))
        return [{"token_id": i, "weight": n * idf / norm} for (i, idf), n in found]

    @F.arrow_udf("array<struct<token_id: int, weight: double>>")
    def weigh(arrays: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("token_id", pa.int32()), ("weight", pa.float64())]))
        return in_slices(arrays, lambda few: [weights(a) for a in few], kind)

    return docs.select("id", F.inline(weigh(tokens)))
