"""Scoring documents with saved networks and word vectors.

A model's tensors and its word vectors are bounded (the vocabulary is
capped), so they are collected once after a size check and broadcast.
Each document keeps its own row: tokens go in, logits come out of one
Arrow-batched UDF, and no embedded sequence is ever materialised in a
shuffle or on disk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..functions.batches import in_slices
from . import networks as N

MAX_VECTOR_ROWS = 5_000_000


@dataclass
class WordVectors:
    """token -> token_id, and a matrix whose row token_id is that token's vector.

    Rows 0 (padding) and 1 (unknown) are zero vectors.
    """

    ids: dict[str, int]
    matrix: np.ndarray

    @property
    def dim(self) -> int:
        return self.matrix.shape[1]

    @classmethod
    def from_frame(cls, df: DataFrame, limit: int = MAX_VECTOR_ROWS) -> "WordVectors":
        n = df.count()
        if n > limit:
            raise ValueError(f"{n} word vectors exceed the broadcast bound {limit}")
        rows = df.select("token_id", "token", "vector").collect()
        dim = len(rows[0]["vector"]) if rows else 0
        size = max([r["token_id"] for r in rows], default=1) + 1
        m = np.zeros((max(size, 2), dim))
        ids = {}
        for r in rows:
            ids[r["token"]] = int(r["token_id"])
            m[r["token_id"]] = np.asarray(r["vector"], dtype=float)
        return cls(ids, m)

    @classmethod
    def from_vocab(cls, vocab: dict[str, int], vectors: dict[str, np.ndarray], dim: int) -> "WordVectors":
        m = np.zeros((max(vocab.values(), default=1) + 1, dim))
        for t, i in vocab.items():
            v = vectors.get(t)
            if v is not None:
                m[i] = v
        return cls(dict(vocab), m)


def load_params(model_params: DataFrame, model: str) -> dict[str, np.ndarray]:
    """Tensors of one saved model as arrays in their row-major shapes (one row per tensor)."""
    rows = model_params.filter(F.col("model") == model).select("tensor", "shape", "vals").collect()
    return {r["tensor"]: np.asarray(r["vals"], dtype=float).reshape(r["shape"]) for r in rows}


@dataclass
class Scorer:
    """Everything needed to score token arrays; broadcast to executors as one object."""

    kind: str  # "textcnn" or "lstm"
    params: dict[str, np.ndarray]
    vectors: WordVectors
    max_len: int = 32
    widths: tuple = field(default=N.WIDTHS)

    def embed(self, token_lists) -> tuple[np.ndarray, np.ndarray]:
        n = len(token_lists)
        idx = np.zeros((n, self.max_len), dtype=np.int64)
        lengths = np.zeros(n, dtype=np.int64)
        lookup = self.vectors.ids
        for r, toks in enumerate(token_lists):
            kept = [] if toks is None else list(toks[: self.max_len])
            lengths[r] = len(kept)
            for p, t in enumerate(kept):
                idx[r, p] = lookup.get(t, 1)
        return self.vectors.matrix[idx], lengths

    def logits(self, x, lengths) -> np.ndarray:
        if self.kind == "textcnn":
            return N.textcnn_logits(x, lengths, self.params, self.widths)
        return N.lstm_logits(x, lengths, self.params)

    def features(self, x, lengths) -> np.ndarray:
        return N.textcnn_features(x, lengths, self.params, self.widths)


def score_column(spark: SparkSession, tokens: str | Column, scorer: Scorer, output: str = "logits") -> Column:
    """array<double> per document: `logits`, or the TextCNN's pooled `features`."""
    bc = spark.sparkContext.broadcast(scorer)

    @F.arrow_udf(ArrayType(DoubleType()))
    def score(token_lists: pa.Array) -> pa.Array:
        use = bc.value.features if output == "features" else bc.value.logits
        return in_slices(token_lists, lambda few: list(use(*bc.value.embed(few))), pa.list_(pa.float64()))

    return score(tokens)


def explain_column(spark: SparkSession, tokens: str | Column, scorer: Scorer) -> Column:
    """struct(label, logit, without) per document: the TextCNN's top class from 1, its logit, and
    that logit with the vector at each kept position replaced by zeros."""
    bc = spark.sparkContext.broadcast(scorer)

    @F.pandas_udf("label int, logit double, without array<double>")
    def explain(token_lists: pd.Series) -> pd.DataFrame:
        s = bc.value
        x, lengths = s.embed(list(token_lists))
        top = s.logits(x, lengths).argmax(axis=1) if len(x) else np.zeros(0, dtype=int)
        logit, without = N.textcnn_logits_without(x, lengths, s.params, top, s.widths)
        kept = [list(row[:n]) for row, n in zip(without, lengths, strict=True)]
        return pd.DataFrame({"label": top + 1, "logit": logit, "without": kept})

    return explain(tokens)


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is computed once per row, however often `then` uses it."""
    return F.transform(F.array(value), then)[0]


def softmax_column(scores: str | Column) -> Column:
    """Softmax of an array column with built-in higher-order functions (JVM-side)."""
    s = F.col(scores) if isinstance(scores, str) else scores

    def shares(e: Column) -> Column:
        return _with(F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v), lambda total: F.transform(e, lambda v: v / total))

    return _with(s, lambda a: _with(F.array_max(a), lambda m: _with(F.transform(a, lambda v: F.exp(v - m)), shares)))


def top_class(scores: str | Column) -> Column:
    """1-based position of the highest score; ties go to the smallest position."""
    s = F.col(scores) if isinstance(scores, str) else scores
    return F.array_position(s, F.array_max(s)).cast("int")


def dense_column(features: str | Column, weight: np.ndarray, bias: np.ndarray) -> Column:
    """xW + b over an array column using built-in array functions (small layers only)."""
    f = F.col(features) if isinstance(features, str) else features
    outs = []
    for k in range(weight.shape[1]):
        wk = F.array(*[F.lit(float(v)) for v in weight[:, k]])
        dot = F.aggregate(F.zip_with(f, wk, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        outs.append(dot + F.lit(float(bias[k])))
    return F.array(*outs)


def explode_classes(df: DataFrame, scores: str, key: str = "id", value: str = "logit") -> DataFrame:
    """One row per id and class (1-based) from an array of class scores."""
    return df.select(key, F.posexplode(scores).alias("k", value)).select(
        key, (F.col("k") + 1).cast("int").alias("class"), value
    )
