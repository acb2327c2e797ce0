"""Quality classifier: histogram gradient-boosted trees over document statistics.

Spark computes the statistics of every text in Arrow batches. The trees are
fitted on a bounded sample of labelled documents and kept as flat arrays, one
row per tree, so scoring a batch is a few numpy gathers per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from . import words

#: Labelled documents that the trees are fitted on, at most; those with the smallest id hashes are taken.
FIT_ROWS = 20_000

#: Byte classes whose shares are statistics: capitals, digits, sentence ends, other marks, symbols, bars, above ASCII.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".?", b",;:'\"()-", b"#*$%&<>@=+~^_", b"|", b"!", bytes(range(128, 256)))
#: Statistics per text.
WIDTH = len(CLASSES) + 9
_CLASS_OF = np.stack([np.isin(np.arange(256), list(c)) for c in CLASSES], axis=1).astype(np.float64)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; null and empty texts give zeros."""
    out = np.zeros((len(texts), WIDTH))
    for row, data, ends in words.text_slices(texts):
        hashes, at = words.word_hashes(data, ends)
        grams, grams_at = words.shingle_hashes(hashes, at, 5)
        for i in range(len(ends) - 1):
            own, n = data[ends[i] : ends[i + 1]], at[i + 1] - at[i]
            if not n:
                continue
            lines = [x for x in own.tobytes().split(b"\n") if x.strip()]
            counts = np.bincount(own, minlength=256)
            each = np.unique(hashes[at[i] : at[i + 1]], return_counts=True)[1]
            shingles = np.sort(grams[grams_at[i] : grams_at[i + 1]])
            letters = len(own) - counts[[9, 10, 11, 12, 13, 32]].sum()
            out[row + i] = [
                *(counts @ _CLASS_OF / letters),
                np.log1p(n),
                letters / n,
                len(each) / n,
                len(each) / np.sqrt(n),
                each.max() / n,
                (shingles[1:] == shingles[:-1]).sum() / len(shingles),
                1 - len(set(lines)) / len(lines),
                n / len(lines),
                counts[0:32].sum() / len(own),
            ]
    return out


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth: split feature and threshold per inner node, value per leaf, all flat."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, least: float = 3.0
) -> Trees:
    """Boost logistic loss with second-order splits over quantile histograms.

    Without rows the score is 0.5; with one label only, it is near that label.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    features, thresholds, values = [], [], []
    if len(np.unique(y)) == 2:
        cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
        place = np.stack([np.searchsorted(cuts[:, f], x[:, f], side="left") for f in range(x.shape[1])], axis=1)
        total = np.full(len(y), start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            g, h = y - p, p * (1 - p)
            feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
            node = np.zeros(len(y), dtype=np.int64)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                best, at = np.full(width, 1e-6), np.full((width, 2), -1)
                for f in range(x.shape[1]):
                    key = (node - first) * bins + place[:, f]
                    left_g, left_h = (np.bincount(key, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (g, h))
                    all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                    gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                    gain = np.where((left_h >= least) & (all_h - left_h >= least), gain, 0)[:, : bins - 1]
                    top = gain.argmax(axis=1)
                    better = gain[np.arange(width), top] > best
                    best[better], at[better] = gain[np.arange(width), top][better], np.stack([np.full(width, f), top], 1)[better]
                for k in np.flatnonzero(at[:, 0] >= 0):
                    feature[first + k], threshold[first + k] = at[k, 0], cuts[at[k, 1], at[k, 0]]
                node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
            leaf = node - inner
            value = rate * np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + 1)
            total += value[leaf]
            features.append(feature), thresholds.append(threshold), values.append(value)
    shape = (len(features), inner)
    return Trees(
        start,
        np.array(features, dtype=np.int64).reshape(shape),
        np.array(thresholds, dtype=np.float64).reshape(shape),
        np.array(values, dtype=np.float64).reshape(len(features), inner + 1),
    )


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Trees:
    """Fit on documents (doc_id, text) with a quality label (doc_id, quality).

    At most `rows` labelled ids are used, those with the smallest hashes. An id
    with several labels counts as good only if all of them say so; null labels
    and labels without a document are left out.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.filter("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", _statistics()("text").alias("x"))
    sample = found.orderBy(F.xxhash64("x"), "quality").limit(rows).collect()
    x = np.array([r["x"] for r in sample], dtype=np.float64).reshape(-1, WIDTH)
    return fit_trees(x, np.array([float(r["quality"] > 0) for r in sample]))


def _statistics():
    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        x = statistics(texts)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))

    return of


def quality_score(model: Trees, text: str | Column) -> Column:
    """The model's probability that a text is good, as a column; 0 for a text without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = statistics(texts)
        return pa.array(np.where(x.any(axis=1), model.score(x), 0.0))

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that a model fitted on their labelled part scores 0.5 or more; columns unchanged."""
    return docs.filter(quality_score(fit_quality(docs, labels), F.col("text")) >= 0.5)


def document_quality(spark, folder: str) -> DataFrame:
    """Score every document; a third of the ids, chosen by hash, is held out of the fit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
