"""Approximate answers that stay cheap at any scale.

- Distinct tokens per feed: HyperLogLog++ sketches merged map-side.
- Heavy-hitter tokens: exact counts with map-side partial aggregation; the
  shuffle carries one row per distinct token per task, so counting is as
  cheap as a sketch and the reported counts carry no error.
- Length quantiles: Greenwald-Khanna summaries (`percentile_approx`).
- Nearest words: an inverted-file index. Vectors fall into cells around
  sampled centres; each query probes its nearest cells, and every cell is
  split into bounded blocks so no task sees more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from ..operators.evaluation import top_k_per_group
from ..operators.ranking import rank_within_groups
from ..session import stored
from .context import Corpus
from .vectors import SLICE_ROWS, document_vectors_frame, exact_cosine_knn

HLL_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    tokens = c.train_tokens().select("feed", F.explode("tokens").alias("token"))
    return tokens.groupBy("feed").agg(
        F.approx_count_distinct("token", rsd=HLL_RSD).cast("double").alias("distinct_tokens")
    )


def heavy_hitter_tokens(spark: SparkSession, folder: str, share: float = 0.005) -> DataFrame:
    c = Corpus(spark, folder)
    counts = (
        c.train_tokens()
        .select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(share * total)).select(
        "token", F.col("n").cast("double").alias("est_count")
    )


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    q = F.percentile_approx(F.char_length("text"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        c.train.groupBy("feed")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "feed",
            F.col("n").cast("bigint"),
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


# ------------------------------------------------------------ IVF neighbours

NEIGHBOUR_SCHEMA = StructType(
    [StructField("qid", LongType()), StructField("rid", LongType()), StructField("cosine", DoubleType())]
)


def _cell_knn(k: int):
    def search(key, queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or refs.empty:
            return pd.DataFrame({"qid": [], "rid": [], "cosine": []})
        refs = refs.sort_values("rkey")  # of equally similar rows the smallest key is kept
        q = np.stack(queries["unit"].to_numpy())
        r = np.stack(refs["runit"].to_numpy())
        qk = queries["key"].to_numpy()
        rk = refs["rkey"].to_numpy()
        kk = min(k, len(r))
        found = []
        for s in range(0, len(q), SLICE_ROWS):
            sims = q[s : s + SLICE_ROWS] @ r.T
            sims[qk[s : s + SLICE_ROWS, None] == rk[None, :]] = -np.inf
            idx = np.argsort(-sims, axis=1, kind="stable")[:, :kk].copy()  # not a view that keeps the whole order
            found.append((idx, np.take_along_axis(sims, idx, axis=1)))
        rj, vals = (np.concatenate(part).ravel() for part in zip(*found, strict=True))
        ok = np.isfinite(vals)
        return pd.DataFrame({"qid": np.repeat(qk, kk)[ok], "rid": rk[rj[ok]], "cosine": vals[ok]})

    return search


def ivf_cosine_knn(
    vectors: DataFrame, k: int, probes: int = 6, block_rows: int = 4_000, seed: int = 17, asked: str | None = None
) -> DataFrame:
    """Approximate (qid, rid, cosine, rank): k most similar other keys by cosine.

    `vectors` is (key, vector); zero vectors take no part. Cosines are exact
    for the pairs reported; only the candidate set is approximate. Only keys whose
    boolean column `asked` is true get an answer, if it is named.
    """
    spark = vectors.sparkSession
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    unit = vectors.filter(norm > 0).select(
        "key", F.transform("vector", lambda v: v / norm).alias("unit"), (F.col(asked) if asked else F.lit(True)).alias("asked")
    ).checkpoint()
    n = unit.count()
    n_cells = max(1, int(round(np.sqrt(n) / 2)))
    # centres: a hash-chosen sample, collected once (about sqrt(n) rows)
    frac = min(1.0, 3.0 * n_cells / max(n, 1))
    sample = unit.filter(F.rand(seed) < frac).orderBy(F.xxhash64("key")).limit(n_cells).collect()
    centres = np.asarray([r["unit"] for r in sample], dtype=float)
    bc = spark.sparkContext.broadcast(centres)
    n_probe = min(probes, len(centres))

    @F.pandas_udf(ArrayType(IntegerType()))
    def nearest_cells(units: pd.Series) -> pd.Series:
        c = bc.value
        x = np.stack(units.to_numpy()) if len(units) else np.zeros((0, c.shape[1]))
        near = []
        for s in range(0, len(x), SLICE_ROWS):
            near += np.argsort(-(x[s : s + SLICE_ROWS] @ c.T), axis=1, kind="stable")[:, :n_probe].tolist()
        return pd.Series(near, dtype=object)

    cells = unit.withColumn("cells", nearest_cells("unit")).checkpoint()
    home = cells.select("key", "unit", F.col("cells")[0].alias("cell"))
    asking = cells.filter("asked").select("key", "unit", F.explode("cells").alias("cell"))
    # a cell is asked by more rows than it holds, so both sides are cut into blocks by their own number
    sizes = home.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("rblks"))
    sizes = sizes.join(asking.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("qblks")), "cell")
    refs = (
        home.join(sizes, "cell")
        .withColumn("rblk", F.pmod(F.xxhash64("key"), "rblks"))
        .withColumn("qblk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("qblks") - 1)))
    )
    probes_df = (
        asking.join(sizes, "cell")
        .withColumn("qblk", F.pmod(F.xxhash64("key"), "qblks"))
        .withColumn("rblk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rblks") - 1)))
    )
    key_cols = ["cell", "qblk", "rblk"]
    found = (
        probes_df.select(*key_cols, "key", "unit")
        .groupBy(*key_cols)
        .cogroup(refs.select(*key_cols, F.col("key").alias("rkey"), F.col("unit").alias("runit")).groupBy(*key_cols))
        .applyInPandas(_cell_knn(k), NEIGHBOUR_SCHEMA)
    )
    return top_k_per_group(found.distinct(), ["qid"], [F.col("cosine").desc(), F.col("rid").asc()], k)


def approx_neighbours(vectors: DataFrame, k: int, probes: int = 6) -> DataFrame:
    """(qid, rid, cosine, rank): about the k most similar other keys of (key, vector), keys being unique.

    Equal vectors are each other's best neighbours, so each run of k + 1 of them is
    answered at once; only the few left over, and the first ones of every vector as
    their neighbours, are searched. However often a vector repeats, it costs the
    search no more than k + 1 rows. Every key with k others gets k rows: where the
    probed cells hold too few, all searched rows are compared. Zero vectors take no
    part.
    """
    nonzero = F.exists("vector", lambda v: v != 0)
    copies = vectors.filter(nonzero).select("key", "vector", F.md5(F.concat_ws(",", F.col("vector").cast("array<string>"))).alias("copy"))
    ranked = rank_within_groups(copies, ["copy"], ["key"])
    runs = ranked.groupBy("copy", F.floor((F.col("rank") - 1) / (k + 1)).alias("run"))
    runs = stored(runs.agg(F.collect_list("key").alias("keys"), F.first("vector").alias("vector")), "equal_vectors")
    full = F.size("keys") == k + 1
    equal = runs.filter(full).select("keys", F.explode("keys").alias("qid"))
    equal = equal.select("qid", F.posexplode(F.array_remove("keys", F.col("qid"))).alias("rank", "rid"))
    equal = equal.select("qid", "rid", F.lit(1.0).alias("cosine"), (F.col("rank") + 1).alias("rank"))
    searched = stored(runs.filter((F.col("run") == 0) | ~full).select(F.explode("keys").alias("key"), "vector", (~full).alias("asked")), "searched_vectors")
    found = stored(ivf_cosine_knn(searched, k, probes, asked="asked"), "neighbours")
    enough = found.filter(F.col("rank") == k).select(F.col("qid").alias("key"))
    few = stored(searched.filter("asked").join(enough, "key", "left_anti").select("key", "vector"), "few_neighbours")
    if not few.isEmpty():
        more = exact_cosine_knn(few, searched.select("key", "vector"), k)
        found = found.join(few.select(F.col("key").alias("qid")), "qid", "left_anti").unionByName(more)
    return equal.unionByName(found)


def similar_articles_approx(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For every test article with known words about its three most similar others, at a cost that scales."""
    vectors = document_vectors_frame(Corpus(spark, folder)).select(F.col("id").alias("key"), "vector")
    return approx_neighbours(vectors, k).select(F.col("qid").alias("id"), "rank", F.col("rid").alias("other_id"), "cosine")


def approx_nearest_words(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    c = Corpus(spark, folder)
    v = c.word_vectors().select(F.col("token_id").cast("long").alias("key"), "vector")
    nn = ivf_cosine_knn(v, k)
    # report the exact cosine of each reported pair, recomputed from the raw vectors
    a = v.select(F.col("key").alias("qid"), F.col("vector").alias("va"))
    b = v.select(F.col("key").alias("rid"), F.col("vector").alias("vb"))
    dot = F.aggregate(F.zip_with("va", "vb", lambda x, y: x * y), F.lit(0.0), lambda s, t: s + t)
    na = F.sqrt(F.aggregate("va", F.lit(0.0), lambda s, t: s + t * t))
    nbv = F.sqrt(F.aggregate("vb", F.lit(0.0), lambda s, t: s + t * t))
    out = nn.join(a, "qid").join(b, "rid").select("qid", "rid", (dot / (na * nbv)).alias("cosine"))
    ranked = top_k_per_group(out, ["qid"], [F.col("cosine").desc(), F.col("rid").asc()], k)
    return ranked.select(
        F.col("qid").cast("int").alias("token_id"),
        "rank",
        F.col("rid").cast("int").alias("neighbor_id"),
        "cosine",
    )
