"""Approximate jobs stay within their stated error bounds against exact answers."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from wenfen.plans import approximate as A
from wenfen.plans import preparation as PR


@pytest.fixture(scope="module")
def tokens_by_feed(spark, sf001):
    rs = PR.remove_stopwords(spark, sf001).toPandas()
    train = PR.ingest_train_corpus(spark, sf001).toPandas()
    rs = rs.merge(train[["id", "feed"]], on="id")
    rs["feed"] = rs["feed"].fillna("<null>")
    return rs


def test_approx_nearest_words_recall(spark, sf001):
    wv = pd.read_parquet(f"{sf001}/word_vectors.parquet")
    w = np.stack(wv["vector"].to_numpy())
    norms = np.linalg.norm(w, axis=1)
    keep = norms > 0
    unit = w[keep] / norms[keep, None]
    ids = wv["token_id"].to_numpy()[keep]
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    exact = {ids[i]: set(ids[np.argsort(-sims[i], kind="stable")[:5]]) for i in range(len(ids))}
    got = A.approx_nearest_words(spark, sf001).toPandas()
    found = got.groupby("token_id")["neighbor_id"].apply(set)
    recall = np.mean([len(exact[t] & found.get(t, set())) / 5 for t in exact])
    assert recall >= 0.8
    pos = {t: i for i, t in enumerate(ids)}
    cos = [sims[pos[a], pos[b]] for a, b in zip(got["token_id"], got["neighbor_id"])]
    np.testing.assert_allclose(got["cosine"], cos, atol=1e-9)


def test_approx_distinct_tokens_within_five_percent(spark, sf001, tokens_by_feed):
    exact = tokens_by_feed.groupby("feed")["token"].nunique()
    got = A.approx_distinct_tokens(spark, sf001).toPandas()
    got["feed"] = got["feed"].fillna("<null>")
    got = got.set_index("feed")["distinct_tokens"]
    assert set(got.index) == set(exact.index)
    assert ((got / exact.loc[got.index] - 1).abs() <= 0.05).all()


def test_heavy_hitters_bounds(spark, sf001, tokens_by_feed):
    counts = tokens_by_feed["token"].value_counts()
    n = len(tokens_by_feed)
    got = A.heavy_hitter_tokens(spark, sf001).toPandas().set_index("token")["est_count"]
    assert set(counts[counts >= 0.005 * n].index) <= set(got.index)
    assert not set(counts[counts < 0.004 * n].index) & set(got.index)
    assert ((got - counts.loc[got.index]).abs() <= 0.001 * n).all()


def hits(got: pd.DataFrame, keys: np.ndarray, vectors: np.ndarray, k: int) -> float:
    """Share of rows at least as similar as the true k-th best; checks ranks, cosines and the number of rows."""
    keep = vectors.any(axis=1)
    keys, unit = keys[keep], vectors[keep] / np.linalg.norm(vectors[keep], axis=1, keepdims=True)
    place = {i: n for n, i in enumerate(keys)}
    got = got.sort_values(["id", "rank"])
    want = min(k, len(keys) - 1)
    assert got["id"].tolist() == np.repeat(np.sort(keys), want).tolist()
    assert got["rank"].tolist() == list(range(1, want + 1)) * len(keys)
    assert not got.duplicated(["id", "other_id"]).any() and (got["id"] != got["other_id"]).all()
    a, b = (np.array([place[i] for i in got[c]], dtype=int) for c in ("id", "other_id"))
    cosine = (unit[a] * unit[b]).sum(axis=1)
    np.testing.assert_allclose(got["cosine"], cosine, atol=1e-9)
    assert (np.diff(got["cosine"].to_numpy().reshape(-1, want), axis=1) <= 0).all()
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    bar = np.sort(sims, axis=1)[:, -want]
    return float((cosine >= bar[a] - 1e-9).mean())


@pytest.mark.parametrize("equal", [0, 1, 2000])
def test_similar_rows_fill_all_ranks(spark, equal):
    rng = np.random.default_rng(equal)
    x = np.concatenate([np.tile(rng.normal(size=8), (equal, 1)), rng.normal(size=(700, 8)), np.zeros((3, 8))])
    x[equal + 5 : equal + 9] = x[equal]
    keys = rng.permutation(10 * len(x))[: len(x)]
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(keys, x, strict=True)], "key long, vector array<double>")
    got = A.approx_neighbours(df, 3).withColumnsRenamed({"qid": "id", "rid": "other_id"}).toPandas()
    assert hits(got, keys, x, 3) >= 0.9


def test_search_in_a_cell_needs_little_memory():
    rng = np.random.default_rng(5)
    queries = pd.DataFrame({"key": range(6000), "unit": list(rng.normal(size=(6000, 8)))})
    refs = pd.DataFrame({"rkey": range(2000), "runit": list(rng.normal(size=(2000, 8)))})
    tracemalloc.start()
    try:
        got = A._cell_knn(2)(None, queries, refs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    sims = np.stack(queries["unit"]) @ np.stack(refs["runit"]).T
    sims[np.arange(2000), np.arange(2000)] = -np.inf
    assert got["rid"].tolist() == np.argsort(-sims, axis=1)[:, :2].ravel().tolist()
    assert peak < 60 << 20, peak >> 20


@pytest.mark.parametrize("rows", [40, 4_000])
def test_blocks_do_not_change_neighbours(spark, rows):
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(i, v.tolist(), i % 3 > 0) for i, v in enumerate(rng.normal(size=(600, 4)))], "key long, vector array<double>, asked boolean")
    got = A.ivf_cosine_knn(df, 3, probes=1_000, block_rows=rows, asked="asked").toPandas().sort_values(["qid", "rank"])
    x = np.array([r["vector"] for r in df.orderBy("key").collect()])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    sims = x @ x.T
    np.fill_diagonal(sims, -np.inf)
    assert got["rid"].tolist() == np.argsort(-sims, axis=1)[np.arange(600) % 3 > 0, :3].ravel().tolist()


def test_few_rows_have_fewer_neighbours(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0])], "key long, vector array<double>")
    got = A.approx_neighbours(df, 3).orderBy("qid", "rank").collect()
    assert [(r["qid"], r["rid"]) for r in got] == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert A.approx_neighbours(df.filter("key = 1"), 3).collect() == []
    assert A.approx_neighbours(df.limit(0), 3).collect() == []
