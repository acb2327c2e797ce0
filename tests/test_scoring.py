"""Saved-model scoring against plain-loop implementations of the two networks."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from wenfen.functions import text as T
from wenfen.plans import scoring
from wenfen.plans.context import Corpus


def _saved(folder):
    con = duckdb.connect()
    params = {}
    for model, tensor, shape, vals in con.execute(
        f"SELECT model, tensor, shape, vals FROM '{folder}/model_params.parquet'"
    ).fetchall():
        params.setdefault(model, {})[tensor] = np.asarray(vals).reshape(shape)
    vectors = {t: np.asarray(v) for t, v in con.execute(f"SELECT token, vector FROM '{folder}/word_vectors.parquet'").fetchall()}
    return params, vectors


def _cnn_loop(x, p):
    feats = []
    n = len(x)
    dim = 8
    for w in (2, 3, 4):
        wt, b = p[f"conv{w}.weight"], p[f"conv{w}.bias"]
        for f in range(wt.shape[0]):
            best = -math.inf
            for pos in range(0, max(n, w) - w + 1):
                s = 0.0
                for o in range(w):
                    row = x[pos + o] if pos + o < n else np.zeros(dim)
                    s += float(np.dot(wt[f, o], row))
                best = max(best, s)
            feats.append(max(0.0, b[f] + best))
    return [sum(feats[j] * p["dense.weight"][j, k] for j in range(12)) + p["dense.bias"][k] for k in range(10)]


def _lstm_loop(x, p):
    h, c = np.zeros(4), np.zeros(4)

    def sig(v):
        return 1 / (1 + np.exp(-v))

    for t in range(len(x)):
        z = x[t] @ p["lstm.wx"] + h @ p["lstm.wh"] + p["lstm.bias"]
        i, f, g, o = z[0:4], z[4:8], z[8:12], z[12:16]
        c = sig(f) * c + sig(i) * np.tanh(g)
        h = sig(o) * np.tanh(c)
    return list(h @ p["dense.weight"] + p["dense.bias"])


@pytest.fixture(scope="module")
def expected(spark, sf0001):
    c = Corpus(spark, sf0001)
    params, vectors = _saved(sf0001)
    words, stop = c.dictionary, c.serving_stopwords
    max_word = max(len(w) for w in words)
    out = {}
    for r in c.test.select("id", "text").collect():
        toks = T.prepare(r["text"], words, max_word, stop)[:32]
        x = [vectors.get(t, np.zeros(8)) for t in toks]
        out[r["id"]] = (_cnn_loop(x, params["textcnn"]), _lstm_loop(x, params["lstm"]))
    return out


def _logits(df):
    got = {}
    for r in df.collect():
        got.setdefault(r["id"], {})[r["class"]] = r["logit"]
    return {k: [v[c] for c in range(1, 11)] for k, v in got.items()}


def test_textcnn_logits_match_loops(spark, sf0001, expected):
    got = _logits(scoring.predict_textcnn(spark, sf0001))
    assert set(got) == set(expected)
    for k, v in got.items():
        assert v == pytest.approx(expected[k][0], abs=1e-9)


def test_lstm_logits_match_loops(spark, sf0001, expected):
    got = _logits(scoring.predict_lstm(spark, sf0001))
    assert set(got) == set(expected)
    for k, v in got.items():
        assert v == pytest.approx(expected[k][1], abs=1e-9)


def test_fused_and_stored_paths_agree(spark, sf0001, expected):
    demo = {r["id"]: r["label"] for r in scoring.demo_classify(spark, sf0001).collect()}
    decoded = {r["id"]: r["label"] for r in scoring.decode_labels(spark, sf0001).collect()}
    stored = {r["id"]: r["label"] for r in scoring.classifier_roundtrip(spark, sf0001).collect()}
    want = {k: int(np.argmax(v[0])) + 1 for k, v in expected.items()}
    assert demo == decoded == stored == want


def test_dense_scores_and_confidence(spark, sf0001, expected):
    probs = {r["id"]: r["probs"] for r in scoring.dense_scores(spark, sf0001).collect()}
    conf = {r["id"]: r for r in scoring.prediction_confidence(spark, sf0001).collect()}
    for k, v in expected.items():
        s = np.asarray(v[0])
        p = np.exp(s - s.max()) / np.exp(s - s.max()).sum()
        assert probs[k] == pytest.approx(list(p), abs=1e-9)
        top = np.sort(p)[::-1]
        assert conf[k]["confidence"] == pytest.approx(top[0])
        assert conf[k]["margin"] == pytest.approx(top[0] - top[1])
        assert conf[k]["entropy"] == pytest.approx(float(-(p * np.log(p)).sum()))


def test_ensemble_averages_probabilities(spark, sf0001, expected):
    got = {r["id"]: (r["label"], r["prob"]) for r in scoring.ensemble_predict(spark, sf0001).collect()}
    for k, (cnn, lstm) in expected.items():
        pa = np.exp(np.asarray(cnn) - max(cnn))
        pa /= pa.sum()
        pb = np.exp(np.asarray(lstm) - max(lstm))
        pb /= pb.sum()
        p = (pa + pb) / 2
        assert got[k][0] == int(np.argmax(p)) + 1
        assert got[k][1] == pytest.approx(p.max())


def test_features_are_nonnegative_and_one_row_per_id(spark, sf001):
    f = scoring.textcnn_features(spark, sf001)
    assert f.count() == f.select("id").distinct().count()
    assert f.filter(F.exists("features", lambda v: v < 0)).count() == 0
    assert f.filter(F.size("features") != 12).count() == 0


def test_model_loss_reports_both_models(spark, sf0001):
    rows = {r["model"]: r for r in scoring.model_loss(spark, sf0001).collect()}
    assert set(rows) == {"textcnn", "lstm"}
    n = Corpus(spark, sf0001).train.count()
    for r in rows.values():
        assert r["n"] == n and r["loss"] > 0 and 0 <= r["accuracy"] <= 1
