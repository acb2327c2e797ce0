"""Contribution of single words against scoring every changed article anew."""

from __future__ import annotations

import numpy as np

from wenfen.operators import networks as N
from wenfen.plans import scoring
from wenfen.plans.scoring import Serving


def test_every_word_equals_full_rescoring(spark, sf0001):
    got = scoring.explain_labels(spark, sf0001).toPandas().sort_values(["id", "pos"])
    embedded = scoring.embed_sequences(spark, sf0001).toPandas().sort_values(["id", "pos"])
    assert got[["id", "pos"]].to_numpy().tolist() == embedded[["id", "pos"]].to_numpy().tolist()
    labels = {r["id"]: r["label"] for r in scoring.demo_classify(spark, sf0001).collect()}
    params = Serving(spark, sf0001).scorer("textcnn").params
    vectors = np.stack(embedded["vector"].to_numpy())
    unknown = ~vectors.any(axis=1)
    assert (got["logit"] == got["logit_without"])[unknown].all()
    at = 0
    for doc, rows in got.groupby("id", sort=True):
        n = len(rows)
        x = np.zeros((n + 1, 32, vectors.shape[1]))
        x[:, :n] = vectors[at : at + n]
        x[np.arange(n), np.arange(n)] = 0.0
        logits = N.textcnn_logits(x, np.full(n + 1, n), params)[:, labels[doc] - 1]
        assert (rows["label"] == labels[doc]).all()
        np.testing.assert_allclose(rows["logit"], logits[-1], atol=1e-9)
        np.testing.assert_allclose(rows["logit_without"], logits[:-1], atol=1e-9)
        at += n


def test_short_and_empty_articles(spark):
    rng = np.random.default_rng(2)
    params = N.init_textcnn(4, 3, 5, seed=1)
    x = rng.normal(size=(4, 3, 4))
    lengths = np.array([0, 1, 2, 3])
    for i, n in enumerate(lengths):
        x[i, n:] = 0.0
    top = np.array([0, 1, 2, 3])
    logit, without = N.textcnn_logits_without(x, lengths, params, top)
    for i in range(4):
        for p in range(3):
            y = x.copy()
            y[i, p] = 0.0
            assert np.isclose(without[i, p], N.textcnn_logits(y, lengths, params)[i, top[i]])
    assert np.allclose(logit, N.textcnn_logits(x, lengths, params)[np.arange(4), top])
