"""Calibration bins of the saved TextCNN recomputed in pandas from its logits and the gold labels."""

from __future__ import annotations

import numpy as np

from wenfen.plans import labels, scoring


def test_calibration_matches_pandas(spark, sf001):
    logits = scoring.predict_textcnn(spark, sf001).toPandas().pivot(index="id", columns="class", values="logit")
    x = logits.to_numpy()
    p = np.exp(x - x.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    pred = logits.columns.to_numpy()[x.argmax(axis=1)]
    gold = labels.apply_label_updates(spark, sf001).toPandas().set_index("id")["label"]
    have = logits.index.isin(gold.index)
    conf, correct = p.max(axis=1)[have], (pred[have] == gold.loc[logits.index[have]].to_numpy())
    bins = np.minimum(np.floor(conf * 10), 9).astype(int)
    got = scoring.confidence_calibration(spark, sf001).toPandas().set_index("bin").sort_index()
    assert list(got.index) == sorted(set(bins))
    ece = 0.0
    for b, row in got.iterrows():
        m = bins == b
        assert row["n"] == m.sum()
        assert abs(row["confidence"] - conf[m].mean()) < 1e-12
        assert abs(row["accuracy"] - correct[m].mean()) < 1e-12
        ece += m.sum() * abs(correct[m].mean() - conf[m].mean())
    assert np.allclose(got["ece"], ece / have.sum())
