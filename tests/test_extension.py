"""Vectors of new words against plain loops over all occurrences."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from wenfen.plans.context import Corpus
from wenfen.plans.extension import extend_vectors, extend_word_vectors


def test_new_vectors_equal_plain_loops(spark, odd):
    c = Corpus(spark, odd)
    saved = {r["token"]: r for r in c.word_vectors().collect()}
    docs = [r["tokens"] for d in (c.train, c.test) for r in d.select(c.serving_prep.tokens("text").alias("tokens")).collect()]
    n, near, total = Counter(), Counter(), {}
    for tokens in docs:
        vectors = [np.array(saved[t]["vector"]) if t in saved else None for t in tokens]
        for i, t in enumerate(tokens):
            n[t] += 1
            for v in vectors[max(0, i - 5) : i] + vectors[i + 1 : i + 6]:
                if v is not None:
                    near[t] += 1
                    total[t] = total.get(t, 0) + v
    known = [t for t in saved if near[t]]
    fit = np.linalg.lstsq(np.array([total[t] / near[t] for t in known]), np.array([saved[t]["vector"] for t in known]), rcond=None)[0]
    new = sorted((t for t in near if t not in saved and n[t] >= 5), key=lambda t: (-n[t], t))
    got = {r["token"]: r for r in extend_word_vectors(spark, odd).collect()}
    assert new and len(got) == len(saved) + len(new)
    assert all(got[t]["vector"] == r["vector"] and got[t]["token_id"] == r["token_id"] and not got[t]["added"] for t, r in saved.items())
    first = max(r["token_id"] for r in saved.values()) + 1
    assert [got[t]["token_id"] for t in new] == list(range(first, first + len(new)))
    for t in new:
        assert got[t]["added"] and got[t]["vector"] == pytest.approx((total[t] / near[t] @ fit).tolist(), abs=1e-9)


def test_no_articles_leave_the_saved_vectors(spark, odd):
    saved = Corpus(spark, odd).word_vectors()
    none = spark.createDataFrame([([],), (["only"],)], "tokens array<string>")
    assert extend_vectors(saved, none).filter("added").count() == 0
    assert extend_vectors(saved, none.limit(0)).count() == saved.count()
