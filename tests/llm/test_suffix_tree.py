"""Text likelihoods against a plain suffix tree over nested dictionaries. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wenfen.llm import suffix_tree

SCHEMA = "doc_id long, text string, score string, key string, learn string"
ODD = [None, "", " \n\t ", "word", "A b", "same " * 3000, "é ü ß", "x" * 5000, "never seen before"]


def corpus(n: int) -> list:
    """Texts in which some words announce the next one."""
    rng = random.Random(n)
    words = [f"w{int(1.06 ** rng.uniform(0, 90))}" for _ in range(400)]
    texts = []
    for _ in range(n):
        text = ["w1", "w2"]
        while len(text) < rng.randint(3, 80):
            known = rng.random() < 0.6
            text.append(f"after-{text[-2]}-{text[-1]}"[:12] if known else rng.choice(words))
        texts.append(" ".join(text).replace("w1", rng.choice(["w1", "W1"])))
    return ODD + texts + texts[:5]


def plain_scores(texts: list, learn: list, symbols: set | None) -> list:
    """(n_tokens, n_known, base, score) of every text, by definition."""
    tokens = [["".join(c.lower() if c.isascii() else c for c in t or "")] for t in texts]
    tokens = [[*t[0].split(), None] for t in tokens]
    counts = Counter(w for t, yes in zip(tokens, learn, strict=True) if yes for w in t)
    room = sum(counts.values()) + 0.5 * (len(counts) + 1)
    base = {w: (counts[w] + 0.5) / room for t in tokens for w in t}
    symbol = {w: w if symbols is None or w is None or w in symbols else 0 for w in base}
    root = {s: base[s] for s in set(symbol.values()) - {0}}
    root[0] = 1 - sum(root.values())
    after: dict = defaultdict(Counter)
    events = []
    for t, yes in zip(tokens, learn, strict=True):
        events.append([])
        last, second = None, None
        for w in t:
            s = symbol[w]
            events[-1].append((last, second, s))
            if yes:
                after[last,][s] += 1
                after[last, second][s] += 1
            second, last = (last if last is not None else None), s

    states: dict = {}

    def chance(context: tuple, s) -> float:
        shorter = root[s] if len(context) == 1 else chance(context[:1], s)
        own = after.get(context)
        if not own or not states.get(context, True):
            return shorter
        return (own[s] + len(own) * shorter) / (own.total() + len(own))

    for length in (1, 2):
        for context in [c for c in after if len(c) == length]:
            own, gain = after[context], 0.0
            for s, n in own.items():
                shorter = root[s] if length == 1 else chance(context[:1], s)
                others, kinds = own.total() - 1, len(own) - (n == 1)
                gain += n * math.log((n - 1 + kinds * shorter) / (others + kinds) / shorter) if others else 0
            states[context] = gain > 0
    out = []
    for t, e in zip(tokens, events, strict=True):
        sum_base = sum(math.log10(base[w]) for w in t)
        out.append((len(t), sum(counts[w] > 0 for w in t), sum_base, sum_base + sum(math.log10(chance((a, b), s) / root[s]) for a, b, s in e)))
    assert any(states.values()) and not all(states.values())
    return out


@pytest.mark.parametrize("bucket, most", [(1 << 20, None), (150, None), (150, 12)])
def test_scores_equal_a_plain_tree(spark, monkeypatch, bucket, most):
    monkeypatch.setattr(suffix_tree, "BUCKET_TOKENS", bucket)
    texts = corpus(150)
    df = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    learn = [i % 4 != 1 for i in range(len(texts))]
    symbols = None
    if most:
        monkeypatch.setattr(suffix_tree, "SYMBOLS", most)
        heat = Counter(w for t in texts for w in "".join(c.lower() if c.isascii() else c for c in t or "").split())
        grades = Counter(math.floor(math.log2(n) * 16) for n in heat.values())
        fit = [g for g in grades if sum(n for h, n in grades.items() if h >= g) <= most]
        symbols = {w for w, n in heat.items() if math.floor(math.log2(n) * 16) >= min(fit)}
    got = {r["doc_id"]: r for r in suffix_tree.score_texts(df, F.col("doc_id") % 4 != 1).collect()}
    want = plain_scores(texts, learn, symbols)
    assert len(got) == len(texts)
    for i, (n, known, base, score) in enumerate(want):
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (n, known), texts[i]
        assert got[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert got[i]["score"] == pytest.approx(score, rel=1e-5, abs=1e-4), texts[i]


def test_repeated_and_missing_ids_are_scored_each(spark):
    rows = [(1, "a b a b", "", "", ""), (1, "a b a b", "", "", ""), (1, "b c", "", "", ""), (None, "a b", "", "", ""), (None, None, "", "", "")]
    got = suffix_tree.score_texts(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert sorted(r["n_tokens"] for r in got) == [1, 3, 3, 5, 5]
    assert len({r["score"] for r in got if r["n_tokens"] == 5}) == 1


def test_empty_tables_and_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b", "", "", "")], SCHEMA)
    assert suffix_tree.score_texts(df.limit(0), F.lit(True)).collect() == []
    row = suffix_tree.score_texts(df, F.lit(False)).first()
    assert (row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (0, 0, 0.0, 0.0)
