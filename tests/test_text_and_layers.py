"""Small cases for text preparation, the network layers and their gradients."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wenfen.functions import text as T
from wenfen.operators import networks as N
from wenfen.operators import prepare as P
from wenfen.operators import scoring as S
from wenfen.operators import vocabulary as V
from wenfen.operators.prepare import TextPrep


def test_tokenize_folds_case_width_and_punctuation():
    assert T.tokenize("Été, 2 FOIS!") == ["été", "2", "fois"]
    assert T.tokenize(None) == []
    assert T.tokenize("!!!") == []
    # full-width digits and letters fold to ASCII; markup letters stay tokens
    assert T.tokenize("<p>２０２６ＡＢ&nbsp;新闻</p>") == ["p", "2026ab", "nbsp", "新闻", "p"]
    assert T.tokenize("﻿a😀b") == ["a", "b"]


def test_segment_is_greedy_longest_match():
    assert T.segment(["新闻分类"], {"新闻", "分类"}, 2) == ["新闻", "分类"]
    assert T.segment(["研究生命起源"], {"研究", "研究生", "生命", "起源"}, 3) == ["研究生", "命", "起源"]
    assert T.segment(["2026年"], set(), 1) == ["2026", "年"]
    assert T.segment(["ab新闻cd"], {"新闻"}, 2) == ["ab", "新闻", "cd"]


def test_clean_word_strips_bom_width_case_and_blanks():
    assert T.clean_word("﻿The") == "the"
    assert T.clean_word(" of \t\r") == "of"
    assert T.clean_word("　ＡＢ") == "ab"
    assert T.clean_word("   ") == ""


def test_stop_lists_clean_and_dedupe(spark):
    raw = spark.createDataFrame(
        [("l", 1, "﻿The"), ("l", 2, ""), ("l", 3, " of "), ("l", 4, "THE"), ("m", 1, "ｏｆ")],
        "list_name string, line_no int, line string",
    )
    from wenfen.sources import wordlists

    rows = sorted(tuple(r) for r in wordlists.load_stop_lists(raw).collect())
    assert rows == [("l", "of"), ("l", "the"), ("m", "of")]
    merged = {r["token"]: r["n_lists"] for r in wordlists.merge_stop_lists(wordlists.load_stop_lists(raw), ["l", "m"]).collect()}
    assert merged == {"of": 2, "the": 1}


def test_remove_stopwords_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(1, ["the", "cat", "the", "cat"])], "id long, tokens array<string>")
    out = df.select(P.remove_stopwords_column("tokens", frozenset({"the"})).alias("t")).first()["t"]
    assert out == ["cat", "cat"]
    prep = TextPrep(spark, None, frozenset({"the"}))
    text = spark.createDataFrame([(1, "The cat, the CAT")], "id long, text string")
    assert text.select(prep.tokens("text").alias("t")).first()["t"] == ["cat", "cat"]


def test_vocabulary_counts_and_encoding(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b", "c", "a"])], "id long, tokens array<string>")
    vocab = {r["token"]: (r["token_id"], r["n"]) for r in V.build_vocabulary(docs, min_count=2).collect()}
    assert vocab == {"b": (2, 2), "a": (3, 2)} or vocab == {"a": (2, 2), "b": (3, 2)}
    assert vocab["a"][0] == 2  # equal counts rank by token
    enc = V.encode_column(spark, "tokens", {"a": 2, "b": 3}, 5)
    row = spark.createDataFrame([(1, ["b", "z", "a"])], "id long, tokens array<string>").select(enc.alias("e")).first()["e"]
    assert list(row["token_ids"]) == [3, 1, 2, 0, 0] and row["length"] == 3


def test_labels_index_in_numeric_order(spark):
    df = spark.createDataFrame([(10,), (2,), (1,)], "label int")
    got = {r["label"]: r["class_index"] for r in V.index_labels(df).collect()}
    assert got == {1: 0, 2: 1, 10: 2}


def test_lstm_single_unit_case():
    # one unit; every gate input is 0.5 x + 0.25 h
    params = {
        "lstm.wx": np.full((1, 4), 0.5),
        "lstm.wh": np.full((1, 4), 0.25),
        "lstm.bias": np.zeros(4),
        "dense.weight": np.ones((1, 1)),
        "dense.bias": np.zeros(1),
    }
    x = np.array([[[1.0], [-1.0]]])
    h1, _ = N.lstm_forward(x, np.array([1]), params)
    h2, _ = N.lstm_forward(x, np.array([2]), params)
    assert h1[0, 0] == pytest.approx(0.174270, abs=1e-6)
    assert h2[0, 0] == pytest.approx(-0.020966, abs=1e-6)


def test_convolution_and_pooling_case():
    params = {"conv2.weight": np.array([[[1.0], [-1.0]]]), "conv2.bias": np.array([0.5])}
    x = np.array([[[1.0], [-2.0], [3.0]]])
    feats = N.textcnn_features(x, np.array([3]), params, widths=(2,))
    assert feats[0, 0] == pytest.approx(3.5)
    # padding beyond the length changes nothing
    xp = np.concatenate([x, np.zeros((1, 5, 1))], axis=1)
    assert N.textcnn_features(xp, np.array([3]), params, widths=(2,))[0, 0] == pytest.approx(3.5)


def test_softmax_and_top_class(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],)], "s array<double>")
    r = df.select(S.softmax_column("s").alias("p"), S.top_class("s").alias("k")).first()
    assert r["p"] == pytest.approx([0.063379, 0.468311, 0.468311], abs=1e-6)
    assert r["k"] == 2


def _numeric_grad(f, params, key, idx, eps=1e-6):
    p1 = {k: v.copy() for k, v in params.items()}
    p2 = {k: v.copy() for k, v in params.items()}
    p1[key][idx] += eps
    p2[key][idx] -= eps
    return (f(p1) - f(p2)) / (2 * eps)


@pytest.mark.parametrize("kind", ["textcnn", "lstm"])
def test_gradients_match_finite_differences(kind):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6, 7, 5))
    lengths = np.array([7, 3, 1, 0, 5, 2])
    for i, n in enumerate(lengths):
        x[i, n:] = 0.0
    y = np.array([0, 1, 2, 1, 0, 2])
    if kind == "textcnn":
        params = N.init_textcnn(5, 3, 3, seed=1)
        params = {k: v + rng.normal(scale=0.1, size=v.shape) for k, v in params.items()}

        def loss(p):
            return N.textcnn_grad(x, lengths, y, p)[0]

        _, grads, _ = N.textcnn_grad(x, lengths, y, params)
    else:
        params = N.init_lstm(5, 4, 3, seed=1)

        def loss(p):
            return N.lstm_grad(x, lengths, y, p)[0]

        _, grads, _ = N.lstm_grad(x, lengths, y, params)
    for key, g in grads.items():
        flat = list(np.ndindex(g.shape))
        for idx in flat[:: max(1, len(flat) // 7)]:
            assert g[idx] == pytest.approx(_numeric_grad(loss, params, key, idx), rel=1e-4, abs=1e-7), (key, idx)


def test_split_keeps_copies_together(spark):
    df = spark.createDataFrame([(1, "same"), (2, "same"), (3, "other")], "id long, text string")
    rows = {r["id"]: r["held_out"] for r in P.split_corpus(df).collect()}
    assert rows[1] == rows[2]
    expected = int(__import__("hashlib").md5(b"same").hexdigest()[:8], 16) % 5 == 0
    assert rows[1] == expected


def test_long_form_numbers_positions(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, [])], "id long, tokens array<string>")
    rows = sorted(tuple(r) for r in P.long_form(df).collect())
    assert rows == [(1, 0, "a"), (1, 1, "b")]
    assert df.select(F.size("tokens")).count() == 2
