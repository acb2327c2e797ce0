"""The preparation chain against an independent pure-Python implementation on the odd tables."""

from __future__ import annotations

import hashlib
import unicodedata

import numpy as np
import pandas as pd
import pytest
import regex

from wenfen.plans import preparation as PR

WS = "".join(chr(c) for c in [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                              0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
TOKEN = regex.compile(r"[\p{L}\p{N}]+")
HAN = regex.compile(r"(\p{Script=Han}+)")


def clean(word: str) -> str:
    return unicodedata.normalize("NFKC", word.replace("﻿", "")).lower().strip(WS)


@pytest.fixture(scope="module")
def expected(spark, odd):
    train = PR.ingest_train_corpus(spark, odd).toPandas()
    lists = pd.read_parquet(f"{odd}/stop_lists.parquet")
    lists["token"] = lists["line"].map(clean)
    stop = set(lists[lists["list_name"].isin(["list_a", "list_b", "list_c", "list_d"]) & (lists["token"] != "")]["token"])
    seg = pd.read_parquet(f"{odd}/seg_dict.parquet")
    words = {w for w in seg["word"].dropna().map(clean) if w}
    longest = max(map(len, words))

    def segment_run(run):
        out, i = [], 0
        while i < len(run):
            size = next(n for n in range(min(longest, len(run) - i), 0, -1) if n == 1 or run[i : i + n] in words)
            out.append(run[i : i + size])
            i += size
        return out

    segmented, kept = [], []
    for doc, text in zip(train["id"], train["text"]):
        pieces = []
        for tok in TOKEN.findall(unicodedata.normalize("NFKC", text).lower()):
            for part in HAN.split(tok):
                if part:
                    pieces += segment_run(part) if HAN.fullmatch(part) else [part]
        segmented += [(doc, p, t) for p, t in enumerate(pieces)]
        kept += [(doc, p, t) for p, t in enumerate(t for t in pieces if t not in stop)]
    return train, segmented, kept


def rows(df):
    return sorted(map(tuple, df[["id", "pos", "token"]].values.tolist()))


def test_segment_text(spark, odd, expected):
    assert rows(PR.segment_text(spark, odd).toPandas()) == sorted(expected[1])


def test_remove_stopwords(spark, odd, expected):
    assert rows(PR.remove_stopwords(spark, odd).toPandas()) == sorted(expected[2])


def test_vocabulary_and_encoding(spark, odd, expected):
    train, _, kept = expected
    kept = pd.DataFrame(kept, columns=["id", "pos", "token"])
    held = {i: int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 5 == 0 for i, t in zip(train["id"], train["text"])}
    counts = kept[~kept["id"].map(held)]["token"].value_counts().rename_axis("token").reset_index(name="n")
    counts = counts[counts["n"] >= 5].sort_values(["n", "token"], ascending=[False, True])
    counts["token_id"] = np.arange(len(counts)) + 2
    vocab = PR.build_vocabulary(spark, odd).toPandas()
    assert set(map(tuple, vocab[["token", "token_id", "n"]].values.tolist())) == set(
        map(tuple, counts[["token", "token_id", "n"]].values.tolist())
    )
    ids = dict(zip(counts["token"], counts["token_id"]))
    want = {i: [] for i in train["id"]}
    for doc, grp in kept.groupby("id"):
        want[doc] = [ids.get(t, 1) for t in grp.sort_values("pos")["token"][:32]]
    got = PR.encode_sequences(spark, odd).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert list(r.token_ids) == want[r.id] + [0] * (32 - len(want[r.id]))
        assert r.length == len(want[r.id])
