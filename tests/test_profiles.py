"""Corpus profiles equal plain counts over every prepared article."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from wenfen.functions import text as T
from wenfen.plans import preparation, profiling
from wenfen.plans.context import Corpus
from wenfen.sources.wordlists import TRAINING_LISTS


@pytest.fixture(scope="module")
def plain(spark, odd):
    """(segmented and kept tokens of each training article, kept tokens of each test article, dictionary, stop lists)."""
    c = Corpus(spark, odd)
    words, longest = c.dictionary, max(map(len, c.dictionary))
    lists = defaultdict(set)
    for r in c.stop_lists.collect():
        lists[r["list_name"]].add(r["token"])
    stop = set().union(*(lists[n] for n in TRAINING_LISTS))
    train = [(r, T.prepare(r["text"], words, longest)) for r in c.train.collect()]
    test = [(r, T.prepare(r["text"], words, longest, stop)) for r in c.test.collect()]
    return [(r, t, [x for x in t if x not in stop]) for r, t in train], test, words, lists


def rows(frame, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in frame.collect()}


def test_document_frequency_and_weights(spark, odd, plain):
    docs = {r["id"]: Counter(kept) for r, _, kept in plain[0]}
    df, cf = Counter(t for d in docs.values() for t in d), sum(docs.values(), Counter())
    idf = {t: math.log((1 + len(docs)) / (1 + n)) + 1 for t, n in df.items()}
    got = rows(preparation.document_frequency(spark, odd), "token")
    assert {t: (r["df"], r["cf"]) for t, r in got.items()} == {t: (df[t], cf[t]) for t in df}
    assert {t: r["idf"] for t, r in got.items()} == pytest.approx(idf)

    ids = {r["token"]: r["token_id"] for r in preparation.build_vocabulary(spark, odd).collect()}
    want = {}
    for i, d in docs.items():
        weights = {ids[t]: n * idf[t] for t, n in d.items() if t in ids}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        want |= {(i, t): w / norm for t, w in weights.items()}
    found = preparation.tfidf_vectors(spark, odd).collect()
    assert len(found) == len(want) > 0
    assert {(r["id"], r["token_id"]): r["weight"] for r in found} == pytest.approx(want)


def test_lengths(spark, odd, plain):
    lows = [0, 1, 8, 16, 32, 64, 128, 256, 512]
    want = {lo: [0, 0, 0] for lo in lows}
    for _, _, kept in plain[0]:
        lo = max(x for x in lows if x <= len(kept))
        want[lo] = [a + b for a, b in zip(want[lo], (1, len(kept), max(0, len(kept) - 32)), strict=True)]
    got = rows(profiling.length_distribution(spark, odd), "lo")
    assert {lo: [r["docs"], r["tokens"], r["truncated"]] for lo, r in got.items()} == want


def test_stop_lists_against_the_corpus_and_each_other(spark, odd, plain):
    train, _, _, lists = plain
    counts = Counter(t for _, tokens, _ in train for t in tokens)
    sets = {**lists, "union": set().union(*(lists[n] for n in TRAINING_LISTS))}
    got = rows(profiling.stopword_coverage(spark, odd), "list_name")
    assert {n: (r["words"], r["removed"]) for n, r in got.items()} == {n: (len(s), sum(counts[t] for t in s)) for n, s in sets.items()}
    assert all(r["share"] == pytest.approx(r["removed"] / counts.total()) for r in got.values())
    pairs = rows(profiling.stop_list_overlap(spark, odd), "list_a_name", "list_b_name")
    assert set(pairs) == {(a, b) for a in lists for b in lists if a < b}
    for (a, b), r in pairs.items():
        assert r["shared"] == len(lists[a] & lists[b])
        assert r["jaccard"] == pytest.approx(len(lists[a] & lists[b]) / len(lists[a] | lists[b]))


def test_unknown_tokens_by_feed(spark, odd, plain):
    known = {r["token"] for r in preparation.build_vocabulary(spark, odd).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for r, kept in plain[1]:
        want[r["feed"]] = [a + b for a, b in zip(want[r["feed"]], (1, len(kept), sum(t not in known for t in kept)), strict=True)]
    got = rows(profiling.oov_rate_by_feed(spark, odd), "feed")
    assert {f: [r["docs"], r["tokens"], r["unknown"]] for f, r in got.items()} == want
    assert all(r["rate"] == (pytest.approx(r["unknown"] / r["tokens"]) if r["tokens"] else None) for r in got.values())


def test_vocabulary_drift(spark, odd, plain):
    train, test = Counter(t for _, _, k in plain[0] for t in k), Counter(t for _, k in plain[1] for t in k)
    size = len(train | test)
    lift = {
        t: math.log((test[t] + 1) / (test.total() + size)) - math.log((train[t] + 1) / (train.total() + size))
        for t in train | test
        if train[t] + test[t] >= 20
    }
    got = rows(profiling.vocabulary_drift(spark, odd), "token")
    assert len(got) == min(200, len(lift))
    assert {t: r["lift"] for t, r in got.items()} == pytest.approx({t: lift[t] for t in got})
    assert min((abs(lift[t]) for t in got), default=0) >= max((abs(v) for t, v in lift.items() if t not in got), default=0) - 1e-9


def test_terms_of_each_topic(spark, odd, plain):
    train = plain[0]
    df = Counter(t for _, _, kept in train for t in set(kept))
    tf = defaultdict(Counter)
    for r, _, kept in train:
        tf[r["label"]].update(t for t in kept if len(t) > 1)
    got = rows(profiling.top_terms_by_class(spark, odd), "label", "rank")
    assert len(got) == sum(min(20, len(c)) for c in tf.values())
    for label, counts in tf.items():
        best = sorted((n * math.log(len(train) / df[t]) for t, n in counts.items()), reverse=True)[:20]
        assert [got[label, i + 1]["score"] for i in range(len(best))] == pytest.approx(best)


def test_what_the_dictionary_lacks(spark, odd, plain):
    train, _, words, _ = plain
    n, docs, by_feed = Counter(), Counter(), defaultdict(lambda: [0, 0])
    for r, tokens, _ in train:
        single = [t for t in tokens if len(t) == 1 and T.HAN_CHAR_PATTERN.search(t) and t not in words]
        n.update(single)
        docs.update(set(single))
        own = by_feed[r["feed"]]
        for t in tokens:
            han = len(T.HAN_CHAR_PATTERN.findall(t))
            own[0], own[1] = own[0] + han, own[1] + han * (t in words)
    got = profiling.unknown_han_chars(spark, odd).collect()
    want = sorted(n, key=lambda t: (-n[t], t))[:500]
    assert sorted((r["token"], r["n"], r["docs"]) for r in got) == sorted((t, n[t], docs[t]) for t in want)
    covered = rows(profiling.dictionary_coverage(spark, odd), "feed")
    assert {f: [r["han_chars"], r["covered"]] for f, r in covered.items()} == by_feed
