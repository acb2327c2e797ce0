"""Articles for annotators come in order of doubt; length estimates keep to their ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

from wenfen.plans import approximate, scoring
from wenfen.plans.context import Corpus
from wenfen.plans.labels import current_labels


def test_queue_holds_the_least_sure_unlabelled_articles(spark, sf0001):
    c = Corpus(spark, sf0001)
    labelled = {r["id"] for r in current_labels(c).filter("label is not null").collect()}
    margins = {r["id"]: r["margin"] for r in scoring.prediction_confidence(spark, sf0001).collect()}
    feeds = {r["id"]: r["feed"] for r in c.test.collect()}
    want = sorted((m, i) for i, m in margins.items() if i not in labelled)[:100]
    got = sorted(scoring.low_confidence_queue(spark, sf0001).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r["id"], r["feed"]) for r in got] == [(k + 1, i, feeds[i]) for k, (_, i) in enumerate(want)]


def test_length_quantiles_lie_near_their_ranks(spark, odd):
    lengths = defaultdict(list)
    for r in Corpus(spark, odd).train.collect():
        lengths[r["feed"]].append(len(r["text"]))
    got = {r["feed"]: r for r in approximate.approx_length_quantiles(spark, odd).collect()}
    assert {f: r["n"] for f, r in got.items()} == {f: len(x) for f, x in lengths.items()}
    for feed, own in lengths.items():
        own.sort()
        for share, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value, slack = got[feed][name], 0.01 * len(own) + 1
            assert value in own
            assert bisect_left(own, value) + 1 <= share * len(own) + slack
            assert bisect_right(own, value) >= share * len(own) - slack
