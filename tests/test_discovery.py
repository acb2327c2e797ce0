"""New words against counts over all strings, written as plain loops."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pytest
import regex

from wenfen.operators.discovery import han_runs, new_words, string_counts
from wenfen.plans.context import Corpus
from wenfen.plans.preparation import discover_new_words
from wenfen.sources.wordlists import clean_dictionary


def brute_force(texts, dictionary, min_count, min_cohesion, min_freedom):
    n, docs, before, after = Counter(), Counter(), {}, {}
    for text in texts:
        seen = set()
        for run in regex.findall(r"\p{Script=Han}+", unicodedata.normalize("NFKC", text or "")):
            for i in range(len(run)):
                for k in range(1, min(4, len(run) - i) + 1):
                    s = run[i : i + k]
                    n[s] += 1
                    seen.add(s)
                    before.setdefault(s, Counter())[run[i - 1] if i else ""] += 1
                    after.setdefault(s, Counter())[run[i + k] if i + k < len(run) else ""] += 1
        docs.update(seen)
    size = sum(c for s, c in n.items() if len(s) == 1)

    def entropy(counts):
        return -sum(c / counts.total() * math.log(c / counts.total()) for c in counts.values())

    out = {}
    for s, c in n.items():
        if len(s) > 1 and c >= min_count and s not in dictionary:
            firm = min(c * size / (n[s[:i]] * n[s[i:]]) for i in range(1, len(s)))
            free = min(entropy(before[s]), entropy(after[s]))
            if firm >= min_cohesion and free >= min_freedom:
                out[s] = (c, docs[s], firm, free)
    return out


def check(got, want):
    got = {r["word"]: (r["n"], r["docs"], r["cohesion"], r["freedom"]) for r in got.collect()}
    assert got.keys() == want.keys()
    for word, row in want.items():
        assert got[word] == pytest.approx(row)


@pytest.mark.parametrize("table", ["odd", "sf0001"])
def test_new_words_equal_brute_force(spark, request, table):
    folder = request.getfixturevalue(table)
    c = Corpus(spark, folder)
    texts = [r["text"] for r in c.train.select("text").collect()]
    known = {r["word"] for r in clean_dictionary(c.tables.seg_dict).collect()}
    check(discover_new_words(spark, folder), brute_force(texts, known, 20, 30, 1))
    few = set(sorted(known)[::2])
    some = spark.createDataFrame([(w,) for w in few], "word string")
    want = brute_force(texts, few, 8, 5, 0.5)
    assert want
    check(new_words(c.train.select("text"), some, 8, 4, 5.0, 0.5), want)


def test_texts_without_han_give_no_words(spark):
    words = spark.createDataFrame([], "word string")
    for texts in ([], [(None,), ("",), ("abc 123",)]):
        assert new_words(spark.createDataFrame(texts, "text string"), words, 1).collect() == []


def test_long_strings_are_counted_only_if_their_parts_are_frequent(spark):
    # made up for the test: one common string, each time before three characters of its own
    texts = [("甲乙丙" + "".join(chr(0x5000 + 3 * i + k) for k in range(3)),) for i in range(30)]
    counts = string_counts(han_runs(spark.createDataFrame(texts, "text string")), 4, 20).collect()
    assert {r["word"]: (r["n"], r["docs"]) for r in counts if len(r["word"]) > 1} == dict.fromkeys(["甲乙", "乙丙", "甲乙丙"], (30, 30))
    assert sum(r["n"] for r in counts if len(r["word"]) == 1) == 180
