"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, licence lines and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wenfen.llm import decontaminate, language, licences, main_text, mixing, near_dedup, quality_model, quality_rules, repeats, token_files
from wenfen.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string, source string, lang string, component_id string, size string"
ODD = [None, "", " \n\t ", "word", "a b", "same same same", "é ü ß", "x" * 5000]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 7))) for _ in range(n))


def table(spark, texts, first: int = 0):
    """Documents with columns whose names clash with the operators' results."""
    return spark.createDataFrame([(first + i, t, f"s{i % 3}" if i % 5 else None, None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def shingles(text: str | None, k: int) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def edited(rng: random.Random, text: str, n: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n):
        words[i] = prose(rng, 1) + "q"
    return " ".join(words)


@pytest.mark.parametrize(("block", "signatures"), [(near_dedup.BLOCK_SHINGLES, near_dedup.BLOCK_SIGNATURES), (500, 20)])
def test_near_duplicate_classes_equal_brute_force(spark, monkeypatch, block, signatures):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", signatures)
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(8)]
    texts = ODD + base + [edited(rng, rng.choice(base), rng.randint(0, 6)) for _ in range(80)] + [base[0], "A b", None]
    sets = [shingles(t, 3) for t in texts]
    part = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == part
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_texts_of_half_similar_pages_stay_where_they_are(spark, monkeypatch):
    rng = random.Random(8)
    frame = prose(rng, 200)
    pages = [f"{frame} {prose(rng, 100)}" for _ in range(150)]  # two pages share half of their shingles
    texts = [*pages, edited(rng, pages[0], 2)]
    moved, place = [], near_dedup.in_blocks

    def counted(members, weight, limit):
        moved.append({r["node"] for r in members.select("node").collect()})
        return place(members, weight, limit)

    monkeypatch.setattr(near_dedup, "in_blocks", counted)
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: i % 150 for i in range(151)}
    signatures, whole_texts = moved
    assert len(signatures) > 100
    assert whole_texts == {0, 150}


def test_one_of_each_class_stays(spark):
    text = prose(random.Random(1), 50)
    docs = table(spark, [text, text, None, None, "other words entirely here now"]).unionByName(table(spark, [text]))
    kept = near_dedup.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]


def test_benchmark_items_are_found_with_small_changes(spark):
    rng = random.Random(2)
    items = [prose(rng, n) for n in (5, 9, 14, 40, 60, 300)]
    clean = [prose(rng, 200) for _ in range(30)]
    texts, want = list(clean), set()
    for i, item in enumerate(items):
        for shift in range(5):
            want.add((len(texts), i))
            texts.append(f"{prose(rng, 11 + shift)} {item.upper()} {prose(rng, 20)}")
    for i in (4, 5):
        want.add((len(texts), i))
        texts.append(f"{prose(rng, 7)} {edited(rng, items[i], 1)} {prose(rng, 9)}")
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = decontaminate.contaminated(table(spark, texts + ODD), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    left = decontaminate.without_items(table(spark, texts + ODD), bench)
    assert {r["doc_id"] for r in left.collect()} == set(range(len(texts) + len(ODD))) - {d for d, _ in want}


def test_long_benchmark_items_are_found_with_a_changed_passage(spark):
    rng = random.Random(10)
    items, texts = [prose(rng, n) for n in (100, 180) for _ in range(20)], []
    for item in items:
        words = item.split(" ")
        n = 6 if len(words) == 100 else 13
        at = len(words) // 2 - n // 2
        texts.append(" ".join([prose(rng, 31), *words[:at], *(w + "q" for w in prose(rng, n).split(" ")), *words[at + n :], prose(rng, 20)]))
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontaminate.contaminated(table(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(len(items))}


@pytest.mark.parametrize("most", [decontaminate.PART_ITEMS, 1])
def test_benchmark_items_under_several_ids_are_found(spark, monkeypatch, most):
    monkeypatch.setattr(decontaminate, "PART_ITEMS", most)
    rng = random.Random(9)
    item = prose(rng, 100)
    words = item.split(" ")
    text = " ".join([prose(rng, 30), *words[:50], "changed", *words[51:], prose(rng, 30)])
    bench = spark.createDataFrame([(i, item) for i in range(4)], "item_id long, text string")
    found = decontaminate.contaminated(table(spark, [text]), bench).collect()
    assert {r["item_id"]: round(r["similarity"], 6) for r in found} == dict.fromkeys(range(4), round(91 / 101, 6))


def test_rule_statistics_equal_plain_counts(spark):
    rng = random.Random(3)
    line = prose(rng, 7)
    texts = ODD + [f"{line}\n{line}\n{prose(rng, 30)}", "a b c d e f a b c d e", "x " * 40, "# $ buy | now! now!\n\n \n", prose(rng, 2000)]
    got = {r["doc_id"]: r for r in quality_rules.text_statistics(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        words, lines = (t or "").split(), [x for x in (t or "").split("\n") if x.strip()]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        want = (len(words), sum(map(len, words)), sum((t or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, i


def test_learned_quality_holds_on_documents_left_out(spark, sf001):
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scored = [r for r in quality_model.document_quality(spark, sf001).collect() if r["held_out"] and r["doc_id"] in quality]
    assert np.mean([r["predicted"] == quality[r["doc_id"]] for r in scored]) > 0.95
    ruled = [r for r in quality_rules.document_rules(spark, sf001).collect() if r["doc_id"] in quality and not r["base_failed"]]
    assert np.mean([r["kept"] == bool(quality[r["doc_id"]]) for r in ruled]) > 0.95


def test_language_holds_on_documents_left_out(spark, sf001):
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in language.document_languages(spark, sf001).collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == lang[r["doc_id"]] for r in found]) > 0.9
    odd = language.identify(table(spark, [None, "", "12 + 3", "word"]), {"en": b"some words", "de": b"ein wort"}).collect()
    assert [r["lang_pred"] == "und" for r in sorted(odd, key=lambda r: r["doc_id"])] == [True, True, True, False]


def test_token_files_are_filled_in_bounded_memory():
    class OneTokenAByte:
        def encode(self, texts):
            return [np.full(len(t), 7, np.uint32) for t in texts.to_pylist()]

    batch = pa.RecordBatch.from_pydict({"doc_id": range(3500), "text": ["x" * 999] * 3500})
    tracemalloc.start()
    try:
        sizes = []
        for ids, counts, tokens in token_files.filled_shards(iter([batch]), OneTokenAByte(), 2, np.uint16):
            assert len(ids) == len(counts) and counts.sum() == len(tokens)
            sizes.append(len(WaveletMatrix.build(tokens, 16).planes[0]) * 8)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sizes) == 3500 * 1000 and peak < 60 << 20, (sizes, peak >> 20)


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    spaces = ["".join(rng.choices(["a", "b.", " ", "  ", "\n", "\t", " ", "it's", "7", "é", "<|endoftext|>"], k=30)) for _ in range(200)]
    texts = ODD + spaces + [prose(rng, 300)]
    manifest = token_files.write_token_files(table(spark, texts), path, str(tmp_path))
    model, start = Tokenizer.from_file(path), 0
    model.encode_special_tokens = True
    got = sorted(token_files.read_documents(manifest).collect(), key=lambda r: r["doc_id"])
    for r, t in zip(got, texts, strict=True):
        ids = [*model.encode(t or "", add_special_tokens=False).ids, 2]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), repr(t)
        start += len(ids)


def test_encoder_asks_for_each_word_once_and_forgets_the_latest(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    monkeypatch.setattr(token_files, "KEPT_WORDS", 40)
    looked_up = []
    monkeypatch.setattr(encoder, "_learn", lambda pieces, learn=encoder._learn: (looked_up.append(pieces), learn(pieces)))
    rng = random.Random(8)
    for _ in range(5):
        # made-up words; the last text has a space before white space
        texts = [" ".join(rng.choices(["one", "two,", "d\u00e9j\u00e0", "x1", "\u5b57", prose(rng, 1)], k=50)) for _ in range(20)] + ["a \n b \x85c  d "]
        want = [e.ids for e in encoder.model.encode_batch(texts, add_special_tokens=False)]
        for some, ids in ((texts[:-1], want[:-1]), (texts, want)):
            assert [x.tolist() for x in encoder.encode(pa.array(some))] == ids
    assert all(len(pieces) == len(set(pieces)) for pieces in looked_up)
    assert len(encoder.place) < 40 + max(map(len, looked_up))


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_wavelet_matrix_answers_like_the_sequence(n):
    tokens = np.random.default_rng(n).integers(0, 40, n).astype(np.uint16)
    matrix = WaveletMatrix.build(tokens, 6)
    assert (matrix.tokens() == tokens).all()
    for i in range(0, n, 97):
        t = int(tokens[i])
        assert matrix[i] == t
        assert matrix.count(t, i, n) == (tokens[i:] == t).sum()
        assert matrix.find(t, int((tokens[:i] == t).sum())) == i
    with pytest.raises(IndexError):
        matrix.find(63, 0)


def test_suffix_array_orders_suffixes():
    text = bytes(random.Random(6).choices(b"abc", k=400)) + b"\xff"
    assert repeats.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
    for step in (1, 3, 7):
        wanted = np.arange(len(text)) % step == 0
        got = [i for i in repeats.suffix_array(text, wanted) if wanted[i]]
        assert got == sorted(np.flatnonzero(wanted).tolist(), key=lambda i: text[i:])


@pytest.mark.parametrize("most", [repeats.SHARD_SEGMENTS, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", most)
    rng = random.Random(7)
    shared = [prose(rng, n) for n in (70, 90, 200)]
    texts = ODD + [f"{prose(rng, rng.randint(0, 90))} {rng.choice(shared)} é{prose(rng, rng.randint(0, 90))}" for _ in range(40)]
    texts += [texts[-1], "ab" * 400, f"{shared[0]} {shared[0]}"]
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i : i + 400]] = seen.get(d[i : i + 400], 0) + 1
    got = {r["doc_id"]: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = True
        left = np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert (got[k]["n_removed"], sha256(got[k]["kept"]).digest()) == (gone.sum(), sha256(left).digest()), k


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, prose(rng, 20), ["a", "b", "c", None][min(3, i % 9)]) for i in range(4000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    rows = mixed.collect()
    for s in ("a", "b", "c", None):
        own = [r for r in rows if r["source"] == s]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 20
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(map(tuple, mixed.repartition(7).collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert mixing.share_out({"a": 10, "b": 90}, {"a": 9.0, "b": 1.0}) == {"a": 30.0, "b": 70.0}


def test_licences_by_sentence_sequence(spark):
    texts = {
        "Some prose.\nReleased under the MIT License.": ["MIT"],
        "Licensed under the GNU General Public License, version 2. You may use any later version.": ["GPL-2.0-or-later"],
        "Licensed under the Apache License, Version 2.0. The images: CC BY-SA, licensed by their owners.": ["Apache-2.0", "CC-BY-SA"],
        "He had a licence to fish. Nothing else.": None,
    }
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(table(spark, [*texts, *ODD])).collect()}
    assert got == {i: v for i, v in enumerate(texts.values()) if v}


def test_common_licence_notices_are_read_whole(spark):
    header = """This {0} is free software{1} you can redistribute it and/or modify
    it under the terms of the GNU {2}General Public License as published by
    the Free Software Foundation{3} either version {4} of the License, or
    (at your option) any later version.

    This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.  See the
    GNU {2}General Public License for more details."""
    texts = {
        header.format("program", ":", "", ",", "3"): ["GPL-3.0-or-later"],
        header.format("program", ";", "", ";", "2"): ["GPL-2.0-or-later"],
        header.format("library", ";", "Lesser ", ";", "2.1"): ["LGPL-2.1-or-later"],
        header.format("library", ":", "Lesser ", ",", "3"): ["LGPL-3.0"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: (Apache-2.0 OR MIT)": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
        "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
        "SPDX-License-Identifier: Zlib": ["unknown"],
        "Use it under the MIT License or Apache License 2.0.": ["MIT", "Apache-2.0"],
        "Under the GNU General Public License or the Apache License, Version 2.0.": ["Apache-2.0"],
        "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "Licensed under Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["CC-BY-NC-SA"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose is granted.": ["ISC"],
    }
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(table(spark, texts)).collect()}
    assert got == dict(enumerate(texts.values()))


def test_licences_are_found_without_the_word(spark):
    texts = {"Released under GPL-3.0": "GPL-3.0-only", "Text: CC BY-SA 4.0": "CC-BY-SA", "CC0": "CC0-1.0", "Apache-2.0": "Apache-2.0", "three-clause\nBSD": "BSD-3-Clause"}
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(table(spark, texts)).collect()}
    assert got == {i: [v] for i, v in enumerate(texts.values())}


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>x = "</p><p>no";</script></head><body><header><p>Site name</p></header>
    <nav><ul><li><a href="/a">Menu, one</a></ul></nav><div class="content"><h2>Head</h2><p>First   part, with <b>bold</b> words &amp;
    marks.<p>Second part, which is longer, and ends.<div class="ad box">Buy now, today.</div></div>
    <div id="comments"><p>I liked this text, really, a lot.</p></div><footer>Owner, year.</footer></body></html>"""
    assert main_text.main_text(page) == "Head\n\nFirst part, with bold words & marks.\n\nSecond part, which is longer, and ends."
    assert [main_text.main_text(p) for p in (None, "", "<", "<p>", "<!-- a")] == ["", "", "<", "", ""]


@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_main_text_keeps_all_parts_of_the_article(holder):
    long = "A long item, with marks, that goes on, and on, and ends."
    listed = f"<h1>Title</h1>{'<p>Short one.</p>' * 3}<ul>{f'<li>{long}</li>' * 10}</ul>"
    nested = f"<h1>Title</h1><div>{f'<p>{long}</p>' * 4}</div>"
    for inner, want in ((listed, ["Title", *["Short one."] * 3, *[long] * 10]), (nested, ["Title", *[long] * 4])):
        page = f"<html><body><nav><a>Menu</a></nav><{holder}>{inner}</{holder}></body></html>"
        assert main_text.main_text(page).split("\n\n") == want


STORY = ["Title", "The first part of a story, which goes on for a while, and ends.", "More of it, with marks, and words, and an end.", "Short."]


def paragraphs(texts: list[str]) -> str:
    return f"<h1>{texts[0]}</h1>" + "".join(f"<p>{t}</p>" for t in texts[1:])


@pytest.mark.parametrize(
    "body",
    [
        f'<div class="content has-sidebar">{paragraphs(STORY)}<div class="sidebar"><p>Other, things.</p></div></div>',
        f'<div class="sidebar-layout"><nav>Menu</nav><div>{paragraphs(STORY)}</div><div class="comments"><p>I, too.</p></div></div>',
        f'<div class="story">{paragraphs(STORY)}</div><section><article><p>Read this next.</p></article></section>',
        f'<main><article>{paragraphs(STORY)}</article><article class="comment"><p>Nice, really, nice.</p></article></main>',
    ],
)
def test_main_text_survives_layout_names_and_teasers(body):
    assert main_text.main_text(f"<html><body>{body}<footer><p>Owner, year.</p></footer></body></html>").split("\n\n") == STORY


def test_open_elements_cost_linear_memory():
    import tracemalloc

    peaks = []
    for n in (5_000, 50_000):
        page = "<div><b>word, " * n + "</i></p>" * n
        tracemalloc.start()
        assert main_text.main_text(page).count("word,") == n
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 15 * peaks[0]


def test_pages_are_extracted_row_by_row(spark):
    page = f"<body><article>{paragraphs(STORY)}</article></body>"
    rows = [(1, page, "x", "u"), (1, page, "x", "u"), (2, None, None, None), (3, "", "", ""), (None, "no tags, at all", "y", "v")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string, url string")
    got = [tuple(r) for r in main_text.extract_pages(df).select("page_id", "url", "text", "n_chars").collect()]
    story = "\n\n".join(STORY)
    want = [(1, "u", story, len(story))] * 2 + [(2, None, "", 0), (3, "", "", 0), (None, "v", "no tags, at all", 15)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert main_text.extract_pages(df.limit(0)).collect() == []


def test_letters_decide_the_language():
    assert language.letters("\u00bd \u2461 12 _ \u0301") == b""
    assert language.letters("\u0939\u093f\u0928\u094d\u0926\u0940, 7").decode() == "\u0939\u093f\u0928\u094d\u0926\u0940"


def test_prose_about_terms_is_no_licence(spark):
    texts = ["He left under the terms of the peace treaty.", "Send the cc by email.", "This is not released under the MIT License.", "It was released into the public domain."]
    assert licences.find_licences(table(spark, texts)).collect() == []


def test_a_mix_keeps_columns_of_its_own_names(spark):
    rows = [(i, "a b c", f"s{i % 3}", "large", i) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, Taken long")
    mixed = mixing.take_mix(df)
    assert mixed.columns == df.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows) and mixed.count() > 40


def test_shared_storage_names_reach_the_token_files():
    names = {"s3a://b/x": "s3://b/x", "file:/tmp/x": "file:///tmp/x", "hdfs://n:1/x": "hdfs://n:1/x", "/tmp/x": "file:///tmp/x"}
    assert {n: token_files.location(n) for n in names} == names


def test_operators_take_empty_tables(spark):
    docs = table(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for out in (
        near_dedup.near_duplicates(docs), near_dedup.one_of_each(docs), decontaminate.contaminated(docs, bench), decontaminate.without_items(docs, bench),
        quality_model.keep_good(docs, labels), quality_rules.rule_verdicts(docs, labels), language.identify(docs, language.fit_languages(docs)),
        repeats.remove_repeats(docs), mixing.take_mix(docs), licences.find_licences(docs), token_files.token_round_trip(docs, tokenizer),
    ):
        assert out.count() == 0


def test_pipeline_keeps_clean_documents_once(spark, odd):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    good = stages["quality classifier"](spark, docs, odd)
    once = stages["near duplicates"](spark, good, odd)
    assert good.columns == once.columns == docs.columns
    assert once.groupBy("text").count().filter("count > 1").count() == 0
    assert corpus_pipeline.run(spark, odd).filter(F.col("n_tokens") < 1).count() == 0
