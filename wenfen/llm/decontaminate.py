"""Find benchmark items inside documents, also with small changes.

Every item gets two 64-bit SimHash fingerprints, of its leading and its
trailing words, over a window length from a fixed ladder just under the item's
own. Documents are read in windows of the same lengths at every `STEP`th word; items
have a fingerprint for each way such windows can fall on them. A multi-index finds all item fingerprints within `RADIUS` bits of a window's:
split into three blocks, two such fingerprints differ by at most a third of the
radius in one block, and the index holds every block value that near.

A change in the middle of a long item lies in both of its windows. So items also
have the fingerprints of all their short windows, searched for equal ones: the
changes that a similarity of 0.8 allows leave some short window as it is. Each hit
is then measured on the full item: the share of common five-word shingles,
where a shingle that many items use (a question template) weighs less. Shingles
that only the document has weigh as much as the item's do on average.

The benchmark is a small query set. It is read in parts of bounded size, each
shipped to all tasks and done with before the next is read, so a larger one means
more passes and no more memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, stored
from . import words

SHINGLE = 5
RADIUS = 8
#: Shifts and widths of the three fingerprint blocks.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Words between windows, and window lengths. Lengths under STEP * 2 serve items of a few words and start at every word.
STEP = 4
LADDER = (5, 6, 7, 8, 12, 16, 24, 36, 52, 80, 120, 180, 272, 408, 612, 920, 1380, 2072, 3108, 4664, 6996, 10496, 15744, 23616)
#: Length of the short windows.
SHORT = STEP * 2
#: Items, and bytes of their texts, that one part of the benchmark holds on average.
PART_ITEMS, PART_BYTES = 1000, 4 << 20
SLICE = 1 << 19

MATCH = "array<struct<item_id:bigint,similarity:double,start_word:bigint>>"


def window_length(n: int) -> int:
    """The ladder length for an item of n words, with room for a window to start at any of STEP words."""
    return max(x for x in LADDER if x <= (min(n, STEP * 2 - 1) if n < STEP * 3 - 1 else n - STEP + 1))


def step_of(length: int) -> int:
    return STEP if length >= STEP * 2 else 1


def bit_sums(hashes: np.ndarray, step: int) -> np.ndarray:
    """Running count of each hash bit, modulo 2**16, before every step-th word."""
    n = len(hashes) // step
    bits = np.unpackbits(hashes[: n * step].view(np.uint8).reshape(-1, 8), axis=1)
    bits = bits.reshape(n, step, 64).sum(axis=1, dtype=np.uint8) if step > 1 else bits
    sums = np.zeros((n + 1, 64), dtype=np.uint16)
    np.cumsum(bits, axis=0, dtype=np.uint16, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """SimHash of `length` words from each step on: the majority of every hash bit."""
    width = length // step_of(length)
    if len(sums) <= width:
        return np.zeros(0, dtype=np.uint64)
    return np.packbits((sums[width:] - sums[:-width]) > length // 2, axis=1).view(np.uint64).ravel()


@dataclass(frozen=True)
class Items:
    """One part of the benchmark: ids, every item's word hashes, and how many items of the whole benchmark hold a shingle, if several do."""

    ids: list[int]
    words: list[np.ndarray]
    shared: dict[int, int]

    @cached_property
    def shingles(self) -> list[np.ndarray]:
        return [np.unique(words.shingle_hashes(w, np.array([0, len(w)]), SHINGLE)[0]) for w in self.words]

    @cached_property
    def weights(self) -> list[np.ndarray]:
        """For each shingle of each item, 1 / number of items that hold it."""
        return [np.array([1 / self.shared.get(x, 1) for x in own.view(np.int64).tolist()]) for own in self.shingles]

    @cached_property
    def known(self) -> tuple[np.ndarray, np.ndarray]:
        """(every shingle of this part, its weight)."""
        values, first = np.unique(np.concatenate(self.shingles), return_index=True)
        return values, np.concatenate(self.weights)[first]

    @cached_property
    def prints(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
        """By window length: fingerprints, their items, the word of the item they start at, and the block index."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        for i, w in enumerate(self.words):
            length = window_length(len(w))
            step = step_of(length)
            for at in {a for j in range(step) for a in (j, len(w) - length - j) if 0 <= a <= len(w) - length}:
                own = fingerprints(bit_sums(w[at : at + length], step), length)
                found.setdefault(length, []).append((int(own[0]), i, at))
        out = {}
        for length, rows in found.items():
            prints = np.array([r[0] for r in rows], dtype=np.uint64)
            item, at = np.array([r[1:] for r in rows], dtype=np.int64).T
            out[length] = prints, item, at, [near_values(prints, *b) for b in BLOCKS]
        return out

    @cached_property
    def short_prints(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted fingerprints of the short windows at every word, their items, and the word of the item they start at."""
        rows = [(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
        for i, w in enumerate(self.words):
            for j in range(STEP):
                own = fingerprints(bit_sums(w[j:], STEP), SHORT)
                rows.append((own, np.full(len(own), i), j + STEP * np.arange(len(own))))
        prints, item, at = map(np.concatenate, zip(*rows, strict=True))
        order = np.argsort(prints, kind="stable")
        return prints[order], item[order], at[order]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted share of common shingles of an item and a run of words."""
        other = np.unique(words.shingle_hashes(window, np.array([0, len(window)]), SHINGLE)[0])
        weights, common = self.weights[item], np.isin(self.shingles[item], other, assume_unique=True)
        return float(weights[common].sum() / (weights.sum() + (len(other) - common.sum()) * weights.mean()))


def near_values(prints: np.ndarray, shift: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(table of block values near some fingerprint's, those values sorted, the fingerprint of each)."""
    own = (prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    flips = [sum(1 << b for b in c) for k in range(RADIUS // len(BLOCKS) + 1) for c in combinations(range(width), k)]
    values = (own[:, None] ^ np.array(flips, dtype=np.uint64)).ravel().astype(np.int64)
    order = np.argsort(values, kind="stable")
    table = np.zeros(1 << width, dtype=bool)
    table[values] = True
    return table, values[order], order // len(flips)


def find_items(texts: pa.Array, items: Items, least: float) -> list[list[tuple[int, float, int]]]:
    """Per text: (item id, similarity, first word) of each benchmark item found, at its most similar place."""
    found: list[dict[int, tuple[float, int]]] = [{} for _ in range(len(texts))]
    sizes, totals = np.array([len(w) for w in items.words]), np.array([w.sum() for w in items.weights])
    for row, data, ends in words.text_slices(texts, SLICE):
        hashes, at = words.word_hashes(data, ends)
        sums = {step: bit_sums(hashes, step) for step in {STEP, *map(step_of, items.prints)}}
        last = np.repeat(at[1:], np.diff(at))
        hits = []
        for length, (prints, item, offset, index) in items.prints.items():
            step = step_of(length)
            own = fingerprints(sums[step], length)
            pairs = []
            for (shift, width), (table, values, of) in zip(BLOCKS, index, strict=True):
                block = ((own >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)
                where = np.flatnonzero(table[block])
                lo, hi = (np.searchsorted(values, block[where], side=s) for s in ("left", "right"))
                start, entry = np.repeat(where, hi - lo), np.arange((hi - lo).sum())
                which = of[entry + np.repeat(lo - (np.cumsum(hi - lo) - (hi - lo)), hi - lo)]
                near = np.bitwise_count(own[start] ^ prints[which]) <= RADIUS
                start = start * step
                near &= start + length <= last[start]
                pairs.append(np.stack([start[near], which[near]], axis=1))
            start, which = np.concatenate(pairs).T
            hits.append((start, item[which], offset[which]))
        prints, item, offset = items.short_prints
        own = fingerprints(sums[STEP], SHORT)
        lo, hi = (np.searchsorted(prints, own, side=s) for s in ("left", "right"))
        start, which = np.repeat(np.arange(len(own)) * STEP, hi - lo), np.arange((hi - lo).sum())
        which += np.repeat(lo - (np.cumsum(hi - lo) - (hi - lo)), hi - lo)
        inside = start + SHORT <= last[start]
        hits.append((start[inside], item[which[inside]], offset[which[inside]]))

        start, item, offset = map(np.concatenate, zip(*hits, strict=True))
        text = np.searchsorted(at, start, side="right") - 1
        first = np.maximum(start - offset, at[text])
        end = np.minimum(first + sizes[item], at[text + 1])
        # the item shingles in these words weigh at least as much as the common ones
        grams = words.shingle_hashes(hashes, np.array([0, len(hashes)]), SHINGLE)[0]
        values, weights = items.known
        where = np.minimum(np.searchsorted(values, grams), len(values) - 1)
        weight = np.concatenate([[0], np.cumsum(np.where(values[where] == grams, weights[where], 0))])
        enough = weight[end - SHINGLE + 1] - weight[first] >= least * totals[item] - 1e-6
        for t, i, lo, hi in np.unique(np.stack([text, item, first, end], axis=1)[enough], axis=0).tolist():
            score = items.similarity(i, hashes[lo:hi])
            if score >= least and score > found[row + t].get(i, (0.0, 0))[0]:
                found[row + t][i] = score, lo - int(at[t])
    return [[(items.ids[i], *best) for i, best in sorted(f.items())] for f in found]


def shared_shingles(parts: DataFrame) -> DataFrame:
    """(part, shingle, n) of the shingles that n > 1 rows of `parts` (part, text) hold, for each part that holds them."""

    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([x.view(np.int64) for x in words.distinct_shingles(texts, SHINGLE)], pa.list_(pa.int64()))

    counts = parts.select("part", F.explode(shingles("text")).alias("shingle")).groupBy("shingle")
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.collect_set("part").alias("parts")).filter("n > 1")
    return counts.select(F.explode("parts").alias("part"), "shingle", "n")


def benchmark_parts(benchmark: DataFrame):
    """The benchmark (item_id, text) in parts that fit any task's memory; items under five words are left out."""
    own = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = own.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("b")).first()
    parts = 1 + max(size["n"] // PART_ITEMS, (size["b"] or 0) // PART_BYTES)
    own = own.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    shared = stored(shared_shingles(own), "benchmark_shingles")
    for k in range(parts):
        rows = own.filter(F.col("part") == k).orderBy("item_id", "text").collect()
        if rows:
            _, data, ends = next(words.text_slices(pa.array([r["text"] for r in rows]), 1 << 62))
            hashes, at = words.word_hashes(data, ends)
            each = [(r["item_id"], hashes[at[i] : at[i + 1]]) for i, r in enumerate(rows) if at[i + 1] - at[i] >= SHINGLE]
            if each:
                counts = {r["shingle"]: r["n"] for r in shared.filter(F.col("part") == k).collect()}
                yield Items([i for i, _ in each], [w for _, w in each], counts)


def items_in(text: str | Column, items: Items, least: float) -> Column:
    """The items of one benchmark part found in a text, as an array column (empty if none)."""

    @F.arrow_udf(MATCH)
    def matches(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("item_id", "similarity", "start_word"), m, strict=True)) for m in f] for f in find_items(texts, items, least)]
        kind = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("start_word", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return matches(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, start_word): each benchmark item that a document (doc_id, text) contains.

    Documents without an item have no row. Null and short texts contain none;
    items under five words have no shingle and match nothing. Rows that repeat
    a doc_id are searched one by one. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    own = docs.select("doc_id", "text")
    found = [stored(own.select("doc_id", F.inline(items_in("text", part, least))), "benchmark_matches") for part in benchmark_parts(benchmark)]
    out = found[0] if found else own.limit(0).select("doc_id", F.inline(F.lit(None).cast(MATCH)))
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of `docs` whose text contains no benchmark item; columns unchanged.

    The last part of the benchmark is searched while the result is read. For each
    part before it, digests of the texts that contain its items are written first.
    """
    ship_package(docs.sparkSession)
    kept, last = docs, None

    def leaks(part: Items) -> Column:
        return F.size(items_in(F.col("text"), part, least)) > 0

    for part in benchmark_parts(benchmark):
        if last:
            found = stored(docs.filter(leaks(last)).select(F.md5("text").alias("_leak")).distinct(), "benchmark_leaks")
            kept = kept.join(found, F.md5("text") == F.col("_leak"), "left_anti")
        last = part
    return kept.filter(~leaks(last)) if last else kept


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every benchmark item found in the documents, with its place and similarity."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
