"""Remove passages that occur elsewhere: every byte of a 400-byte string that is repeated.

A suffix array of the whole corpus fits no machine, so equal strings are brought
together first. Each string start belongs to an anchor: the smallest 8-byte hash
within the next `REACH` positions. Equal strings have equal anchors and at least
`CORE` equal bytes from there on. All starts of one anchor and the bytes that
their strings cover form a segment.

- A core seen once: none of its starts is repeated.
- A segment seen twice: all of its starts are.
- Different segments with one core (the edges of repeated passages) are read in
  full. Groups of them are packed into bounded shards, and a suffix array with
  common prefixes of neighbours tells which starts are repeated. Where a very
  common passage has more edges than one shard holds, they are counted by hash
  instead, over all tasks: first pieces of `PIECE` starts, then the single
  starts of those pieces that agree with others only in part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, stored
from . import words

LENGTH = 400
REACH = 256
CORE = LENGTH - REACH + 1
#: Different segments of one core that a shard takes, at most; segments per shard on average.
SHARD_SEGMENTS = 512
#: Starts that one piece of a very common passage's edge holds, at most.
PIECE = 16
RANGES = "array<struct<lo:int,hi:int>>"


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first start, last start) of each run of starts with one anchor."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3
    size = n + REACH - 1
    grams = np.empty(size, dtype=np.uint64)
    padded = np.concatenate([data[: size + 8], np.zeros(16, dtype=np.uint8)]).tobytes()
    for k in range(8):
        part = grams[k::8]
        part[:] = np.frombuffer(padded, "<u8", count=len(part), offset=k)
    low = ((grams * np.uint64(words.BASE)) & np.uint64(0xFFFFFFFF00000000)) | np.arange(size, dtype=np.uint64)
    step = 1
    while step < REACH:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return at[first], first, np.append(first[1:], n) - 1


class Hashes:
    """Hashes of any substrings of one text."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * words.powers(words.BASE, n), out=self.sums[1:])
        self.inverse = words.powers(words._INVERSE, n + 1)

    def __call__(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return words.mix((self.sums[hi] - self.sums[lo]) * self.inverse[lo] + (hi - lo).astype(np.uint64)).view(np.int64)


def suffix_array(text: bytes, wanted: np.ndarray | None = None, depth: int = LENGTH) -> list[int]:
    """Suffixes of a text in order of their first `depth` bytes, by two-stage sorting.

    Only suffixes smaller than their successor are sorted. Each other suffix is
    its first byte before a smaller suffix: one scan in order puts them into the
    front of their byte's bucket. The text must end with its greatest byte.
    Given a mask of wanted suffixes, only those and the successors that place
    them are ordered.
    """
    n = len(text)
    data = np.frombuffer(text, dtype=np.uint8)
    change = np.flatnonzero(data[1:] != data[:-1])
    rises = np.zeros(n, dtype=bool)
    if len(change):
        following = np.searchsorted(change, np.arange(change[-1] + 1), side="left")
        rises[: change[-1] + 1] = (data[change + 1] > data[change])[following]
    used = np.ones(n, dtype=bool)
    if wanted is not None:
        # a suffix that is not sorted itself needs its successors up to the next sorted one
        anchored, asked = np.append(np.flatnonzero(rises), n - 1), np.flatnonzero(wanted)
        last = anchored[np.searchsorted(anchored[:-1], asked)]
        used = np.cumsum(np.bincount(asked, minlength=n + 1) - np.bincount(last + 1, minlength=n + 1))[:n] > 0
    counts = np.bincount(data[used], minlength=256)
    ends = np.cumsum(counts)
    out = [-1] * int(ends[-1])
    direct = sorted(np.flatnonzero(rises & used).tolist(), key=lambda i: text[i : i + depth])
    at = 0
    for c, k in enumerate(np.bincount(data[rises & used], minlength=256).tolist()):
        out[ends[c] - k : ends[c]] = direct[at : at + k]
        at += k
    front = (ends - counts).tolist()
    falls = (used & ~rises).tolist()
    if used[-1]:
        out[front[text[-1]]] = n - 1
        front[text[-1]] += 1
    for k in range(len(out)):
        i = out[k] - 1
        if i >= 0 and falls[i]:
            c = text[i]
            out[front[c]] = i
            front[c] += 1
    return out


def repeated_starts(segments: list[bytes]) -> list[np.ndarray]:
    """Per segment: the starts whose LENGTH-byte string starts at another place of these segments too."""
    text = b"\xff".join(segments) + b"\xff"
    sizes = np.array([len(s) + 1 for s in segments])
    first = np.cumsum(sizes) - sizes
    whole = np.zeros(len(text), dtype=bool)
    for at, size in zip(first, sizes, strict=True):
        whole[at : at + max(0, size - LENGTH)] = True
    order = np.array(suffix_array(text, whole), dtype=np.int64)
    order = order[whole[order]].tolist()
    found = np.zeros(len(text), dtype=bool)
    # neighbours with a common prefix of LENGTH bytes
    before, i = None, -1
    for j in order:
        own = text[j : j + LENGTH]
        if own == before:
            found[i] = found[j] = True
        before, i = own, j
    return [np.flatnonzero(found[a : a + s]) for a, s in zip(first, sizes, strict=True)]


def pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first start, last start, hash of what all strings of a full piece share, hash of the piece) of one segment.

    Pieces are cut by distance from the anchor, so equal strings lie at the same place of equal pieces.
    """
    n, at, h = len(data) - LENGTH + 1, int(anchors(data)[0][0]), Hashes(data)
    near = at - np.arange((at - n + 1) // PIECE, at // PIECE + 1) * PIECE
    lo, hi = np.maximum(near - PIECE + 1, 0), np.minimum(near, n - 1)
    return lo, hi, h(near, near - PIECE + 1 + LENGTH), h(lo, hi + LENGTH)


def counted_starts(edges: DataFrame) -> DataFrame:
    """(core, segment, found) for the repeated starts of different segments (core, segment, bytes), counted by hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for core, segment, data in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                lo, hi, inner, piece = pieces(np.frombuffer(data, dtype=np.uint8))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lo), x)) for x in (core, segment)] + [pa.array(x) for x in (lo, hi, inner, piece)],
                    names=["core", "segment", "lo", "hi", "inner", "piece"],
                )

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for core, segment, data, parts in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                starts = np.concatenate([np.arange(x["lo"], x["hi"] + 1) for x in parts])
                hashes = Hashes(np.frombuffer(data, dtype=np.uint8))(starts, starts + LENGTH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), x)) for x in (core, segment)] + [pa.array(starts), pa.array(hashes)],
                    names=["core", "segment", "start", "string"],
                )

    parts = stored(edges.mapInArrow(cut, "core long, segment long, lo long, hi long, inner long, piece long"), "repeats")
    seen = parts.groupBy("inner", "piece").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("core", "segment", "lo", "hi")).alias("one"))
    seen = stored(seen, "repeats")
    # one of each different piece is read where a piece seen once may share strings with another
    unsure = seen.groupBy("inner").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 and least = 1")
    read = seen.join(unsure, "inner").select("one.*").groupBy("core", "segment").agg(F.collect_list(F.struct("lo", "hi")).alias("parts"))
    single = edges.join(read, ["core", "segment"]).select("core", "segment", "bytes", "parts")
    single = stored(single.mapInArrow(strings, "core long, segment long, start long, string long"), "repeats")
    twice = single.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    starts = single.join(twice, "string").select("core", "segment", F.col("start").alias("lo"), F.col("start").alias("hi"))
    whole = parts.join(seen.filter("n > 1").select("inner", "piece"), ["inner", "piece"]).select("core", "segment", "lo", "hi")
    place = F.struct(F.col("lo").cast("int").alias("lo"), F.col("hi").cast("int").alias("hi"))
    return whole.unionByName(starts).groupBy("core", "segment").agg(F.collect_list(place).alias("found"))


def runs(starts: np.ndarray) -> list[dict[str, int]]:
    """Sorted positions as ranges, both ends included."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return [{"lo": int(a), "hi": int(b)} for a, b in zip(starts[np.append(0, cut + 1)], starts[np.append(cut, -1)], strict=True)] if len(starts) else []


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_bytes, n_removed, n_spans, kept) for each row of `docs` (doc_id, text).

    kept holds the bytes of the UTF-8 text that no repeated 400-byte string
    covers; all copies of a passage go. Null texts count as empty, texts under
    400 bytes stay whole. Rows that repeat an id and text are copies of each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    own = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = own.withColumn("text_hash", F.xxhash64("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in words.text_slices(batch.column(1)):
                cores, segments, sizes = [], [], []
                for i in range(len(ends) - 1):
                    text = data[ends[i] : ends[i + 1]]
                    at, lo, hi = anchors(text)
                    sizes.append(len(at))
                    if len(at):
                        h = Hashes(text)
                        cores.append(h(at, at + CORE)), segments.append(h(lo, hi + LENGTH))
                some, where = batch.slice(row, len(sizes)), np.append(0, np.cumsum(sizes)).astype(np.int32)
                flat = [np.concatenate([*x, np.zeros(0, dtype=np.int64)]) for x in (cores, segments)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(2), *(pa.ListArray.from_arrays(where, pa.array(x)) for x in flat)],
                    names=["doc_id", "text_hash", "cores", "segments"],
                )

    kind = own.schema["doc_id"].dataType.simpleString()
    marks = stored(own.mapInArrow(describe, f"doc_id {kind}, text_hash long, cores array<long>, segments array<long>"), "repeats")
    each = marks.select("doc_id", "text_hash", F.posexplode(F.arrays_zip("cores", "segments")).alias("nth", "x"))
    each = each.select("doc_id", "text_hash", "nth", F.col("x.cores").alias("core"), F.col("x.segments").alias("segment"))
    seen = each.groupBy("core", "segment").agg(F.count(F.lit(1)).alias("n"))
    cores = seen.groupBy("core").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).filter("total > 1")
    # whole: all starts are repeated; read: other segments must be compared
    state = stored(
        seen.join(cores, "core").select(
            "core", "segment", "kinds", (F.col("n") > 1).alias("whole"), ((F.col("kinds") > 1) & (F.col("least") == 1)).alias("read")
        ),
        "repeats",
    )
    flagged = each.join(state, ["core", "segment"]).groupBy("doc_id", "text_hash")
    flagged = stored(flagged.agg(F.collect_set(F.struct("nth", "core", "segment", "kinds", "whole", "read")).alias("marked")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, marked in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = text.encode()
                _, lo, hi = anchors(np.frombuffer(data, dtype=np.uint8))
                rows += [
                    {k: m[k] for k in ("core", "segment", "kinds")} | {"bytes": data[lo[m["nth"]] : hi[m["nth"]] + LENGTH]} for m in marked
                ]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("core", pa.int64()), ("segment", pa.int64()), ("kinds", pa.int64()), ("bytes", pa.binary())]))

    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    to_read = flagged.select("doc_id", "text_hash", F.filter("marked", lambda m: m["read"]).alias("marked")).filter(F.size("marked") > 0)
    texts = own.join(to_read, same(own, to_read)).select("text", "marked")
    edges = texts.mapInArrow(cut, "core long, segment long, kinds long, bytes binary")
    edges = stored(edges.groupBy("core", "segment").agg(F.first("kinds").alias("kinds"), F.first("bytes").alias("bytes")), "repeats")

    def compare(table: pa.Table) -> pa.Table:
        found = [runs(s) for s in repeated_starts(table.column("bytes").to_pylist())]
        kind = pa.list_(pa.struct([("lo", pa.int32()), ("hi", pa.int32())]))
        return pa.table({"core": table.column("core"), "segment": table.column("segment"), "found": pa.array(found, kind)})

    few = edges.filter(F.col("kinds") <= SHARD_SEGMENTS)
    shards = 1 + few.count() // SHARD_SEGMENTS
    sorted_out = few.groupBy(F.pmod(F.xxhash64("core"), F.lit(shards)).alias("shard")).applyInArrow(compare, f"core long, segment long, found {RANGES}")

    many = edges.filter(F.col("kinds") > SHARD_SEGMENTS).select("core", "segment", "bytes")
    partial = stored(sorted_out.unionByName(counted_starts(many)).filter(F.size("found") > 0), "repeats")

    marked = flagged.select("doc_id", "text_hash", F.explode("marked").alias("m")).select("doc_id", "text_hash", "m.nth", "m.core", "m.segment", "m.whole")
    found = marked.join(partial, ["core", "segment"], "left").filter("whole or found is not null")
    ranges = found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("nth", "whole", "found")).alias("found"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, marked in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                if not marked:
                    rows.append((len(data), 0, 0, data.tobytes()))
                    continue
                change = np.zeros(len(data) + 1, dtype=np.int64)
                _, lo, hi = anchors(data)
                for m in marked:
                    first = int(lo[m["nth"]])
                    for a, b in [(first, int(hi[m["nth"]]))] if m["whole"] else [(first + r["lo"], first + r["hi"]) for r in m["found"]]:
                        change[a] += 1
                        change[b + LENGTH] -= 1
                gone = np.cumsum(change[:-1]) > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
            n, removed, spans, kept = zip(*rows, strict=True) if rows else ((),) * 4
            counts = [pa.array(x, pa.int64()) for x in (n, removed, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *counts, pa.array(kept, pa.binary())],
                names=["doc_id", "text_hash", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = own.join(ranges, same(own, ranges), "left").select(own["doc_id"], own["text_hash"], own["text"], "found")
    return joined.mapInArrow(keep, f"doc_id {kind}, text_hash long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
