"""Near-duplicate documents by MinHash bands, Bayesian signature tests and exact Jaccard.

1. Every text becomes the set of its distinct word shingles. Texts with equal
   sets are one node from then on, so exact copies cost one row each.
2. MinHash bands put similar nodes into common buckets. Each bucket only links
   its members to its smallest node, and the connected components of these
   links are candidate groups: a linked pair never lies across two groups.
3. Signatures alone split these groups: they are compared batch by batch, and a
   pair goes once the posterior probability that it reaches the wanted similarity
   falls below `MISS`. Pages of one site, half alike, share bands but part here,
   before any text is moved.
4. Texts of a remaining group are compared on their full sets. Every comparison
   returns the links that join separate parts, at most one per text, never all
   pairs. Components of the confirmed links are the classes.

Groups are packed into shards of bounded size; a larger group is cut into blocks
and each pair of blocks is a task of its own. So a signature (`STEPS[-1]` bytes) is
copied once per block of its first group, a text once per block of close texts.
Compared pairs inside one group grow with the square of its *different* texts that
no link has joined yet; copies and texts already joined cost nothing more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.blocking import connected_components
from ..session import ship_package, stored
from . import words

#: Hashes per band, and the chance that a linked pair is lost by the bands or by the signature test.
BAND_ROWS = 5
MISS = 1e-6
#: What one block of a group holds at most, on average: signatures, or distinct shingles of texts.
BLOCK_SIGNATURES = 1 << 13
BLOCK_SHINGLES = 1 << 18
#: Signature positions compared after each step of the sequential test, one byte each.
STEPS = (16, 48, 128, 256)


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the wanted similarity shares one, but for MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


@lru_cache(maxsize=2)
def _multipliers(n: int) -> np.ndarray:
    return words.mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(words.BASE)) | np.uint64(1)


def signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """The n MinHash values of one set."""
    low = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[at : at + 2048, None] * _multipliers(n)).min(axis=0), out=low)
    return low


@lru_cache(maxsize=4)
def least_matches(percent: int) -> tuple[tuple[int, int], ...]:
    """(positions compared, matches a pair needs to stay) for each step.

    Under a uniform prior the similarity after m matches in n positions is
    Beta(m + 1, n - m + 1); a pair stays while P(similarity >= percent) > MISS.
    """
    t, out = percent / 100, []
    for n in STEPS:
        tail, m = 0.0, -1
        while tail <= MISS:
            m += 1
            tail += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return tuple(out)


def joining_links(
    marks: np.ndarray, sizes: np.ndarray, group: np.ndarray, side: np.ndarray | None, percent: int, sets: list[np.ndarray] | None = None
) -> list[tuple[int, int]]:
    """Links (positions) that join the texts of each group into their classes.

    Signatures (rows of `marks`) and set sizes decide; with `sets`, what they leave is
    measured exactly. With `side`, only texts on different sides are compared.
    """
    if sets is not None:
        flat, codes = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        seen = np.zeros(len(flat), dtype=bool)
    part = np.arange(len(sizes))
    order = np.argsort(group, kind="stable")
    bounds = np.flatnonzero(np.diff(group[order], prepend=group[order[0]] - 1, append=group[order[-1]] + 1))
    links = []
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        members = order[lo:hi]
        for at in range(lo, hi - 1):
            i, rest = order[at], order[at + 1 : hi]
            small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
            ok = (part[rest] != part[i]) & (100 * small >= percent * large)
            if side is not None:
                ok &= side[rest] != side[i]
            rest, same, done = rest[ok], 0, 0
            for n, need in least_matches(percent):
                same = same + (marks[rest, done:n] == marks[i, done:n]).sum(axis=1)
                rest, same, done = rest[same >= need], same[same >= need], n
            if len(rest) and sets is not None:
                seen[codes[ends[i] : ends[i + 1]]] = True
                starts = np.cumsum(sizes[rest]) - sizes[rest]
                where = np.repeat(ends[rest] - starts, sizes[rest]) + np.arange(sizes[rest].sum())
                common = np.add.reduceat(seen[codes[where]].astype(np.int64), starts)
                seen[codes[ends[i] : ends[i + 1]]] = False
                rest = rest[100 * common >= percent * (sizes[rest] + sizes[i] - common)]
            if len(rest):
                joined, first = np.unique(part[rest], return_index=True)
                links += [(int(i), int(j)) for j in rest[first]]
                part[members[np.isin(part[members], joined)]] = part[i]
    return links


def in_blocks(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """`members` (component, node, ...) once for every task (shard, low, high) that compares them, with their own `block`.

    Tasks hold two blocks of about `limit` in `weight` at most.
    """
    heavy = stored(members.groupBy("component").agg(F.sum(weight).alias("weight")), "near_duplicates")
    shards = 1 + int(heavy.agg(F.sum("weight")).first()[0] or 0) // limit
    return (
        members.join(heavy.select("component", F.ceil(F.col("weight") / F.lit(limit)).cast("int").alias("blocks")), "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("shard", F.pmod(F.xxhash64("component"), F.lit(shards)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def _links_in_task(table: pa.Table, percent: int, sets: list[np.ndarray] | None = None) -> pa.Table:
    """Links (src, dst) between the nodes of one task of `in_blocks`."""
    links = []
    if len(table) > 1:
        node, group, block, size = (table.column(n).to_numpy() for n in ("node", "component", "block", "size"))
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), dtype=np.uint8).reshape(len(table), -1)
        across = table.column("low")[0] != table.column("high")[0]
        links = [(node[i], node[j]) for i, j in joining_links(marks, size, group, block if across else None, percent, sets)]
    left, right = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"src": left, "dst": right}, schema=pa.schema([("src", pa.int64()), ("dst", pa.int64())]))


def close_groups(members: DataFrame, percent: int) -> DataFrame:
    """(node, component): groups of `members` (node, component, size, marks) that signatures cannot tell apart."""
    tasks = in_blocks(members, F.lit(1), BLOCK_SIGNATURES).groupBy("shard", "low", "high")
    return connected_components(tasks.applyInArrow(lambda table: _links_in_task(table, percent), "src long, dst long"))


def _digest(shingles: np.ndarray) -> bytes:
    from hashlib import blake2b

    return blake2b(shingles.tobytes(), digest_size=16).digest()


def near_duplicates(docs: DataFrame, shingle: int = 3, percent: int = 85) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Two texts are linked when 100 * shared shingles >= percent * shingles of
    both together. component_id is the smallest doc_id reachable over links,
    kept says whether the row is that one. Null, empty and blank texts have no
    shingles and stay alone. Rows that repeat a doc_id get equal answers where
    their texts are equal; rows without doc_id are linked to nothing and kept.
    Other columns of `docs` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands = band_count(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = words.powers(words.BASE, BAND_ROWS + 1)[1:]
        for batch in batches:
            sizes, digests, keys, marks = [], [], [], []
            for s in words.distinct_shingles(batch.column(1), shingle):
                sizes.append(len(s))
                digests.append(_digest(s) if len(s) else None)
                if len(s):
                    low = signature(s, max(bands * BAND_ROWS, STEPS[-1]))
                    marks.append((low[: STEPS[-1]] >> np.uint64(24)).astype(np.uint8).tobytes())
                    rows = low[: bands * BAND_ROWS].reshape(bands, BAND_ROWS)
                    keys.append(words.mix((rows * weights).sum(axis=1) + np.arange(bands, dtype=np.uint64)).tobytes())
                else:
                    keys.append(None)
                    marks.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (digests, keys, marks))],
                names=["doc_id", "text_hash", "n_shingles", "digest", "bands", "marks"],
            )

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashed = own.withColumn("text_hash", F.xxhash64("text"))
    described = hashed.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, digest binary, bands binary, marks binary")
    rows = stored(described, "near_duplicates")
    nodes = stored(
        rows.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("marks").alias("marks")),
        "near_duplicates",
    )
    buckets = nodes.select(
        "node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.substring("bands", i * 8 + 1, F.lit(8)))).alias("key")
    )
    first = buckets.groupBy("key").agg(F.min("node").alias("src"), F.max("node").alias("last")).filter("src < last")
    starts = buckets.join(first, "key").filter("node != src").select("src", F.col("node").alias("dst")).distinct()
    described = nodes.select("node", "size", "digest", "marks")
    close = close_groups(connected_components(starts).join(described, "node"), percent)
    placed = in_blocks(close.join(described, "node"), F.col("size"), BLOCK_SHINGLES)

    def confirm(table: pa.Table) -> pa.Table:
        sets = list(words.distinct_shingles(table.column("text"), shingle))
        # a repeated doc_id brings in other texts too: keep the one that was described
        digests, nodes = table.column("digest").to_pylist(), table.column("node").to_pylist()
        right = {(n, d): i for i, (s, n, d) in enumerate(zip(sets, nodes, digests, strict=True)) if len(s) and _digest(s) == d}
        rows = pa.array(right.values(), pa.int64())
        return _links_in_task(table.drop_columns(["text"]).take(rows), percent, [sets[i] for i in right.values()])

    links = (
        own.join(placed, own["doc_id"] == placed["node"])
        .drop("doc_id")
        .groupBy("shard", "low", "high")
        .applyInArrow(confirm, "src long, dst long")
    )
    classes = connected_components(links)
    found = nodes.select("digest", "node").join(classes, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("class_id")
    )
    return rows.drop("bands", "marks").join(found, "digest", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == F.coalesce("class_id", "doc_id"))).alias("kept"),
    )


def one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row of `docs` (doc_id, text, ...) for each class of near copies; columns unchanged.

    The row with the smallest doc_id stays. Rows without doc_id or without words
    are in no class and stay. Rows that repeat both doc_id and text count once.
    """
    found = near_duplicates(docs, shingle, percent)
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    first = found.filter(~alone).groupBy("component_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    stay = first.select("row.*").unionByName(found.filter(alone).select("doc_id", "text_hash").distinct())
    stay = stay.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_stays"))
    return (
        docs.withColumn("_hash", F.xxhash64(F.col("text").cast("string")))
        .join(stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_stays")), "left_semi")
        .dropDuplicates(["doc_id", "_hash"])
        .select(docs.columns)
    )


def near_duplicate_classes(spark, folder: str) -> DataFrame:
    """Classes of near copies among all documents: three-word shingles, Jaccard of 0.85 or more."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
