"""Vector codes: equal parts of a vector, each replaced by the number of its nearest codebook entry.

Codebooks are fitted by Lloyd rounds over all vectors, in exact integers. Most
parts keep their entry from round to round, and distance bounds prove it: the
table of a round holds, for each part, its b closest entries in order, a lower
bound on the distance to each, and one bound for all further entries. When
entries move, bounds shrink by the length of the move. A part whose own entry is
nearer than every bound keeps it; otherwise its b entries are measured exactly,
and all entries only if the outer bound leaves doubt. b follows how many entries
the last round had to look at.

A round is one pass: it reads the table of the round before and writes its own,
together with one row per task that sums the parts by entry. The table before is
then deleted, so two exist at a time and a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import file_system, run_folder, ship_package, stored
from .vectors import fixed_point, matrix

#: Share of uncertain parts that the list of closest entries should settle.
SETTLED = 0.9
#: Bound where no further entry exists.
FAR = 1 << 30


def _up(squares: np.ndarray) -> np.ndarray:
    """Roots of integers, rounded up."""
    return np.ceil(np.sqrt(squares) * (1 + 1e-12)).astype(np.int64)


def _down(squares: np.ndarray) -> np.ndarray:
    """Roots of integers, rounded down."""
    return np.floor(np.sqrt(squares) * (1 - 1e-12)).astype(np.int64)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from an array whose first axis counts rows."""
    size = int(np.prod(values.shape[1:]))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * size), pa.array(values.ravel(), kind))


def resized(near: np.ndarray, low: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Lists cut to b entries; longer ones are not known and start without bounds."""
    if near.shape[1] < b:
        return np.zeros((len(near), b), dtype=np.int64), np.zeros((len(near), b + 1), dtype=np.int64)
    return near[:, :b], np.column_stack([low[:, :b], low[:, b:].min(axis=1)])


def search(x: np.ndarray, entries: np.ndarray, near: np.ndarray, low: np.ndarray):
    """Nearest entry of each part in `x`, starting from the lists and bounds of the round before.

    `near` (n, b) lists entries, the assigned one first; `low` (n, b + 1) bounds
    the distances to them and, last, to all others. Both are updated. Returns the
    exact squared distances to the assigned entries, and how far down its list
    each part had to look (0: its bounds were enough, b + 1: beyond the list).
    """
    b = near.shape[1]
    own, looked = ((x - entries[near[:, 0]]) ** 2).sum(axis=1), np.zeros(len(x), dtype=np.int64)
    left = np.flatnonzero(_up(own) >= low[:, 1:].min(axis=1))
    for listed in (True, False):
        which = near[left] if listed else np.tile(np.arange(len(entries)), (len(left), 1))
        squares = ((x[left, None, :] - entries[which]) ** 2).sum(axis=2)
        order = np.lexsort((which, squares))
        which, squares = np.take_along_axis(which, order, axis=1), np.take_along_axis(squares, order, axis=1)
        sure = _up(squares[:, 0]) < low[left, b] if listed else np.ones(len(left), dtype=bool)
        rows = left[sure]
        near[rows], low[rows, :b], own[rows] = which[sure, :b], _down(squares[sure, :b]), squares[sure, 0]
        if not listed:
            low[rows, b] = _down(squares[:, b]) if len(entries) > b else FAR
        looked[rows] = order[sure, 0] + 1 if listed else b + 1
        left = left[~sure]
    return own, looked


def _round(books: np.ndarray, moves: np.ndarray | None, b: int):
    """One pass over the vectors: assigns every part, then gives sums and counts of parts by entry."""
    parts, k, d = books.shape
    added = [("near", pa.list_(pa.int16())), ("low", pa.list_(pa.int32())), ("error", pa.int64()), ("totals", pa.list_(pa.int64()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, depth = np.zeros((parts, k, d + 1), dtype=np.int64), np.zeros(k + 1, dtype=np.int64)
        schema = None
        for batch in batches:
            n = batch.num_rows
            own = batch.select([c for c in batch.schema.names if c not in ("near", "low")])
            schema = pa.schema([*own.schema, *(pa.field(*c) for c in added)])
            v = matrix(own.column("v"), parts * d).reshape(n, parts, d).astype(np.int64)
            nears, lows, error = np.zeros((n, parts, b), np.int64), np.zeros((n, parts, b + 1), np.int64), np.zeros(n, np.int64)
            if moves is not None and n:
                c = len(batch.column("near")[0]) // parts
                old_near = matrix(batch.column("near"), parts * c).reshape(n, parts, c).astype(np.int64)
                old_low = matrix(batch.column("low"), parts * (c + 1)).reshape(n, parts, c + 1).astype(np.int64)
            for p in range(parts):
                near, low = nears[:, p], lows[:, p]
                if moves is not None and n:
                    moved = np.column_stack([moves[p][old_near[:, p]], np.full(n, moves[p].max())])
                    near, low = resized(old_near[:, p], old_low[:, p] - moved, b)
                squares, looked = search(v[:, p], books[p], near, low)
                nears[:, p], lows[:, p] = near, low
                error += squares
                depth += np.bincount(looked, minlength=k + 1)
                np.add.at(total[p], near[:, 0], np.column_stack([v[:, p], np.ones(n, dtype=np.int64)]))
            new = [lists(nears, pa.int16()), lists(lows, pa.int32()), pa.array(error), pa.nulls(n, added[-1][1])]
            yield pa.RecordBatch.from_arrays([*own.columns, *new], schema=schema)
        if schema is not None:
            sums = pa.array([np.concatenate([total.ravel(), depth])], added[-1][1])
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, f.type) for f in list(schema)[:-1]), sums], schema=schema)

    return run


def next_length(depth: np.ndarray, b: int) -> int:
    """List length for the next round: enough for `SETTLED` of the parts that had to look, one more if too few were settled."""
    looked = depth[1:].cumsum()
    if not looked[-1]:
        return b
    enough = int(np.searchsorted(looked, SETTLED * looked[-1])) + 1
    return min(enough, b + 1, len(depth) - 2)


def code_vectors(
    vectors: DataFrame,
    *others: str,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    width: int = 64,
) -> tuple[DataFrame, np.ndarray]:
    """(key, others..., code array<int>, error) of every usable vector, and the codebooks (part, entry, component).

    Components count as floor(scale * component). Each codebook starts with the
    parts of the vectors with the smallest keys; with fewer vectors it is
    shorter. `error` sums the squared distances of the parts to their entries.
    Vectors that are null, of another width, or hold null or non-finite
    components are left out. Repeated rows count each time. A table without
    usable vectors gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = fixed_point(vectors, key, vector, scale, width, *others)
    first = rows.orderBy(F.col(key).asc_nulls_last(), "v").limit(entries).collect()
    books = np.array([r["v"] for r in first], dtype=np.int64).reshape(-1, parts, width // parts).swapaxes(0, 1)
    k = books.shape[1]
    if not k:
        return rows.select(key, *others, F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), books
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    kinds += ", near array<short>, low array<int>, error long, totals array<long>"
    folder, moves, b = run_folder(spark, "codebooks"), None, max(1, k // 4)
    for at in range(rounds + 1):
        rows.mapInArrow(_round(books, moves, b), kinds).write.parquet(f"{folder}/{at}")
        if at:
            fs, old = file_system(spark, f"{folder}/{at - 1}")
            fs.delete(old, True)
        table = spark.read.parquet(f"{folder}/{at}")
        rows = table.filter(F.col("totals").isNull()).drop("totals", "error")
        if at < rounds:
            sums = table.filter(F.col("totals").isNotNull()).select(F.posexplode("totals").alias("place", "part"))
            found = dict(sums.groupBy("place").agg(F.sum("part")).collect())  # one row per component of the codebooks
            flat = np.array([found[i] for i in range(len(found))], dtype=object)
            total, depth = flat[: -k - 1].reshape(parts, k, -1), flat[-k - 1 :].astype(np.int64)
            used = total[:, :, -1:] > 0
            new = np.where(used, total[:, :, :-1] // np.where(used, total[:, :, -1:], 1), books).astype(np.int64)
            moves, books, b = _up(((new - books) ** 2).sum(axis=2)), new, next_length(depth, b)
    step = F.size("near") / parts
    code = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.get("near", (p * step).cast("int")).cast("int"))
    return table.filter(F.col("totals").isNull()).select(key, *others, code.alias("code"), "error"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code and error, the error of all embeddings with its label, and a digest of the codebooks."""
    found, books = code_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "label")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = stored(found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    code = F.concat_ws("", F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    joined = found.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
