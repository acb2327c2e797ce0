"""New words: character strings that hold together and occur in many surroundings.

A string counts as a word if its characters meet far more often than chance
would have it (cohesion) and if the characters beside it vary (freedom). Both
come from plain counts over the whole corpus. Strings are counted length by length:
one can be frequent only if both strings that are a character shorter are, so most
long strings are never counted, let alone shuffled. Neighbours are counted for strings
that passed the test of cohesion only. Such sets of wanted strings reach the tasks as
bitmaps of one fixed size, by hash; a string that shares its bit with a wanted one
costs some work and drops out by its own count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import HAN_RUN_PATTERN, normalize
from ..session import stored

#: Stands before and after every run.
EDGE = "\n"
#: Characters that a task counts at once; a longer text is counted whole.
PIECE = 1 << 20
#: Bits of a bitmap, as a power of two, and those that any code point fits into.
BITMAP, CODE = 26, 21


def han_runs(docs: DataFrame) -> DataFrame:
    """(runs): the Han runs of every text that has any, each between two edges."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (HAN_RUN_PATTERN.findall(normalize(text)) for text in batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([EDGE.join(["", *runs, ""]) for runs in found if runs], pa.string())], ["runs"])

    return docs.select("text").mapInArrow(find, "runs string")


@dataclass
class Piece:
    """Runs of some texts in one string, with each character's code point and text."""

    text: str
    codes: np.ndarray
    doc: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Piece:
        text = "".join(texts)
        return cls(text, np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64), np.repeat(np.arange(len(texts)), [len(t) for t in texts]))

    def inside(self, k: int) -> np.ndarray:
        """Whether the k characters from each place on lie in one run."""
        edges = np.concatenate([[0], np.cumsum(self.codes == ord(EDGE))])
        return edges[k:] == edges[:-k]

    def bits(self, k: int) -> np.ndarray:
        """The bit of the k characters from each place on."""
        h = np.zeros(max(0, len(self.codes) - k + 1), np.uint64)
        for o in range(k):
            h ^= self.codes[o : o + len(h)]
            h *= np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        return (h * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITMAP)).astype(np.int64)

    def distinct(self, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the strings of k characters at the given places: a place of each different one, its occurrences and its texts."""
        key, used = self.codes[at], CODE
        for o in range(1, k):
            if used + CODE > 64:
                key, used = np.unique(key, return_inverse=True)[1].astype(np.uint64), 32
            key, used = key << np.uint64(CODE) | self.codes[at + o], used + CODE
        order = np.argsort(key, kind="stable")
        key, doc = key[order], self.doc[at[order]]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.flatnonzero(new)
        texts = np.add.reduceat((new | np.concatenate([[True], doc[1:] != doc[:-1]])).astype(np.int64), first)
        return at[order[first]], np.diff(np.append(first, len(key))), texts


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    held, size = [], 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            held.append(text)
            size += len(text)
            if size >= PIECE:
                yield Piece.of(held)
                held, size = [], 0
    if held:
        yield Piece.of(held)


def _has(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def bitmap_of(strings: DataFrame) -> np.ndarray:
    """The bitmap of the strings whose `bit` is given, in bytes."""
    place = F.col("bit") + 1
    rows = strings.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(1 << (BITMAP - 3), np.uint8)
    for r in rows.collect():  # as many bytes as the bitmap has
        start = (r["bucket"] - 1) * len(r["bits"])
        out[start : start + len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
    return out


def string_counts(runs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """(word, bit, n, docs): occurrences and texts of every character and of every longer string that occurs `min_count` times."""
    levels = []
    for k in range(1, longest + 1):
        frequent = runs.sparkSession.sparkContext.broadcast(bitmap_of(levels[-1].filter(F.col("n") >= min_count)) if levels else None)

        def count(batches: Iterator[pa.RecordBatch], k: int = k, frequent=frequent) -> Iterator[pa.RecordBatch]:
            for piece in _pieces(batches):
                wanted = piece.inside(k)
                if k > 1:
                    shorter = _has(frequent.value, piece.bits(k - 1))
                    wanted &= shorter[:-1] & shorter[1:]
                at = np.flatnonzero(wanted)
                if len(at):
                    first, n, texts = piece.distinct(at, k)
                    words = pa.array([piece.text[i : i + k] for i in first.tolist()], pa.string())
                    yield pa.RecordBatch.from_arrays([words, pa.array(piece.bits(k)[first]), pa.array(n), pa.array(texts)], ["word", "bit", "n", "docs"])

        parts = runs.mapInArrow(count, "word string, bit long, n long, docs long")
        counts = parts.groupBy("word").agg(F.any_value("bit").alias("bit"), F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        # rare characters still count towards the corpus size
        levels.append(stored(counts if k == 1 else counts.filter(F.col("n") >= min_count), "string_counts"))
    return reduce(DataFrame.unionByName, levels)


def neighbour_counts(runs: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """(word, before, after, n) for the given (word, bit) of two characters and more; the edge of a run is a neighbour too."""
    wanted = runs.sparkSession.sparkContext.broadcast(bitmap_of(words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            for k in range(2, longest + 1):
                at = np.flatnonzero(piece.inside(k) & _has(wanted.value, piece.bits(k)))
                if len(at):
                    first, n, _ = piece.distinct(at - 1, k + 2)
                    found = [piece.text[i : i + k + 2] for i in first.tolist()]
                    columns = [pa.array(c, pa.string()) for c in ([f[1:-1] for f in found], [f[0] for f in found], [f[-1] for f in found])]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], ["word", "before", "after", "n"])

    return runs.mapInArrow(count, "word string, before string, after string, n long").join(words.select("word"), "word", "left_semi")


def cohesion(counts: DataFrame, words: DataFrame) -> DataFrame:
    """(word, cohesion): the least value of n * T / (n of u * n of v) over all cuts of a word into u and v.

    T is the number of characters; `counts` must hold every part of the words.
    """
    size = counts.filter(F.char_length("word") == 1).agg(F.sum("n")).first()[0] or 0
    cuts = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.char_length("word") - 1)).alias("cut"))
    parts = cuts.select(
        "word", "n", F.substring("word", F.lit(1), F.col("cut")).alias("u"), F.substring("word", F.col("cut") + 1, F.char_length("word")).alias("v")
    )
    u = counts.select(F.col("word").alias("u"), F.col("n").cast("double").alias("n_u"))
    v = counts.select(F.col("word").alias("v"), F.col("n").cast("double").alias("n_v"))
    ratio = F.col("n") * F.lit(float(size)) / (F.col("n_u") * F.col("n_v"))
    return parts.join(u, "u").join(v, "v").groupBy("word").agg(F.min(ratio).alias("cohesion"))


def freedom(neighbours: DataFrame) -> DataFrame:
    """(word, freedom): the smaller entropy, in nats, of the characters before and after a word."""
    sides = F.array(
        F.struct(F.lit("before").alias("side"), F.col("before").alias("char")), F.struct(F.lit("after").alias("side"), F.col("after").alias("char"))
    )
    chars = neighbours.select("word", "n", F.inline(sides)).groupBy("word", "side", "char").agg(F.sum("n").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    return chars.groupBy("word", "side").agg(entropy.alias("entropy")).groupBy("word").agg(F.min("entropy").alias("freedom"))


def new_words(
    docs: DataFrame,
    dictionary: DataFrame,
    min_count: int = 20,
    longest: int = 4,
    min_cohesion: float = 30.0,
    min_freedom: float = 1.0,
) -> DataFrame:
    """(word, n, docs, cohesion, freedom) of strings in (text) that are words by their use but not in `dictionary` (word)."""
    runs = stored(han_runs(docs), "han_runs")
    counts = string_counts(runs, longest, min_count)
    unknown = counts.filter(F.char_length("word") > 1).join(dictionary.select("word"), "word", "left_anti")
    firm = unknown.join(cohesion(counts, unknown.select("word", "n")), "word").filter(F.col("cohesion") >= min_cohesion)
    firm = stored(firm, "firm_strings")
    free = freedom(neighbour_counts(runs, firm, longest))
    return firm.join(free, "word").filter(F.col("freedom") >= min_freedom).select("word", "n", "docs", "cohesion", "freedom")
