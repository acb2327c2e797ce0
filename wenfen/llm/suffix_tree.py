"""Log-likelihood of texts under a probabilistic suffix tree over words.

States of the tree are contexts of no, one or two words. The root predicts words
by their smoothed frequency. A longer context becomes a state if it predicts the
words that follow it better than the next shorter state does, each occurrence
judged by the others of its context (a divergence with one left out); so contexts
seen once, or followed by the same words as everything else, are no states. A
state mixes its own counts with the shorter state's prediction, in proportion to
the number of different words seen after it. A word is scored by the longest
state that its preceding words end in.

Symbols are the most frequent words (`SYMBOLS` at most, a bounded broadcast), the
end of a text, and one symbol for all other words, whose own frequencies tell
them apart. How often each word occurs is known for all of them.

Counts grow with the corpus and stay distributed. Every word goes, packed with the
two before it, to a bucket of its context; the bucket fits that branch of the tree
and returns by how much each text gains over the root. A context with more
occurrences than a bucket should hold is counted beforehand, by partial sums, and
its occurrences are dealt over several buckets that all receive its counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, stored
from . import words
from .words import mix

BITS = 20
#: Words that are symbols of their own, at most: 16 bytes each in memory.
SYMBOLS = (1 << BITS) - 2
REST, END = 0, 1
END_HASH = np.uint64(0)
#: Tokens that a bucket holds on average, and tokens that a task packs at once.
BUCKET_TOKENS = 1 << 20
PACK_TOKENS = 1 << 21


@dataclass
class Alphabet:
    """Symbols with their probability at the root and their occurrences; `hashes` lists words in order, from symbol 2."""

    hashes: np.ndarray
    root: np.ndarray
    seen: np.ndarray
    heat: np.ndarray

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        found = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), dtype=bool)
        return np.where(hashes == END_HASH, END, np.where(found, at + 2, REST)).astype(np.uint64)


def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, hashes of their words and ends, offsets by row) for runs of texts of about `PACK_TOKENS` tokens or less."""
    for batch in batches:
        first, hashes, sizes = 0, [], []
        for row, data, ends in words.text_slices(batch.column("text")):
            own, at = words.word_hashes(data, ends)
            hashes.append(np.insert(own, at[1:], END_HASH))
            sizes.append(np.diff(at) + 1)
            after = row + len(at) - 1
            if sum(map(len, hashes)) >= PACK_TOKENS or after == batch.num_rows:
                yield batch.slice(first, after - first), np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
                first, hashes, sizes = after, [], []


def _flags(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, heat): occurrences in the texts to learn from and in all texts, as a written table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, at in read_tokens(batches):
            word, which, heat = np.unique(hashes, return_inverse=True, return_counts=True)
            n = np.bincount(which, weights=np.repeat(_flags(batch), np.diff(at)), minlength=len(word)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n), pa.array(heat)], ["word", "n", "heat"])

    parts = docs.select("text", "learn").mapInArrow(count, "word long, n long, heat long")
    return stored(parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("heat").alias("heat")), "word_counts")


def alphabet_of(counts: DataFrame, total: int, kinds: int) -> Alphabet:
    """The words at or above the lowest frequency class that leaves at most `SYMBOLS` of them."""
    grade = F.floor(F.log2("heat") * 16)
    plain = counts.filter(F.col("word") != int(END_HASH))
    sizes = sorted(plain.groupBy(grade.alias("grade")).count().collect(), reverse=True)  # at most 16 classes a doubling
    fit = np.cumsum([r["count"] for r in sizes]) <= SYMBOLS
    least = sizes[int(fit.sum()) - 1]["grade"] if fit.any() else 1 << 20
    rows = plain.filter(grade >= least).toArrow()
    hashes = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    end = counts.filter(F.col("word") == int(END_HASH)).select("n", "heat").first() or (0, 0)
    all_heat = counts.agg(F.sum("heat")).first()[0] or 0
    n, heat = rows["n"].to_numpy()[order], rows["heat"].to_numpy()[order]
    share = np.concatenate([[0, end[0] + 0.5], n + 0.5]) / (total + 0.5 * (kinds + 1))
    share[REST] = max(1 - share.sum(), 0.5 / (total + 0.5 * (kinds + 1)))
    return Alphabet(hashes[order], share, np.concatenate([[0, end[0]], n]), np.concatenate([[all_heat - end[1] - heat.sum(), end[1]], heat]))


def histories(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word before, word before that) of every symbol; texts begin after an end, with nothing before it."""
    last = np.concatenate([[END], symbols[:-1]]).astype(np.uint64)
    return last, np.where(last == END, np.uint64(END), np.concatenate([[END], last[:-1]]).astype(np.uint64))


def join(*symbols: np.ndarray) -> np.ndarray:
    """Symbols packed into one integer each, the first in the highest place."""
    out = np.zeros(1, dtype=np.uint64)
    for s in symbols:
        out = out << np.uint64(BITS) | np.asarray(s, dtype=np.uint64)
    return out


class Level:
    """Contexts of one length with the counts of what follows them, and which of them are states.

    `keys` are contexts joined with a following symbol, ascending; `shorter` gives
    the probability of that symbol in the next shorter state.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray, shorter: np.ndarray):
        self.keys, self.n = keys, n
        self.contexts, of = np.unique(keys >> np.uint64(BITS), return_inverse=True)
        self.total = np.bincount(of, weights=n, minlength=len(self.contexts))
        self.kinds = np.bincount(of, minlength=len(self.contexts)).astype(np.float64)
        others, kinds = self.total[of] - 1, self.kinds[of] - (n == 1)
        left_out = (n - 1 + kinds * shorter) / np.maximum(others + kinds, 1)
        gain = np.where(others > 0, n * np.log(np.maximum(left_out, 1e-300) / shorter), 0.0)
        self.is_state = np.bincount(of, weights=gain, minlength=len(self.contexts)) > 0

    def chance(self, keys: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probability of the last symbol of each key in its context, or `shorter` where that is no state."""
        if not len(self.keys):
            return shorter
        context = keys >> np.uint64(BITS)
        of = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        n = np.where(self.keys[at] == keys, self.n[at], 0)
        mixed = (n + self.kinds[of] * shorter) / (self.total[of] + self.kinds[of])
        return np.where((self.contexts[of] == context) & self.is_state[of], mixed, shorter)


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with their summed counts."""
    kept, of = np.unique(keys, return_inverse=True)
    return kept, np.bincount(of, weights=n, minlength=len(kept))


def gains(events: np.ndarray, learn: np.ndarray, root: np.ndarray, counted: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """log10 of each event's probability in its longest state over that at the root.

    An event joins the word before, the one before that, and the word itself.
    `counted` holds, for contexts of one and of two words, keys and counts of
    contexts that other buckets share; they replace what this bucket has seen.
    """
    distinct, of = np.unique(events, return_inverse=True)
    n = np.bincount(of, weights=learn, minlength=len(distinct))

    def merged(keys: np.ndarray, more: np.ndarray, more_n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = (n > 0) & ~np.isin(keys >> np.uint64(BITS), more >> np.uint64(BITS))
        return summed(np.concatenate([keys[own], more]), np.concatenate([n[own], more_n]))

    keys, counts = merged(without_second(distinct), *counted[0])
    one = Level(keys, counts, root[last_of(keys)])

    def chance_after_one(events: np.ndarray) -> np.ndarray:
        return one.chance(without_second(events), root[last_of(events)])

    keys, counts = merged(distinct, *counted[1])
    two = Level(keys, counts, chance_after_one(keys))
    return np.log10(two.chance(distinct, chance_after_one(distinct)) / root[last_of(distinct)])[of]


def last_of(keys: np.ndarray) -> np.ndarray:
    """The following symbol of each key."""
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)


def without_second(events: np.ndarray) -> np.ndarray:
    """Events cut to the word before and the word itself."""
    return events >> np.uint64(2 * BITS) << np.uint64(BITS) | last_of(events).astype(np.uint64)


@dataclass
class Deal:
    """Which bucket an event goes to.

    Contexts of one word with more than `most` occurrences are dealt over
    several buckets by the word before; where that pair has too many as well, by
    the run of texts. `pairs` lists such pairs in order: at most one for every
    `most` tokens of the corpus.
    """

    heat: np.ndarray
    pairs: np.ndarray
    pair_heat: np.ndarray
    buckets: int
    most: int

    def _bucket(self, word, group, turn) -> np.ndarray:
        at = mix(mix(mix(np.asarray(word, dtype=np.uint64)) + np.asarray(group, dtype=np.uint64)) + np.asarray(turn, dtype=np.uint64))
        return (at % np.uint64(self.buckets)).astype(np.int64)

    def of(self, last: np.ndarray, second: np.ndarray, run: int) -> np.ndarray:
        groups = (self.heat[last.astype(np.int64)] // self.most + 1).astype(np.uint64)
        group, turn = mix(second) % groups, np.zeros(len(last), dtype=np.uint64)
        if len(self.pairs):
            pair = join(last, second)
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            hot = self.pairs[at] == pair
            group = np.where(hot, groups + second, group)
            turn = np.where(hot, np.uint64(run) % (self.pair_heat[at] // self.most + 1).astype(np.uint64), turn)
        return self._bucket(last, group, turn)

    def shared(self) -> set[tuple[int, int, int]]:
        """(length, context, bucket) for every bucket that needs counts of a context dealt over several."""
        out = set()
        for w in np.flatnonzero(self.heat > self.most).tolist():
            groups = int(self.heat[w]) // self.most + 1
            out |= {(1, w, int(b)) for b in self._bucket(np.full(groups, w), np.arange(groups), 0)}
        for pair, heat in zip(self.pairs.tolist(), self.pair_heat.tolist(), strict=True):
            word, second = pair >> BITS, pair & ((1 << BITS) - 1)
            turns = np.arange(heat // self.most + 1)
            group = int(self.heat[word]) // self.most + 1 + second
            for b in self._bucket(np.full(len(turns), word), group, turns).tolist():
                out |= {(1, word, b), (2, pair, b)}
        return out


def followers(docs: DataFrame, alphabet, contexts: np.ndarray, length: int) -> DataFrame:
    """(key, n, heat) of everything that follows the given contexts of one or two words, as a written table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, at in read_tokens(batches):
            symbols = alphabet.value.symbols(hashes)
            context = join(*histories(symbols)[:length])
            hit = np.isin(context, contexts)
            key, which, heat = np.unique((context << np.uint64(BITS) | symbols)[hit], return_inverse=True, return_counts=True)
            n = np.bincount(which, weights=np.repeat(_flags(batch), np.diff(at))[hit], minlength=len(key)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n), pa.array(heat)], ["key", "n", "heat"])

    parts = docs.select("text", "learn").mapInArrow(count, "key long, n long, heat long")
    return stored(parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("heat").alias("heat")), "followers")


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an integer or float array, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


#: Rows between the buckets: packed events, then gains, of one run of texts, or the keys of its texts.
PACKED = "bucket long, run long, size int, {} binary, texts binary, keys binary"


def text_gains(docs: DataFrame, alphabet, tokens: int) -> DataFrame:
    """(key, gain): log10 by which the tree raises the probability of each text over the root's."""
    spark, letters = docs.sparkSession, alphabet.value
    hot = np.flatnonzero(letters.heat > BUCKET_TOKENS)
    none = spark.createDataFrame([], "key long, n long, heat long")
    after_one = followers(docs, alphabet, hot, 1) if len(hot) else none
    found = {(r["key"] & ((1 << BITS) - 1)) << BITS | r["key"] >> BITS: r["heat"] for r in after_one.filter(F.col("heat") > BUCKET_TOKENS).collect()}
    if END in hot:
        found[END << BITS | END] = int(letters.heat[END])  # the beginning of a text
    pairs = np.array(sorted(found), dtype=np.uint64)
    after_two = followers(docs, alphabet, pairs, 2) if len(pairs) else none
    deal = Deal(letters.heat, pairs, np.array([found[p] for p in pairs.tolist()], dtype=np.int64), tokens // BUCKET_TOKENS + 1, BUCKET_TOKENS)
    targets = spark.createDataFrame(sorted(deal.shared()), "length int, context long, bucket long")
    both = after_one.withColumn("length", F.lit(1)).unionByName(after_two.withColumn("length", F.lit(2))).filter("n > 0")
    lists = both.groupBy("length", F.shiftright("key", BITS).alias("context")).agg(F.collect_list(F.struct("key", "n")).alias("counts"))
    counted = lists.join(targets, ["length", "context"]).select("bucket", "length", F.col("counts.key").alias("key"), F.col("counts.n").alias("n"))
    dealt = spark.sparkContext.broadcast(deal)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch, hashes, at in read_tokens(batches):
            symbols = alphabet.value.symbols(hashes)
            last, second = histories(symbols)
            learn = np.repeat(_flags(batch), np.diff(at)).astype(np.uint64)
            events = join(last, second, symbols) << np.uint64(1) | learn
            text = np.repeat(np.arange(len(at) - 1, dtype=np.uint32), np.diff(at))
            bucket = dealt.value.of(last, second, run)
            order = np.lexsort((events, bucket))
            events, text, bucket = events[order], text[order], bucket[order]
            ends = np.concatenate([np.flatnonzero(np.diff(bucket, prepend=-1)), [len(bucket)]])
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                yield _row("events", int(bucket[a]), run, int(b - a), pack(events[a:b]), pack(text[a:b]), None)
            keys = batch.column("key").to_numpy()
            yield _row("events", int(mix(np.array([run], dtype=np.uint64))[0] % np.uint64(dealt.value.buckets)), run, len(keys), None, None, pack(keys))
            run += 1

    def fit(events: pa.Table, counted: pa.Table) -> pa.Table:
        rows = events.to_pylist()
        packed = [r for r in rows if r["keys"] is None]
        shared = []
        for length in (1, 2):
            own = counted.filter(pc.equal(counted["length"], length)).combine_chunks()
            shared.append(tuple(pc.list_flatten(own[c]).to_numpy().astype(kind) for c, kind in (("key", np.uint64), ("n", np.float64))))
        out = [_row("gains", None, r["run"], r["size"], None, None, r["keys"]) for r in rows if r["keys"] is not None]
        if packed:
            every = np.concatenate([unpack(r["events"], np.uint64, r["size"]) for r in packed])
            gain = gains(every >> np.uint64(1), every & np.uint64(1), alphabet.value.root, shared)
            at = 0
            for r in packed:
                sums = np.bincount(unpack(r["texts"], np.uint32, r["size"]), weights=gain[at : at + r["size"]])
                text = np.flatnonzero(sums).astype(np.uint32)
                out.append(_row("gains", None, r["run"], len(text), pack(sums[text].astype(np.float32)), pack(text), None))
                at += r["size"]
        return pa.Table.from_batches(out, _packed("gains"))

    def total(parts: pa.Table) -> pa.Table:
        rows = parts.to_pylist()
        keys = next(unpack(r["keys"], np.int64, r["size"]) for r in rows if r["keys"] is not None)
        sums = np.zeros(len(keys))
        for r in rows:
            if r["keys"] is None and r["size"]:
                sums[unpack(r["texts"], np.uint32, r["size"])] += unpack(r["gains"], np.float32, r["size"])
        return pa.table({"key": keys, "gain": sums})

    sent = docs.select("key", "text", "learn").mapInArrow(send, PACKED.format("events"))
    fitted = sent.groupBy("bucket").cogroup(counted.groupBy("bucket")).applyInArrow(fit, PACKED.format("gains"))
    return fitted.groupBy("run").applyInArrow(total, "key long, gain double")


def _packed(values: str) -> pa.Schema:
    kinds = {"bucket": pa.int64(), "run": pa.int64(), "size": pa.int32(), values: pa.binary(), "texts": pa.binary(), "keys": pa.binary()}
    return pa.schema(list(kinds.items()))


def _row(values: str, *fields) -> pa.RecordBatch:
    schema = _packed(values)
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(fields, schema, strict=True)], schema=schema)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text of (doc_id, text) by a tree fitted on the rows where `learn` is true.

    Returns doc_id, learn, n_tokens (words and one end), n_known (those seen in
    the texts learned from), train_tokens, base_score (log10 probability by
    smoothed word frequencies alone) and score (by the tree). Null and empty texts
    hold only their end. Repeated rows are scored each and learned from each; ids
    may be null or repeat. Other columns are ignored. Where `learn` is true for no
    row every score is 0. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text", F.col("text").isNull()))
    counts = word_counts(docs)
    size = counts.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("heat")).first()
    total, kinds, tokens = (x or 0 for x in size)
    alphabet = spark.sparkContext.broadcast(alphabet_of(counts, total, kinds))
    room = total + 0.5 * (kinds + 1)

    def base(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = alphabet.value
        root, known = np.log10(letters.root), letters.seen > 0
        root[REST] = np.log10(0.5 / room)  # as if never seen; those that were are raised later
        for batch, hashes, at in read_tokens(batches):
            symbols = letters.symbols(hashes).astype(np.int64)
            rest = symbols == REST
            ends = np.concatenate([[0], np.cumsum(np.add.reduceat(rest.astype(np.int32), at[:-1]))]).astype(np.int32)
            columns = [np.diff(at), np.add.reduceat(known[symbols].astype(np.int64), at[:-1]), np.add.reduceat(root[symbols], at[:-1])]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rest].view(np.int64)))
            own = batch.select(["doc_id", "key", "learn"])
            yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, columns), lists], [*own.schema.names, "n_tokens", "n_known", "base", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = stored(docs.mapInArrow(base, f"doc_id {kind}, key long, learn boolean, n_tokens long, n_known long, base double, rest array<long>"), "text_scores")
    rest = texts.filter(F.size("rest") > 0).dropDuplicates(["key"]).select("key", F.explode("rest").alias("word"))
    seen = rest.join(counts.filter("n > 0").select("word", "n"), "word")
    raised = seen.groupBy("key").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") * 2 + 1)).alias("raise"))
    gain = text_gains(docs, alphabet, tokens).groupBy("key").agg(F.max("gain").alias("gain"))
    base_score = F.col("base") + F.coalesce("raise", F.lit(0.0))
    return texts.join(raised, "key", "left").join(gain, "key", "left").select(
        "doc_id",
        "learn",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a tree learned from four fifths of them, chosen by a hash of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
