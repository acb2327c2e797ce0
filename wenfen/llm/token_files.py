"""Token-id shards: documents as token ids in wavelet-matrix files, and back.

Documents are range-partitioned and sorted by doc_id; each task encodes its
range and writes a file whenever `SHARD_TOKENS` ids are full, so memory does not
follow the size of a range. A file is written under a name of its own attempt,
and only files named in the returned manifest belong to the corpus: a repeated
or speculative task leaves a stray file at worst, never a damaged one.

File layout, little-endian: the magic bytes, then int64 values (tokens, bits,
documents), the documents' ids (lowest int64 for null), their token counts, and
the bit-planes one after another. Each block is compressed with zstandard and
preceded by its compressed size. Rank samples are rebuilt on opening.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder, ship_package, stored
from . import words
from .wavelet import WaveletMatrix

MAGIC = b"WVLTOKS1"
NO_ID = -(1 << 63)
#: Tokens of one file, about. Building its bit-planes takes some 20 bytes a token.
SHARD_TOKENS = 1 << 20
#: Text bytes of one range of documents, on average.
RANGE_BYTES = 24 << 20
#: Text bytes cut into words at once, but for longer texts.
SLICE_BYTES = 2 << 20
#: Words whose ids an encoder keeps, at most.
KEPT_WORDS = 1 << 19
#: A space as byte-level vocabularies write it.
SPACE = "\u0120"
#: Marks that often follow a word.
MARKS = ",."
#: A space before white space or the end of a text.
BLANK_AFTER_SPACE = r" ([\s\x0b\x1c-\x1f\x{85}\pZ]|$)"


class Encoder:
    """Token ids of texts by a `tokenizers` model.

    A byte-level model without normalizer always separates a space and the
    visible character after it from what stands before. Such texts are cut
    there, and each distinct piece is encoded once. Other models get whole texts.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(model)
        self.model.encode_special_tokens = True
        spec = json.loads(model)
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            spec["model"].get("type") == "BPE"
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
        )
        if self.by_piece:
            vocabulary = self.model.get_vocab()
            self.leads = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.leads[[i for t, i in vocabulary.items() if t[0] == SPACE]] = True
            self.marks = self._whole(list(MARKS))
        self.place: dict[str, int] = {}
        self.ids, self.at = np.zeros(1 << 16, dtype=np.uint32), np.zeros(1 << 16, dtype=np.int64)

    def _forget(self) -> None:
        """Keep the half of the words that was learned first: frequent words come early."""
        self.place = {p: i for p, i in self.place.items() if i < KEPT_WORDS // 2}

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32) for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, pieces: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        known, used = len(self.place), self.at[len(self.place)]
        end = known + len(pieces)
        self.at = _room(self.at, end + 1)
        self.at[known + 1 : end + 1] = used + np.cumsum(sizes)
        self.ids = _room(self.ids, self.at[end])
        self.ids[used : self.at[end]] = ids
        self.place.update(zip(pieces, range(known, end), strict=True))

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids of new pieces, each encoded with the space before it."""
        new = {p for p in pieces if p not in self.place}
        if not new:
            return
        # letters and a mark after them are encoded apart, so a word is learned once with or without the mark
        marked = [p for p in new if p[-1:] in MARKS and p[:-1].isalpha()]
        words = new.difference(marked).union(p[:-1] for p in marked if p[:-1] not in self.place)
        # letters are one word to the model, which needs no offsets and cuts then
        letters = [p for p in words if p.isascii() and p.isalpha()]
        found = [[t.id for t in self.model.model.tokenize(SPACE + p)] for p in letters]
        self._add(letters, np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32))
        words.difference_update(letters)
        # pieces without inner spaces share texts: exactly their first tokens begin with a space
        plain, rest = [p for p in words if " " not in p], [p for p in words if " " in p]
        flat = np.concatenate([*self._whole([" " + " ".join(plain[i : i + 1000]) for i in range(0, len(plain), 1000)]), np.zeros(0, dtype=np.uint32)])
        self._add(plain, np.diff(np.flatnonzero(self.leads[flat]), append=len(flat)), flat)
        if rest:
            found = self._whole([" " + p for p in rest])
            self._add(rest, np.array([len(x) for x in found]), np.concatenate(found))
        for mark, ids in zip(MARKS, self.marks, strict=True):
            own = [p for p in marked if p[-1] == mark]
            if own:
                stems, sizes = self._ids_of([p[:-1] for p in own])
                self._add(own, sizes + len(ids), np.insert(stems, np.repeat(np.cumsum(sizes), len(ids)), np.tile(ids, len(own))))

    def _ids_of(self, pieces: list[str], order: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """(ids of known pieces one after another, how many each has), the pieces taken in the given order."""
        which = np.fromiter(map(self.place.__getitem__, pieces), np.int64, len(pieces))
        first = self.at[which]
        first, sizes = first[order], (self.at[which + 1] - first)[order]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; the array holds no nulls."""
        if not self.by_piece or not len(texts):
            return self._whole(texts.to_pylist())
        if len(self.place) > KEPT_WORDS:
            self._forget()
        cut = cut_at_spaces(texts)
        heads = self._whole(pc.list_element(cut, 0).to_pylist())
        # each different piece is looked up once for all its places
        kinds = pc.list_flatten(pc.list_slice(cut, 1)).dictionary_encode()
        pieces = kinds.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(pieces)
        ids, sizes = self._ids_of(pieces, kinds.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(pc.list_value_length(cut).to_numpy() - 1)]
        return [np.concatenate([head, own]) for head, own in zip(heads, np.split(ids, ends[:-1]), strict=True)]


def cut_at_spaces(texts: pa.Array) -> pa.Array:
    """The pieces of each text: it is cut at every space with a visible character after it."""
    if not pc.any(pc.match_substring_regex(texts, BLANK_AFTER_SPACE)).as_py():
        return pc.split_pattern(texts, " ")
    return pa.array([re.split(r" (?=\S)", t) for t in texts.to_pylist()], pa.list_(pa.string()))


@lru_cache(maxsize=1)
def encoder_of(model: str) -> Encoder:
    """One encoder per Python worker, so later tasks find its words."""
    return Encoder(model)


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """The array, moved into at least twice its room if `size` values don't fit."""
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, len(values)), dtype=values.dtype)])


def location(path: str) -> str:
    """A Spark path as the address that Arrow's file systems take."""
    if ":/" not in path:
        return f"file://{os.path.abspath(path)}"
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path))


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(location(path))


def write_shard(path: str, doc_ids: np.ndarray, counts: np.ndarray, tokens: np.ndarray, bits: int) -> None:
    """Write one new file; never replaces one."""
    head = np.array([len(tokens), bits, len(doc_ids)], dtype="<i8")
    blocks = [head, doc_ids.astype("<i8"), counts.astype("<i8"), *WaveletMatrix.build(tokens, bits).planes]
    fs, name = _open(path)
    if fs.get_file_info(name).type != pa.fs.FileType.NotFound:
        raise FileExistsError(path)
    press = zstandard.ZstdCompressor(level=1)
    with fs.open_output_stream(name, compression=None) as out:
        out.write(MAGIC)
        for b in blocks:
            packed = press.compress(b.tobytes())
            out.write(len(packed).to_bytes(8, "little") + packed)


def read_shard(path: str) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """(document ids, their token counts, the tokens as a wavelet matrix)."""
    fs, name = _open(path)
    with fs.open_input_stream(name, compression=None) as f:
        data = f.read()
    if data[:8] != MAGIC:
        raise ValueError(f"{path} is no token shard")
    blocks, at = [], 8
    while at < len(data):
        size = int.from_bytes(data[at : at + 8], "little")
        blocks.append(zstandard.decompress(data[at + 8 : at + 8 + size]) if size else b"")
        at += 8 + size
    length, bits, _ = np.frombuffer(blocks[0], "<i8")
    planes = [np.frombuffer(b, np.uint8) for b in blocks[3:]]
    assert len(planes) == bits
    return np.frombuffer(blocks[1], "<i8"), np.frombuffer(blocks[2], "<i8"), WaveletMatrix.of_planes(int(length), planes)


def filled_shards(batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, their token counts, their tokens) of each file's share of (doc_id, text) rows.

    A worker holds one file's tokens and the words of one slice of text at a time.
    """
    ids, held, full = [], [], 0
    for batch in batches:
        for lo, _, ends in words.text_slices(batch.column(1), SLICE_BYTES):
            some = batch.slice(lo, len(ends) - 1)
            ids += some.column(0).fill_null(NO_ID).to_pylist()
            held += [np.append(x, np.uint32(end_id)).astype(kind) for x in encoder.encode(some.column(1))]
            full += sum(map(len, held[-len(some) :]))
            if full >= SHARD_TOKENS:
                yield np.array(ids), np.array([len(h) for h in held]), np.concatenate(held)
                ids, held, full = [], [], 0
    if held:
        yield np.array(ids), np.array([len(h) for h in held]), np.concatenate(held)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode `docs` (doc_id, text) into files below `folder`; returns their manifest.

    Manifest: part and shard (together the order of the files), path, documents,
    tokens, first (tokens in all files before). Files follow ascending doc_id,
    null first; equal ids are ordered by text. Each document ends with `end_id`;
    a null or empty text is that id alone. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as f:
        model = f.read()
    size = max(v for v in [*json.loads(model)["model"]["vocab"].values(), *(t["id"] for t in json.loads(model)["added_tokens"]), end_id])
    bits = max(1, int(size).bit_length())
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 1 + (own.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, kind = TaskContext.get().partitionId(), np.uint16 if bits <= 16 else np.uint32
        for shard, (ids, counts, tokens) in enumerate(filled_shards(batches, encoder_of(model), end_id, kind)):
            path = f"{folder}/{part:06d}-{shard:05d}-{uuid.uuid4().hex}.tokens"
            write_shard(path, ids, counts, tokens, bits)
            row = {"part": part, "shard": shard, "path": path, "documents": len(ids), "tokens": len(tokens)}
            yield pa.RecordBatch.from_pylist([row])

    written = (
        own.repartitionByRange(int(ranges), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, "part long, shard long, path string, documents long, tokens long")
    )
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return stored(written, "token_files").withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of a manifest."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids, counts, matrix = read_shard(path)
                tokens, ends = matrix.tokens(), np.cumsum(counts)
                sums = [zlib.crc32(tokens[e - n : e].astype("<u4").tobytes()) for e, n in zip(ends, counts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(first + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = manifest.select("path", "first").repartition(max(1, manifest.count()))
    return spread.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write `docs` as token files in a new shared folder and read their documents back."""
    folder = run_folder(docs.sparkSession, "token_files")
    return read_documents(write_token_files(docs, tokenizer, folder))


def corpus_tokens(spark, folder: str) -> DataFrame:
    """All documents as token files of the 50k byte-level vocabulary in TOKENIZER_DIR, read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_round_trip(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
