"""Language identification by compression.

Each language has a raw-content zstandard dictionary: a bounded sample of its
texts. A text belongs to the language whose dictionary lets it compress best.
Only letters and the marks on them are compared, in lower case; punctuation,
digits and other signs don't count.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

#: Sampled pieces of text per language, about; characters of a piece; bytes of one dictionary.
SAMPLE_TEXTS, SAMPLE_CHARS, DICTIONARY_BYTES = 200, 2_000, 110_000
#: Texts are compressed in pieces of so many bytes: a longer one would learn its language from itself.
PIECE = 4_096
#: Least saving of the best dictionary against the second for a decision to count as clear.
MARGIN = 0.01
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_BETWEEN = regex.compile(r"[^\p{L}\p{M}]+")


def letters(text: str | None) -> bytes:
    """The words of a text in lower case, vowel signs and accents included; empty if it has no letter."""
    return _BETWEEN.sub(" ", text.lower()).strip().encode() if text and _LETTER.search(text) else b""


def fit_languages(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language of `docs` (doc_id, text, lang), from a bounded sample of its texts.

    Texts are chosen by hash, about SAMPLE_TEXTS for each language, and so is the
    place in a long text that its piece is taken from. Pieces are added as long as
    they fit into the dictionary. Rows without language or text are left out.
    """
    own = docs.filter("lang is not null and length(text) > 0").select("doc_id", "lang", "text")
    counts = own.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    place = (F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))) + 1).cast("int")
    sample = (
        own.join(F.broadcast(counts), "lang")
        .filter(chance * F.col("count") < SAMPLE_TEXTS)
        .select("lang", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text"))
        .orderBy("lang", F.xxhash64("text"), "text")
        .collect()
    )
    found: dict[str, bytes] = {}
    for r in sample:
        piece, held = letters(r["text"]), found.get(r["lang"], b"")
        if piece and len(held) + len(piece) < DICTIONARY_BYTES:
            found[r["lang"]] = held + b" " + piece if held else piece
    return found


@lru_cache(maxsize=1)
def languages_of(dictionaries: tuple[tuple[str, bytes], ...]) -> Languages:
    """Compressors of a Python worker, kept from batch to batch."""
    return Languages(dict(dictionaries))


class Languages:
    """Compressors over the dictionaries."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = sorted(dictionaries)
        self.press = []
        for name in self.names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=3)
            self.press.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False))

    def guess(self, text: str | None) -> tuple[str, float]:
        """(language, how much smaller than with the second-best dictionary, 0 to 1)."""
        own = letters(text)
        if not own or not self.names:
            return UNKNOWN, 0.0
        pieces = [own[i : i + PIECE] for i in range(0, len(own), PIECE)]
        sizes = np.array([sum(len(p.compress(x)) for x in pieces) for p in self.press])
        best = int(sizes.argmin())
        return self.names[best], 1 - sizes[best] / np.delete(sizes, best).min() if len(sizes) > 1 else 1.0


def language_of(dictionaries: dict[str, bytes], text: str | Column) -> Column:
    """struct(lang, margin) for a text: `und` and 0 without letters."""

    fixed = tuple(sorted(dictionaries.items()))

    @F.arrow_udf("struct<lang:string,margin:double>")
    def guess(texts: pa.Array) -> pa.Array:
        languages = languages_of(fixed)
        found = [languages.guess(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([float(f[1]) for f in found], pa.float64())], names=["lang", "margin"]
        )

    return guess(text)


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """`docs` (text, ...) with lang_pred, score and clear; columns of these names are replaced.

    clear is false where the margin over the second language is narrow or the
    text has no letters; such a prediction is better not relied on.
    """
    ship_package(docs.sparkSession)
    return (
        docs.withColumn("_found", language_of(dictionaries, "text"))
        .withColumn("lang_pred", F.col("_found.lang"))
        .withColumn("score", F.col("_found.margin"))
        .withColumn("clear", F.col("score") >= MARGIN)
        .drop("_found")
    )


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document; a quarter of the ids, chosen by hash, is held out of the dictionaries."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs.drop("lang"), fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "clear")
