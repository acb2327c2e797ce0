"""Mix document sources to target weights, repeating or cutting each source at its budget.

Every row gets a random but repeatable key from its id. A source is read in key
order: whole passes while its budget covers the source, then one part pass that
ends where the running total of words comes nearest to the rest of the budget.
Keys are spread evenly, so equal key ranges hold about equally many rows: ranges
are sorted and summed in tasks of their own, and only range totals are added up
across tasks. A source that holds most rows thus gets most ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that one key range of a source holds, on average.
RANGE_ROWS = 20_000
#: Passes over one source, at most.
MOST_PASSES = 3
#: Sources, at most: weights and targets are settled on the driver, one row per source.
MOST_SOURCES = 1_000_000
#: Columns that a mix adds.
RESULTS = ("size", "source_size", "target", "passes", "taken")


def word_count(text: str = "text"):
    """Words of a text: runs of characters other than space and U+0009 to U+000D; 0 for null."""
    solid = F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(solid) > 0, F.size(F.split(solid, "[ \\t-\\r]+"))).otherwise(0).cast("long")


def rising_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, 2, 3 ... for sources in code-point order, null last."""
    return {s: 1.0 + i % 3 for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = MOST_PASSES) -> dict[str | None, float]:
    """Split the sum of all sizes by weight; no target exceeds `most` times its source's size.

    What a source cannot take is shared again among the others by weight.
    """
    open_, left, out = dict(sizes), float(sum(sizes.values())), {}
    while open_:
        unit = left / (sum(weights[s] for s in open_) or 1)
        full = [s for s in open_ if weights[s] * unit > most * open_[s]]
        if not full:
            return out | {s: weights[s] * unit for s in open_}
        for s in full:
            out[s] = float(most * open_.pop(s))
            left -= out[s]
    return out


def mix_sources(
    docs: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]] = rising_weights, seed: int = 7
) -> DataFrame:
    """`docs` (doc_id, text, source, ...) with size, source_size, target, passes and taken.

    size counts words, passes says how often the mix takes the document (0 to 3)
    and taken is size * passes. Null and blank texts have size 0; null is a
    source of its own. Rows that repeat an id are separate rows. The same rows
    give the same mix. Columns of these five names are replaced.
    """
    own = docs.drop(*RESULTS).withColumn("size", word_count())
    totals = own.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows"))
    found = totals.limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them before mixing")
    sizes = {r["source"]: r["n"] for r in found}
    targets = share_out(sizes, weigh(list(sizes)))
    plan = docs.sparkSession.createDataFrame(
        [(i, r["source"], r["n"], targets[r["source"]], 1 + r["rows"] // RANGE_ROWS) for i, r in enumerate(found)],
        T.StructType().add("_number", "long").add("_source", "string").add("source_size", "long").add("target", "double").add("_ranges", "long"),
    )
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 24)
    keyed = (
        own.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_key", key)
        .withColumn("_tie", F.xxhash64("text"))
        .withColumn("_range", F.floor(F.col("_key") * F.col("_ranges") / F.lit(float(1 << 40))).cast("long"))
    )
    # sources go by number from here: joining on nullable names would shuffle all documents a second time
    ranges = keyed.groupBy("_number", "_range").agg(F.sum("size").alias("_n"))
    before = Window.partitionBy("_number").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_number", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_number", "_range").orderBy("_key", "doc_id", "size", "_tie")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9)
    rest = F.col("target") - whole * F.col("source_size")
    middle = F.col("_before") + F.col("_upto") - F.col("size") / 2
    return (
        keyed.withColumn("_upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(ranges, ["_number", "_range"])
        .withColumn("passes", (whole + (middle < rest).cast("int")).cast("int"))
        .withColumn("taken", F.col("size") * F.col("passes"))
        .drop("_number", "_source", "_ranges", "_key", "_tie", "_range", "_upto", "_before")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, columns as in `docs`."""
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in RESULTS}
    mixed = mix_sources(docs.withColumnsRenamed(aside))
    copies = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("passes"))))
    return copies.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def source_mix(spark, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "passes")
