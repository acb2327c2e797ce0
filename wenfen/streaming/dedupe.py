"""Streaming de-duplication of arriving test articles.

A row (taken in fetched_at, id, text order) is emitted when its id was
never emitted and its non-blank text differs from every text emitted in
the 24 hours up to its own fetch time. The decision for one row depends on
earlier decisions, so each micro-batch is resolved in rounds: a row whose
earlier same-id and same-text rivals are all settled is emitted, rows it
rules out are dropped, and the rest wait for the next round. Every round
emits at least the earliest open row; in practice a batch settles in two or
three rounds.

State between batches is two tables written per batch id: the ids ever
emitted (append-only, needed to reject any later version of an id) and the
emitted texts of the last 24 hours (as 128-bit digests, overwritten per
batch), so text state stays bounded by one day of articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_HOUR, is_blank
from ..operators.ranking import previous_in_group
from ..plans.context import Corpus
from .jobs import StreamPaths, drain, read_stream
from .log import BatchLog

WINDOW_MICROS = 24 * MICROS_PER_HOUR
OUT_SCHEMA = "id bigint, text string, fetched_at timestamp"
IDS_SCHEMA = "id bigint"
TEXTS_SCHEMA = "text_key string, fetched_at timestamp"


def _order():
    return [F.col("fetched_at").asc(), F.col("id").asc(), F.col("text").asc()]


def resolve_batch(rows: DataFrame, seen_ids: DataFrame, recent_texts: DataFrame) -> DataFrame:
    """Rows of one batch that are emitted, given the state before the batch."""
    cand = (
        rows.select("id", F.coalesce("text", F.lit("")).alias("text"), "fetched_at")
        .distinct()  # no two rows tie in the order below, so each round settles its first row
        .withColumn("text_key", F.when(is_blank("text"), F.lit(None)).otherwise(F.md5("text")))
        .withColumn("t", F.unix_micros("fetched_at"))
        .join(seen_ids, "id", "left_anti")
    )
    # texts emitted in earlier batches within 24 h before the row
    old = recent_texts.select("text_key", F.unix_micros("fetched_at").alias("et"))
    blocked = cand.join(old, "text_key").filter((F.col("et") <= F.col("t")) & (F.col("et") >= F.col("t") - WINDOW_MICROS))
    cand = cand.join(blocked.select("id", "text", "t").distinct(), ["id", "text", "t"], "left_anti").checkpoint()
    emitted_parts = []
    while cand.take(1):
        by_id = Window.partitionBy("id").orderBy(*_order())
        # blank texts (null key) and syndicated stories form hot groups: take the lag range-partitioned
        ranked = previous_in_group(
            cand.withColumn("first_of_id", F.row_number().over(by_id) == 1), "text_key", ["t", "id", "text"], "t", "prev_t"
        )
        text_free = F.col("text_key").isNull() | F.col("prev_t").isNull() | (F.col("prev_t") < F.col("t") - WINDOW_MICROS)
        ready = ranked.filter(F.col("first_of_id") & text_free).select("id", "text", "text_key", "t", "fetched_at").checkpoint()
        emitted_parts.append(ready)
        # drop every open row ruled out by this round's emissions
        rest = cand.join(ready.select("id", "text", "t"), ["id", "text", "t"], "left_anti")
        rest = rest.join(ready.select("id"), "id", "left_anti")
        hit = ready.filter(F.col("text_key").isNotNull()).select("text_key", F.col("t").alias("et"))
        ruled = rest.join(hit, "text_key").filter(
            (F.col("et") <= F.col("t")) & (F.col("et") >= F.col("t") - WINDOW_MICROS)
        )
        cand = rest.join(ruled.select("id", "text", "t").distinct(), ["id", "text", "t"], "left_anti").checkpoint()
    if not emitted_parts:
        return rows.sparkSession.createDataFrame([], "id bigint, text string, text_key string, t bigint, fetched_at timestamp")
    out = emitted_parts[0]
    for p in emitted_parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_stream(spark: SparkSession, source: str, paths: StreamPaths) -> BatchLog:
    out = BatchLog(spark, f"{paths.sink}/emitted", OUT_SCHEMA)
    ids = BatchLog(spark, f"{paths.sink}/ids", IDS_SCHEMA)
    texts_root = f"{paths.sink}/texts"

    def texts_before(bid: int) -> DataFrame:
        if bid == 0:
            return spark.createDataFrame([], TEXTS_SCHEMA)
        return spark.read.schema(TEXTS_SCHEMA).parquet(f"{texts_root}/v={bid - 1}")

    def handle(df: DataFrame, bid: int) -> None:
        seen = ids.read(with_batch=True).filter(F.col("batch") < bid).select("id") if bid else spark.createDataFrame([], IDS_SCHEMA)
        emitted = resolve_batch(df, seen, texts_before(bid))
        out.write(emitted.select("id", "text", "fetched_at"), bid)
        ids.write(emitted.select("id"), bid)
        newest = spark.read.schema(OUT_SCHEMA).parquet(f"{out.path}/batch={bid}").agg(F.max("fetched_at")).first()[0]
        prior = texts_before(bid)
        fresh = emitted.filter(F.col("text_key").isNotNull()).select("text_key", "fetched_at")
        keep = prior.unionByName(fresh)
        if newest is not None:
            keep = keep.filter(F.unix_micros("fetched_at") >= F.unix_micros(F.lit(newest)) - WINDOW_MICROS)
        keep.write.mode("overwrite").parquet(f"{texts_root}/v={bid}")

    drain(read_stream(spark, source), paths, handle)
    return out


def stream_dedupe_articles(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    log = dedupe_stream(spark, c.tables.path("news_test"), StreamPaths.fresh(spark, "stream_dedupe"))
    return log.read().select("id", "text", "fetched_at")
