"""Structured Streaming jobs over arriving articles and annotator verdicts.

Each job reads its table as a file stream, does its per-row work (labels,
tokens, flags) in the streaming plan, and hands every micro-batch to a
`BatchLog` or a `CurrentTable` through `foreachBatch`. Checkpoints live under
the shared checkpoint folder, so a stopped job resumes where it left off. A
re-executed batch overwrites its own log folder, or merges without effect.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ..functions.columns import feed_key, hours_between, utc_hour_start
from ..operators import scoring as S
from ..plans.context import Corpus
from ..plans.labels import verdict_order
from ..plans.preparation import SQL_WS
from ..plans.scoring import Serving
from ..session import run_folder
from ..sources.current import CurrentTable
from .log import BatchLog, run_to_end

STALE_HOURS = 72


@dataclass
class StreamPaths:
    checkpoint: str
    sink: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamPaths":
        root = run_folder(spark, job)
        return cls(f"{root}/checkpoint", f"{root}/sink")


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of files, or one file of a folder."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isFile():
        # the file source watches folders; watch the parent for this one file name
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def drain(stream: DataFrame, paths: StreamPaths, handle) -> None:
    """Run a stream to the end of its available input with a foreachBatch handler."""
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


# ------------------------------------------------------------ classification

CLASSIFY_SCHEMA = "id bigint, label int, fetched_at timestamp, text string"


def classify_stream(spark: SparkSession, source: str, folder: str, paths: StreamPaths) -> CurrentTable:
    """Label each arriving version of a test article and keep the current one of each id."""
    serving = Serving(spark, folder)
    scorer_col = S.score_column(spark, "tokens", serving.scorer("textcnn"))
    prep = serving.corpus.serving_prep
    stream = read_stream(spark, source).select(
        "id", F.coalesce("text", F.lit("")).alias("text"), "fetched_at"
    )
    labelled = stream.withColumn("tokens", prep.tokens("text")).select(
        "id", S.top_class(scorer_col).alias("label"), "fetched_at", "text"
    )
    # the latest version counts, and of several with one time the smallest text
    table = CurrentTable(spark, paths.sink, CLASSIFY_SCHEMA, [F.col("fetched_at").desc(), F.col("text")])
    drain(labelled, paths, lambda df, _: table.merge(df))
    return table


def stream_classify_articles(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    table = classify_stream(spark, c.tables.path("news_test"), folder, StreamPaths.fresh(spark, "stream_classify"))
    return table.read().select("id", "label", "fetched_at")


# ------------------------------------------------------------ label upserts

VERDICT_SCHEMA = "id bigint, label int, updated_at timestamp"


def verdict_stream(spark: SparkSession, source: str, paths: StreamPaths) -> CurrentTable:
    """Merge arriving verdicts into a table of current verdicts; retractions stay in it as null labels."""
    table = CurrentTable(spark, paths.sink, VERDICT_SCHEMA, verdict_order())
    drain(read_stream(spark, source).select("id", "label", "updated_at"), paths, lambda df, _: table.merge(df))
    return table


def stream_label_updates_upsert(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    table = verdict_stream(spark, c.tables.path("label_updates"), StreamPaths.fresh(spark, "stream_labels"))
    return table.read().filter(F.col("label").isNotNull())


# ------------------------------------------------------------ late arrivals

LATE_SCHEMA = "id bigint, feed string, published_at timestamp, fetched_at timestamp, delay_hours double"
ONTIME_SCHEMA = "id bigint, text string, label int, feed string, published_at timestamp, fetched_at timestamp"


def is_late(published="published_at", fetched="fetched_at"):
    return F.col(published).isNotNull() & (hours_between(fetched, published) > STALE_HOURS)


def late_stream(spark: SparkSession, source: str, paths: StreamPaths) -> tuple[BatchLog, BatchLog]:
    """Split arrivals: late rows to a side table, the rest to the main table.

    Repeated rows are logged as they come and collapse on reading, so no row
    depends on how long the stream remembers earlier ones.
    """
    side = BatchLog(spark, f"{paths.sink}/late", LATE_SCHEMA)
    main = BatchLog(spark, f"{paths.sink}/main", ONTIME_SCHEMA)
    rows = read_stream(spark, source).withColumn("late", is_late())

    def handle(df: DataFrame, bid: int) -> None:
        df.persist()
        side.write(
            df.filter("late").select(
                "id",
                feed_key("feed").alias("feed"),
                "published_at",
                "fetched_at",
                hours_between("fetched_at", "published_at").alias("delay_hours"),
            ),
            bid,
        )
        main.write(df.filter(~F.col("late")).drop("late"), bid)
        df.unpersist()

    drain(rows, paths, handle)
    return side, main


def stream_late_articles(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    side, _ = late_stream(spark, c.tables.path("news_train"), StreamPaths.fresh(spark, "stream_late"))
    return side.read().distinct()


# ------------------------------------------------------------ feed volume

VOLUME_SCHEMA = "feed string, window_start timestamp, id bigint"
COUNT_SCHEMA = "feed string, window_start timestamp, articles bigint"
#: Hours from the start of a window to the last moment at which a row of it can be fetched without being stale.
OPEN_HOURS = STALE_HOURS + 1


class FeedVolume:
    """Distinct ids per feed and UTC publication hour.

    Arriving rows are logged. Once the newest fetch time leaves no time for fresh
    rows of a window, its count is appended to the results; windows that are still
    open are counted from their rows. Should files arrive out of order and bring
    rows of a finished window, its count is appended anew and the newest one holds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rows = BatchLog(spark, f"{path}/rows", VOLUME_SCHEMA)
        self.counts = BatchLog(spark, f"{path}/counts", COUNT_SCHEMA)
        self.clock = BatchLog(spark, f"{path}/clock", "newest timestamp")

    def _closed(self, until: int | None = None):
        """Condition that a window was finished when batch `until` had been read."""
        times = self.clock.read(with_batch=True)
        newest = (times if until is None else times.filter(F.col("batch") <= until)).agg(F.max("newest")).first()[0]
        return F.lit(False) if newest is None else hours_between(F.lit(newest), "window_start") > OPEN_HOURS

    def add(self, df: DataFrame, batch: int) -> None:
        df.persist()
        fresh = df.filter(F.col("published_at").isNotNull() & ~is_late())
        fresh = fresh.select(feed_key("feed").alias("feed"), utc_hour_start("published_at").alias("window_start"), "id")
        self.rows.write(fresh.distinct(), batch)
        self.clock.write(df.agg(F.max("fetched_at").alias("newest")), batch)
        before, now = self._closed(batch - 1), self._closed(batch)
        seen = self.rows.read(with_batch=True).filter((F.col("batch") <= batch) & now)
        again = seen.filter(before & (F.col("batch") == batch)).select("window_start").distinct()
        due = seen.filter(~before).unionByName(seen.filter(before).join(again, "window_start", "left_semi"))
        self.counts.write(self._counted(due), batch)
        df.unpersist()

    def _counted(self, rows: DataFrame) -> DataFrame:
        return rows.select("feed", "window_start", "id").distinct().groupBy("feed", "window_start").agg(F.count(F.lit(1)).alias("articles"))

    def read(self) -> DataFrame:
        """(feed, window_start, articles) of all windows."""
        final = self.counts.read(with_batch=True).groupBy("feed", "window_start").agg(F.max_by("articles", "batch").alias("articles"))
        return final.unionByName(self._counted(self.rows.read().filter(~self._closed())))


def feed_volume_stream(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None) -> FeedVolume:
    """Count arriving articles until the available input ends; stale rows are left out."""
    volume = FeedVolume(spark, paths.sink)
    drain(read_stream(spark, source, max_files).select("id", "feed", "published_at", "fetched_at"), paths, volume.add)
    return volume


def stream_feed_volume(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    return feed_volume_stream(spark, c.tables.path("news_train"), StreamPaths.fresh(spark, "stream_volume")).read()


def feed_burst_hours(spark: SparkSession, folder: str, min_articles: int = 10, factor: float = 3.0) -> DataFrame:
    """Hours whose count is at least `min_articles` and above `factor` x the previous day's mean."""
    counts = stream_feed_volume(spark, folder)
    prev = counts.select(
        "feed",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.lit(24)), lambda h: F.col("window_start") + F.make_interval(hours=h))
        ).alias("window_start"),
        F.col("articles").alias("prev_articles"),
    )
    # each hour's count is spread to the 24 following hours, then summed per target hour
    base = prev.groupBy("feed", "window_start").agg((F.sum("prev_articles") / 24.0).alias("base"))
    base = base.select(F.col("feed").alias("_feed"), F.col("window_start").alias("_start"), "base")
    same = F.col("feed").eqNullSafe(F.col("_feed")) & (F.col("window_start") == F.col("_start"))
    j = counts.join(base, same, "left").withColumn("base", F.coalesce("base", F.lit(0.0)))
    return j.filter((F.col("articles") >= min_articles) & (F.col("articles") > factor * F.col("base"))).select(
        "feed", "window_start", "articles", "base"
    )


# ------------------------------------------------------------ OOV rate

OOV_SCHEMA = "row string, window_start timestamp, tokens int, unknown int"


def oov_stream(spark: SparkSession, source: str, folder: str, paths: StreamPaths) -> BatchLog:
    serving = Serving(spark, folder)
    known = serving.vectors.ids
    bc = spark.sparkContext.broadcast(frozenset(known))

    @F.pandas_udf(IntegerType())
    def unknown_count(token_lists: pd.Series) -> pd.Series:
        words = bc.value
        return pd.Series([sum(1 for t in (a if a is not None else []) if t not in words) for a in token_lists])

    rows = (
        read_stream(spark, source)
        # repeated rows share this digest and count once when the log is read
        .withColumn("row", F.md5(F.to_json(F.struct("id", "text", "feed", F.unix_micros("published_at"), F.unix_micros("fetched_at")))))
        .withColumn("tokens", serving.corpus.serving_prep.tokens(F.coalesce("text", F.lit(""))))
        .select(
            "row",
            utc_hour_start("fetched_at").alias("window_start"),
            F.size("tokens").alias("tokens"),
            unknown_count("tokens").alias("unknown"),
        )
    )
    log = BatchLog(spark, paths.sink, OOV_SCHEMA)

    drain(rows, paths, lambda df, bid: log.write(df, bid))
    return log


def hourly_oov(log: BatchLog) -> DataFrame:
    agg = log.read().distinct().groupBy("window_start").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("unknown").cast("bigint").alias("unknown"),
    )
    return agg.withColumn("rate", F.try_divide(F.col("unknown").cast("double"), F.col("tokens")))


def stream_oov_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    log = oov_stream(spark, c.tables.path("news_test"), folder, StreamPaths.fresh(spark, "stream_oov"))
    return hourly_oov(log)


# Reference SQL (DuckDB): final verdict per id after all updates, retractions removed.
STREAM_LABEL_UPSERT_SQL = r"""
SELECT id, label, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, label IS NULL, label) AS rn
  FROM label_updates) WHERE rn = 1 AND label IS NOT NULL
"""

# Reference SQL (DuckDB): distinct late training rows.
STREAM_LATE_ARTICLES_SQL = (
    r"""
SELECT DISTINCT id, lower(regexp_replace(feed, '^WS+|WS+$', '', 'g')) AS feed, published_at, fetched_at,
       (epoch_us(fetched_at) - epoch_us(published_at)) / 3600000000.0 AS delay_hours
FROM (SELECT DISTINCT * FROM news_train)
WHERE published_at IS NOT NULL AND epoch_us(fetched_at) - epoch_us(published_at) > 72 * 3600000000
""".replace("WS", SQL_WS)
)

# Reference SQL (DuckDB): distinct ids per feed and UTC publication hour, stale rows excluded.
STREAM_FEED_VOLUME_SQL = (
    r"""
SELECT lower(regexp_replace(feed, '^WS+|WS+$', '', 'g')) AS feed,
       make_timestamp((epoch_us(published_at) // 3600000000) * 3600000000) AS window_start,
       count(DISTINCT id) AS articles
FROM news_train
WHERE published_at IS NOT NULL AND epoch_us(fetched_at) - epoch_us(published_at) <= 72 * 3600000000
GROUP BY 1, 2
""".replace("WS", SQL_WS)
)

# Reference SQL (DuckDB): hours with at least 10 articles and more than 3x the previous day's mean.
FEED_BURST_HOURS_SQL = (
    "WITH v AS (" + STREAM_FEED_VOLUME_SQL + ")\n"
    + r"""
SELECT a.feed, a.window_start, a.articles,
       coalesce((SELECT sum(b.articles) FROM v b
                 WHERE b.feed IS NOT DISTINCT FROM a.feed
                   AND b.window_start >= a.window_start - INTERVAL 24 HOUR
                   AND b.window_start < a.window_start), 0) / 24.0 AS base
FROM v a
WHERE a.articles >= 10
  AND a.articles > 3 * coalesce((SELECT sum(b.articles) FROM v b
                 WHERE b.feed IS NOT DISTINCT FROM a.feed
                   AND b.window_start >= a.window_start - INTERVAL 24 HOUR
                   AND b.window_start < a.window_start), 0) / 24.0
"""
)
