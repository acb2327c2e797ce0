"""Ingest raw crawler deliveries into clean one-row-per-id corpora.

The crawler delivers exact repeats and re-fetched versions of an article.
Both ingest jobs shuffle once on `id` (a window partitioned by id) and keep
the latest version; ids carry at most a handful of versions, so no key can
grow hot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import feed_key, is_blank

TRAIN_COLUMNS = ["id", "text", "label", "feed", "published_at", "fetched_at"]
TEST_COLUMNS = ["id", "text", "feed", "published_at", "fetched_at"]


def latest_version(df: DataFrame, tie_breaks: list) -> DataFrame:
    """One row per id: latest fetched_at, then the given ascending tie-breaks (nulls last)."""
    order = [F.col("fetched_at").desc()] + [F.col(c).asc_nulls_last() for c in tie_breaks]
    w = Window.partitionBy("id").orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def checked_train(raw: DataFrame) -> DataFrame:
    """The chosen version of every id with the `reason` why it can't be used, null for a usable one."""
    # published_at and feed only make the choice deterministic between otherwise equal versions
    chosen = latest_version(raw.select(*TRAIN_COLUMNS), ["label", "text", "published_at", "feed"])
    bad_label = F.col("label").isNull() | ~F.col("label").between(1, 10)
    reason = F.when(bad_label, F.lit("bad_label")).when(is_blank("text"), F.lit("empty_text"))
    return chosen.select("id", "text", "label", feed_key("feed").alias("feed"), "published_at", "fetched_at", reason.alias("reason"))


def clean_train(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (clean, quarantine) for raw labelled articles.

    clean: id, text, label, feed, published_at, fetched_at; quarantine: id, reason.
    """
    checked = checked_train(raw)
    return checked.filter(F.col("reason").isNull()).drop("reason"), checked.filter(F.col("reason").isNotNull()).select("id", "reason")


def clean_test(raw: DataFrame) -> DataFrame:
    """One scoring row per distinct id; nothing is rejected, null text becomes empty."""
    chosen = latest_version(raw.select(*TEST_COLUMNS), ["text", "published_at", "feed"])
    return chosen.select(
        "id",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        feed_key("feed").alias("feed"),
        "published_at",
        "fetched_at",
    )


CHECKED_SCHEMA = "id bigint, text string, label int, feed string, published_at timestamp, fetched_at timestamp, reason string, usable boolean"


@dataclass
class IngestedTrain:
    """Tables of one ingest: `clean`, `quarantine` (id, reason) and a one-row `report` (rows_read, kept, rejected)."""

    clean: DataFrame
    quarantine: DataFrame
    report: DataFrame


def ingest_train(spark: SparkSession, raw: DataFrame, out_dir: str) -> IngestedTrain:
    """Write every chosen article once, in a folder for usable and one for rejected ids, and a report of the counts."""
    checked = checked_train(raw).withColumn("usable", F.col("reason").isNull())
    checked.write.partitionBy("usable").parquet(f"{out_dir}/articles")
    articles = spark.read.schema(CHECKED_SCHEMA).parquet(f"{out_dir}/articles")
    kept = F.count_if("usable")
    counts = articles.agg(kept.alias("kept"), (F.count(F.lit(1)) - kept).alias("rejected"))
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    read.crossJoin(counts).write.parquet(f"{out_dir}/report")  # one row each
    return IngestedTrain(
        articles.filter("usable").drop("reason", "usable"),
        articles.filter("not usable").select("id", "reason"),
        spark.read.parquet(f"{out_dir}/report"),
    )


def ingest_test(spark: SparkSession, raw: DataFrame, out_dir: str) -> str:
    path = f"{out_dir}/scoring"
    clean_test(raw).write.mode("overwrite").parquet(path)
    return path
