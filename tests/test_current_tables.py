"""Tables of current rows: merges in any order, repeated merges, failed merges and restarted streams.

All verdicts and articles here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wenfen.plans.labels import update_labels, verdict_order
from wenfen.sources.current import CurrentTable
from wenfen.streaming import jobs

VERDICTS = "id bigint, label int, updated_at timestamp"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)


def final(rows) -> dict:
    """The verdict that counts for each id: latest, a label before null, then the smallest label."""
    best = {}
    for i, label, when in rows:
        rank = (-when.timestamp(), label is None, label or 0)
        if i not in best or rank < best[i][0]:
            best[i] = (rank, label)
    return {i: label for i, (_, label) in best.items()}


@pytest.fixture()
def verdicts():
    rng = random.Random(3)
    return [(rng.randint(1, 60), rng.choice([None, 1, 2, 3]), at(rng.randint(0, 5))) for _ in range(400)]


def test_merges_in_any_order_give_the_final_row(spark, tmp_path, verdicts):
    table = CurrentTable(spark, str(tmp_path / "t"), VERDICTS, verdict_order(), buckets=4)
    parts = [spark.createDataFrame(verdicts[k::3], VERDICTS) for k in (2, 0, 1)]
    for part in parts:
        table.merge(part)
    before = table.versions()
    assert {r["id"]: r["label"] for r in table.read().collect()} == final(verdicts)
    assert [table.merge(p) for p in parts] == [0, 0, 0]
    assert table.versions() == before


def test_only_buckets_with_changes_are_written_and_unfinished_ones_ignored(spark, tmp_path, verdicts):
    table = CurrentTable(spark, str(tmp_path / "t"), VERDICTS, verdict_order(), buckets=4)
    table.merge(spark.createDataFrame(verdicts, VERDICTS))
    before = table.versions()
    # a merge that was cut off has no success mark
    spark.createDataFrame([(7, 9, at(99), b) for b in range(4)], VERDICTS + ", bucket int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).partitionBy("bucket").parquet(str(tmp_path / "t" / "merge=1"))
    assert table.versions() == before
    assert table.merge(spark.createDataFrame([(7, 5, at(50))], VERDICTS)) == 1
    assert len(set(before.items()) - set(table.versions().items())) == 1
    assert table.read().filter("id = 7").first()["label"] == 5


def test_label_table_persists_and_null_verdicts_delete(spark, tmp_path):
    path = str(tmp_path / "labels")
    base = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "id bigint, label int")
    none = spark.createDataFrame([], VERDICTS)

    def now(base, updates) -> dict:
        return {r["id"]: (r["label"], r["origin"]) for r in update_labels(path, base, updates).collect()}

    assert now(base, none) == {1: (1, "base"), 2: (2, "base"), 3: (3, "base")}
    updates = spark.createDataFrame([(1, None, at(1)), (2, 5, at(1)), (9, 4, at(1))], VERDICTS)
    want = {2: (5, "update"), 3: (3, "base"), 9: (4, "update")}
    assert now(base, updates) == want
    files = sorted(tmp_path.rglob("*.parquet"))
    assert now(base, updates) == want
    assert sorted(tmp_path.rglob("*.parquet")) == files
    changed = spark.createDataFrame([(1, 8), (2, 8), (3, 8)], "id bigint, label int")
    assert now(changed, none) == want | {3: (8, "base")}


def test_verdict_stream_restarts_without_loss(spark, tmp_path, verdicts):
    source = str(tmp_path / "in")
    paths = jobs.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "sink"))
    for k in (1, 2, 0):  # one restart for each part that arrives
        spark.createDataFrame(verdicts[k::3], VERDICTS).coalesce(1).write.mode("append").parquet(source)
        table = jobs.verdict_stream(spark, source, paths)
    assert {r["id"]: r["label"] for r in table.read().collect()} == final(verdicts)


def test_classified_articles_survive_restarts(spark, sf001, tmp_path):
    articles = spark.read.parquet(f"{sf001}/news_test.parquet").repartition(8, "text").persist()
    source = str(tmp_path / "in")
    paths = jobs.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "sink"))
    part = F.pmod(F.xxhash64("text", "fetched_at"), F.lit(2))
    for k in (1, 0):
        articles.filter(part == k).coalesce(1).write.mode("append").parquet(source)
        table = jobs.classify_stream(spark, source, sf001, paths)
    want = jobs.stream_classify_articles(spark, sf001)
    got = table.read().select(want.columns)
    assert got.count() == articles.select("id").distinct().count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
