"""Published tables and streams on small tables with odd rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wenfen.plans.profiling import export_corpus, read_export
from wenfen.sources.corpus import ingest_train
from wenfen.streaming import jobs
from wenfen.streaming.dedupe import resolve_batch

ARTICLES = "id bigint, text string, label int, feed string, published_at timestamp, fetched_at timestamp"


def at(hours: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 0, 2, 1]])
def test_feed_volumes_do_not_depend_on_arrival(spark, tmp_path, order):
    rows = []
    for i in range(400):
        published = None if i % 50 == 7 else at(i * 0.9 - 3)
        fetched = at(i * 0.9 - 3 + (90 if i % 40 == 3 else i % 71))
        rows.append((i // 2 if i % 11 == 0 else i, "t", 1, [None, "A ", "a", "", "b"][i % 5], published, fetched))
    rows += rows[:40]
    df = spark.createDataFrame(rows, ARTICLES)
    paths = jobs.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "sink"))
    span = max(r[5] for r in rows) - at(-3)
    for k in order:  # a restart for each quarter of the time
        part = df.filter((F.col("fetched_at") > at(-4) + span * k / 4) & (F.col("fetched_at") <= at(-4) + span * (k + 1) / 4 + dt.timedelta(hours=k == 3) * 2))
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        volume = jobs.feed_volume_stream(spark, str(tmp_path / "in"), paths)
    got = {(r["feed"], r["window_start"]): r["articles"] for r in volume.read().collect()}
    want: dict = {}
    for i, _, _, feed, published, fetched in rows:
        if published and fetched - published <= dt.timedelta(hours=72):
            want.setdefault((feed and feed.strip().lower(), published.replace(minute=0, second=0, microsecond=0)), set()).add(i)
    assert got == {k: len(v) for k, v in want.items()}
    appended = volume.counts.read()
    assert 0 < appended.count() and appended.agg(F.max("window_start")).first()[0] < max(k[1] for k in want)


def test_export_keeps_empty_and_missing_feeds_apart(spark, tmp_path):
    rows = [(1, "a", 1, "", at(0), at(1)), (2, "b", 2, None, None, at(1)), (3, "c", 3, "x/y=z ", at(900), at(901))]
    df = spark.createDataFrame(rows, ARTICLES)
    for _ in range(2):
        export_corpus(df, str(tmp_path / "out"))
    got = {r["id"]: (r["feed"], r["month"]) for r in read_export(spark, str(tmp_path / "out")).collect()}
    assert got == {1: ("", dt.date(2026, 3, 1)), 2: (None, None), 3: ("x/y=z ", dt.date(2026, 4, 1))}
    assert read_export(spark, str(tmp_path / "out")).count() == 3


def test_ingest_reports_its_counts(spark, tmp_path):
    rows = [(1, "a", 1, "F ", None, at(1)), (1, "b", 99, None, None, at(0)), (2, " 　", 1, None, None, at(1)), (3, "c", None, None, None, at(1))]
    out = ingest_train(spark, spark.createDataFrame(rows, ARTICLES), str(tmp_path / "a"))
    assert [tuple(r)[:4] for r in out.clean.collect()] == [(1, "a", 1, "f")]
    assert {tuple(r) for r in out.quarantine.collect()} == {(2, "empty_text"), (3, "bad_label")}
    assert [tuple(r) for r in out.report.collect()] == [(4, 1, 2)]
    none = ingest_train(spark, spark.createDataFrame([], ARTICLES), str(tmp_path / "b"))
    assert none.clean.collect() == [] and [tuple(r) for r in none.report.collect()] == [(0, 0, 0)]


def test_repeated_rows_settle_like_single_ones(spark):
    rows = [(1, "x", at(0)), (1, "x", at(0)), (2, "x", at(1)), (2, "y", at(2)), (3, None, at(2)), (3, "", at(2)), (4, "x", at(30)), (4, "x", at(30))]
    df = spark.createDataFrame(rows, "id bigint, text string, fetched_at timestamp").repartition(5)
    none = spark.createDataFrame([], "id bigint"), spark.createDataFrame([], "text_key string, fetched_at timestamp")
    got = resolve_batch(df, *none).toPandas()[["id", "text"]]
    pd.testing.assert_frame_equal(got.sort_values("id", ignore_index=True), pd.DataFrame({"id": [1, 2, 3, 4], "text": ["x", "y", "", "x"]}))
