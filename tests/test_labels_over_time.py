"""Labels merged in deliveries, training sets of the past, and labels inferred from votes, against plain recomputation."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from wenfen.plans.consensus import infer_labels_from_votes
from wenfen.plans.context import Corpus
from wenfen.plans.labels import CURRENT_LABELS_SQL, RunLabels, rebuild_training_set
from wenfen.plans.preparation import INGEST_TRAIN_SQL


@pytest.fixture(scope="module")
def tables(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("news_train", "news_test", "label_updates", "prior_predictions"):
        con.execute(f"CREATE TABLE all_{t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM all_{t}")
    return con


def test_deliveries_in_any_order_give_the_current_labels(spark, odd, tables, tmp_path):
    c = Corpus(spark, odd)
    want = set(tables.execute(f"SELECT id, label, epoch_us(updated_at) FROM ({CURRENT_LABELS_SQL})").fetchall())
    even = F.unix_date(F.to_date("updated_at")) % 2 == 0
    for name, order in (("a", (1, 2)), ("b", (2, 1))):
        labels = RunLabels(spark, str(tmp_path / name))
        labels.start(c.train)
        for run in order:
            labels.merge(c.tables.label_updates.filter(even if run == 1 else ~even), run)
        rows = labels.read().withColumn("at", F.unix_micros("updated_at")).collect()
        assert {(r["id"], r["label"], r["at"]) for r in rows} == want
        assert all(r["run"] == (0 if r["at"] is None else 1 + r["at"] // 86_400_000_000 % 2) for r in rows)
        files = sorted(tmp_path.rglob("*.parquet"))
        assert labels.merge(c.tables.label_updates, 3) == 0 and labels.start(c.train) == 0
        assert sorted(tmp_path.rglob("*.parquet")) == files


def test_past_training_sets_hold_only_what_existed(spark, odd, tables):
    got = {(r["run"], r["id"], r["text"], r["label"]) for r in rebuild_training_set(spark, odd).collect()}
    want = set()
    for run, start in tables.execute("SELECT run, min(scored_at)::VARCHAR FROM prior_predictions GROUP BY run").fetchall():
        con = tables.cursor()
        con.execute(f"CREATE OR REPLACE TEMP VIEW news_train AS SELECT * FROM all_news_train WHERE fetched_at < '{start}'")
        con.execute(f"CREATE OR REPLACE TEMP VIEW label_updates AS SELECT * FROM all_label_updates WHERE updated_at < '{start}'")
        want |= {(run, *r) for r in con.execute(f"SELECT t.id, t.text, l.label FROM ({INGEST_TRAIN_SQL}) t JOIN ({CURRENT_LABELS_SQL}) l ON t.id = l.id").fetchall()}
    assert want and got == want


def plain_votes(tables) -> dict:
    rows = tables.execute(
        "SELECT 'r' || run, id, label, scored_at FROM prior_predictions UNION ALL SELECT coalesce('a' || annotator, 'x'), id, label, updated_at FROM label_updates"
    ).fetchall()
    known, last = {r[0] for r in tables.execute("SELECT id FROM news_test").fetchall()}, {}
    for voter, i, label, at in sorted(rows, key=lambda r: (r[3], r[2] is not None, -(r[2] or 0))):
        if i in known:
            last[voter, i] = label
    votes: dict = {}
    for (voter, i), label in last.items():
        if label is not None and 1 <= label <= 10:
            votes.setdefault(i, []).append((voter, label))
    return votes


def test_inferred_labels_equal_plain_rounds(spark, odd, tables):
    votes = plain_votes(tables)
    p = {i: [sum(x == c for _, x in v) / len(v) for c in range(1, 11)] for i, v in votes.items()}
    for _ in range(20):
        own: dict = {}
        for i, v in votes.items():
            for voter, x in v:
                own.setdefault(voter, []).append(p[i][x - 1])
        r = {voter: (1 + sum(x)) / (2 + len(x)) for voter, x in own.items()}
        for i, v in votes.items():
            w = [math.prod(r[a] if x == c else (1 - r[a]) / 9 for a, x in v) for c in range(1, 11)]
            p[i] = [x / sum(w) for x in w]
    got = {x["id"]: x for x in infer_labels_from_votes(spark, odd).collect()}
    assert got.keys() == votes.keys()
    for i, x in got.items():
        best = next(c for c in range(10) if p[i][c] >= max(p[i]) - 1e-9)
        assert (x["label"], x["votes"]) == (best + 1, len(votes[i]))
        assert x["prob"] == pytest.approx(p[i][best])
