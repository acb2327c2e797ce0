"""Vector clustering and vector codes against plain loops over all vectors and entries."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from wenfen.llm import centroids, codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, v string, cluster string, near string"


def vectors(spark, n: int, odd: bool = True):
    """Vectors around a few centres, on a coarse grid so that ties occur, with repeated rows and columns whose names clash."""
    rng = np.random.default_rng(n)
    x = rng.normal(size=(7, 64))[rng.integers(0, 7, n)] + rng.normal(scale=0.5, size=(n, 64))
    x = np.round(x * 4) / 4
    x[n // 2 :: 3] = x[0]
    rows = [(i, [float(f) for f in v], i % 3 or None, "x", "y", "z") for i, v in enumerate(x)]
    kept = list(rows)
    if odd:
        bad = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [float("inf")] + [0.5] * 63]
        rows += [(n + i, v, 1, None, None, None) for i, v in enumerate(bad)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5), kept


def lloyd(x: list, centres: list, rounds: int):
    """Plain Lloyd rounds in Python integers."""

    def assign():
        near = []
        for v in x:
            d = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centres]
            near.append((d.index(min(d)), min(d)))
        return near

    for _ in range(rounds):
        near = assign()
        for c in range(len(centres)):
            own = [v for v, (i, _) in zip(x, near, strict=True) if i == c]
            if own:
                centres[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return assign(), centres


@pytest.mark.parametrize("n", [300, 9])
def test_clusters_equal_plain_lloyd_rounds(spark, n):
    df, rows = vectors(spark, n)
    x = {r[0]: [int(np.floor(256 * f)) for f in r[1]] for r in rows}
    first = sorted(x, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:40]
    near, centres = lloyd(list(x.values()), [x[i] for i in first], 5)
    found, got = centroids.cluster_vectors(df)
    assert got.tolist() == centres
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == dict(zip(x, near, strict=True))


@pytest.mark.parametrize("n", [300, 9])
def test_codes_equal_plain_lloyd_rounds(spark, n):
    df, rows = vectors(spark, n)
    x = [[int(np.floor(4096 * f)) for f in r[1]] for r in rows]
    found, books = codebooks.code_vectors(df, "label")
    got = {r["vec_id"]: r for r in found.collect()}
    assert sorted(got) == list(range(n))
    error = np.zeros(n, dtype=int)
    for p in range(8):
        part = [v[8 * p : 8 * p + 8] for v in x]
        near, entries = lloyd(part, part[:16], 6)
        assert books[p].tolist() == entries
        assert [got[i]["code"][p] for i in range(n)] == [e for e, _ in near]
        error += [d for _, d in near]
    assert [got[i]["error"] for i in range(n)] == error.tolist()
    assert [got[i]["label"] for i in range(n)] == [r[2] for r in rows]


def test_tables_without_usable_vectors_give_empty_results(spark):
    df = spark.createDataFrame([(1, None, 1, "", "", "")], SCHEMA)
    for table in (df, df.limit(0)):
        assert centroids.cluster_vectors(table)[0].collect() == []
        assert codebooks.code_vectors(table, "label")[0].collect() == []


def test_bounds_and_progressive_search_find_the_nearest_entry():
    rng = np.random.default_rng(3)
    x, c = rng.integers(-50, 50, (500, 64)), rng.integers(-50, 50, (30, 64))
    want = ((x[:, None] - c[None]) ** 2).sum(axis=2)
    near, distance = centroids.nearest(x, c)
    assert (near == want.argmin(axis=1)).all() and (distance == want.min(axis=1)).all()


def test_huge_components_stop_the_job(spark):
    df = spark.createDataFrame([(1, [1e30] * 64, 1, "", "", "")], SCHEMA)
    with pytest.raises(Exception, match="exceeds"):
        centroids.cluster_vectors(df)
