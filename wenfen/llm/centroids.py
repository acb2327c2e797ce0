"""Clustering of integer vectors by exact Lloyd rounds with a progressive nearest-centroid search.

Vectors and centroids go through an integer Walsh-Hadamard transform whose
coefficients are ordered from coarse to fine. Differences of coefficients,
squared and summed, never exceed `width` times the squared distance and reach it
with the last one. So a centroid whose partial sum exceeds the whole distance of
another is strictly farther away and drops out; those left take all coefficients.

Each round is one pass over the stored vectors. Every task sums its vectors per
centroid, and only these sums meet in a shuffle: memory and traffic do not depend
on how many vectors a cluster holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .vectors import fixed_point, matrix

#: Vectors compared at once.
SLICE = 4096


@lru_cache(maxsize=4)
def hadamard(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows by number of sign changes."""
    h = np.ones((1, 1))
    while len(h) < width:
        h = np.block([[h, h], [h, -h]])
    if len(h) != width:
        raise ValueError(f"{width} is no power of two")
    return h[np.argsort((np.diff(h, axis=1) != 0).sum(axis=1))]


def spectrum(vectors: np.ndarray) -> np.ndarray:
    """Integer coefficients of integer vectors; sums below 2**53 are exact in doubles."""
    return (vectors.astype(np.float64) @ hadamard(vectors.shape[1]).T).astype(np.int64)


def _nearest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = a.shape[1]
    at = max(1, width // 16)
    part = ((a[:, None, :at] - b[None, :, :at]) ** 2).sum(axis=2)
    bound = ((a - b[part.argmin(axis=1)]) ** 2).sum(axis=1)
    row, centre = np.nonzero(part <= bound[:, None])
    total = part[row, centre]
    while at < width:
        total += ((a[row, at : 2 * at] - b[centre, at : 2 * at]) ** 2).sum(axis=1)
        at *= 2
        left = total <= bound[row]
        row, centre, total = row[left], centre[left], total[left]
    order = np.lexsort((centre, total, row))
    best = order[np.searchsorted(row[order], np.arange(len(a)))]
    return centre[best], total[best] // width


def nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) per vector; ties go to the smaller number."""
    a, b = spectrum(vectors), spectrum(centres)
    found = [_nearest(a[i : i + SLICE], b) for i in range(0, len(a), SLICE)]
    none = np.zeros(0, dtype=np.int64)
    return tuple(np.concatenate([none, *(f[i] for f in found)]) for i in (0, 1))


def _moved(kept: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    k, width = centres.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), dtype=np.int64)
        for b in batches:
            v = matrix(b.column("v"), width)
            cluster, _ = nearest(v, centres)
            np.add.at(total, cluster, np.column_stack([v, np.ones(len(v), dtype=np.int64)]))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used), "total": pa.array(list(total[used]), pa.list_(pa.int64()))})

    parts = kept.select("v").mapInArrow(sums, "cluster long, total array<long>")
    places = parts.select("cluster", F.posexplode("total").alias("place", "part"))
    whole = np.zeros((k, width + 1), dtype=object)
    for r in places.groupBy("cluster", "place").agg(F.sum("part").alias("part")).collect():  # one row per component
        whole[r["cluster"], r["place"]] = r["part"]
    return np.array([[s // n for s in sums] if n else own for (*sums, n), own in zip(whole, centres, strict=True)], dtype=np.int64)


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    width: int = 64,
    seed: str = "2",
) -> tuple[DataFrame, np.ndarray]:
    """(key, cluster, distance) of every usable vector, and the final integer centroids.

    Components count as floor(scale * component). The first centroids are the
    vectors whose keys have the smallest hashes under `seed`; with fewer vectors
    there are fewer clusters. Vectors that are null, of another width, or hold
    null or non-finite components are left out. Repeated rows count each time. A
    table without usable vectors gives an empty result.
    """
    ship_package(vectors.sparkSession)
    kept = fixed_point(vectors, key, vector, scale, width)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).collect()
    centres = np.array([r["v"] for r in first], dtype=np.int64).reshape(-1, width)
    for _ in range(rounds if len(centres) else 0):
        centres = _moved(kept, centres)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cluster, distance = nearest(matrix(b.column("v"), width), centres)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = kept.select(F.col(key).alias("id"), "v").mapInArrow(assigned, f"id {kept.schema[key].dataType.simpleString()}, cluster int, distance long")
    return stored(found.withColumnRenamed("id", key), "clusters"), centres


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding with its cluster, its squared distance, the clusters' inertia and a digest of its centroid."""
    found, centres = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    about = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in sorted(inertia)]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
