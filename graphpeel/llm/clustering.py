"""Cluster vectors around centroids, with a progressive search for the nearest one.

Vectors are made of whole numbers, ``floor(scale * x)``, and are stored once
by their Walsh-Hadamard coefficients, slow changes first.  The transform keeps
distances (times the number of dimensions), so the squares of the first few
coefficient differences are a lower bound that grows coefficient by
coefficient.  A centroid is given up as soon as its bound is above a distance
that another one reaches; those that are left at the end are compared in full.
All sums are of whole numbers, so results are exact.

Each round sends the centroids to all tasks, and gets back per task and cluster
one row with the number and the sum of its vectors.

Defined cases: vectors that are null, hold nulls or non-finite numbers, or have
other dimensions take no part; rows that repeat an id count each; equal
distances go to the centroid with the smaller number; a centroid without
vectors stays; with fewer vectors than centroids every vector starts as one;
distances and their sums stop at the largest 64-bit number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphpeel.llm.tables import keep
from graphpeel.sources.tables import load_table

CLUSTERS = 16
ROUNDS = 3
DIMS = 64
#: Pairs of a vector and a centroid that a task compares at once.
PAIRS_AT_ONCE = 1 << 18
#: Largest number in a vector for which 64-bit sums are exact; beyond it Python's whole numbers are used.
LARGEST = 2**23
MOST = 2**63 - 1


@cache
def _slow_first(dims: int) -> np.ndarray:
    """Order of the coefficients by how often their pattern changes its sign."""
    signs = np.ones((1, 1), np.int64)
    while len(signs) < dims:
        signs = np.block([[signs, signs], [signs, -signs]])
    return np.argsort((np.diff(signs, axis=1) != 0).sum(1), kind="stable")


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, slow changes first; the length must be a power of 2."""
    n, dims = vectors.shape
    out, half = vectors, 1
    while half < dims:
        pairs = out.reshape(n, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, dims)
        half *= 2
    return out[:, _slow_first(dims)]


def restore(coefficients: np.ndarray) -> np.ndarray:
    """The rows that :func:`transform` made ``coefficients`` of."""
    mixed = np.empty_like(coefficients)
    mixed[:, _slow_first(coefficients.shape[1])] = coefficients
    back = np.empty_like(coefficients)
    back[:, _slow_first(coefficients.shape[1])] = transform(mixed)
    return back // coefficients.shape[1]


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance of each row; all are given by coefficients."""
    dims = x.shape[1]
    levels = [level for level in (4, 8, 16, 32) if level < dims] + [dims]
    sums = ((x[:, None, : levels[0]] - centroids[None, :, : levels[0]]) ** 2).sum(2)
    reached = ((x - centroids[sums.argmin(1)]) ** 2).sum(1)
    row, centroid = np.nonzero(sums <= reached[:, None])
    sums = sums[row, centroid]
    for first, last in zip(levels, levels[1:], strict=False):
        sums = sums + ((x[row, first:last] - centroids[centroid, first:last]) ** 2).sum(1)
        left = sums <= reached[row]
        row, centroid, sums = row[left], centroid[left], sums[left]
    order = np.lexsort((centroid, sums, row))
    best = order[np.unique(row[order], return_index=True)[1]]
    return centroid[best], sums[best] // dims


def _rows_of(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    return rows if not rows.size or np.abs(rows).max() <= LARGEST * rows.shape[1] else rows.astype(object)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Place in the batch, coefficients, cluster and distance of some rows at a time."""
    step = max(1, PAIRS_AT_ONCE // len(centroids))
    for at in range(0, batch.num_rows, step):
        x = _rows_of(batch.column("coefficients").slice(at, step))
        yield at, x, *nearest(x, centroids)


def _sums(centroids: np.ndarray):
    """Per task and cluster: ``n`` and the sum of the coefficients."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(centroids), np.int64)
        total = np.zeros(centroids.shape, object)
        for batch in batches:
            for _, x, cluster, _ in _assigned(batch, centroids):
                n += np.bincount(cluster, minlength=len(n))
                for c in np.unique(cluster).tolist():
                    total[c] += x[cluster == c].sum(0)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(n[used]), pa.array([[str(s) for s in total[c]] for c in used], pa.list_(pa.string()))],
            ["cluster", "n", "total"],
        )

    return sums


def _distances(centroids: np.ndarray):
    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x, cluster, distance in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(at, len(x)),
                        pa.array(cluster.astype(np.int32)),
                        pa.array(np.minimum(distance, MOST).astype(np.int64)),
                    ],
                    ["id", "cluster", "distance"],
                )

    return distances


def _transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = transform(batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1))
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(x.reshape(-1)))], ["id", "coefficients"]
            )


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dims: int = DIMS,
    scale: int = 64,
    seed: int = 1,
    key: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """``key``, ``cluster`` and squared ``distance`` of every vector, and the centroids.

    The first centroids are the vectors whose ``<seed>:<id>`` has the smallest
    SHA-256.  Numbers beyond 2^56 are taken as 2^56.
    """
    if dims < 4 or dims & (dims - 1):
        raise ValueError("the number of dimensions must be a power of 2, 4 at least")
    kind = vectors.schema[key].dataType.simpleString()
    usable = (F.size(vector) == dims) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform(
        vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(2**56)), F.lit(-(2**56))).cast("long")
    )
    rows = keep(
        vectors.where(F.coalesce(usable, F.lit(False)))
        .select(F.col(key).alias("id"), whole.alias("v"))
        .mapInArrow(_transformed, f"id {kind}, coefficients array<long>"),
        "coefficients",
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    firsts = rows.orderBy(digest.asc_nulls_last(), "coefficients").limit(clusters).collect()
    if not firsts:
        return rows.select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = restore(np.array([r["coefficients"] for r in firsts], object))

    def coefficients() -> np.ndarray:
        exact = transform(centroids)
        return exact.astype(np.int64) if np.abs(centroids).max() <= LARGEST else exact

    for _ in range(rounds):
        sums = rows.mapInArrow(_sums(coefficients()), "cluster int, n long, total array<string>")
        exact = [F.sum(F.col("total")[i].cast("decimal(38, 0)")).alias(f"t{i}") for i in range(dims)]
        for r in sums.groupBy("cluster").agg(F.sum("n").alias("n"), *exact).collect():  # a row per cluster
            total = restore(np.array([[int(r[f"t{i}"]) for i in range(dims)]], object))[0]
            centroids[r["cluster"]] = total // r["n"]
    found = rows.mapInArrow(_distances(coefficients()), f"id {kind}, cluster int, distance long")
    return keep(found, "clusters").withColumnRenamed("id", key), [[int(v) for v in c] for c in centroids]


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """16 clusters of all ``embeddings``, with how tight each and all of them are."""
    found, centroids = cluster_vectors(load_table(spark, folder, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(digests, "c int, centroid_sha256 string")
    inertia = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38, 0)"))).collect())  # a row per cluster
    total = min(int(sum(inertia.values())), MOST)
    clusters = [
        (i, min(int(inertia.get(i, 0)), MOST), total, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids)
    ]
    named = spark.createDataFrame(clusters, "c int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), F.col("cluster") == F.col("c")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
