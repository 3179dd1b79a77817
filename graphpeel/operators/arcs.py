"""Edges as arcs in both directions, in hash buckets by their first end.

Written with one folder per bucket, the arcs of a few vertices can be read without the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arc_bucket(col: str, buckets: int, by: Sequence[str] = ()) -> Column:
    """Bucket of the arcs that begin at a vertex."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in by], F.col(col)), F.lit(buckets)).cast("int")


def arc_table(edges: DataFrame, buckets: int, by: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Both directions of every edge, ``(…by, a, b, fwd, bucket)``: ``fwd`` marks the
    input's own direction and ``bucket`` hashes the first end."""
    e = edges.select(*by, *carry, "src", "dst")
    arcs = e.select(*by, *carry, F.col("src").alias("a"), F.col("dst").alias("b"), F.lit(True).alias("fwd"))
    return arcs.unionByName(
        e.select(*by, *carry, F.col("dst").alias("a"), F.col("src").alias("b"), F.lit(False).alias("fwd"))
    ).withColumn("bucket", arc_bucket("a", buckets, by))
