"""Deal documents to numbered shards by their keys, so that adding a shard moves few of them.

Jump consistent hashing (Lamping and Veach, 2014) needs no table of shards: a
key jumps from shard to shard by draws from its own hash, and stays at the last
one below the number of shards.  With one more shard, a key either keeps its
shard or goes to the new one, and just the share that the new one needs goes.

A row's slot counts the rows before it in its shard.  Each task numbers the
rows it reads, and the counts of the tasks before it are added afterwards, so
no row moves for it and no task sees a whole shard.

Defined cases: null keys share one shard; rows that repeat a key share its
shard and have a slot each; a null text has no bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphpeel.llm.tables import keep
from graphpeel.sources.tables import load_table

SHARDS = 16
#: The generator that the method draws its jumps from: next = this * last + 1, modulo 2^64.
STEP = np.uint64(2862933555777941757)


def jump_hash(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit hash, from 0 to ``shards`` - 1."""
    state = hashes.astype(np.uint64)
    shard, place = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    going = np.arange(len(state))
    while len(going):
        shard[going] = place[going]
        state[going] = state[going] * STEP + np.uint64(1)
        draw = (state[going] >> np.uint64(33)).astype(float) + 1
        place[going] = ((shard[going] + 1) * (2.0**31 / draw)).astype(np.int64)
        going = going[place[going] < shards]
    return shard


def _number(shards: int):
    """Shard now and with one more, and the place among the task's own rows of that shard."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shards, np.int64)
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            shard, grown = jump_hash(hashes, shards), jump_hash(hashes, shards + 1)
            counts = np.bincount(shard, minlength=shards)
            order = np.argsort(shard, kind="stable")
            place = np.empty(len(shard), np.int64)
            place[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts)
            place += seen[shard]
            seen += counts
            columns = [batch.column(c) for c in ("id", "size", "text_crc32", "part")]
            found = [pa.array(shard.astype(np.int32)), pa.array(grown.astype(np.int32)), pa.array(place)]
            yield pa.RecordBatch.from_arrays(
                [*columns, *found], ["id", "size", "text_crc32", "part", "shard", "grown_shard", "place"]
            )

    return rows


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes and one more; ``slot`` counts from 0 without
    gaps in each shard; ``grown_shard`` is the shard once there is one more.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    kind = docs.schema[key].dataType.simpleString()
    plain = F.coalesce(text, F.lit(""))
    rows = keep(
        docs.select(
            F.col(key).alias("id"),
            (F.octet_length(plain) + F.lit(1)).cast("long").alias("size"),
            F.crc32(plain.cast("binary")).alias("text_crc32"),
            F.xxhash64(key).alias("hash"),
            F.spark_partition_id().alias("part"),
        ).mapInArrow(
            _number(shards),
            f"id {kind}, size long, text_crc32 long, part int, shard int, grown_shard int, place long",
        ),
        "shards",
    )
    # One row per task and shard, whatever the number of documents.
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("shard").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return rows.join(offsets, (F.col("shard") == F.col("s")) & (F.col("part") == F.col("p"))).select(
        F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id") -> None:
    """Write whole rows to a new folder, one ``shard=<n>`` folder each, without a shuffle.

    A shard is as many files as tasks had rows for it.
    """
    if "shard" in docs.columns:
        raise ValueError("the rows have a column named shard already")

    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    docs.withColumn("shard", shard(F.xxhash64(key))).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 16 shards by ``doc_id``."""
    rows = assign_shards(load_table(spark, folder, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
