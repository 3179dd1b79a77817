"""Structured Streaming jobs over the link feed.

The feed lands as parquet files in ``loaded_at`` order.  Every job:

* drops rows with a null end and writes each pair as ``(smaller, larger)``;
* counts a re-delivered observation once: copies repeat the whole row, so
  they share ``feed_id`` and their timestamps, and de-duplicating on
  ``(feed_id, <timestamp>)`` under a watermark keeps the state bounded;
* checkpoints its progress under ``checkpoint``, so a stopped job resumes
  without losing or double-counting rows;
* writes each micro-batch with ``foreachBatch`` into ``<target>/batch=<id>``,
  replacing that folder if the batch is replayed, so output is exactly once.

Upsert tables keep one row per key per batch that changed it; the current
table is the latest row of each key (:func:`read_upserts`), and
:func:`compact_upserts` folds the log into one batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from graphpeel.functions import check_k, edge_ends
from graphpeel.operators import k_core
from graphpeel.operators.arcs import arc_table
from graphpeel.operators.steps import ResumeError
from graphpeel.sources import fs

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# How long after a row lands its copies may still arrive; rows are read in
# landing order, so copies of one row arrive together.
REDELIVERY_DELAY = "1 hour"

# A row that lands more than this long after it was seen is late.
LATE_AFTER = "6 hours"


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of feed rows from the parquet files landing under ``path``."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_pairs(stream: DataFrame) -> DataFrame:
    """Canonical pairs of the feed, each observation once (re-deliveries dropped)."""
    return (
        stream.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .withWatermark("loaded_at", REDELIVERY_DELAY)
        .dropDuplicates(["feed_id", "loaded_at"])
        .select("feed_id", F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"),
                "seen_at", "loaded_at")
    )


def _batch_writer(target: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def _start(df: DataFrame, mode: str, sink, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


def read_upserts(spark: SparkSession, target: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Current rows of an upsert table: the latest batch's row for each key."""
    if not fs.exists(spark, target):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(target)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_upserts(spark: SparkSession, target: str, keys: Sequence[str], schema: T.StructType,
                    out: str) -> None:
    """Write the current rows of an upsert table as one batch under ``out``."""
    read_upserts(spark, target, keys, schema).write.mode("overwrite").parquet(f"{out}/batch=0")


PAIR_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("observations", T.LongType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
    ]
)


def stream_feed_edges(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep a table of distinct unordered pairs up to date: observations and sightings.

    A stateful aggregation in update mode emits, per batch, the pairs it
    changed; they are upserted by pair.  Late observations (by ``seen_at``)
    are never dropped: the only watermark is on landing time.
    """
    agg = stream_pairs(stream).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    return _start(agg, "update", _batch_writer(target), checkpoint, "feed_edges")


def feed_edges_table(spark: SparkSession, target: str) -> DataFrame:
    return read_upserts(spark, target, ["src", "dst"], PAIR_SCHEMA)


MULTIPLICITY_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("multiplicity", T.LongType()),
    ]
)


def stream_parallel_edges(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Flag unordered pairs carried by two or more distinct observations as they appear."""
    agg = (
        stream_pairs(stream)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("multiplicity"))
        .where(F.col("multiplicity") >= 2)
    )
    return _start(agg, "update", _batch_writer(target), checkpoint, "parallel_edges")


def parallel_edges_table(spark: SparkSession, target: str) -> DataFrame:
    return read_upserts(spark, target, ["src", "dst"], MULTIPLICITY_SCHEMA)


DEGREE_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("degree", T.LongType())])


def stream_degrees(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Maintain each vertex's degree in the simple graph of distinct feed pairs.

    Pairs are de-duplicated in state, then their ends are counted; a
    self-loop pair counts two.
    """
    agg = (
        stream_pairs(stream)
        .dropDuplicates(["src", "dst"])
        .select(edge_ends().alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    return _start(agg, "update", _batch_writer(target), checkpoint, "degrees")


def degrees_table(spark: SparkSession, target: str) -> DataFrame:
    return read_upserts(spark, target, ["id"], DEGREE_SCHEMA)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("observations", T.LongType()),
        T.StructField("pairs", T.LongType()),
    ]
)


def _kept_rows(rows: DataFrame) -> DataFrame:
    """Rows with both ends that landed at most ``LATE_AFTER`` after they were seen."""
    return rows.where(
        F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & (F.col("loaded_at") <= F.col("seen_at") + F.expr(f"INTERVAL {LATE_AFTER}"))
    ).select("feed_id", F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "seen_at")


def _hour_totals(per_pair: DataFrame) -> DataFrame:
    return per_pair.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("observations"), F.count(F.lit(1)).cast("bigint").alias("pairs")
    )


def stream_hourly_pairs(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Hourly observations and distinct pairs by event time, late rows dropped.

    The watermark on ``seen_at`` trails by the lateness bound, and rows are
    read in landing order, so no kept row is ever behind it.  Each hour is
    emitted once, in the batch whose watermark closes it; the pairs of an
    hour are counted in state and the hour's totals written by that batch.
    Call :func:`flush_hourly_pairs` once the input has ended to emit the
    hours still open.
    """
    per_pair = (
        _kept_rows(stream)
        .withWatermark("seen_at", LATE_AFTER)
        .dropDuplicates(["feed_id", "seen_at"])
        .groupBy(F.window("seen_at", "1 hour").alias("w"), "src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "src", "dst", "n")
    )

    def write(df: DataFrame, batch_id: int) -> None:
        _hour_totals(df).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return _start(per_pair, "append", write, checkpoint, "hourly_pairs")


def flush_hourly_pairs(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Emit the hours the stream left open at the end of its input.

    ``rows`` is the whole input read as a batch.  Hours that a batch of the
    stream has emitted are known from ``target`` itself, also after a restart
    without new input, and their rows are passed over before any grouping.
    Written as the batch ``flush``.
    """
    batches = [f"{target}/batch={b}" for b in _batches(spark, target)]
    closed = spark.read.schema(HOURLY_SCHEMA).parquet(*batches) if batches else spark.createDataFrame([], HOURLY_SCHEMA)
    kept = (
        _kept_rows(rows)
        .withColumn("window_start", F.window("seen_at", "1 hour").start)
        .join(closed.select("window_start").distinct(), "window_start", "left_anti")
        .dropDuplicates(["feed_id", "seen_at"])
    )
    per_pair = kept.groupBy("window_start", "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    _hour_totals(per_pair).write.mode("overwrite").parquet(f"{target}/batch=flush")


def hourly_pairs_table(spark: SparkSession, target: str) -> DataFrame:
    if not fs.exists(spark, target):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return spark.read.schema(HOURLY_SCHEMA).parquet(target).select(*HOURLY_SCHEMA.fieldNames())


CORE_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("core_degree", T.LongType())])
ARC_SCHEMA = "a bigint, b bigint, fwd boolean, batch bigint, bucket int"
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("change", T.StringType()),
    ]
)


def stream_k_core(
    stream: DataFrame, k: int, target: str, checkpoint: str, buckets: int | None = None
) -> StreamingQuery:
    """Keep the k-core of the simple graph of distinct feed pairs current.

    The feed only adds pairs, so each batch only adds to the graph: its new
    distinct pairs are appended to a bucketed arc table
    (``<target>/arcs/batch=<id>/bucket=<n>``) and their edge ends to the
    vertex degrees (``<target>/degrees/batch=<id>``, one full table per
    batch).  The core is then peeled again from those degrees, reading arc
    buckets only along the removal frontier, and written as
    ``<target>/core/batch=<id>``; the vertices that entered or left it since
    the previous batch go to ``<target>/changes``.  Every output of a batch
    sits in that batch's own folders, so a replayed batch replaces them.
    """
    check_k(k)
    new_pairs = stream_pairs(stream).dropDuplicates(["src", "dst"]).select("src", "dst")
    spark = stream.sparkSession
    # A target keeps the number of buckets and the k that it began with.
    layout = fs.read_json(spark, f"{target}/_layout.json")
    if layout is None:
        layout = {"buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), "k": k}
        fs.write_json(spark, f"{target}/_layout.json", layout)
    if layout["k"] != k:
        raise ResumeError(f"{target} holds the {layout['k']}-core, not the {k}-core")
    buckets = layout["buckets"]

    def refresh(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        pairs = df.persist()
        arc_table(pairs, buckets).repartitionByRange(buckets, "bucket", "a", "b").write.mode(
            "overwrite"
        ).partitionBy("bucket").parquet(f"{target}/arcs/batch={batch_id}")
        delta = pairs.select(edge_ends().alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("d"))
        earlier = [b for b in _batches(spark, f"{target}/degrees") if b < batch_id]
        if earlier:
            before = spark.read.schema(DEGREE_SCHEMA).parquet(f"{target}/degrees/batch={max(earlier)}")
            degree = before.join(delta, "id", "full").select(
                "id", (F.coalesce("degree", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("degree")
            )
        else:
            degree = delta.select("id", F.col("d").alias("degree"))
        degree.write.mode("overwrite").parquet(f"{target}/degrees/batch={batch_id}")
        pairs.unpersist()
        arcs = spark.read.schema(ARC_SCHEMA).parquet(f"{target}/arcs").where(F.col("batch") <= batch_id)
        degrees = spark.read.schema(DEGREE_SCHEMA).parquet(f"{target}/degrees/batch={batch_id}")
        peeled = k_core(None, k, buckets=buckets, arcs=arcs, degree=degrees)
        core_degree = peeled.edges.select(edge_ends().alias("id")).groupBy("id").agg(
            F.count(F.lit(1)).alias("core_degree")
        )
        core_degree.write.mode("overwrite").parquet(f"{target}/core/batch={batch_id}")
        peeled.store.release("core")
        now = spark.read.parquet(f"{target}/core/batch={batch_id}").select("id")
        before_batches = [b for b in _batches(spark, f"{target}/core") if b < batch_id]
        if before_batches:
            before = spark.read.parquet(f"{target}/core/batch={max(before_batches)}").select("id")
        else:
            before = spark.createDataFrame([], "id bigint")
        entered = now.join(before, "id", "left_anti").select("id", F.lit("enter").alias("change"))
        left = before.join(now, "id", "left_anti").select("id", F.lit("leave").alias("change"))
        entered.unionByName(left).write.mode("overwrite").parquet(f"{target}/changes/batch={batch_id}")

    return _start(new_pairs, "append", refresh, checkpoint, "k_core")


def _batches(spark: SparkSession, folder: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, folder):
        if name.startswith("batch="):
            try:
                out.append(int(name[len("batch="):]))
            except ValueError:
                continue
    return out


def current_core(spark: SparkSession, target: str) -> DataFrame:
    """The k-core after the last finished batch: ``(id, core_degree)``."""
    batches = _batches(spark, f"{target}/core")
    if not batches:
        return spark.createDataFrame([], CORE_SCHEMA)
    return spark.read.schema(CORE_SCHEMA).parquet(f"{target}/core/batch={max(batches)}")


def core_changes(spark: SparkSession, target: str) -> DataFrame:
    """Every batch's vertices that entered or left the core: ``(batch, id, change)``."""
    if not fs.exists(spark, f"{target}/changes"):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.parquet(f"{target}/changes").select(
        F.col("batch").cast("bigint").alias("batch"), "id", "change"
    )
