"""Keep the k-core of the links that still exist current as sightings and retractions land.

A pair is live while it has been seen and no retraction of it is at or after its
last sighting.  Both feeds land in ``loaded_at`` order; a UTC date is closed
once both have gone past it, and its state is final then.

Each micro-batch appends what it says about pairs, one row per pair and date,
and then closes the dates that can be closed, however many there are, with two
peelings rather than one per date:

* pairs live on any of these dates give an upper bound: who is not in their core
  is in none of the dates' cores;
* pairs live on all of them give a lower bound: who is in their core stays in
  every date's core.

Only the vertices between the bounds, those that the dates' changes can reach, are
looked at date by date, in one peeling keyed by date.  A batch that closes one
date has no such vertices.

Every output of a batch sits in folders of its own, so a replayed batch
replaces them, and a stopped job resumes with the batch after its last.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphpeel.functions import check_k, edge_ends, high_end, low_end, utc_date
from graphpeel.operators import k_core
from graphpeel.operators.steps import ResumeError, StepStore
from graphpeel.sources import fs

#: What a date says about a pair: its last sighting and retraction by then.
PAIR_DAYS = "src bigint, dst bigint, day date, seen timestamp, gone timestamp"
CHANGES = "day date, id bigint, change string"
#: Batches after which the pairs' rows are folded into one per pair.
FOLD_AFTER = 8
FEEDS = ("seen", "gone")


def read_reports(spark: SparkSession, sightings: str, retractions: str, files_per_batch: int = 1) -> DataFrame:
    """Both feeds as one stream of ``(src, dst, day, seen, gone)`` from the parquet files landing in two folders."""

    def feed(path: str, time: str, own: str) -> DataFrame:
        rows = (
            spark.readStream.schema(f"src bigint, dst bigint, {time} timestamp, loaded_at timestamp")
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )
        never = F.lit(None).cast("timestamp")
        # Rows with a null end stay until the dates are known.
        return rows.select(
            low_end().alias("src"), high_end().alias("dst"), utc_date(F.col("loaded_at")).alias("day"),
            *[(F.col(time) if name == own else never).alias(name) for name in FEEDS], F.lit(own).alias("feed"),
        )

    return feed(sightings, "seen_at", "seen").unionByName(feed(retractions, "retracted_at", "gone"))


def _last(spark: SparkSession, target: str, before: int | None = None) -> dict | None:
    """What the last finished batch left behind, or the last one before ``before``."""
    batches = [int(n.removesuffix(".json")) for n in fs.list_names(spark, f"{target}/progress") if n.endswith(".json")]
    batches = [b for b in batches if before is None or b < before]
    return fs.read_json(spark, f"{target}/progress/{max(batches)}.json") if batches else None


def _read(spark: SparkSession, target: str, name: str, schema: str, batches: list) -> DataFrame:
    paths = [f"{target}/{name}/batch={b}" for b in batches]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _live_spans(pair_days: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Runs of dates from ``first`` to ``last`` on which a pair is live: ``(src, dst, since, until)``."""
    start = F.lit(first)
    by_day = (
        pair_days.where(F.col("day") <= F.lit(last))
        .groupBy("src", "dst", F.greatest("day", start).alias("since"))
        .agg(F.max("seen").alias("seen"), F.max("gone").alias("gone"))
    )
    # At most one row per pair and date that is being closed.
    pair = Window.partitionBy("src", "dst").orderBy("since")
    so_far = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        by_day.select(
            "src", "dst", "since", F.max("seen").over(so_far).alias("seen"), F.max("gone").over(so_far).alias("gone"),
            F.coalesce(F.date_sub(F.lead("since").over(pair), 1), F.lit(last)).alias("until"),
        )
        .where("seen IS NOT NULL AND (gone IS NULL OR gone < seen)")
        .select("src", "dst", "since", "until")
    )


def _cores(spans: DataFrame, first: datetime.date, last: datetime.date, k: int) -> tuple[DataFrame, DataFrame]:
    """Vertices in the core on all dates, ``(id)``, and the others with their dates, ``(id, day)``."""
    store = StepStore(spans.sparkSession, "live-core")
    days = (last - first).days + 1
    spans = store.write(spans, "spans")
    any_day = k_core(spans.select("src", "dst").distinct(), k)
    high = store.write(any_day.edges.select(edge_ends().alias("id")).distinct(), "high")
    if days == 1:
        any_day.store.release("core")
        return high, spans.sparkSession.createDataFrame([], "id bigint, day date")
    # The lower bound's core lies inside the upper bound's.
    inside = store.write(
        spans.join(high.withColumnRenamed("id", "src"), "src", "left_semi").join(high.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select("src", "dst", "since", "until"),
        "inside",
    )
    every_day = (
        inside.groupBy("src", "dst").agg(F.sum(F.date_diff("until", "since") + 1).alias("days")).where(F.col("days") == days)
    )
    low = store.write(k_core(every_day.select("src", "dst"), k).edges.select(edge_ends().alias("id")).distinct(), "low")
    open_ = high.join(low, "id", "left_anti")
    dates = F.explode(F.sequence("since", "until")).alias("day")
    kept = low.select("id", F.lit(True).alias("kept"))
    near = (
        inside.join(kept.withColumnsRenamed({"id": "src", "kept": "src_kept"}), "src", "left")
        .join(kept.withColumnsRenamed({"id": "dst", "kept": "dst_kept"}), "dst", "left")
        .where("src_kept IS NULL OR dst_kept IS NULL")
        .select(dates, "src", "dst", "src_kept", "dst_kept")
    )
    # Vertices that stay are there with loops enough to never be removed.
    staying = near.select(
        "day", F.explode(F.array(F.when(F.col("src_kept"), F.col("src")), F.when(F.col("dst_kept"), F.col("dst")))).alias("id")
    ).where("id IS NOT NULL").distinct()
    loops = staying.select("day", F.col("id").alias("src"), F.col("id").alias("dst"), F.explode(F.sequence(F.lit(1), F.lit(-(-k // 2)))))
    core = k_core(near.select("day", "src", "dst").unionByName(loops.select("day", "src", "dst")), k, by=["day"]).edges
    members = core.select("day", edge_ends().alias("id")).distinct().join(open_, "id", "left_semi")
    return low, store.write(members.select("id", "day"), "members")


def _close(spark: SparkSession, target: str, state: dict, last: datetime.date, k: int, batch: int | str) -> None:
    """Write the core after ``last`` and the changes of all dates since the one closed before."""
    rows = _read(spark, target, "pairs", PAIR_DAYS, state["pairs"])
    before = _read(spark, target, "core", "id bigint", state["core"])
    if state["closed"]:
        first = datetime.date.fromisoformat(state["closed"]) + datetime.timedelta(days=1)
    else:
        first = rows.agg(F.min("day")).first()[0] or last
    always, some = _cores(_live_spans(rows, first, last), first, last, k)
    one = F.lit(1)
    member = some.unionByName(before.join(always, "id", "left_anti").select("id", F.lit(first - datetime.timedelta(days=1)).alias("day")))
    entered = some.join(member.select("id", F.date_add("day", one).alias("day")), ["id", "day"], "left_anti")
    left = (
        member.where(F.col("day") < F.lit(last)).select("id", F.date_add("day", one).alias("day"))
        .join(some, ["id", "day"], "left_anti")
    )
    new = always.join(before, "id", "left_anti").select("id", F.lit(first).alias("day"))
    changes = entered.unionByName(new).select("day", "id", F.lit("enter").alias("change")).unionByName(
        left.select("day", "id", F.lit("leave").alias("change"))
    )
    changes.write.mode("overwrite").parquet(f"{target}/changes/batch={batch}")
    always.unionByName(some.where(F.col("day") == F.lit(last)).select("id")).write.mode("overwrite").parquet(
        f"{target}/core/batch={batch}"
    )


def stream_live_core(reports: DataFrame, k: int, target: str, checkpoint: str) -> StreamingQuery:
    """Run the job over all files that have landed (:func:`read_reports`).

    Dates that only one feed has gone past stay open; :func:`flush_live_core`
    closes them when both feeds have ended.
    """
    check_k(k)
    spark = reports.sparkSession
    layout = fs.read_json(spark, f"{target}/_layout.json")
    if layout is None:
        fs.write_json(spark, f"{target}/_layout.json", {"k": k})
    elif layout["k"] != k:
        raise ResumeError(f"{target} holds the {layout['k']}-core, not the {k}-core")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _last(spark, target, before=batch_id) or {"closed": None, "landed": {}, "pairs": [], "core": [], "changes": []}
        batch = batch.persist()
        for feed, day in batch.groupBy("feed").agg(F.max("day")).collect():  # a row per feed
            state["landed"][feed] = max(day.isoformat(), state["landed"].get(feed, ""))
        days = batch.where("src IS NOT NULL").groupBy("src", "dst", "day").agg(F.max("seen").alias("seen"), F.max("gone").alias("gone"))
        days.write.mode("overwrite").parquet(f"{target}/pairs/batch={batch_id}")
        batch.unpersist()
        state["pairs"].append(batch_id)
        if len(state["landed"]) == len(FEEDS):
            last = datetime.date.fromisoformat(min(state["landed"].values())) - datetime.timedelta(days=1)
            if not state["closed"] or last.isoformat() > state["closed"]:
                _close(spark, target, state, last, k, batch_id)
                state.update(closed=last.isoformat(), core=[batch_id], changes=[*state["changes"], batch_id])
        if len(state["pairs"]) > FOLD_AFTER and state["closed"]:
            closed = F.lit(datetime.date.fromisoformat(state["closed"]))
            rows = _read(spark, target, "pairs", PAIR_DAYS, state["pairs"])
            # Dates that are closed are one from now on.
            folded = rows.groupBy("src", "dst", F.greatest("day", closed).alias("day")).agg(
                F.max("seen").alias("seen"), F.max("gone").alias("gone")
            )
            folded.write.mode("overwrite").parquet(f"{target}/pairs/batch=folded-{batch_id}")
            state["pairs"] = [f"folded-{batch_id}"]
        fs.write_json(spark, f"{target}/progress/{batch_id}.json", {**state, "batch": batch_id})

    return (
        reports.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName("live_core")
        .start()
    )


def flush_live_core(spark: SparkSession, target: str) -> None:
    """Close the dates that are still open, once both feeds have ended.

    The job can go on from its last batch later, if more files land after all;
    what was flushed then gives way to what the new batches say.
    """
    state = _last(spark, target)
    last = max(state["landed"].values(), default=None) if state else None
    if last and last > (state["closed"] or ""):
        name = f"flush-{state['batch']}"
        _close(spark, target, state, datetime.date.fromisoformat(last), fs.read_json(spark, f"{target}/_layout.json")["k"], name)


def _outputs(spark: SparkSession, target: str, name: str) -> list:
    """Finished batches of an output, and what was flushed after the last of them."""
    state = _last(spark, target)
    if state is None:
        return []
    flushed = f"flush-{state['batch']}"
    ended = f"batch={flushed}" in fs.list_names(spark, f"{target}/core")
    if name == "core" and ended:
        return [flushed]
    return [*state[name], *([flushed] if ended else [])]


def live_core(spark: SparkSession, target: str) -> DataFrame:
    """The core after the last closed date: ``(id)``."""
    return _read(spark, target, "core", "id bigint", _outputs(spark, target, "core"))


def live_core_changes(spark: SparkSession, target: str) -> DataFrame:
    """Who entered or left the core on which date: ``(day, id, change)``."""
    return _read(spark, target, "changes", CHANGES, _outputs(spark, target, "changes"))
