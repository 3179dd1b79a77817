"""Which vertices outside the k-core are most worth holding: each brings others into the core.

A held vertex counts as part of the core whatever its links.  Peeling removed
every vertex outside the core at some time, when fewer than ``k`` of its edges
were left: its late edges.  A vertex can only come back if enough neighbours that
went before it are held or come back too (Zhang et al., 2017).  So

1. all candidates are followed at once, keyed by the one that is held: a vertex is
   in reach if its late edges and its earlier neighbours in reach make ``k``;
2. what is in reach is peeled again, which leaves those that really come back;
3. the best candidate is held.  What was in its reach and didn't come back now goes
   last, in the order of step 2; nothing else changes its place;
4. only candidates that come near a changed vertex are followed again.

Only vertices with ``k`` edges or more can come back.  Outside the core they mostly hang
together in small pieces, and nothing that comes back makes a difference to another piece.
So a task follows all candidates through the pieces dealt to it, without a job per step;
pieces of many edges are followed by joins, step by step.

Steps are written to the shared checkpoint folder, and only the chosen vertices and
counts reach the driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from graphpeel.functions import check_k
from graphpeel.operators.components import connected_components, deal_rows
from graphpeel.operators.core import k_core
from graphpeel.operators.steps import StepStore, observed

# Pieces with more edges than this are followed by joins instead of in one task.
PIECE_EDGES = 100_000

# More than peeling ever takes passes.
LAYERS = 1 << 40

_REGION = "held bigint, id bigint, earlier bigint, active boolean, gone bigint, left bigint"


def _write_counted(store: StepStore, rows: DataFrame, name: str, which: str = "true") -> tuple[DataFrame, int]:
    obs = Observation()
    table = store.write(rows.observe(obs, F.count(F.when(F.expr(which), 1)).alias("n")), name)
    return table, observed(obs, lambda: {"n": table.where(which).count()})["n"]


def _in_reach(store: StepStore, name: str, arcs: DataFrame, order: DataFrame, held: DataFrame, k: int) -> tuple[DataFrame, bool]:
    """Every vertex next to what a held one can reach, ``(held, id, base, earlier, active)``:
    ``active`` if it is in reach itself, ``earlier`` counts its earlier neighbours in reach."""
    frontier = held.select(F.col("id").alias("held"), "id", "layer")
    steps: list[str] = []
    going = 1
    while going:
        met = (
            frontier.toDF("held", "a", "from").join(arcs, "a").join(order.withColumnRenamed("id", "b"), "b")
            .where(F.col("layer") > F.col("from"))
            .groupBy("held", F.col("b").alias("id"), "layer", "late", "base").agg(F.count(F.lit(1)).alias("n"))
        )
        if steps:
            before = store.read(*steps).groupBy("held", "id").agg(F.max("earlier").alias("before"))
            met = met.join(before, ["held", "id"], "left")
        else:
            met = met.withColumn("before", F.lit(0))
        known = F.col("late") + F.coalesce("before", F.lit(0))
        rows = met.select(
            "held", "id", "layer", "base", (F.col("n") + F.coalesce("before", F.lit(0))).alias("earlier"),
            ((known < k) & (known + F.col("n") >= k)).alias("active"),
        )
        steps.append(f"{name}-reach-{len(steps)}")
        table, going = _write_counted(store, rows, steps[-1], "active")
        frontier = table.where("active").select("held", "id", "layer")
    reached = store.read(*steps).groupBy("held", "id", "base").agg(F.max("earlier").alias("earlier"), F.max("active").alias("active"))
    return store.write(reached, f"{name}-reached"), len(steps) > 1


def _regions(store: StepStore, name: str, arcs: DataFrame, order: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """What :func:`_in_reach` finds, with the pass ``gone`` in which a vertex in reach leaves again
    and its edges ``left`` by then; null for those that come back."""
    reached, any_active = _in_reach(store, name, arcs, order, held, k)
    if not any_active:
        none = F.lit(None).cast("bigint")
        return reached.select("held", "id", "earlier", "active", none.alias("gone"), none.alias("left"))
    active = reached.where("active").select("held", "id", "base")
    inside = active.select("held", "id").unionByName(active.select("held", F.col("held").alias("id")).distinct())
    # Arcs lead to vertices that can come back, which a held one may not be.
    inner = active.select("held", F.col("id").alias("b")).join(arcs, "b").join(inside.toDF("held", "a"), ["held", "a"])
    inner = store.write(inner.select("held", F.col("b").alias("a"), F.col("a").alias("b")), f"{name}-inner")
    steps: list[str] = []
    going = 1
    while going:
        alive, links = active, inner
        if steps:
            gone = store.read(*steps).select("held", "id")
            alive = alive.join(gone, ["held", "id"], "left_anti")
            links = links.join(gone.toDF("held", "b"), ["held", "b"], "left_anti")
        left = F.col("base") + F.coalesce("n", F.lit(0))
        weak = (
            alive.join(links.groupBy("held", F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("n")), ["held", "id"], "left")
            .where(left < k).select("held", "id", F.lit(len(steps) + 1).cast("bigint").alias("gone"), left.alias("left"))
        )
        steps.append(f"{name}-gone-{len(steps)}")
        _, going = _write_counted(store, weak, steps[-1])
    return reached.join(store.read(*steps), ["held", "id"], "left").select("held", "id", "earlier", "active", "gone", "left")


def _follow_pieces(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`_regions` for whole pieces, from their arcs."""
    near, start, known = defaultdict(list), {}, {}
    for batch in batches:
        for a, since, follow, b, layer, late, base in zip(*(c.to_pylist() for c in batch.columns)):
            near[a].append(b)
            known[b] = layer, late, base
            if follow:
                start[a] = since
    rows = []
    for held, since in start.items():
        earlier, active, todo = Counter(), set(), [(held, since)]
        while todo:
            a, since = todo.pop()
            for b in near.get(a, ()):
                layer, late, _ = known[b]
                if layer > since:
                    earlier[b] += 1
                    if b not in active and late + earlier[b] >= k:
                        active.add(b)
                        todo.append((b, layer))
        beside = set(near[held])
        left = {a: known[a][2] + (a in beside) + sum(b in active for b in near.get(a, ())) for a in active}
        gone, weak = {}, {a for a in active if left[a] < k}
        passes = 0
        while weak:
            passes += 1
            gone |= dict.fromkeys(weak, passes)
            hit = [b for a in weak for b in near.get(a, ()) if b in active and b not in gone]
            for b in hit:
                left[b] -= 1
            weak = {b for b in hit if left[b] < k}
        rows += [(held, b, n, b in active, gone.get(b), left[b] if b in gone else None) for b, n in earlier.items()]
        if len(rows) > 100_000:
            yield _region_batch(rows)
            rows = []
    if rows:
        yield _region_batch(rows)


def _region_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"held": pa.int64(), "id": pa.int64(), "earlier": pa.int64(), "active": pa.bool_(), "gone": pa.int64(), "left": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=list(kinds))


def _pieces(store: StepStore, around: DataFrame, k: int) -> DataFrame:
    """Arcs to the vertices that can come back, ``(a, b, piece)``."""
    able = store.write(around.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select("id"), "able")
    arcs = around.where("other IS NOT NULL AND a <> b").select("a", "b").join(able.toDF("b"), "b", "left_semi")
    inner = store.write(arcs.where("a < b").join(able.toDF("a"), "a", "left_semi").toDF("src", "dst"), "able-edges")
    pieces = connected_components(able, inner).toDF("b", "piece")
    return store.write(arcs.join(pieces, "b").select("a", "b", "piece"), "arcs")


def retention_picks(edges: DataFrame, k: int, n: int = 10, piece_edges: int = PIECE_EDGES) -> list[tuple[int, int, int]]:
    """Up to ``n`` vertices to hold, one after another: ``(step, id, gained)``.

    Each is the vertex outside the core that makes it grow most, those held before
    included; ties go to the smallest id.  ``gained`` counts the vertex itself.
    ``edges`` holds one row per unordered pair; a self-loop gives two edge ends.
    There are fewer picks if no vertex is left outside.  ``piece_edges`` changes the
    cost and no result.
    """
    check_k(k)
    store = StepStore(edges.sparkSession, "retention")
    removed = k_core(edges, k, keep_removals=True).removals.select("id", F.col("pass").cast("bigint").alias("layer"))
    ends = edges.select(F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                          F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("e")).select("e.a", "e.b")
    around = store.write(
        ends.join(removed.toDF("a", "layer"), "a").join(removed.toDF("b", "other"), "b", "left").select("a", "b", "layer", "other"),
        "around",
    )
    in_core = F.col("other").isNull() | (F.col("a") == F.col("b"))
    order = store.write(
        around.groupBy(F.col("a").alias("id"), "layer").agg(
            F.count(F.when(in_core | (F.col("other") >= F.col("layer")), 1)).alias("late"), F.count(F.when(in_core, 1)).alias("base")
        ),
        "order-0",
    )
    arcs = _pieces(store, around, k)
    large = store.write(arcs.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > piece_edges).select("piece"), "large")
    any_large = not large.isEmpty()
    small = arcs.join(large, "piece", "left_anti") if any_large else arcs
    n_arcs = arcs.count()

    def follow(step: int, again: DataFrame | None) -> DataFrame:
        since = order.select(F.col("id").alias("a"), F.col("layer").alias("since"))
        if again is None:
            met = small.withColumn("follow", F.lit(True))
        else:
            chosen = again.select(F.col("id").alias("a"), F.lit(True).alias("follow"))
            pieces = small.join(chosen, "a", "left_semi").select("piece").distinct()
            met = small.join(pieces, "piece", "left_semi").join(chosen, "a", "left").fillna(False, "follow")
        rows = met.join(since, "a").join(order.withColumnRenamed("id", "b"), "b")
        rows = deal_rows(rows, n_arcs, "piece") if again is None else rows.repartition("piece")
        rows = rows.select("a", "since", "follow", "b", "layer", "late", "base")
        found = rows.mapInArrow(partial(_follow_pieces, k=k), _REGION)
        if any_large:
            held = order if again is None else order.join(again, "id", "left_semi")
            joined = _regions(store, f"follow-{step}", arcs.join(large, "piece", "left_semi").select("a", "b"), order, held, k)
            found = found.unionByName(joined)
        return found

    regions = store.write(follow(0, None), "regions-0")
    picks: list[tuple[int, int, int]] = []
    while True:
        best = (
            regions.where("active AND gone IS NULL").groupBy("held").agg(F.count(F.lit(1)).alias("others"))
            .orderBy(F.desc("others"), "held").first()
        )
        pick = best["held"] if best else order.agg(F.min("id")).first()[0]
        if pick is None:
            return picks
        step = len(picks) + 1
        picks.append((step, pick, 1 + (best["others"] if best else 0)))
        if step == n:
            return picks

        own = store.write(regions.where(F.col("held") == pick).drop("held"), f"own-{step}")
        itself = edges.sparkSession.range(1).select(F.lit(pick).cast("bigint").alias("id"))
        joined = own.where("active AND gone IS NULL").select("id").unionByName(itself)
        nearer = arcs.join(joined.toDF("a"), "a", "left_semi").groupBy(F.col("b").alias("id")).agg(F.count(F.lit(1)).alias("more"))
        order = store.write(
            order.join(joined, "id", "left_anti").join(own, "id", "left").join(nearer, "id", "left").select(
                "id",
                # After all that went in the passes and steps before.
                F.coalesce(F.col("gone") + F.lit(step * LAYERS), "layer").alias("layer"),
                F.coalesce("left", F.col("late") + F.coalesce("earlier", F.lit(0))).alias("late"),
                (F.col("base") + F.coalesce("more", F.lit(0))).alias("base"),
            ),
            f"order-{step}",
        )
        changed = own.where("active").select("id").unionByName(itself)
        near = (
            arcs.join(changed.toDF("a"), "a", "left_semi").select(F.col("b").alias("id"))
            .unionByName(arcs.join(changed.toDF("b"), "b", "left_semi").select(F.col("a").alias("id"))).unionByName(changed).distinct()
        )
        again = store.write(
            regions.join(near, "id", "left_semi").select(F.col("held").alias("id")).unionByName(near).distinct(), f"again-{step}"
        )
        regions = store.write(
            regions.join(again.toDF("held"), "held", "left_anti").unionByName(follow(step, again)), f"regions-{step}"
        )
        store.release(f"order-{step - 1}")
        store.release(f"regions-{step - 1}")
