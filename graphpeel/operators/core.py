"""k-core peeling, and one peeling pass.

The k-core is the largest vertex set in which every vertex has at least
``k`` edge ends among the edges inside the set (Seidman, 1983).  Peeling
removes every vertex of degree below ``k`` at once and repeats until no
vertex is removed.

Peeling loop, designed for edge tables far larger than memory:

* The edges are written once, as arcs in both directions, hash-bucketed by
  their first end (``bucket=<n>`` folders).  Degrees are counted once.
* A pass only touches the neighbourhood of the vertices removed in the
  previous pass: it reads the arc buckets holding those vertices (partition
  pruning), counts how many edge ends each neighbour loses, and writes the
  neighbours' new degrees to a small per-pass state table.  Vertices whose
  degree did not change cannot be removed, so nothing else is read.  After
  the first passes the frontier is small, and a pass costs far less than a
  scan of the edges.
* The removal rule is applied to all vertices of a pass at once, so the
  passes, and the trace of what each removes, are those of plain peeling.
* Each pass is one Spark job; the counts that drive the loop, and the
  buckets the next pass must read, come back through ``observe``.
* The loop state is saved after every pass, so a job given a state folder
  resumes from the last finished pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphpeel.functions import check_k, edge_ends
from graphpeel.operators.arcs import arc_bucket, arc_table
from graphpeel.operators.graph import k_column
from graphpeel.operators.steps import BROADCAST_ROWS, StepStore, observed


@dataclass
class PeelResult:
    """Edges of the k-core plus what the loop measured on the way."""

    edges: DataFrame
    passes: list[dict] = field(default_factory=list)
    store: StepStore | None = None
    #: Removed vertices with the pass that removed them, if they were asked for.
    removals: DataFrame | None = None

    def trace(self, total_vertices: int) -> list[dict]:
        """One row per peeling pass, the last one removing nothing.

        ``total_vertices`` is the vertex count before the first pass
        (including vertices without edges).
        """
        rows = []
        before = total_vertices
        for i, p in enumerate(self.passes):
            nxt = self.passes[i + 1]["alive_edges"] if i + 1 < len(self.passes) else p["alive_edges"]
            rows.append(
                {
                    "pass": i + 1,
                    "removed": before - p["survivors"],
                    "vertices_left": p["survivors"],
                    "edges_left": nxt,
                }
            )
            before = p["survivors"]
        if not rows or rows[-1]["removed"] != 0:
            last_edges = rows[-1]["edges_left"] if rows else 0
            rows.append(
                {"pass": len(rows) + 1, "removed": 0, "vertices_left": before, "edges_left": last_edges}
            )
        return rows


def k_core(
    edges: DataFrame,
    k: int | str,
    by: Sequence[str] = (),
    state_dir: str | None = None,
    buckets: int | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    arcs: DataFrame | None = None,
    degree: DataFrame | None = None,
    keep_removals: bool = False,
) -> PeelResult:
    """Peel a simple undirected graph to its k-core and return the core's edges.

    ``edges`` holds ``(…by, src, dst)`` with one row per unordered pair (run
    :func:`graphpeel.operators.graph.undirected_edges` first); a self-loop
    gives two edge ends.  ``k`` is an integer of at least 1, or the name of a
    column of ``edges`` holding each graph's own ``k``.  Since ``k >= 1``,
    the core's vertices are exactly the ends of its edges.  There is no cap on
    the number of passes.  The returned edges keep the input's columns.

    ``buckets`` is the number of hash buckets of the arc table (default: the
    session's shuffle partitions, which are sized for the data).  A pass reads
    the buckets of the vertices the previous pass removed, so more buckets
    make late passes read less.

    A caller that keeps the graph as a bucketed arc table (columns ``a``,
    ``b``, ``fwd``, ``bucket``, as :func:`arc_table` builds) and its vertex
    degrees ``(id, degree)`` can pass both as ``arcs`` and ``degree``; the
    job then neither rewrites the arcs nor counts degrees from them.  This
    form takes one graph and an integer ``k``.

    With ``keep_removals`` the result also tells which pass removed each vertex
    that has edges, ``(…by, id, pass)``.
    """
    spark = edges.sparkSession if edges is not None else arcs.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not isinstance(k, str):
        check_k(k)
    kcol = k_column(k)
    carry = [k] if isinstance(k, str) else []
    store = StepStore(spark, "k-core", state_dir)
    keys = [*by, "id"]

    given = arcs is not None
    if given and (degree is None or by or carry):
        raise ValueError("a given arc table needs its degrees, one graph and an integer k")
    state = store.load_state(edges, job="k-core", k=k, by=list(by), removals=keep_removals)
    if state is None:
        if not given:
            _write_arcs(store, edges, by, carry, buckets)
        state = {"passes": [], "frontier": [], "done": False, "buckets": buckets}
        store.save_state(state)
    elif "core" in state:
        removals = store.read("removals") if keep_removals else None
        return PeelResult(store.read("core"), state["passes"], store, removals)
    buckets = state["buckets"]  # those the arcs were written with

    if not given:
        arcs = store.read("arcs")
    cur_schema = T.StructType(
        [*[arcs.schema[c] for c in by],
         T.StructField("_k", T.IntegerType()),
         T.StructField("id", arcs.schema["a"].dataType),
         T.StructField("degree", T.LongType()),
         T.StructField("deg0", T.LongType()),
         T.StructField("removed", T.BooleanType()),
         T.StructField("pass", T.IntegerType())]
    )

    while not state["done"]:
        p = len(state["passes"]) + 1
        obs = Observation()
        if p == 1:
            if given:
                counted = degree.select(kcol.cast("int").alias("_k"), "id", F.col("degree").cast("bigint"))
            else:
                counted = arcs.groupBy(*by, kcol.cast("int").alias("_k"), F.col("a").alias("id")).agg(
                    F.count(F.lit(1)).alias("degree")
                )
            deg = counted.withColumn("removed", F.col("degree") < F.col("_k"))
            removed = F.col("removed")
            metrics = [
                F.count(F.when(~removed, 1)).alias("survivors"),
                F.count(F.when(removed, 1)).alias("low"),
                F.coalesce(F.sum("degree"), F.lit(0)).alias("ends"),
                F.coalesce(F.sum(F.when(removed, F.col("degree"))), F.lit(0)).alias("reach"),
                F.collect_set(F.when(removed, arc_bucket("id", buckets, by))).alias("frontier"),
            ]
            measured = deg
            rows = deg.observe(obs, *metrics).select(
                *keys, "_k", "degree", F.col("degree").alias("deg0"), "removed"
            )
        else:
            cur = store.read_all("cur", cur_schema)
            prev = cur.where((F.col("pass") == p - 1) & F.col("removed")).select(*by, F.col("id").alias("a"))
            # Both frontier tables have a counted bound: the vertices removed
            # last pass, and at most the sum of their original degrees.
            if state["passes"][-1]["low"] <= broadcast_rows:
                prev = F.broadcast(prev)
            out_arcs = arcs.where(F.col("bucket").isin(state["frontier"])).join(prev, [*by, "a"], "left_semi")
            # Used once: every further use would read the arcs again.
            dec = out_arcs.groupBy(*by, F.col("b").alias("id")).agg(F.count(F.lit(1)).alias("d"))
            if state["reach"] <= broadcast_rows:
                dec = F.broadcast(dec)
            latest = (
                cur.join(dec, keys)
                .groupBy(*keys)
                .agg(
                    F.max("d").alias("d"),
                    F.max_by(F.struct("_k", "degree", "deg0", "removed", "pass"), F.col("pass")).alias("s"),
                )
            )
            alive = ~F.col("removed")
            just_removed = F.col("removed") & (F.col("pass") == p - 1)
            joined = (
                latest.select(*keys, "d", "s.*")
                .withColumn("new_degree", F.col("degree") - F.col("d"))
                .withColumn("now_removed", alive & (F.col("new_degree") < F.col("_k")))
            )
            now = F.col("now_removed")
            metrics = [
                F.count(F.when(now, 1)).alias("low"),
                F.coalesce(F.sum(F.when(now, F.col("deg0"))), F.lit(0)).alias("reach"),
                F.collect_set(F.when(now, arc_bucket("id", buckets, by))).alias("frontier"),
                # Edges lost in the previous pass: those between two vertices it
                # removed (seen from both ends) and those to a surviving neighbour.
                F.coalesce(F.sum(F.when(just_removed, F.col("d"))), F.lit(0)).alias("inner"),
                F.coalesce(F.sum(F.when(alive, F.col("d"))), F.lit(0)).alias("outer"),
            ]
            measured = joined
            rows = joined.observe(obs, *metrics).where(alive).select(
                *keys, "_k", F.col("new_degree").alias("degree"), "deg0", F.col("now_removed").alias("removed")
            )
        store.write(rows, f"cur/pass={p}", read_back=False)
        m = observed(obs, lambda: measured.agg(*metrics).first().asDict())
        frontier = sorted(b for b in m["frontier"] if b is not None)
        if p == 1:
            record = {"alive_edges": m["ends"] // 2, "survivors": m["survivors"], "low": m["low"]}
        else:
            last = state["passes"][-1]
            record = {
                "alive_edges": last["alive_edges"] - (m["inner"] // 2 + m["outer"]),
                "survivors": last["survivors"] - m["low"],
                "low": m["low"],
            }
        state["passes"].append(record)
        state["frontier"] = frontier
        state["reach"] = m["reach"]
        state["done"] = m["low"] == 0
        store.save_state(state)

    if "core" not in state:
        cur = store.read_all("cur", cur_schema)
        dead = cur.where(F.col("removed")).select(*keys)
        core = (
            arcs.where(F.col("fwd"))
            .join(dead.withColumnRenamed("id", "a"), [*by, "a"], "left_anti")
            .join(dead.withColumnRenamed("id", "b"), [*by, "b"], "left_anti")
            .select(*by, *carry, F.col("a").alias("src"), F.col("b").alias("dst"))
        )
        store.write(core, "core")
        if keep_removals:
            store.write(cur.where(F.col("removed")).select(*keys, "pass"), "removals")
        state["core"] = "core"
        store.save_state(state)
        # The per-pass state tables are no longer read once the core is written.
        for p in range(1, len(state["passes"]) + 1):
            store.release(f"cur/pass={p}")
        store.release("arcs")
    return PeelResult(store.read("core"), state["passes"], store, store.read("removals") if keep_removals else None)


def peel_once(edges: DataFrame, k: int, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """One peeling pass: ``(survivors, edges)``.

    Survivors are ``(…by, id, degree)`` rows with ``degree >= k``; they stay
    even when all their neighbours leave.  The edges keep rows whose two ends
    both survive.
    """
    check_k(k)
    deg = (
        edges.select(*by, edge_ends().alias("id"))
        .groupBy(*by, "id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    keep = deg.where(F.col("degree") >= k)
    ids = keep.select(*by, "id")
    kept = edges.join(ids.withColumnRenamed("id", "src"), [*by, "src"], "left_semi").join(
        ids.withColumnRenamed("id", "dst"), [*by, "dst"], "left_semi"
    )
    return keep, kept


def core_degrees(core_edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Degree of each k-core vertex inside the core, ``(…by, id, degree)``."""
    return (
        core_edges.select(*by, edge_ends().alias("id"))
        .groupBy(*by, "id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def _write_arcs(store: StepStore, edges: DataFrame, by: Sequence[str], carry: list[str], buckets: int) -> None:
    arcs = arc_table(edges, buckets, by, carry)
    # Range partitioning on (bucket, a, b) keeps each write task to a run of
    # consecutive buckets (few files) and splits a hub's bucket over tasks.
    store.write(arcs.repartitionByRange(buckets, "bucket", "a", "b"), "arcs", partition_by=["bucket"])
