"""Connected components and the largest component of a graph.

Components are found with the alternating large-star / small-star method
(Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected
Components in MapReduce and Beyond", SoCC 2014).  Every step is a grouped
minimum, one join and a de-duplication.  A hub's neighbours are combined
map-side and joined where they are, so they are never gathered in one place: the root of a
large component has almost all vertices as neighbours in the end.  The method needs O(log² n) steps rather
than one per unit of diameter, and it ends with every vertex joined
directly to the smallest id of its component.  Each step is written to
the shared checkpoint folder, which keeps plans flat and survives lost
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from graphpeel.operators.arcs import arc_bucket, arc_table
from graphpeel.operators.steps import StepStore, observed, sent_whole

# Vertices with more edges than this are joined by broadcast; 2 * edges / HUB_EDGES
# rows at most.
HUB_EDGES = 100_000

# Rows per task, about, where edges are grouped or repeats removed.
TASK_ROWS = 2_000_000


def deal_rows(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """Deal about ``n`` rows by ``keys`` to tasks that can hold a group for each of theirs.

    Grouping them where they are read would keep nearly every row in memory, since few
    of a file's edges share a vertex, and a task reads more of them as tables grow.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, n // TASK_ROWS), *keys)


def _smallest_neighbours(edges: DataFrame, n: int, by: Sequence[str], obs: Observation) -> DataFrame:
    """The smallest of each vertex and its neighbours, and its edges: ``(…by, a, m, n)``,
    from ``n`` edges.

    ``obs`` counts the vertices that are not yet a star centre or leaf; zero
    means the input is already made of stars rooted at component minima.
    """
    arcs = edges.select(*by, F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
        edges.select(*by, F.col("lo").alias("a"), F.col("hi").alias("b"))
    )
    low = F.col("b") < F.col("a")
    return (
        deal_rows(arcs, 2 * n, *by, "a").groupBy(*by, "a")
        .agg(
            F.min("b").alias("mb"),
            F.count(F.when(low, 1)).alias("n_lo"),
            F.count(F.when(~low, 1)).alias("n_hi"),
        )
        .observe(
            obs,
            F.count(
                F.when((F.col("n_lo") >= 1) & ((F.col("n_hi") >= 1) | (F.col("n_lo") >= 2)), 1)
            ).alias("unsettled"),
        )
        .select(*by, "a", F.least(F.col("a"), F.col("mb")).alias("m"), (F.col("n_lo") + F.col("n_hi")).alias("n"))
    )


def join_groups(edges: DataFrame, best: DataFrame, keys: Sequence[str], rows: int = 0) -> DataFrame:
    """Join ``best``, ``(…keys, m, n)`` with one row per key, to the ``n`` rows of each key.

    Rows of a key with many, such as the edges of a hub, stay in the tasks that read
    them; only others are shuffled, so no task holds all edges of a large component's root.
    With the number of ``rows`` given, more than one task should sort are dealt to as many
    tasks as they need.
    """
    keys = list(keys)
    hubs = F.broadcast(best.where(F.col("n") > HUB_EDGES).drop("n"))
    others = edges.join(hubs.select(*keys), keys, "left_anti")
    if rows > TASK_ROWS:
        others = deal_rows(others, rows, *keys)
    return edges.join(hubs, keys).unionByName(others.join(best.where(F.col("n") <= HUB_EDGES).drop("n"), keys))


def _large_star(edges: DataFrame, n: int, best: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join every larger neighbour of a vertex to the vertex's smallest neighbour."""
    arcs = edges.select(*by, F.col("lo").alias("a"), F.col("hi").alias("b"))
    joined = join_groups(arcs, best, [*by, "a"], n).select(*by, F.col("b").alias("hi"), F.col("m").alias("lo"))
    return deal_rows(joined, n, *by, "hi", "lo").distinct()


def _unsettled(edges: DataFrame, by: Sequence[str]) -> int:
    """Vertices not yet a star centre or leaf, counted directly."""
    arcs = edges.select(*by, F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
        edges.select(*by, F.col("lo").alias("a"), F.col("hi").alias("b"))
    )
    low = F.col("b") < F.col("a")
    per = arcs.groupBy(*by, "a").agg(
        F.count(F.when(low, 1)).alias("n_lo"), F.count(F.when(~low, 1)).alias("n_hi")
    )
    return per.where((F.col("n_lo") >= 1) & ((F.col("n_hi") >= 1) | (F.col("n_lo") >= 2))).count()


def _small_star(edges: DataFrame, n: int, best: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join a vertex and all its smaller neighbours to the smallest of them
    (``best``, written like that of :func:`_large_star`)."""
    joined = join_groups(edges, best, [*by, "hi"], n)
    moved = joined.where(F.col("lo") != F.col("m")).select(
        *by, F.col("lo").alias("hi"), F.col("m").alias("lo")
    )
    centre = joined.select(*by, "hi", F.col("m").alias("lo"))
    return deal_rows(moved.unionByName(centre), 2 * n, *by, "hi", "lo").distinct()


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    by: Sequence[str] = (),
    state_dir: str | None = None,
) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` holds ``(…by, id)`` for every vertex, including those with no
    edge (each its own component); ``edges`` holds ``(…by, src, dst)`` in any
    direction, repeated or not.  Returns ``(…by, id, component)``.
    """
    spark = edges.sparkSession
    store = StepStore(spark, "components", state_dir)
    state = store.load_state(edges, job="components", by=list(by))
    if state is None:
        start = edges.where(F.col("src") != F.col("dst")).select(
            *by, F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
        )
        start = deal_rows(start, start.count(), *by, "hi", "lo").distinct()
        store.write(start, "stars-00000")
        state = {"edges": "stars-00000", "step": 0, "done": False}
        store.save_state(state)

    while not state["done"]:
        step = state["step"] + 1
        cur = store.read(state["edges"])
        n = cur.count()
        obs = Observation()
        best = store.write(_smallest_neighbours(cur, n, by, obs), f"smallest-{step:05d}")
        unsettled = observed(obs, lambda: {"unsettled": _unsettled(cur, by)})["unsettled"]
        prev = name = state["edges"]
        if unsettled:
            large = store.write(_large_star(cur, n, best, by), f"stars-{step:05d}")
            lowest = deal_rows(large, n, *by, "hi").groupBy(*by, "hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n"))
            lowest = store.write(lowest, f"lowest-{step:05d}")
            name = f"stars-{step + 1:05d}"
            store.write(_small_star(large, n, lowest, by), name)
            store.release(f"stars-{step:05d}")
            store.release(f"lowest-{step:05d}")
            step += 1
        store.release(f"smallest-{step - bool(unsettled):05d}")
        state.update(edges=name, step=step, done=unsettled == 0)
        store.save_state(state)
        if name != prev:
            store.release(prev)

    roots = store.read(state["edges"]).select(*by, F.col("hi").alias("id"), F.col("lo").alias("root"))
    if (n := roots.count()) > TASK_ROWS:
        roots = deal_rows(roots, n, *by, "id")
    labels = (
        vertices.select(*by, "id").join(roots, [*by, "id"], "left")
        .select(*by, "id", F.coalesce(F.col("root"), F.col("id")).alias("component"))
    )
    # Written once: callers size, rank and filter the same labels.
    return store.write(labels, "labels")


def component_sizes(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Vertices per component, ``(…by, component, size)``."""
    return labels.groupBy(*by, "component").agg(F.count(F.lit(1)).alias("size"))


def top_component(sizes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The component with the most vertices per graph; a tie goes to the smallest id.

    For one graph this plans as a top-1 (``TakeOrderedAndProject``); for keyed
    graphs, one grouped minimum of ``(-size, component)``.
    """
    if not by:
        return sizes.orderBy(F.desc("size"), F.asc("component")).limit(1)
    best = sizes.groupBy(*by).agg(
        F.min(F.struct((-F.col("size")).alias("neg"), F.col("component").alias("component"))).alias("t")
    )
    return best.select(*by, F.col("t.component").alias("component"), (-F.col("t.neg")).alias("size"))


def component_vertices(labels: DataFrame, component, by: Sequence[str] = ()) -> DataFrame:
    """Ids of one component: ``component`` is an id, or a DataFrame of
    ``(…by, component)`` rows naming one component per graph."""
    if isinstance(component, DataFrame):
        chosen = component.select(*by, "component")
        # One row for one graph; a shuffle would gather the whole component in one task.
        return labels.join(chosen if by else F.broadcast(chosen), [*by, "component"], "left_semi")
    return labels.where(F.col("component") == F.lit(component))


def component_edges(edges: DataFrame, members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Edges inside a set of component members.

    Both ends of an edge share a component, so one semi join on ``src``
    decides; no join on ``dst`` is needed.
    """
    return edges.join(members.select(*by, F.col("id").alias("src")), [*by, "src"], "left_semi")


def largest_component(
    vertices: DataFrame,
    edges: DataFrame,
    by: Sequence[str] = (),
    state_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Ids and edges of the largest component of each graph (most vertices,
    ties to the smallest component id): ``((…by, id), (…by, src, dst))``."""
    labels = connected_components(vertices, edges, by, state_dir)
    top = top_component(component_sizes(labels, by), by)
    members = component_vertices(labels, top, by).select(*by, "id")
    return members, component_edges(edges, members, by)


def nearest_group(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The closest group of every vertex that a path leads to: ``(id, group, distance)``.

    ``groups`` holds the members, ``(id, group)``, which are at distance 0; of groups at
    the same distance the smallest is taken.  Arcs that lead into a group are left out, and each
    step reads only those of the vertices that the step before reached, by bucket.
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = StepStore(spark, "nearest-group")
    arcs = arc_table(edges.where("src <> dst").select("src", "dst"), buckets).select("a", "b", "bucket")
    arcs = arcs.join(groups.select(F.col("id").alias("b")), "b", "left_anti")
    arcs = store.write(arcs.repartitionByRange(buckets, "bucket", "a"), "arcs", partition_by=["bucket"])
    obs = Observation()
    used = [F.collect_set(arc_bucket("id", buckets)).alias("buckets"), F.count(F.lit(1)).alias("n")]
    first = groups.select("id", "group", F.lit(0).alias("distance"))
    store.write(first.observe(obs, *used), "step-0", read_back=False)
    last, step = observed(obs, lambda: first.agg(*used).first().asDict()), 0
    while last["n"]:
        reached = (
            arcs.where(F.col("bucket").isin(last["buckets"]))
            .join(sent_whole(store.read(f"step-{step}").select(F.col("id").alias("a"), "group"), last["n"]), "a")
            .groupBy(F.col("b").alias("id")).agg(F.min("group").alias("group"))
        )
        step += 1
        # Whatever is next to a vertex is at most one step nearer or farther than it.
        known = store.read(*[f"step-{i}" for i in range(max(0, step - 2), step)])
        new = reached.join(known, "id", "left_anti").select("id", "group", F.lit(step).alias("distance"))
        obs = Observation()
        store.write(new.observe(obs, *used), f"step-{step}", read_back=False)
        last = observed(obs, lambda new=new: new.agg(*used).first().asDict())
    return store.read(*[f"step-{i}" for i in range(step + 1)])
