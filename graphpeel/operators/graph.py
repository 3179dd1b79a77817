"""Graph construction, validation and the simple aggregates over a graph.

A graph is a pair of DataFrames: vertices ``(…by, id, name)`` and edges
``(…by, src, dst)``.  ``by`` names optional key columns that hold many
independent graphs in one DataFrame (one per export, per day or per k);
every operator keys its joins and aggregations by them, so thousands of
small graphs are processed by the same few Spark jobs as one big graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphpeel.functions import DEFAULT_LABEL, check_k, edge_ends, high_end, low_end
from graphpeel.operators.components import deal_rows


class MultigraphError(ValueError):
    """The edges hold an unordered pair more than once, or a null end."""

    def __init__(self, repeated: int, sample: list[tuple], null_ends: int = 0):
        self.repeated = repeated
        self.sample = sample
        self.null_ends = null_ends
        parts = []
        if repeated:
            parts.append(
                f"the undirected graph is a multigraph: {repeated} unordered pair(s) "
                f"occur more than once, e.g. {sample}"
            )
        if null_ends:
            parts.append(f"{null_ends} edge row(s) have a null end")
        super().__init__("; ".join(parts))


def _keys(by: Sequence[str], *cols: str) -> list[str]:
    return [*by, *cols]


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Write each edge with its smaller end first, keeping every other column.

    One row per input row; a self-loop stays ``(v, v)``.  Applying it twice
    changes nothing.  An edge with a null end gets two null ends (never a
    self-loop), so validation can reject it.
    """
    return edges.withColumns({src: low_end(src, dst), dst: high_end(src, dst)})


def feed_pairs(feed: DataFrame) -> DataFrame:
    """Feed rows as canonical unordered pairs, dropping rows with a null end."""
    return feed.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).withColumns(
        {"src": low_end(), "dst": high_end()}
    )


def parallel_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unordered pairs carried by more than one edge row, with their multiplicity.

    Counts are combined map-side (partial aggregation) before the shuffle.
    """
    return (
        canonical_edges(edges)
        .groupBy(*_keys(by, "src", "dst"))
        .agg(F.count(F.lit(1)).alias("multiplicity"))
        .where(F.col("multiplicity") > 1)
    )


def undirected_edges(edges: DataFrame, by: Sequence[str] = (), sample_size: int = 5) -> DataFrame:
    """Canonical edges of a simple undirected graph, or raise :class:`MultigraphError`.

    Runs one eager aggregation over the whole input; only the number of bad
    pairs and a bounded sample of them ever reach the driver.  A single
    self-loop is allowed; a repeated one is not.
    """
    canon = canonical_edges(edges.select(*by, "src", "dst"))
    grouped = canon.groupBy(*_keys(by, "src", "dst")).agg(F.count(F.lit(1)).alias("multiplicity"))
    has_null = F.col("src").isNull() | F.col("dst").isNull()
    bad = grouped.where((F.col("multiplicity") > 1) | has_null)
    summary = bad.agg(
        F.count(F.when(~has_null, 1)).alias("repeated"),
        F.coalesce(F.sum(F.when(has_null, F.col("multiplicity"))), F.lit(0)).alias("null_ends"),
    ).first()
    if summary["repeated"] or summary["null_ends"]:
        rows = bad.where(~has_null).limit(sample_size).collect()
        sample = [tuple(r) for r in rows]
        raise MultigraphError(summary["repeated"], sample, summary["null_ends"])
    return canonical_edges(edges)


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Edge ends per vertex: ``(…by, id, degree)``; a self-loop counts two.

    Vertices without an edge have no row.
    """
    return (
        edges.select(*by, edge_ends().alias("id"))
        .groupBy(*_keys(by, "id"))
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def min_degree_vertices(degree: DataFrame, k: int) -> DataFrame:
    """Degree rows whose degree is at least ``k``."""
    check_k(k)
    return degree.where(F.col("degree") >= k)


def vertex_names(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per vertex id of ``nodes``: the smallest non-null name by code point.

    The name is null when every row of the id has a null name.
    """
    return (
        nodes.where(F.col("id").isNotNull())
        .groupBy(*_keys(by, "id"))
        .agg(F.min("name").alias("name"))
    )


def build_graph_vertices(
    nodes: DataFrame, edges: DataFrame, by: Sequence[str] = (), default: str = DEFAULT_LABEL
) -> DataFrame:
    """Exactly one labelled vertex per id of the graph, ``(…by, id, name)``.

    Ids come from the vertex rows and both edge ends.  A repeated id keeps
    its smallest non-null name; an edge end with no vertex row is named
    ``default``.  One aggregation over the union does it: the edge ends are
    de-duplicated map-side, so a hub contributes one row per partition.
    """
    named = nodes.where(F.col("id").isNotNull()).select(
        *by, "id", F.col("name").cast("string").alias("name"), F.lit(1).alias("_row")
    )
    ends = edges.select(*by, edge_ends().alias("id")).select(
        *by, "id", F.lit(None).cast("string").alias("name"), F.lit(0).alias("_row")
    )
    return (
        named.unionByName(ends)
        .groupBy(*_keys(by, "id"))
        .agg(F.min("name").alias("name"), F.max("_row").alias("_row"))
        .select(*by, "id", F.when(F.col("_row") == 1, F.col("name")).otherwise(F.lit(default)).alias("name"))
    )


def graph_vertex_ids(nodes: DataFrame, edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct vertex ids of the graph: vertex rows and both edge ends.

    Ids are dealt to tasks before repeats are removed, so a task that reads many edges
    doesn't keep all of their ends.
    """
    ids = nodes.where(F.col("id").isNotNull()).select(*by, "id").unionByName(edges.select(*by, edge_ends().alias("id")))
    return deal_rows(ids, nodes.count() + 2 * edges.count(), *by, "id").distinct()


def label_vertices(
    ids: DataFrame, nodes: DataFrame, by: Sequence[str] = (), default: str = DEFAULT_LABEL
) -> DataFrame:
    """Attach the graph's name to each id row of ``ids`` (other columns kept).

    Only the vertex rows of the wanted ids are grouped: the semi join is
    planned before the aggregation, so a small result never groups all of
    ``nodes``.
    """
    wanted = ids.select(*by, "id")
    names = (
        nodes.join(wanted, [*by, "id"], "left_semi")
        .groupBy(*_keys(by, "id"))
        .agg(F.min("name").alias("_name"), F.lit(True).alias("_has"))
    )
    return (
        ids.join(names, [*by, "id"], "left")
        .withColumn("name", F.when(F.col("_has").isNull(), F.lit(default)).otherwise(F.col("_name")))
        .drop("_name", "_has")
    )


def vertex_count(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: distinct vertex ids (rows and edge ends), vertex rows, edge rows.

    A single grouped pass over the union of both tables answers all three.
    """
    node_rows = nodes.select("id", F.lit(1).alias("_rows"), F.lit(0).alias("_ends"))
    end_rows = edges.select(edge_ends().alias("id"), F.lit(0).alias("_rows"), F.lit(1).alias("_ends"))
    per_id = (
        node_rows.unionByName(end_rows)
        .groupBy("id")
        .agg(F.sum("_rows").alias("_rows"), F.sum("_ends").alias("_ends"))
    )
    return per_id.agg(
        F.count(F.when(F.col("id").isNotNull(), 1)).cast("bigint").alias("vertices"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.sum("_ends"), F.lit(0)) / 2).cast("bigint").alias("edges"),
    )


def restrict_vertices(vertices: DataFrame, keep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Vertices whose id is in ``keep`` (a DataFrame with an ``id`` column)."""
    return vertices.join(keep.select(*by, "id"), [*by, "id"], "left_semi")


def restrict_edges(edges: DataFrame, keep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Edges with both ends in ``keep``; with :func:`restrict_vertices`, the induced subgraph."""
    ids = keep.select(*by, "id")
    return edges.join(ids.withColumnRenamed("id", "src"), [*by, "src"], "left_semi").join(
        ids.withColumnRenamed("id", "dst"), [*by, "dst"], "left_semi"
    )


def k_column(k: int | str) -> Column:
    """``k`` as a column: a literal for one threshold, or a per-graph column name."""
    if isinstance(k, str):
        return F.col(k)
    return F.lit(check_k(k))
