"""Jobs over the big social graph: ``nodes(id, name)`` and ``links(src, dst)``.

Each public function takes a session and the folder holding the tables and
returns a DataFrame.  Links are undirected: direction carries no meaning,
a self-loop gives its vertex two edge ends, and a vertex's name is the
smallest non-null name of its rows by code point (``'default'`` for an
edge end with no row).  Jobs that treat the links as a simple graph first
check that no unordered pair is written twice, and fail otherwise.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphpeel.functions import check_k, distinct_edge_ends, edge_ends
from graphpeel.operators import (
    CoreHierarchy,
    build_graph_vertices,
    canonical_edges as canonicalize,
    component_edges as edges_of,
    component_sizes as sizes_of,
    component_vertices as members_of,
    connected_components as label_components,
    core_dependents,
    core_hierarchy,
    core_numbers as h_index_cores,
    degrees as degree_table,
    graph_vertex_ids,
    k_core as peel,
    k_truss,
    label_vertices,
    largest_component,
    nearest_group,
    peel_once,
    retention_picks,
    suggest_links,
    top_component as top_of,
    undirected_edges as checked_edges,
    vertex_count as count_vertices,
    vertex_names,
)
from graphpeel.sources import fs, load_table
from graphpeel.sources.text import local_stamp, save_graph, vertex_lines
from graphpeel.sources.text import write_edges as save_edges
from graphpeel.sources.text import write_vertices as save_vertices

# Default minimum degree of the big-graph core jobs.
DEFAULT_K = 5

# The account whose component the single-component jobs select by default:
# the graph's main hub.
HUB_ACCOUNT = 7


def load_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(nodes, links)`` with only the columns the graph uses."""
    nodes = load_table(spark, folder, "nodes").select("id", "name")
    links = load_table(spark, folder, "links").select("src", "dst")
    return nodes, links


@dataclass
class CoreGraph:
    """The k-core of a graph: its canonical edges and its vertex ids."""

    edges: DataFrame
    ids: DataFrame
    empty: bool


def k_core_graph(links: DataFrame, k: int, state_dir: str | None = None) -> CoreGraph:
    """Validate ``links`` as a simple undirected graph and peel it to its k-core."""
    check_k(k)
    edges = checked_edges(links).select("src", "dst")
    result = peel(edges, k, state_dir=state_dir)
    core = result.edges
    ids = core.select(edge_ends().alias("id")).distinct()
    return CoreGraph(core, ids, result.passes[-1]["alive_edges"] == 0)


def largest_k_core(
    nodes: DataFrame, links: DataFrame, k: int, state_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Largest connected component of the k-core: ``((id, name), (src, dst))``.

    Peeling comes first; the component is then chosen inside the core (most
    vertices, ties to the smallest id).  An empty core gives two empty frames.
    """
    peel_dir = f"{state_dir}/peel" if state_dir else None
    components_dir = f"{state_dir}/components" if state_dir else None
    core = k_core_graph(links, k, peel_dir)
    members, edges = largest_component(core.ids, core.edges, state_dir=components_dir)
    return label_vertices(members, nodes), edges


# ---------------------------------------------------------------------------
# Construction and validation


def canonical_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every link with its smaller end first; one row per link row."""
    _, links = load_graph(spark, folder)
    return canonicalize(links)


def undirected_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The links in canonical direction, after checking that no unordered pair repeats."""
    _, links = load_graph(spark, folder)
    return checked_edges(links).select("src", "dst")


def build_graph(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled vertex per id of the graph, including link ends without a row."""
    nodes, links = load_graph(spark, folder)
    return build_graph_vertices(nodes, links)


def degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Edge ends per vertex (every link row counts; a self-loop counts two)."""
    _, links = load_graph(spark, folder)
    return degree_table(links)


def vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct vertices (rows and link ends), vertex rows, link rows."""
    nodes, links = load_graph(spark, folder)
    return count_vertices(nodes, links)


def min_degree_vertices(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Vertices whose degree is at least ``k``, with the degree."""
    check_k(k)
    _, links = load_graph(spark, folder)
    return degree_table(links).where(F.col("degree") >= k)


def unknown_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Link ends with no vertex row (named ``'default'``) and how many links they end."""
    nodes, links = load_graph(spark, folder)
    ends = links.select(distinct_edge_ends().alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    return ends.join(nodes.select("id"), "id", "left_anti")


def repeated_vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids given on several vertex rows, with their distinct labels and the one kept."""
    nodes, _ = load_graph(spark, folder)
    return (
        nodes.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("name").alias("labels"),
            F.min("name").alias("kept"),
        )
        .where(F.col("rows") >= 2)
    )


def isolated_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex rows that no link touches; the first peeling pass removes them."""
    nodes, links = load_graph(spark, folder)
    ends = links.select(edge_ends().alias("id"))
    return vertex_names(nodes).join(ends, "id", "left_anti")


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices have each degree (vertices with links only)."""
    _, links = load_graph(spark, folder)
    return degree_table(links).groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def top_degree_vertices(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` highest-degree vertices (ties by id) with names and rank."""
    nodes, links = load_graph(spark, folder)
    top = degree_table(links).orderBy(F.desc("degree"), F.asc("id")).limit(n)
    named = label_vertices(top, nodes)
    # At most n rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("degree"), F.asc("id")))
    return named.select(rank.cast("int").alias("rank"), "id", "name", "degree")


def approx_degree_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Degree percentiles 50, 90, 99 and 99.9 (rank error about ``1/accuracy``),
    with the exact maximum and vertex count."""
    _, links = load_graph(spark, folder)
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99, 0.999], accuracy)
    return degree_table(links).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.max("degree").alias("max_degree"),
        q.alias("q"),
    ).select(
        "vertices",
        "max_degree",
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99", "p999"])],
    )


# ---------------------------------------------------------------------------
# Components of the unpeeled graph


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return label_components(graph_vertex_ids(nodes, links), links)


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex of the unpeeled graph with its component (smallest member id)."""
    nodes, links = load_graph(spark, folder)
    return _components(nodes, links)


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per component of the unpeeled graph."""
    nodes, links = load_graph(spark, folder)
    return sizes_of(_components(nodes, links))


def top_component(spark: SparkSession, folder: str) -> DataFrame:
    """The component with the most vertices (ties to the smallest id) and its size."""
    nodes, links = load_graph(spark, folder)
    return top_of(sizes_of(_components(nodes, links)))


def _chosen_component(labels: DataFrame, component: int | None, containing: int) -> DataFrame:
    if component is not None:
        return labels.where(F.col("component") == F.lit(component)).select("component").distinct()
    return labels.where(F.col("id") == F.lit(containing)).select("component")


def component_vertices(
    spark: SparkSession, folder: str, component: int | None = None, containing: int = HUB_ACCOUNT
) -> DataFrame:
    """Labelled vertices of one component: ``component`` by id, or else the one
    holding vertex ``containing``."""
    nodes, links = load_graph(spark, folder)
    labels = _components(nodes, links)
    chosen = _chosen_component(labels, component, containing)
    members = members_of(labels, chosen).select("id")
    return label_vertices(members, nodes)


def component_edges(
    spark: SparkSession, folder: str, component: int | None = None, containing: int = HUB_ACCOUNT
) -> DataFrame:
    """Link rows inside one component, in canonical direction (repeats stay)."""
    nodes, links = load_graph(spark, folder)
    labels = _components(nodes, links)
    chosen = _chosen_component(labels, component, containing)
    members = members_of(labels, chosen).select("id")
    return canonicalize(edges_of(links, members))


def largest_component_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled vertices of the largest component of the unpeeled graph."""
    nodes, links = load_graph(spark, folder)
    members, _ = largest_component(graph_vertex_ids(nodes, links), links)
    return label_vertices(members, nodes)


def largest_component_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Link rows of the largest component of the unpeeled graph, canonical."""
    nodes, links = load_graph(spark, folder)
    _, edges = largest_component(graph_vertex_ids(nodes, links), links)
    return canonicalize(edges)


# ---------------------------------------------------------------------------
# Peeling


def peel_once_vertices(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """One peeling pass: labelled vertices of degree at least ``k`` (isolated or not)."""
    check_k(k)
    nodes, links = load_graph(spark, folder)
    keep, _ = peel_once(checked_edges(links).select("src", "dst"), k)
    return label_vertices(keep.select("id"), nodes)


def peel_once_edges(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """One peeling pass: links whose two ends both have degree at least ``k``."""
    check_k(k)
    _, links = load_graph(spark, folder)
    _, kept = peel_once(checked_edges(links).select("src", "dst"), k)
    return kept


TRACE_SCHEMA = T.StructType(
    [
        T.StructField("pass", T.IntegerType()),
        T.StructField("removed", T.LongType()),
        T.StructField("vertices_left", T.LongType()),
        T.StructField("edges_left", T.LongType()),
    ]
)


def peel_trace(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, state_dir: str | None = None
) -> DataFrame:
    """Per peeling pass: vertices removed, vertices and edges left; the last pass
    removes nothing.  With ``state_dir`` a stopped run resumes from its last pass."""
    check_k(k)
    nodes, links = load_graph(spark, folder)
    edges = checked_edges(links).select("src", "dst")
    total = graph_vertex_ids(nodes, links).count()
    result = peel(edges, k, state_dir=state_dir)
    rows = [(r["pass"], r["removed"], r["vertices_left"], r["edges_left"]) for r in result.trace(total)]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def k_core_vertices(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, state_dir: str | None = None
) -> DataFrame:
    """All labelled vertices of the k-core (every component)."""
    nodes, links = load_graph(spark, folder)
    core = k_core_graph(links, k, state_dir)
    return label_vertices(core.ids, nodes)


def k_core_edges(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, state_dir: str | None = None
) -> DataFrame:
    """All edges of the k-core, canonical."""
    _, links = load_graph(spark, folder)
    return k_core_graph(links, k, state_dir).edges


def k_core_components(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Every k-core vertex with its component inside the core."""
    _, links = load_graph(spark, folder)
    core = k_core_graph(links, k)
    return label_components(core.ids, core.edges)


def k_core_component_sizes(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Vertices and edges of every component of the k-core."""
    _, links = load_graph(spark, folder)
    core = k_core_graph(links, k)
    labels = label_components(core.ids, core.edges)
    per_edge = (
        core.edges.join(labels.select(F.col("id").alias("src"), "component"), "src")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return sizes_of(labels).join(per_edge, "component", "left").select(
        "component", "size", F.coalesce("edges", F.lit(0)).alias("edges")
    )


def nearest_core_group(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Every account with the component of the k-core that is closest to it: ``(id, core_group, distance)``.

    Both are null for an account that no path leads to one.
    """
    nodes, links = load_graph(spark, folder)
    core = k_core_graph(links, k)
    groups = label_components(core.ids, core.edges).select("id", F.col("component").alias("group"))
    found = nearest_group(links, groups)
    return graph_vertex_ids(nodes, links).join(found, "id", "left").select("id", F.col("group").alias("core_group"), "distance")


def core_departure_impact(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Per account of the k-core, how many others would drop out if it left: ``(id, dependents)``."""
    _, links = load_graph(spark, folder)
    return core_dependents(k_core_graph(links, k).edges, k)


def core_retention_picks(spark: SparkSession, folder: str, k: int = DEFAULT_K, n: int = 10) -> DataFrame:
    """The ``n`` accounts outside the k-core that are most worth holding in the network, one
    after another: ``(step, id, gained)``."""
    check_k(k)
    _, links = load_graph(spark, folder)
    picks = retention_picks(checked_edges(links).select("src", "dst"), k, n)
    return spark.createDataFrame(picks, "step int, id bigint, gained bigint")


def link_suggestions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per account, the ``n`` accounts it isn't linked to that share the most neighbours with
    it: ``(id, rank, suggested, shared)``."""
    _, links = load_graph(spark, folder)
    return suggest_links(checked_edges(links).select("src", "dst"), n)


def largest_k_core_vertices(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, state_dir: str | None = None
) -> DataFrame:
    """Labelled vertices of the largest connected component of the k-core."""
    nodes, links = load_graph(spark, folder)
    vertices, _ = largest_k_core(nodes, links, k, state_dir)
    return vertices


def largest_k_core_edges(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, state_dir: str | None = None
) -> DataFrame:
    """Edges of the largest connected component of the k-core, canonical."""
    nodes, links = load_graph(spark, folder)
    _, edges = largest_k_core(nodes, links, k, state_dir)
    return edges


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex's core number: the largest k whose k-core holds it (0 without links)."""
    nodes, links = load_graph(spark, folder)
    edges = checked_edges(links).select("src", "dst")
    cores = h_index_cores(edges)
    return graph_vertex_ids(nodes, links).join(cores, "id", "left").select(
        "id", F.coalesce(F.col("core"), F.lit(0)).cast("int").alias("core")
    )


def _hierarchy(links: DataFrame) -> CoreHierarchy:
    edges = checked_edges(links).select("src", "dst")
    return core_hierarchy(edges, h_index_cores(edges))


def k_core_component_membership(spark: SparkSession, folder: str) -> DataFrame:
    """The nested hierarchy of dense groups: each vertex's component in every k-core that
    holds it, ``(k, id, component)``."""
    _, links = load_graph(spark, folder)
    return _hierarchy(links).members().select(F.col("k").cast("int").alias("k"), "id", "component")


def k_truss_edges(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Links that hold tight groups together: each lies in at least ``k - 2`` triangles of
    such links.  ``(src, dst, triangles)``."""
    _, links = load_graph(spark, folder)
    return k_truss(checked_edges(links).select("src", "dst"), k)


def k_core_profile(spark: SparkSession, folder: str) -> DataFrame:
    """For every k from 1 to the deepest non-empty core: vertices, edges, number
    of components and the largest component of the k-core."""
    _, links = load_graph(spark, folder)
    found = _hierarchy(links)
    per_k = found.sizes().groupBy("k").agg(
        F.sum("size").alias("vertices"),
        F.count(F.lit(1)).alias("components"),
        F.min(F.struct((-F.col("size")).alias("neg"), F.col("component").alias("c"))).alias("top"),
    )
    # The k-core has the edges of its own level and of all deeper ones.
    edge_counts = (
        found.edge_levels.select(F.explode(F.sequence(F.lit(1), F.col("level"))).alias("k"), "n")
        .groupBy("k")
        .agg(F.sum("n").alias("edges"))
    )
    return per_k.join(edge_counts, "k", "left").select(
        F.col("k").cast("int").alias("k"),
        F.col("vertices").cast("bigint").alias("vertices"),
        F.coalesce(F.col("edges"), F.lit(0)).cast("bigint").alias("edges"),
        F.col("components").cast("bigint").alias("components"),
        F.col("top.c").alias("largest_component"),
        (-F.col("top.neg")).cast("bigint").alias("largest_size"),
    )


# ---------------------------------------------------------------------------
# Files


def _output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    return f"{fs.checkpoint_root(spark)}/graphpeel-output/{job}-{uuid.uuid4().hex[:12]}"


def write_vertices(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, out_dir: str | None = None
) -> DataFrame:
    """Write the largest k-core component's vertices as one headerless
    ``id,name`` file and return its lines.  Vertices whose names cannot be
    written (null, or holding a comma, CR or LF) are left out and logged."""
    nodes, links = load_graph(spark, folder)
    vertices, _ = largest_k_core(nodes, links, k)
    path = f"{_output_dir(spark, out_dir, 'write_vertices')}/nodes.csv"
    save_vertices(vertices, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def unwritable_vertices(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Vertices of the largest k-core component that :func:`write_vertices` leaves
    out for their names: ``(id, name)``."""
    nodes, links = load_graph(spark, folder)
    vertices, _ = largest_k_core(nodes, links, k)
    return vertex_lines(vertices)[1]


def write_edges(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, out_dir: str | None = None
) -> DataFrame:
    """Write the largest k-core component's edges as one headerless ``src,dst``
    file and return its lines."""
    nodes, links = load_graph(spark, folder)
    _, edges = largest_k_core(nodes, links, k)
    path = f"{_output_dir(spark, out_dir, 'write_edges')}/edges.csv"
    save_edges(edges, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def largest_k_core_job(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_K,
    out_dir: str | None = None,
    stamp: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """The whole file-to-file job on the big graph.

    Checks ``k`` before reading anything, fails on a repeated unordered pair,
    finds the largest connected component of the k-core and saves it as
    ``<stamp>-nodes.csv`` and ``<stamp>-edges.csv`` (one file each, no
    header, same-named files replaced) in ``out_dir``.  ``stamp`` defaults to
    the start time as yyyyMMdd_HHmmss.  Returns the component's labelled
    vertices.  With ``state_dir``, a stopped run resumes its peeling and its
    component search from their last finished steps.
    """
    check_k(k)
    stamp = stamp or local_stamp()
    nodes, links = load_graph(spark, folder)
    vertices, edges = largest_k_core(nodes, links, k, state_dir)
    save_graph(vertices, edges, _output_dir(spark, out_dir, "largest_k_core_job"), stamp)
    return vertices


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the tables registered as views ``nodes`` and
# ``links``.  Tests compare the jobs above with these statements.

_GRAPH = """
ends AS (SELECT src AS id FROM links UNION ALL SELECT dst FROM links),
ids AS (SELECT id FROM nodes UNION SELECT id FROM ends),
named AS (SELECT id, min(name) AS name FROM nodes GROUP BY id),
vertices AS (
  SELECT ids.id, CASE WHEN named.id IS NULL THEN 'default' ELSE named.name END AS name
  FROM ids LEFT JOIN named ON named.id = ids.id),
edges AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM links),
degree AS (SELECT id, count(*) AS degree FROM ends GROUP BY id)
"""

# k-core by repeated peeling to a fixpoint, as arcs ``core(a, b)``.
_CORE = """
arcs AS (SELECT src AS a, dst AS b FROM edges UNION ALL SELECT dst, src FROM edges),
peel(a, b, done) AS (
  SELECT a, b, false FROM arcs
  UNION ALL
  SELECT a, b, done FROM (
    SELECT a, b, ok, bool_and(ok) OVER () AS done FROM (
      SELECT a, b,
             least(count(*) OVER (PARTITION BY a), count(*) OVER (PARTITION BY b)) >= {k} AS ok
      FROM peel WHERE NOT done))
  WHERE ok),
core AS (SELECT a, b FROM peel WHERE done)
"""

# Components of an arc set ``{arcs}(a, b)``, labelled by their smallest id.
_COMPONENTS = """
reach(id, root) AS (
  SELECT a, a FROM {arcs} GROUP BY a HAVING a <= min(b)
  UNION
  SELECT c.b, r.root FROM reach r JOIN {arcs} c ON c.a = r.id WHERE c.b > r.root),
cc AS (SELECT id, min(root) AS component FROM reach GROUP BY id)
"""

_LINK_ARCS = "g AS (SELECT src AS a, dst AS b FROM links UNION SELECT dst, src FROM links),"
_UNPEELED = (
    "WITH RECURSIVE " + _GRAPH + "," + _LINK_ARCS + _COMPONENTS.format(arcs="g") + """,
labels AS (
  SELECT ids.id, coalesce(cc.component, ids.id) AS component
  FROM ids LEFT JOIN cc ON cc.id = ids.id),
sizes AS (SELECT component, count(*) AS size FROM labels GROUP BY component),
winner AS (SELECT component, size FROM sizes ORDER BY size DESC, component LIMIT 1),
hub AS (SELECT component FROM labels WHERE id = 7)
"""
)
_CORED = (
    "WITH RECURSIVE " + _GRAPH + "," + _CORE.format(k=5) + "," + _COMPONENTS.format(arcs="core") + """,
core_edges AS (SELECT DISTINCT a AS src, b AS dst FROM core WHERE a <= b),
core_sizes AS (SELECT component, count(*) AS size FROM cc GROUP BY component),
core_winner AS (SELECT component FROM core_sizes ORDER BY size DESC, component LIMIT 1),
big_vertices AS (SELECT v.id, v.name FROM cc JOIN core_winner USING (component) JOIN vertices v ON v.id = cc.id),
big_edges AS (SELECT e.src, e.dst FROM core_edges e JOIN cc ON cc.id = e.src JOIN core_winner USING (component))
"""
)

CANONICAL_EDGES_SQL = "SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM links"
UNDIRECTED_EDGES_SQL = CANONICAL_EDGES_SQL
BUILD_GRAPH_SQL = "WITH " + _GRAPH + "SELECT id, name FROM vertices"
DEGREES_SQL = "WITH " + _GRAPH + "SELECT id, degree FROM degree"
VERTEX_COUNT_SQL = (
    "WITH " + _GRAPH + "SELECT (SELECT count(*) FROM ids) AS vertices, "
    "(SELECT count(*) FROM nodes) AS rows, (SELECT count(*) FROM links) AS edges"
)
MIN_DEGREE_VERTICES_SQL = "WITH " + _GRAPH + "SELECT id, degree FROM degree WHERE degree >= 5"
UNKNOWN_ENDPOINTS_SQL = """
SELECT id, count(*) AS links
FROM (SELECT src AS id FROM links UNION ALL SELECT dst FROM links WHERE dst <> src)
WHERE id NOT IN (SELECT id FROM nodes)
GROUP BY id
"""
REPEATED_VERTEX_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT name) AS labels, min(name) AS kept
FROM nodes GROUP BY id HAVING count(*) >= 2
"""
ISOLATED_VERTICES_SQL = """
SELECT id, min(name) AS name FROM nodes
WHERE id NOT IN (SELECT src FROM links UNION SELECT dst FROM links)
GROUP BY id
"""
DEGREE_DISTRIBUTION_SQL = "WITH " + _GRAPH + "SELECT degree, count(*) AS vertices FROM degree GROUP BY degree"
TOP_DEGREE_VERTICES_SQL = (
    "WITH " + _GRAPH + """
SELECT CAST(row_number() OVER (ORDER BY d.degree DESC, d.id) AS INTEGER) AS rank, d.id, v.name, d.degree
FROM degree d JOIN vertices v ON v.id = d.id
ORDER BY d.degree DESC, d.id LIMIT 100
"""
)
CONNECTED_COMPONENTS_SQL = _UNPEELED + "SELECT id, component FROM labels"
COMPONENT_SIZES_SQL = _UNPEELED + "SELECT component, size FROM sizes"
TOP_COMPONENT_SQL = _UNPEELED + "SELECT component, size FROM winner"
COMPONENT_VERTICES_SQL = (
    _UNPEELED + "SELECT v.id, v.name FROM labels l JOIN hub USING (component) JOIN vertices v ON v.id = l.id"
)
COMPONENT_EDGES_SQL = (
    _UNPEELED + "SELECT e.src, e.dst FROM edges e JOIN labels l ON l.id = e.src JOIN hub USING (component)"
)
LARGEST_COMPONENT_VERTICES_SQL = (
    _UNPEELED + "SELECT v.id, v.name FROM labels l JOIN winner USING (component) JOIN vertices v ON v.id = l.id"
)
LARGEST_COMPONENT_EDGES_SQL = (
    _UNPEELED + "SELECT e.src, e.dst FROM edges e JOIN labels l ON l.id = e.src JOIN winner USING (component)"
)
PEEL_ONCE_VERTICES_SQL = (
    "WITH " + _GRAPH + "SELECT v.id, v.name FROM vertices v JOIN degree d ON d.id = v.id WHERE d.degree >= 5"
)
PEEL_ONCE_EDGES_SQL = (
    "WITH " + _GRAPH + """
SELECT e.src, e.dst FROM edges e
JOIN degree a ON a.id = e.src JOIN degree b ON b.id = e.dst
WHERE a.degree >= 5 AND b.degree >= 5
"""
)
LINK_SUGGESTIONS_SQL = """
WITH arcs AS (SELECT src AS a, dst AS b FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst),
pairs AS (
  SELECT x.b AS id, y.b AS suggested, count(*) AS shared FROM arcs x JOIN arcs y ON x.a = y.a AND x.b <> y.b
  GROUP BY x.b, y.b HAVING count(*) >= 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY shared DESC, suggested) AS rank
  FROM pairs ANTI JOIN arcs ON arcs.a = pairs.id AND arcs.b = pairs.suggested)
SELECT id, CAST(rank AS INTEGER) AS rank, suggested, shared FROM ranked WHERE rank <= 10
"""
K_CORE_VERTICES_SQL = (
    "WITH RECURSIVE " + _GRAPH + "," + _CORE.format(k=5)
    + "SELECT v.id, v.name FROM vertices v WHERE v.id IN (SELECT a FROM core)"
)
K_CORE_EDGES_SQL = (
    "WITH RECURSIVE " + _GRAPH + "," + _CORE.format(k=5)
    + "SELECT DISTINCT a AS src, b AS dst FROM core WHERE a <= b"
)
K_CORE_COMPONENTS_SQL = _CORED + "SELECT id, component FROM cc"
K_CORE_COMPONENT_SIZES_SQL = (
    _CORED + """
SELECT s.component, s.size, count(*) AS edges
FROM core_sizes s JOIN cc ON cc.component = s.component JOIN core_edges e ON e.src = cc.id
GROUP BY s.component, s.size
"""
)
LARGEST_K_CORE_VERTICES_SQL = _CORED + "SELECT id, name FROM big_vertices"
LARGEST_K_CORE_EDGES_SQL = _CORED + "SELECT src, dst FROM big_edges"
LARGEST_K_CORE_JOB_SQL = LARGEST_K_CORE_VERTICES_SQL
WRITE_VERTICES_SQL = (
    _CORED + """
SELECT CAST(id AS VARCHAR) || ',' || name AS line FROM big_vertices
WHERE name IS NOT NULL AND NOT regexp_matches(name, '[,\\r\\n]')
"""
)
UNWRITABLE_VERTICES_SQL = (
    _CORED + """
SELECT id, name FROM big_vertices WHERE name IS NULL OR regexp_matches(name, '[,\\r\\n]')
"""
)
WRITE_EDGES_SQL = _CORED + "SELECT CAST(src AS VARCHAR) || ',' || CAST(dst AS VARCHAR) AS line FROM big_edges"
