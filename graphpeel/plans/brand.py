"""The brand graph, derived from the order tables.

Two parts are linked when parts of the same brand appear on lines of the
same order.  Vertices are all ``part`` rows (``id = p_partkey``,
``name = p_name``).  Repeated lines of one part in one order are counted
first, so an order's pairs are formed once per distinct part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphpeel.functions import check_k, edge_ends
from graphpeel.operators import (
    connected_components,
    core_degrees,
    k_core,
    label_vertices,
    largest_component,
)
from graphpeel.sources import load_table


def _items(spark: SparkSession, folder: str) -> DataFrame:
    """``(order, brand, part, lines)``: lines per part and order, for parts with a brand."""
    lines = (
        load_table(spark, folder, "lineitem")
        .select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part"))
        .where(F.col("order").isNotNull() & F.col("part").isNotNull())
    )
    parts = (
        load_table(spark, folder, "part")
        .select(F.col("p_partkey").alias("part"), F.col("p_brand").alias("brand"))
        .where(F.col("brand").isNotNull())
    )
    return lines.join(parts, "part").groupBy("order", "brand", "part").agg(F.count(F.lit(1)).alias("lines"))


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst, lines)`` per order: same-brand part pairs with ``src < dst``."""
    items = _items(spark, folder)
    x = items.select("order", "brand", F.col("part").alias("src"), F.col("lines").alias("xl"))
    y = items.select("order", "brand", F.col("part").alias("dst"), F.col("lines").alias("yl"))
    return (
        x.join(y, ["order", "brand"])
        .where(F.col("src") < F.col("dst"))
        .select("src", "dst", (F.col("xl") * F.col("yl")).alias("lines"))
    )


def brand_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _pairs(spark, folder).select("src", "dst").distinct()


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "part").select(F.col("p_partkey").alias("id"), F.col("p_name").alias("name"))


def brand_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The undirected brand graph: one row per linked part pair, ``src < dst``."""
    return brand_edges(spark, folder)


def brand_graph_parallel_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Same-brand part pairs that co-occur more than once before de-duplication:
    ``multiplicity`` counts pairs of lines over all orders."""
    return (
        _pairs(spark, folder)
        .groupBy("src", "dst")
        .agg(F.sum("lines").alias("multiplicity"))
        .where(F.col("multiplicity") > 1)
    )


def brand_graph_k_core(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """The whole k-core of the brand graph with each vertex's degree inside the core."""
    check_k(k)
    core = k_core(brand_edges(spark, folder), k).edges
    return label_vertices(core_degrees(core), _parts(spark, folder)).select("id", "name", "degree")


def brand_graph_largest_k_core(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Labelled parts of the largest connected component of the brand graph's k-core."""
    check_k(k)
    core = k_core(brand_edges(spark, folder), k).edges
    ids = core.select(edge_ends().alias("id")).distinct()
    members, _ = largest_component(ids, core)
    return label_vertices(members, _parts(spark, folder))


def brand_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every part with its component in the unpeeled brand graph (smallest member id)."""
    return connected_components(_parts(spark, folder).select("id"), brand_edges(spark, folder))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the tables registered as views ``part`` and
# ``lineitem``.  Tests compare the jobs above with these statements.

_ITEMS = """
items AS (
  SELECT l_orderkey AS o, l_partkey AS p, p_brand AS b
  FROM lineitem JOIN part ON p_partkey = l_partkey
  WHERE l_orderkey IS NOT NULL AND p_brand IS NOT NULL),
edges AS (
  SELECT DISTINCT x.p AS src, y.p AS dst
  FROM items x JOIN items y ON x.o = y.o AND x.b = y.b AND x.p < y.p)
"""

_BRAND_CORE = """
arcs AS (SELECT src AS a, dst AS b FROM edges UNION ALL SELECT dst, src FROM edges),
peel(a, b, done) AS (
  SELECT a, b, false FROM arcs
  UNION ALL
  SELECT a, b, done FROM (
    SELECT a, b, ok, bool_and(ok) OVER () AS done FROM (
      SELECT a, b, least(count(*) OVER (PARTITION BY a), count(*) OVER (PARTITION BY b)) >= {k} AS ok
      FROM peel WHERE NOT done))
  WHERE ok),
core AS (SELECT a, b FROM peel WHERE done)
"""

BRAND_GRAPH_EDGES_SQL = "WITH " + _ITEMS + "SELECT src, dst FROM edges"
BRAND_GRAPH_PARALLEL_PAIRS_SQL = (
    "WITH " + _ITEMS + """
SELECT x.p AS src, y.p AS dst, count(*) AS multiplicity
FROM items x JOIN items y ON x.o = y.o AND x.b = y.b AND x.p < y.p
GROUP BY x.p, y.p HAVING count(*) > 1
"""
)
BRAND_GRAPH_K_CORE_SQL = (
    "WITH RECURSIVE " + _ITEMS + "," + _BRAND_CORE.format(k=4) + """
SELECT a AS id, p_name AS name, count(*) AS degree FROM core JOIN part ON p_partkey = a GROUP BY a, p_name
"""
)
BRAND_GRAPH_LARGEST_K_CORE_SQL = (
    "WITH RECURSIVE " + _ITEMS + "," + _BRAND_CORE.format(k=3) + """,
reach(id, root) AS (
  SELECT a, a FROM core GROUP BY a HAVING a <= min(b)
  UNION
  SELECT c.b, r.root FROM reach r JOIN core c ON c.a = r.id WHERE c.b > r.root),
cc AS (SELECT id, min(root) AS component FROM reach GROUP BY id),
winner AS (SELECT component FROM cc GROUP BY component ORDER BY count(*) DESC, component LIMIT 1)
SELECT id, p_name AS name FROM cc JOIN winner USING (component) JOIN part ON p_partkey = id
"""
)
BRAND_GRAPH_COMPONENTS_SQL = (
    "WITH RECURSIVE " + _ITEMS + """,
g AS (SELECT src AS a, dst AS b FROM edges UNION ALL SELECT dst, src FROM edges),
reach(id, root) AS (
  SELECT a, a FROM g GROUP BY a HAVING a <= min(b)
  UNION
  SELECT c.b, r.root FROM reach r JOIN g c ON c.a = r.id WHERE c.b > r.root),
cc AS (SELECT id, min(root) AS component FROM reach GROUP BY id)
SELECT p_partkey AS id, coalesce(cc.component, p_partkey) AS component
FROM part LEFT JOIN cc ON cc.id = p_partkey
"""
)
