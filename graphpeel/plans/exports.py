"""Jobs over uploaded graph exports.

Each ``exports`` row asks for the core job on one small uploaded graph,
with its own ``k``.  The graph arrives as raw text lines
(``node_lines`` and ``edge_lines``), one row per line with its file name
and line number.  All exports are processed together: every operator is
keyed by ``export_id``, so a few Spark jobs peel and label hundreds of
graphs at once, and one bad export never stops the others.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphpeel.functions import edge_ends, utc_stamp
from graphpeel.operators import (
    canonical_edges,
    k_core,
    label_vertices,
    largest_component,
    parallel_edges,
)
from graphpeel.sources import load_table
from graphpeel.sources.lines import (
    drop_header as drop_header_lines,
    good_rows,
    headers,
    line_errors,
    parse_edge_lines,
    parse_vertex_lines,
    read_report,
)

log = logging.getLogger(__name__)

BY = ["export_id"]
LINE_COLUMNS = ["line_id", "export_id", "file_name", "line_no", "value"]


def load_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(node_lines, edge_lines)`` of every export."""
    nodes = load_table(spark, folder, "node_lines").select(*LINE_COLUMNS)
    edges = load_table(spark, folder, "edge_lines").select(*LINE_COLUMNS)
    return nodes, edges


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "exports").select("export_id", "tenant", "k", "requested_at")


def load_queue(spark: SparkSession, folder: str) -> list[DataFrame]:
    """``[requests, node_lines, edge_lines]``: what an export run reads."""
    return [_requests(spark, folder), *load_lines(spark, folder)]


def _parsed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _parse(*load_lines(spark, folder))


def _parse(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        parse_vertex_lines(drop_header_lines(nodes, BY)),
        parse_edge_lines(drop_header_lines(edges, BY)),
    )


def drop_header(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line except copies of its export's header, per kind of file."""
    nodes, edges = load_lines(spark, folder)
    return (
        drop_header_lines(nodes, BY).select(F.lit("nodes").alias("kind"), *LINE_COLUMNS)
        .unionByName(drop_header_lines(edges, BY).select(F.lit("edges").alias("kind"), *LINE_COLUMNS))
    )


_ERROR_COLUMNS = ["export_id", "line_id", "file_name", "line_no", "value", "reason"]


def vertex_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw vertex lines that make their export's read fail, with the reason."""
    vertices, _ = _parsed(spark, folder)
    return line_errors(vertices).select(*_ERROR_COLUMNS)


def edge_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw edge lines that make their export's read fail, with the reason."""
    _, edges = _parsed(spark, folder)
    return line_errors(edges).select(*_ERROR_COLUMNS)


def _report_failures(parsed: DataFrame, kind: str) -> None:
    """Log each failed read: the exports whose lines do not all parse (bounded sample)."""
    report = read_report(parsed, BY)
    failed = report.count()
    if failed:
        sample = [(r.export_id, r.bad_lines, r.first_reason) for r in report.orderBy(*BY).limit(10).collect()]
        log.warning("%d export(s) failed the %s read and give no rows: %s", failed, kind, sample)


def read_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed vertex rows of every export whose vertex lines all parse.

    Failed reads are reported per export by :func:`export_read_failures`.
    """
    vertices, _ = _parsed(spark, folder)
    _report_failures(vertices, "vertex")
    return good_rows(vertices, BY).select("export_id", "line_id", "id", "name")


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed, directed edge rows of every export whose edge lines all parse."""
    _, edges = _parsed(spark, folder)
    _report_failures(edges, "edge")
    return good_rows(edges, BY).select("export_id", "line_id", "src", "dst", "rel")


def export_read_failures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per export and kind whose read failed: bad line count and first bad line."""
    vertices, edges = _parsed(spark, folder)
    return (
        read_report(vertices, BY).select(F.lit("nodes").alias("kind"), "*")
        .unionByName(read_report(edges, BY).select(F.lit("edges").alias("kind"), "*"))
    )


def export_graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per export with lines: files, lines, headers dropped and bad lines of both
    kinds, and whether a request exists; one aggregation over all lines."""
    nodes, edges = load_lines(spark, folder)
    tagged = nodes.withColumn("kind", F.lit("nodes")).unionByName(edges.withColumn("kind", F.lit("edges")))
    head = headers(tagged, [*BY, "kind"]).withColumn("_header", F.lit(True))
    flagged = tagged.join(head, [*BY, "kind", "value"], "left")
    is_head = F.col("_header").isNotNull()
    # Both parsers are column expressions: evaluate them side by side and keep
    # the one that matches each line's kind.
    rows = parse_edge_lines(parse_vertex_lines(flagged).withColumnRenamed("reason", "_vr")).withColumnRenamed(
        "reason", "_er"
    )
    reason = F.when(F.col("kind") == "nodes", F.col("_vr")).otherwise(F.col("_er"))
    is_node = F.col("kind") == "nodes"
    stats = rows.groupBy(*BY).agg(
        F.countDistinct(F.when(is_node, F.col("file_name"))).alias("node_files"),
        F.countDistinct(F.when(~is_node, F.col("file_name"))).alias("edge_files"),
        F.count(F.when(is_node, 1)).alias("node_lines"),
        F.count(F.when(~is_node, 1)).alias("edge_lines"),
        F.count(F.when(is_head, 1)).alias("headers"),
        F.count(F.when(~is_head & reason.isNotNull(), 1)).alias("bad_lines"),
    )
    requests = _requests(spark, folder).select(*BY, F.lit(True).alias("_req"))
    return stats.join(requests, BY, "left").select(
        *BY,
        *[F.col(c).cast("bigint").alias(c) for c in ["node_files", "edge_files", "node_lines", "edge_lines",
                                                      "headers", "bad_lines"]],
        F.coalesce(F.col("_req"), F.lit(False)).alias("has_request"),
    )


def export_multigraph_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered pairs written on two or more edge lines, per export that reads cleanly."""
    _, edges = _parsed(spark, folder)
    return parallel_edges(good_rows(edges, BY).select(*BY, "src", "dst"), BY)


class ExportChecks:
    """Outcome of the checks of every export request, and the graphs of the good ones.

    The queue is that of ``folder``, or given as ``tables`` (:func:`load_queue`).
    """

    def __init__(self, spark: SparkSession, folder: str = "", tables: list[DataFrame] | None = None):
        requests, *lines = tables or load_queue(spark, folder)
        vparsed, eparsed = _parse(*lines)
        vbad = line_errors(vparsed).select(*BY).distinct().withColumn("_vbad", F.lit(True))
        ebad = line_errors(eparsed).select(*BY).distinct().withColumn("_ebad", F.lit(True))
        vrows = good_rows(vparsed, BY).select(*BY, "id", "name")
        erows = good_rows(eparsed, BY).select(*BY, "src", "dst")
        multi = parallel_edges(erows, BY).select(*BY).distinct().withColumn("_multi", F.lit(True))
        status = (
            requests.join(ebad, BY, "left").join(multi, BY, "left").join(vbad, BY, "left")
            .select(
                *BY,
                "k",
                F.when(F.col("k").isNull() | (F.col("k") < 1), F.lit("bad_k"))
                .when(F.col("_ebad").isNotNull(), F.lit("bad_edge_line"))
                .when(F.col("_multi").isNotNull(), F.lit("multigraph"))
                .when(F.col("_vbad").isNotNull(), F.lit("bad_vertex_line"))
                .otherwise(F.lit("ok"))
                .alias("status"),
                utc_stamp(F.col("requested_at")).alias("stamp"),
            )
        )
        self.checks = status
        self.good = status.where(F.col("status") == "ok").select(*BY, "k")
        self.graph_edges = canonical_edges(erows.join(self.good, BY)).select(*BY, "k", "src", "dst")
        self.vertex_rows = vrows.join(self.good.select(*BY), BY, "left_semi")


class ExportRun(ExportChecks):
    """The checks of every export request and the core results of the good ones."""

    def __init__(self, spark: SparkSession, folder: str = "", tables: list[DataFrame] | None = None):
        super().__init__(spark, folder, tables)
        core = k_core(self.graph_edges, "k", by=BY)
        core_edges = core.edges.select(*BY, "src", "dst")
        ids = core_edges.select(*BY, edge_ends().alias("id")).distinct()
        members, comp_edges = largest_component(ids, core_edges, by=BY)
        self.vertices = label_vertices(members, self.vertex_rows, by=BY).select(*BY, "id", "name")
        self.edges = comp_edges.select(*BY, "src", "dst")

    def status(self) -> DataFrame:
        nv = self.vertices.groupBy(*BY).agg(F.count(F.lit(1)).alias("_nv"))
        ne = self.edges.groupBy(*BY).agg(F.count(F.lit(1)).alias("_ne"))
        ok = F.col("status") == "ok"
        return self.checks.join(nv, BY, "left").join(ne, BY, "left").select(
            *BY,
            "status",
            F.when(ok, F.coalesce(F.col("_nv"), F.lit(0))).cast("bigint").alias("vertices"),
            F.when(ok, F.coalesce(F.col("_ne"), F.lit(0))).cast("bigint").alias("edges"),
            "stamp",
        )


def export_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per export request: the first failed check, or the result size.

    Checks in order: ``bad_k`` (null or below 1), ``bad_edge_line``,
    ``multigraph`` (an unordered pair on two edge lines), ``bad_vertex_line``;
    otherwise ``ok``.
    """
    return ExportRun(spark, folder).status()


def export_peel_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per good export and peeling pass: vertices removed, vertices and edges left.

    Tells why an upload's core came out small or empty.  The last pass of each
    export removes nothing.  All exports are peeled together; a vertex without
    edges goes in the first pass.
    """
    run = ExportChecks(spark, folder)
    removals = k_core(run.graph_edges, "k", by=BY, keep_removals=True).removals
    ends = run.graph_edges.select(*BY, edge_ends().alias("id"), F.lit(True).alias("linked"))
    vertices = (
        ends.unionByName(run.vertex_rows.select(*BY, "id", F.lit(False).alias("linked")))
        .groupBy(*BY, "id")
        .agg(F.max("linked").alias("linked"))
        .join(removals, [*BY, "id"], "left")
        .select(*BY, F.when(F.col("linked"), F.col("pass")).otherwise(1).alias("pass"), F.lit(1).alias("v"), F.lit(0).alias("e"))
    )
    edges = (
        run.graph_edges.join(removals.withColumnsRenamed({"id": "src", "pass": "p"}), [*BY, "src"], "left")
        .join(removals.withColumnsRenamed({"id": "dst", "pass": "q"}), [*BY, "dst"], "left")
        .select(*BY, F.least("p", "q").alias("pass"), F.lit(0).alias("v"), F.lit(1).alias("e"))
    )
    # One row per export and pass; what is never removed has no pass.
    gone = vertices.unionByName(edges).groupBy(*BY, "pass").agg(F.sum("v").alias("v"), F.sum("e").alias("e"))
    totals = gone.groupBy(*BY).agg(F.sum("v").alias("vs"), F.sum("e").alias("es"), F.max("pass").alias("last"))
    running = Window.partitionBy(*BY).orderBy("pass")
    return (
        run.good.select(*BY)
        .join(totals, BY, "left")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.coalesce("last", F.lit(0)) + 1)))
        .join(gone, [*BY, "pass"], "left")
        .select(
            *BY,
            "pass",
            F.coalesce("v", F.lit(0)).alias("removed"),
            (F.coalesce("vs", F.lit(0)) - F.coalesce(F.sum("v").over(running), F.lit(0))).alias("vertices_left"),
            (F.coalesce("es", F.lit(0)) - F.coalesce(F.sum("e").over(running), F.lit(0))).alias("edges_left"),
        )
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the tables registered as views ``exports``,
# ``node_lines`` and ``edge_lines``.  Tests compare the jobs above with these.

_PARSE = """
{p}_first AS (SELECT export_id, min(file_name) AS file_name FROM {t} GROUP BY export_id),
{p}_head AS (
  SELECT DISTINCT l.export_id, l.value FROM {t} l
  JOIN {p}_first f ON f.export_id = l.export_id AND f.file_name = l.file_name
  WHERE l.line_no = 1),
{p}_kept AS (
  SELECT l.* FROM {t} l
  WHERE NOT EXISTS (SELECT 1 FROM {p}_head h WHERE h.export_id = l.export_id AND h.value = l.value)),
{p}_split AS (
  SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM {p}_kept),
{p}_parsed AS (
  SELECT *,
    coalesce(regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false) AS ok1,
    coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false) AS ok2,
    len(f) >= 2 AS has2
  FROM {p}_split)
"""

_LINES = (
    "WITH "
    + _PARSE.format(p="nl", t="node_lines")
    + ","
    + _PARSE.format(p="el", t="edge_lines")
    + """,
nl_checked AS (
  SELECT *, CASE WHEN NOT ok1 THEN 'bad_id' WHEN NOT has2 THEN 'missing_field' END AS reason FROM nl_parsed),
el_checked AS (
  SELECT *, CASE WHEN NOT ok1 THEN 'bad_src' WHEN NOT has2 THEN 'missing_field'
                 WHEN NOT ok2 THEN 'bad_dst' END AS reason FROM el_parsed),
v_rows AS (
  SELECT export_id, line_id, CAST(f[1] AS BIGINT) AS id, f[2] AS name FROM nl_checked
  WHERE export_id NOT IN (SELECT export_id FROM nl_checked WHERE reason IS NOT NULL)),
e_rows AS (
  SELECT export_id, line_id, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, 'rel' AS rel
  FROM el_checked
  WHERE export_id NOT IN (SELECT export_id FROM el_checked WHERE reason IS NOT NULL)),
multi AS (
  SELECT export_id, least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS multiplicity
  FROM e_rows GROUP BY ALL HAVING count(*) > 1)
"""
)

# Status and the per-export core: peeling and components keyed by export.
_RUN = (
    _LINES.replace("WITH ", "WITH RECURSIVE ", 1)
    + """,
status AS (
  SELECT x.export_id, x.k,
    CASE WHEN x.k IS NULL OR x.k < 1 THEN 'bad_k'
         WHEN x.export_id IN (SELECT export_id FROM el_checked WHERE reason IS NOT NULL) THEN 'bad_edge_line'
         WHEN x.export_id IN (SELECT export_id FROM multi) THEN 'multigraph'
         WHEN x.export_id IN (SELECT export_id FROM nl_checked WHERE reason IS NOT NULL) THEN 'bad_vertex_line'
         ELSE 'ok' END AS status,
    strftime(x.requested_at, '%Y%m%d_%H%M%S') AS stamp
  FROM exports x),
ok AS (SELECT export_id, k FROM status WHERE status = 'ok'),
xedges AS (
  SELECT e.export_id AS x, least(src, dst) AS src, greatest(src, dst) AS dst
  FROM e_rows e JOIN ok USING (export_id)),
xarcs AS (SELECT x, src AS a, dst AS b FROM xedges UNION ALL SELECT x, dst, src FROM xedges),
xpeel(x, a, b, done) AS (
  SELECT x, a, b, false FROM xarcs
  UNION ALL
  SELECT x, a, b, done FROM (
    SELECT x, a, b, ok, bool_and(ok) OVER (PARTITION BY x) AS done FROM (
      SELECT p.x, p.a, p.b,
             least(count(*) OVER (PARTITION BY p.x, p.a), count(*) OVER (PARTITION BY p.x, p.b)) >= o.k AS ok
      FROM xpeel p JOIN ok o ON o.export_id = p.x WHERE NOT p.done))
  WHERE ok),
xcore AS (SELECT x, a, b FROM xpeel WHERE done),
xreach(x, id, root) AS (
  SELECT x, a, a FROM xcore GROUP BY x, a HAVING a <= min(b)
  UNION
  SELECT r.x, c.b, r.root FROM xreach r JOIN xcore c ON c.x = r.x AND c.a = r.id WHERE c.b > r.root),
xcc AS (SELECT x, id, min(root) AS component FROM xreach GROUP BY x, id),
xsizes AS (SELECT x, component, count(*) AS size FROM xcc GROUP BY x, component),
xwin AS (
  SELECT x, component FROM (
    SELECT *, row_number() OVER (PARTITION BY x ORDER BY size DESC, component) AS rn FROM xsizes)
  WHERE rn = 1),
xnames AS (SELECT export_id, id, min(name) AS name FROM v_rows GROUP BY export_id, id),
core_vertices AS (
  SELECT c.x AS export_id, c.id, CASE WHEN n.id IS NULL THEN 'default' ELSE n.name END AS name
  FROM xcc c JOIN xwin w ON w.x = c.x AND w.component = c.component
  LEFT JOIN xnames n ON n.export_id = c.x AND n.id = c.id),
core_edges AS (
  SELECT e.x AS export_id, e.src, e.dst
  FROM (SELECT DISTINCT x, a AS src, b AS dst FROM xcore WHERE a <= b) e
  JOIN core_vertices v ON v.export_id = e.x AND v.id = e.src)
"""
)

DROP_HEADER_SQL = (
    _LINES
    + """
SELECT 'nodes' AS kind, line_id, export_id, file_name, line_no, value FROM nl_kept
UNION ALL
SELECT 'edges', line_id, export_id, file_name, line_no, value FROM el_kept
"""
)
VERTEX_LINE_ERRORS_SQL = (
    _LINES + "SELECT export_id, line_id, file_name, line_no, value, reason FROM nl_checked WHERE reason IS NOT NULL"
)
EDGE_LINE_ERRORS_SQL = (
    _LINES + "SELECT export_id, line_id, file_name, line_no, value, reason FROM el_checked WHERE reason IS NOT NULL"
)
READ_VERTICES_SQL = _LINES + "SELECT export_id, line_id, id, name FROM v_rows"
READ_EDGES_SQL = _LINES + "SELECT export_id, line_id, src, dst, rel FROM e_rows"
EXPORT_MULTIGRAPH_PAIRS_SQL = _LINES + "SELECT export_id, src, dst, multiplicity FROM multi"
EXPORT_GRAPH_STATS_SQL = (
    _LINES
    + """,
heads AS (
  SELECT export_id, count(*) AS n FROM (
    SELECT export_id FROM node_lines l WHERE EXISTS (
      SELECT 1 FROM nl_head h WHERE h.export_id = l.export_id AND h.value = l.value)
    UNION ALL
    SELECT export_id FROM edge_lines l WHERE EXISTS (
      SELECT 1 FROM el_head h WHERE h.export_id = l.export_id AND h.value = l.value))
  GROUP BY export_id),
bad AS (
  SELECT export_id, count(*) AS n FROM (
    SELECT export_id FROM nl_checked WHERE reason IS NOT NULL
    UNION ALL SELECT export_id FROM el_checked WHERE reason IS NOT NULL)
  GROUP BY export_id),
ids AS (SELECT export_id FROM node_lines UNION SELECT export_id FROM edge_lines)
SELECT i.export_id,
  (SELECT count(DISTINCT file_name) FROM node_lines l WHERE l.export_id = i.export_id) AS node_files,
  (SELECT count(DISTINCT file_name) FROM edge_lines l WHERE l.export_id = i.export_id) AS edge_files,
  (SELECT count(*) FROM node_lines l WHERE l.export_id = i.export_id) AS node_lines,
  (SELECT count(*) FROM edge_lines l WHERE l.export_id = i.export_id) AS edge_lines,
  coalesce(h.n, 0) AS headers,
  coalesce(b.n, 0) AS bad_lines,
  i.export_id IN (SELECT export_id FROM exports) AS has_request
FROM ids i LEFT JOIN heads h USING (export_id) LEFT JOIN bad b USING (export_id)
"""
)
EXPORT_CORE_VERTICES_SQL = _RUN + "SELECT export_id, id, name FROM core_vertices"
EXPORT_CORE_EDGES_SQL = _RUN + "SELECT export_id, src, dst FROM core_edges"
EXPORT_RUN_STATUS_SQL = (
    _RUN
    + """
SELECT s.export_id, s.status,
  CASE WHEN s.status = 'ok' THEN (SELECT count(*) FROM core_vertices v WHERE v.export_id = s.export_id) END
    AS vertices,
  CASE WHEN s.status = 'ok' THEN (SELECT count(*) FROM core_edges e WHERE e.export_id = s.export_id) END
    AS edges,
  s.stamp
FROM status s
"""
)
SAVE_GRAPH_SQL = (
    _RUN
    + """
SELECT v.export_id, s.stamp || '-nodes.csv' AS file, CAST(v.id AS VARCHAR) || ',' || v.name AS line
FROM core_vertices v JOIN status s USING (export_id)
WHERE v.name IS NOT NULL AND NOT regexp_matches(v.name, '[,\\r\\n]')
UNION ALL
SELECT e.export_id, s.stamp || '-edges.csv', CAST(e.src AS VARCHAR) || ',' || CAST(e.dst AS VARCHAR)
FROM core_edges e JOIN status s USING (export_id)
"""
)
EXPORT_READ_FAILURES_SQL = (
    _LINES
    + """
SELECT kind, export_id, count(*) AS bad_lines,
  min(struct_pack(file_name := file_name, line_no := line_no, value := value, reason := reason)).file_name AS first_file,
  min(struct_pack(file_name := file_name, line_no := line_no, value := value, reason := reason)).line_no AS first_line_no,
  min(struct_pack(file_name := file_name, line_no := line_no, value := value, reason := reason)).value AS first_value,
  min(struct_pack(file_name := file_name, line_no := line_no, value := value, reason := reason)).reason AS first_reason
FROM (
  SELECT 'nodes' AS kind, * FROM nl_checked WHERE reason IS NOT NULL
  UNION ALL BY NAME
  SELECT 'edges' AS kind, * FROM el_checked WHERE reason IS NOT NULL)
GROUP BY kind, export_id
"""
)
