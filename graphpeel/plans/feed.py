"""Jobs over the link feed: observations of links as they are crawled or imported.

``link_feed`` rows are ``(feed_id, src, dst, source, seen_at, loaded_at)``.
The feed is a multigraph: the same unordered pair is observed many times,
in both directions, and a re-delivered observation repeats its whole row
(same ``feed_id``).  Rows with a null end are ignored by the graph jobs.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphpeel.functions import check_k, distinct_edge_ends, edge_ends, utc_date
from graphpeel.operators import (
    build_graph_vertices,
    component_sizes,
    connected_components,
    core_numbers,
    feed_pairs,
    k_core,
    label_vertices,
    largest_component,
    parallel_edges as repeated_pairs,
    restrict_edges as induced_edges,
    restrict_vertices as kept_vertices,
    undirected_edges,
)
from graphpeel.sources import fs, load_table

FEED_COLUMNS = ["feed_id", "src", "dst", "source", "seen_at", "loaded_at"]

# Default minimum degree of the feed core jobs.
DEFAULT_K = 3

# Length of the trailing window of the daily core, in days (the day itself included).
WINDOW_DAYS = 7


def load_feed(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "link_feed").select(*FEED_COLUMNS)


def pair_observations(pairs: DataFrame) -> DataFrame:
    """Per unordered pair: distinct feed ids and first and last sighting."""
    return pairs.groupBy("src", "dst").agg(
        F.countDistinct("feed_id").alias("observations"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def feed_distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per unordered pair of the feed with observation count and sightings."""
    return pair_observations(feed_pairs(load_feed(spark, folder)))


def parallel_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered pairs carried by two or more feed rows (re-deliveries count)."""
    return repeated_pairs(feed_pairs(load_feed(spark, folder)).select("src", "dst"))


def feed_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Is the feed, taken as an edge list, a simple undirected graph?  One row of counts.

    One grouped pass: rows with a null end form one group of their own,
    which map-side combining reduces to one row per partition.
    """
    feed = load_feed(spark, folder)
    null_end = F.col("src").isNull() | F.col("dst").isNull()
    per_pair = (
        feed.select(
            F.when(~null_end, F.least("src", "dst")).alias("src"),
            F.when(~null_end, F.greatest("src", "dst")).alias("dst"),
            null_end.alias("null_end"),
        )
        .groupBy("src", "dst", "null_end")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pair = ~F.col("null_end")
    return per_pair.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("null_end"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_end_rows"),
        F.count(F.when(pair, 1)).cast("bigint").alias("pairs"),
        F.count(F.when(pair & (F.col("n") >= 2), 1)).cast("bigint").alias("repeated_pairs"),
        F.count(F.when(pair & (F.col("src") == F.col("dst")), 1)).cast("bigint").alias("self_loops"),
    ).withColumn("simple", F.col("repeated_pairs") == 0)


def simple_feed_graph(feed: DataFrame) -> DataFrame:
    """The feed's distinct unordered pairs: a simple graph (self-loops kept)."""
    return feed_pairs(feed).select("src", "dst").distinct()


def feed_largest_k_core(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Largest connected component of the k-core of the de-duplicated feed graph, named
    from ``nodes`` (``'default'`` for an id without a row)."""
    check_k(k)
    nodes = load_table(spark, folder, "nodes").select("id", "name")
    core = k_core(simple_feed_graph(load_feed(spark, folder)), k).edges
    ids = core.select(edge_ends().alias("id")).distinct()
    members, _ = largest_component(ids, core)
    return label_vertices(members, nodes)


def _keep_set(feed: DataFrame) -> DataFrame:
    return feed.select(distinct_edge_ends().alias("id")).distinct()


def restrict_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled vertices of the big graph whose ids appear as an end in the feed."""
    nodes = load_table(spark, folder, "nodes").select("id", "name")
    links = load_table(spark, folder, "links").select("src", "dst")
    return kept_vertices(build_graph_vertices(nodes, links), _keep_set(load_feed(spark, folder)))


def restrict_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Links with both ends observed in the feed: the subgraph induced by recent accounts."""
    links = load_table(spark, folder, "links").select("src", "dst")
    return induced_edges(links, _keep_set(load_feed(spark, folder)))


def merge_pairs(links: DataFrame, feed: DataFrame) -> DataFrame:
    """Union of the link table's pairs and the feed's pairs, one row per unordered pair.

    A single grouped pass over both inputs; a pair written twice in the link
    table fails the job at run time.
    """
    from_links = links.select(
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
        F.lit(1).alias("_link"),
        F.lit(None).cast("bigint").alias("feed_id"),
        F.lit(None).cast("timestamp").alias("seen_at"),
    )
    from_feed = feed_pairs(feed).select("src", "dst", F.lit(0).alias("_link"), "feed_id", "seen_at")
    merged = from_links.unionByName(from_feed).groupBy("src", "dst").agg(
        F.sum("_link").alias("_links"),
        F.countDistinct("feed_id").alias("observations"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    return merged.select(
        "src",
        "dst",
        F.when(
            F.col("_links") > 1,
            F.raise_error(F.concat(F.lit("links hold the unordered pair "), F.col("src").cast("string"),
                                   F.lit(","), F.col("dst").cast("string"), F.lit(" more than once"))),
        ).otherwise(F.col("_links") >= 1).alias("in_links"),
        "observations",
        "first_seen",
        "last_seen",
    )


def live_pairs(links: DataFrame, feed: DataFrame, retractions: DataFrame) -> DataFrame:
    """Pairs that still exist: in the link table or the feed, and not retracted at or
    after their last sighting.  A retracted pair that the feed never saw is gone.

    One grouped pass over the three inputs; rows with a null end are ignored.
    """
    never = F.lit(None).cast("timestamp")
    ends = [F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")]
    rows = (
        links.select(*ends, F.lit(True).alias("known"), never.alias("seen"), never.alias("gone"))
        .unionByName(feed.select(*ends, F.lit(True).alias("known"), F.col("seen_at").alias("seen"), never.alias("gone"))
                     .where(feed.src.isNotNull() & feed.dst.isNotNull()))
        .unionByName(retractions.select(*ends, F.lit(False).alias("known"), never.alias("seen"),
                                        F.col("retracted_at").alias("gone"))
                     .where(retractions.src.isNotNull() & retractions.dst.isNotNull()))
    )
    pairs = rows.groupBy("src", "dst").agg(
        F.max("known").alias("known"), F.max("seen").alias("seen"), F.max("gone").alias("gone")
    )
    gone = F.col("gone").isNotNull() & (F.col("seen").isNull() | (F.col("gone") >= F.col("seen")))
    return pairs.where(F.col("known") & ~gone).select("src", "dst")


def link_periods(feed: DataFrame, retractions: DataFrame) -> DataFrame:
    """Unbroken periods of every pair: ``(src, dst, valid_from, valid_to, observations)``.

    A sighting belongs to the period that the next retraction at or after it ends,
    so a running value from the latest report back tells each sighting its period.
    Reports at one moment are counted first, and a pair's are sorted, never gathered.
    """
    never = F.lit(None).cast("timestamp")
    seen = feed_pairs(feed).select("feed_id", "src", "dst", F.col("seen_at").alias("at")).distinct()
    seen = seen.groupBy("src", "dst", "at").agg(F.count(F.lit(1)).alias("n")).withColumn("gone", never)
    gone = feed_pairs(retractions).select("src", "dst", F.col("retracted_at").alias("at")).distinct()
    gone = gone.select("src", "dst", "at", F.lit(0).cast("bigint").alias("n"), F.col("at").alias("gone"))
    back = Window.partitionBy("src", "dst").orderBy(F.desc("at"), F.col("gone").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        seen.unionByName(gone)
        .withColumn("valid_to", F.last("gone", ignorenulls=True).over(back))
        .where("n > 0")
        .groupBy("src", "dst", "valid_to")
        .agg(F.min("at").alias("valid_from"), F.sum("n").alias("observations"))
        .select("src", "dst", "valid_from", "valid_to", "observations")
    )


def link_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated history of every link, from which the network of any moment can be rebuilt."""
    return link_periods(load_feed(spark, folder), load_table(spark, folder, "link_retractions"))


def core_number_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose core number changes when the link table is brought up to date
    with the feed and the retractions: ``(id, core_before, core_after)``.

    The updated links are written as a table, one row per pair.
    """
    links = undirected_edges(load_table(spark, folder, "links").select("src", "dst")).select("src", "dst")
    retractions = load_table(spark, folder, "link_retractions").select("src", "dst", "retracted_at")
    path = f"{fs.checkpoint_root(spark)}/graphpeel-output/live_links-{uuid.uuid4().hex[:12]}"
    live = live_pairs(links, load_feed(spark, folder), retractions)
    live.write.parquet(path)
    # Side by side: most rounds are small jobs, which leave tasks free for the other graph.
    with ThreadPoolExecutor(2) as pool:
        graphs = (links, spark.read.schema(live.schema).parquet(path))
        runs = [pool.submit(inheritable_thread_target(spark)(core_numbers), edges) for edges in graphs]
        before, after = (r.result() for r in runs)
    return (
        before.withColumnRenamed("core", "core_before")
        .join(after.withColumnRenamed("core", "core_after"), "id", "full")
        .select("id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("core_before", "core_after")])
        .where("core_before <> core_after")
    )


def merge_feed_into_links(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the feed's pairs into the link table and write the result as a
    table keyed by the pair.

    The table is a function of its two inputs, so running the merge again
    with the same feed changes nothing.  Every run writes a folder of its own
    under ``out_dir``; the file ``_current.json`` names it only once it is
    whole, so a failed or stopped merge leaves the table as it was
    (:func:`merged_links` reads it).
    """
    links = load_table(spark, folder, "links").select("src", "dst")
    merged = merge_pairs(links, load_feed(spark, folder))
    run = uuid.uuid4().hex[:12]
    out = (out_dir or f"{fs.checkpoint_root(spark)}/graphpeel-output/merged_links-{run}").rstrip("/")
    merged.repartition("src", "dst").write.parquet(f"{out}/run-{run}")
    fs.write_json(spark, f"{out}/_current.json", f"run-{run}")
    return merged_links(spark, out)


def merged_links(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that the last finished merge into ``out_dir`` wrote."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{fs.read_json(spark, f'{out_dir}/_current.json')}")


def approx_distinct_pairs_by_source(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct unordered pairs per producer (HyperLogLog++, relative
    standard deviation ``rsd``).  The producer is trimmed and lower-cased; null
    becomes ``'unknown'``."""
    feed = load_feed(spark, folder)
    source = F.coalesce(F.lower(F.regexp_replace("source", r"^\s+|\s+$", "")), F.lit("unknown"))
    pairs = feed_pairs(feed).select(source.alias("source"), F.struct("src", "dst").alias("pair"))
    return pairs.groupBy("source").agg(F.approx_count_distinct("pair", rsd).cast("double").alias("pairs"))


def approx_heavy_endpoints(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Accounts that are an end of at least ``threshold`` of all feed rows, with their share.

    Counts per id are combined map-side, so the hub costs one row per
    partition; only the ids above the threshold leave the aggregation.
    Shares are exact, which meets any requested accuracy.
    """
    feed = load_feed(spark, folder)
    total = feed.count()
    if total == 0:
        return spark.createDataFrame([], "id bigint, share double")
    counts = feed.select(distinct_edge_ends().alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(threshold * total)).select(
        "id", (F.col("n") / F.lit(float(total))).alias("share")
    )


def _daily_windows(spark: SparkSession, folder: str, days: int) -> tuple[DataFrame, DataFrame]:
    """``(day)`` for each UTC date with feed rows, and ``(day, src, dst)``: the distinct
    pairs seen in the ``days`` days up to it."""
    pairs = feed_pairs(load_feed(spark, folder)).select("src", "dst", utc_date(F.col("seen_at")).alias("seen"))
    day_list = pairs.select(F.col("seen").alias("day")).distinct()
    windows = (
        pairs.distinct()
        .select("src", "dst", F.explode(F.sequence(F.col("seen"), F.date_add("seen", days - 1))).alias("day"))
        .join(day_list, "day", "left_semi")
        .select("day", "src", "dst")
        .distinct()
    )
    return day_list, windows


def daily_window_core_changes(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, days: int = WINDOW_DAYS
) -> DataFrame:
    """Accounts that enter or leave the k-core of the trailing window from one day
    with feed rows to the next: ``(day, id, change)``, the change being ``enter`` or ``leave``."""
    check_k(k)
    day_list, windows = _daily_windows(spark, folder, days)
    members = k_core(windows, k, by=["day"]).edges.select("day", edge_ends().alias("id")).distinct()
    # One row per date; the date after each is the one its members may leave on.
    following = day_list.withColumn("next", F.lead("day").over(Window.orderBy("day"))).where("next IS NOT NULL")
    before = members.join(following, "day").select(F.col("next").alias("day"), "id", F.lit(True).alias("was"))
    return (
        members.withColumn("is", F.lit(True))
        .join(before, ["day", "id"], "full")
        .where(F.col("is").isNull() | F.col("was").isNull())
        .select("day", "id", F.when(F.col("is"), "enter").otherwise("leave").alias("change"))
    )


def daily_window_k_core(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, days: int = WINDOW_DAYS
) -> DataFrame:
    """For each day with feed rows: the k-core of the pairs seen in the trailing
    ``days`` days, its size and its largest component.

    Each distinct (pair, day seen) is copied to the windows that contain it,
    so every day's graph is one key of a single keyed peeling and
    components run.
    """
    check_k(k)
    day_list, windows = _daily_windows(spark, folder, days)
    core = k_core(windows, k, by=["day"]).edges
    ids = core.select("day", edge_ends().alias("id")).distinct()
    labels = connected_components(ids, core, by=["day"])
    sizes = component_sizes(labels, ["day"]).groupBy("day").agg(
        F.sum("size").alias("vertices"), F.max("size").alias("largest_size")
    )
    edge_counts = core.groupBy("day").agg(F.count(F.lit(1)).alias("edges"))
    return day_list.join(sizes, "day", "left").join(edge_counts, "day", "left").select(
        "day",
        F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce("largest_size", F.lit(0)).cast("bigint").alias("largest_size"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, session time zone UTC) over the tables registered as
# views ``link_feed``, ``links`` and ``nodes``.  Tests compare the jobs above
# with these statements.

_FP = """
fp AS (
  SELECT feed_id, least(src, dst) AS src, greatest(src, dst) AS dst, source, seen_at
  FROM link_feed WHERE src IS NOT NULL AND dst IS NOT NULL)
"""
_KEEP = "keep AS (SELECT src AS id FROM link_feed WHERE src IS NOT NULL UNION SELECT dst FROM link_feed WHERE dst IS NOT NULL)"

FEED_DISTINCT_EDGES_SQL = (
    "WITH " + _FP + """
SELECT src, dst, count(DISTINCT feed_id) AS observations, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM fp GROUP BY src, dst
"""
)
LINK_HISTORY_SQL = (
    "WITH " + _FP + """,
gone AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst, retracted_at AS at
  FROM link_retractions WHERE src IS NOT NULL AND dst IS NOT NULL),
seen AS (SELECT DISTINCT feed_id, src, dst, seen_at FROM fp),
ended AS (
  SELECT s.feed_id, s.src, s.dst, s.seen_at, min(g.at) AS valid_to
  FROM seen s LEFT JOIN gone g ON g.src = s.src AND g.dst = s.dst AND g.at >= s.seen_at GROUP BY ALL)
SELECT src, dst, min(seen_at) AS valid_from, valid_to, count(*) AS observations FROM ended GROUP BY src, dst, valid_to
"""
)
PARALLEL_EDGES_SQL = (
    "WITH " + _FP + "SELECT src, dst, count(*) AS multiplicity FROM fp GROUP BY src, dst HAVING count(*) > 1"
)
FEED_VALIDATION_REPORT_SQL = (
    "WITH " + _FP + """,
rep AS (SELECT count(*) AS n FROM (SELECT src, dst FROM fp GROUP BY src, dst HAVING count(*) > 1))
SELECT (SELECT count(*) FROM link_feed) AS rows,
  (SELECT count(*) FROM link_feed WHERE src IS NULL OR dst IS NULL) AS null_end_rows,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM fp)) AS pairs,
  (SELECT n FROM rep) AS repeated_pairs,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM fp WHERE src = dst)) AS self_loops,
  (SELECT n FROM rep) = 0 AS simple
"""
)
FEED_LARGEST_K_CORE_SQL = (
    "WITH RECURSIVE " + _FP + """,
edges AS (SELECT DISTINCT src, dst FROM fp),
arcs AS (SELECT src AS a, dst AS b FROM edges UNION ALL SELECT dst, src FROM edges),
peel(a, b, done) AS (
  SELECT a, b, false FROM arcs
  UNION ALL
  SELECT a, b, done FROM (
    SELECT a, b, ok, bool_and(ok) OVER () AS done FROM (
      SELECT a, b, least(count(*) OVER (PARTITION BY a), count(*) OVER (PARTITION BY b)) >= 3 AS ok
      FROM peel WHERE NOT done))
  WHERE ok),
core AS (SELECT a, b FROM peel WHERE done),
reach(id, root) AS (
  SELECT a, a FROM core GROUP BY a HAVING a <= min(b)
  UNION
  SELECT c.b, r.root FROM reach r JOIN core c ON c.a = r.id WHERE c.b > r.root),
cc AS (SELECT id, min(root) AS component FROM reach GROUP BY id),
winner AS (SELECT component FROM cc GROUP BY component ORDER BY count(*) DESC, component LIMIT 1),
named AS (SELECT id, min(name) AS name FROM nodes GROUP BY id)
SELECT cc.id, CASE WHEN n.id IS NULL THEN 'default' ELSE n.name END AS name
FROM cc JOIN winner USING (component) LEFT JOIN named n ON n.id = cc.id
"""
)
RESTRICT_VERTICES_SQL = (
    "WITH " + _KEEP + """,
ids AS (SELECT id FROM nodes UNION SELECT src FROM links UNION SELECT dst FROM links),
named AS (SELECT id, min(name) AS name FROM nodes GROUP BY id)
SELECT ids.id, CASE WHEN named.id IS NULL THEN 'default' ELSE named.name END AS name
FROM ids LEFT JOIN named ON named.id = ids.id
WHERE ids.id IN (SELECT id FROM keep)
"""
)
RESTRICT_EDGES_SQL = (
    "WITH " + _KEEP + """
SELECT src, dst FROM links WHERE src IN (SELECT id FROM keep) AND dst IN (SELECT id FROM keep)
"""
)
MERGE_FEED_INTO_LINKS_SQL = (
    "WITH " + _FP + """,
agg AS (
  SELECT src, dst, count(DISTINCT feed_id) AS observations, min(seen_at) AS first_seen, max(seen_at) AS last_seen
  FROM fp GROUP BY src, dst),
l AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM links)
SELECT coalesce(l.src, a.src) AS src, coalesce(l.dst, a.dst) AS dst, l.src IS NOT NULL AS in_links,
  coalesce(a.observations, 0) AS observations, a.first_seen, a.last_seen
FROM l FULL OUTER JOIN agg a ON l.src = a.src AND l.dst = a.dst
"""
)
DAILY_WINDOW_K_CORE_SQL = (
    "WITH RECURSIVE " + _FP + """,
seen AS (SELECT DISTINCT src, dst, CAST(seen_at AS DATE) AS d FROM fp),
days AS (SELECT DISTINCT d AS day FROM seen),
w AS (SELECT DISTINCT days.day AS x, s.src, s.dst FROM days JOIN seen s ON s.d BETWEEN days.day - 6 AND days.day),
xarcs AS (SELECT x, src AS a, dst AS b FROM w UNION ALL SELECT x, dst, src FROM w),
xpeel(x, a, b, done) AS (
  SELECT x, a, b, false FROM xarcs
  UNION ALL
  SELECT x, a, b, done FROM (
    SELECT x, a, b, ok, bool_and(ok) OVER (PARTITION BY x) AS done FROM (
      SELECT x, a, b,
             least(count(*) OVER (PARTITION BY x, a), count(*) OVER (PARTITION BY x, b)) >= 3 AS ok
      FROM xpeel WHERE NOT done))
  WHERE ok),
xcore AS (SELECT x, a, b FROM xpeel WHERE done),
xreach(x, id, root) AS (
  SELECT x, a, a FROM xcore GROUP BY x, a HAVING a <= min(b)
  UNION
  SELECT r.x, c.b, r.root FROM xreach r JOIN xcore c ON c.x = r.x AND c.a = r.id WHERE c.b > r.root),
xcc AS (SELECT x, id, min(root) AS component FROM xreach GROUP BY x, id),
per_day AS (
  SELECT x, sum(size) AS vertices, max(size) AS largest_size
  FROM (SELECT x, component, count(*) AS size FROM xcc GROUP BY x, component) GROUP BY x),
edge_counts AS (SELECT x, count(*) AS edges FROM (SELECT DISTINCT x, a, b FROM xcore WHERE a <= b) GROUP BY x)
SELECT days.day, coalesce(p.vertices, 0) AS vertices, coalesce(e.edges, 0) AS edges,
  coalesce(p.largest_size, 0) AS largest_size
FROM days LEFT JOIN per_day p ON p.x = days.day LEFT JOIN edge_counts e ON e.x = days.day
"""
)
