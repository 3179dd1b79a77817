"""The file-to-file core job: vertex and edge text files in, two CSV files out.

``id,name`` and ``src,dst`` lines, every copy of each file's header line
dropped, comma-split with no quoting.  The job checks ``k`` before reading,
fails on a bad line or on an unordered pair written twice, takes the
largest connected component of the k-core and saves it as
``<stamp>-nodes.csv`` and ``<stamp>-edges.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphpeel.functions import check_k
from graphpeel.operators import undirected_edges
from graphpeel.plans.big_graph import largest_k_core
from graphpeel.plans.feed import live_pairs
from graphpeel.sources.text import local_stamp, read_edge_file, read_report_file, read_vertex_file, save_graph


def largest_k_core_files(
    spark: SparkSession,
    vertices_path: str,
    edges_path: str,
    k: int,
    out_dir: str,
    stamp: str | None = None,
    header: bool = True,
    save_header: bool = False,
    state_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run the core job from text files and save its result; return
    ``(vertices, edges)`` of the largest connected component of the k-core.

    ``vertices_path`` and ``edges_path`` may be files or folders of files.
    ``header=False`` keeps every line of the input.  With ``save_header`` the
    saved files begin with a header and read back whole with the defaults.  With ``state_dir`` a stopped run resumes its loops.
    """
    check_k(k)
    stamp = stamp or local_stamp()
    edges = read_edge_file(spark, edges_path, header).select("src", "dst")
    undirected_edges(edges)
    vertices = read_vertex_file(spark, vertices_path, header)
    core_vertices, core_edges = largest_k_core(vertices, edges, k, state_dir)
    save_graph(core_vertices, core_edges, out_dir, stamp, header=save_header)
    return core_vertices, core_edges


def live_core_files(
    spark: SparkSession, vertices_path: str, links_path: str, sightings_path: str, retractions_path: str, k: int, out_dir: str
) -> tuple[str, str]:
    """Rebuild the current network from text dumps and save its largest connected k-core component.

    Links are ``src,dst`` lines; sightings and retractions are ``src,dst,time`` lines in
    folders of any name and depth.  A pair is current unless it was retracted at or after its last
    sighting.  Returns the paths of the two saved files, which begin with a header.
    """
    check_k(k)
    stamp = local_stamp()
    links = undirected_edges(read_edge_file(spark, links_path).select("src", "dst"))
    seen = read_report_file(spark, sightings_path, "seen_at")
    gone = read_report_file(spark, retractions_path, "retracted_at")
    nodes = read_vertex_file(spark, vertices_path)
    vertices, edges = largest_k_core(nodes, live_pairs(links, seen, gone), k)
    return save_graph(vertices, edges, out_dir, stamp, header=True)[:2]
