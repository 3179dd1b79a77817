"""Physical-plan checks: no Python in the hot path, no pair-producing joins,
and scans that read only the columns a job uses."""

import pytest

from graphpeel.plans import big_graph, brand, exports, feed

JOBS = [
    big_graph.build_graph,
    big_graph.degrees,
    big_graph.vertex_count,
    big_graph.top_degree_vertices,
    big_graph.connected_components,
    big_graph.largest_k_core_vertices,
    big_graph.largest_k_core_edges,
    big_graph.k_core_component_sizes,
    big_graph.core_numbers,
    feed.feed_distinct_edges,
    feed.feed_validation_report,
    feed.merge_feed_into_links,
    feed.daily_window_k_core,
    brand.brand_graph_edges,
    brand.brand_graph_parallel_pairs,
    exports.export_graph_stats,
    exports.export_run_status,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_pair_joins(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    for name in FORBIDDEN:
        assert name not in text, f"{name} in plan"


def test_feed_scan_reads_only_used_columns_and_pushes_null_filters(spark, data_dir):
    text = plan(feed.feed_distinct_edges(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<feed_id:bigint,src:bigint,dst:bigint,seen_at:timestamp>" in scan
    assert "IsNotNull(src)" in scan and "IsNotNull(dst)" in scan


def test_brand_scan_prunes_part_columns(spark, data_dir):
    text = plan(brand.brand_graph_edges(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert any("ReadSchema: struct<p_partkey:bigint,p_brand:string>" in s for s in scans)
    assert any("ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint>" in s for s in scans)


def test_core_changes_add_up_to_each_days_core(spark, data_dir):
    from collections import Counter

    from graphpeel.plans import feed

    folder = f"{data_dir}/sf0.001"
    changes = feed.daily_window_core_changes(spark, folder).collect()
    moved = Counter()
    for r in changes:
        moved[r.day] += 1 if r.change == "enter" else -1
    size = 0
    for r in feed.daily_window_k_core(spark, folder).orderBy("day").collect():
        size += moved[r.day]
        assert size == r.vertices
    assert len({(r.day, r.id) for r in changes}) == len(changes)


def test_peel_trace_and_profile_equal_plain_peeling(spark, data_dir):
    from graphpeel.plans import big_graph
    from tests import model

    folder = f"{data_dir}/sf0.001"
    links = [tuple(r) for r in spark.read.parquet(f"{folder}/links.parquet").select("src", "dst").collect()]
    trace = big_graph.peel_trace(spark, folder, k=5).orderBy("pass").collect()
    core_vertices, core_edges = model.k_core(links, 5)
    assert trace[-1].removed == 0
    assert (trace[-1].vertices_left, trace[-1].edges_left) == (len(core_vertices), len(core_edges))
    for r in big_graph.k_core_profile(spark, folder).collect():
        vertices, edges = model.k_core(links, r.k)
        assert (r.vertices, r.edges) == (len(vertices), len(edges))
