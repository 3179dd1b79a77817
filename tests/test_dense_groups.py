"""Core hierarchy, k-truss, core changes and per-export peeling against plain Python."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from graphpeel.plans import big_graph, exports, feed
from tests import model


def read_links(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/links.parquet").select("src", "dst").collect()]


def plain_truss(edges, k):
    left = {e for e in model.canonical(edges) if e[0] != e[1]}
    while True:
        near = defaultdict(set)
        for a, b in left:
            near[a].add(b)
            near[b].add(a)
        count = {(a, b): len(near[a] & near[b]) for a, b in left}
        kept = {e for e, n in count.items() if n >= k - 2}
        if kept == left:
            return count
        left = kept


def test_truss_of_the_links(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = {(r.src, r.dst): r.triangles for r in big_graph.k_truss_edges(spark, folder).collect()}
    assert found == plain_truss(read_links(spark, folder), 4)


def test_membership_is_the_components_of_every_core(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    links = read_links(spark, folder)
    expected, k = set(), 1
    while (core := model.k_core(links, k))[0]:
        expected |= {(k, v, c) for v, c in model.components(*core).items()}
        k += 1
    rows = [tuple(r) for r in big_graph.k_core_component_membership(spark, folder).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_live_pairs(spark):
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    hours = [start + timedelta(hours=h) for h in range(4)]
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "src long, dst long")
    seen = [(3, 2, hours[1]), (5, 6, hours[1]), (6, 7, hours[1]), (7, 6, hours[3]), (None, 1, hours[1])]
    gone = [(2, 1, hours[0]), (2, 3, hours[0]), (6, 5, hours[1]), (6, 7, hours[2]), (8, 9, hours[2]), (3, None, hours[3])]
    live = feed.live_pairs(
        links,
        spark.createDataFrame(seen, "src long, dst long, seen_at timestamp"),
        spark.createDataFrame(gone, "src long, dst long, retracted_at timestamp"),
    )
    assert {tuple(r) for r in live.collect()} == {(2, 3), (3, 4), (6, 7)}


def test_core_number_changes(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("links", "link_feed", "link_retractions")]
    before = model.core_numbers(read_links(spark, folder))
    after = model.core_numbers([tuple(r) for r in feed.live_pairs(tables[0].select("src", "dst"), *tables[1:]).collect()])
    expected = {(v, before.get(v, 0), after.get(v, 0)) for v in {*before, *after} if before.get(v, 0) != after.get(v, 0)}
    rows = [tuple(r) for r in feed.core_number_changes(spark, folder).collect()]
    assert expected and len(rows) == len(expected) and set(rows) == expected


def test_peel_trace_of_each_export(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    run = exports.ExportChecks(spark, folder)
    graphs = {r.export_id: (r.k, set(), set()) for r in run.good.collect()}
    for r in run.vertex_rows.collect():
        graphs[r.export_id][1].add(r.id)
    for r in run.graph_edges.collect():
        graphs[r.export_id][1].update((r.src, r.dst))
        graphs[r.export_id][2].add((r.src, r.dst))
    expected = set()
    for export_id, (k, vertices, edges) in graphs.items():
        turn, low = 0, True
        while low:
            turn += 1
            degrees = model.degrees(edges)
            low = {v for v in vertices if degrees[v] < k}
            vertices = vertices - low
            edges = {(a, b) for a, b in edges if a not in low and b not in low}
            expected.add((export_id, turn, len(low), len(vertices), len(edges)))
    rows = [tuple(r) for r in exports.export_peel_trace(spark, folder).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
