"""Golden results on a 12-vertex sample graph and its multigraph variants."""

import pytest

from graphpeel.operators import (
    MultigraphError,
    build_graph_vertices,
    label_vertices,
    largest_component,
    undirected_edges,
)
from graphpeel.operators import k_core as peel
from graphpeel.functions import check_k, edge_ends

VERTICES = [
    (10, "A"), (20, "B"), (33, "C"), (40, "D"), (44, "E"), (60, "F"),
    (80, "F80"), (90, "E90"), (100, "100"), (110, "110"), (120, "120"), (140, "Z"),
]
EDGES = [
    (10, 33), (10, 60), (10, 80), (10, 90),
    (20, 10), (20, 33), (20, 44), (20, 60),
    (33, 90),
    (44, 33), (44, 80), (44, 90),
    (60, 90),
    (80, 33), (80, 90), (80, 110),
    (120, 110),
    (140, 90),
]


def run(spark, vertices, edges, k):
    v = spark.createDataFrame(vertices, "id bigint, name string")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    checked = undirected_edges(e).select("src", "dst")
    core = peel(checked, k).edges
    ids = core.select(edge_ends().alias("id")).distinct()
    members, comp_edges = largest_component(ids, core)
    named = label_vertices(members, build_graph_vertices(v, e))
    return (
        {(r.id, r.name) for r in named.collect()},
        {(r.src, r.dst) for r in comp_edges.collect()},
    )


def test_k1_keeps_all_linked_vertices(spark):
    verts, edges = run(spark, VERTICES, EDGES, 1)
    assert {v for v, _ in verts} == {10, 20, 33, 44, 60, 80, 90, 110, 120, 140}
    assert len(edges) == 18
    assert all(a <= b for a, b in edges)


@pytest.mark.parametrize("k", [2, 3])
def test_k2_and_k3(spark, k):
    verts, edges = run(spark, VERTICES, EDGES, k)
    assert verts == {(10, "A"), (20, "B"), (33, "C"), (44, "E"), (60, "F"), (80, "F80"), (90, "E90")}
    assert len(edges) == 15
    assert not edges & {(80, 110), (90, 140), (110, 120)}


def test_k4_is_empty(spark):
    verts, edges = run(spark, VERTICES, EDGES, 4)
    assert verts == set() and edges == set()


@pytest.mark.parametrize(
    "extra, repeated",
    [
        ([(60, 10)], 1),
        ([(10, 60)], 1),
        ([(10, 10), (10, 10), (10, 60)], 2),
    ],
)
def test_multigraphs_are_rejected(spark, extra, repeated):
    e = spark.createDataFrame(EDGES + extra, "src bigint, dst bigint")
    with pytest.raises(MultigraphError) as err:
        undirected_edges(e)
    assert err.value.repeated == repeated
    assert 0 < len(err.value.sample) <= 5


def test_null_end_is_rejected_not_a_self_loop(spark):
    e = spark.createDataFrame([(1, 2), (3, None)], "src bigint, dst bigint")
    with pytest.raises(MultigraphError) as err:
        undirected_edges(e)
    assert err.value.null_ends == 1


def test_single_self_loop_is_allowed(spark):
    e = spark.createDataFrame([(5, 5)], "src bigint, dst bigint")
    assert undirected_edges(e).count() == 1
    core = peel(e, 2).edges
    assert {(r.src, r.dst) for r in core.collect()} == {(5, 5)}
    assert peel(e, 3).edges.count() == 0


@pytest.mark.parametrize("k", [0, -1, 2.5, "x", True, None])
def test_bad_k_raises(spark, k):
    with pytest.raises(ValueError):
        check_k(k)


@pytest.mark.parametrize("k", [0, -1, 2.5])
def test_bad_k_fails_the_peel(spark, k):
    e = spark.createDataFrame([(1, 2)], "src bigint, dst bigint")
    with pytest.raises(ValueError):
        peel(e, k)


def test_no_edges_gives_empty_result_with_schema(spark):
    v = spark.createDataFrame([(1, "a")], "id bigint, name string")
    e = spark.createDataFrame([], "src bigint, dst bigint")
    verts, edges = run(spark, [(1, "a")], [], 1)
    assert verts == set() and edges == set()
    assert build_graph_vertices(v, e).count() == 1
    core = peel(e, 1).edges
    assert core.columns == ["src", "dst"]


def test_unknown_endpoints_are_named_default(spark):
    verts, _ = run(spark, [(1, "a")], [(1, 2), (2, 3), (1, 3)], 2)
    assert verts == {(1, "a"), (2, "default"), (3, "default")}


def test_repeated_vertex_id_keeps_smallest_name(spark):
    verts, _ = run(spark, [(1, "b"), (1, "a"), (2, "c")], [(1, 2)], 1)
    assert verts == {(1, "a"), (2, "c")}


def test_null_names_stay_null_but_unknown_ids_are_default(spark):
    v = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, None)], "id bigint, name string")
    e = spark.createDataFrame([(1, 3)], "src bigint, dst bigint")
    got = {(r.id, r.name) for r in build_graph_vertices(v, e).collect()}
    assert got == {(1, None), (2, "x"), (3, "default")}
