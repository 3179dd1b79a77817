"""Edge cases of peeling and component selection, against the in-memory model."""

import pytest

from graphpeel.functions import edge_ends
from graphpeel.operators import connected_components, k_core, largest_component

from tests import model


def clique(vs):
    return [(a, b) for i, a in enumerate(vs) for b in vs[i + 1:]]


def cycle(vs):
    return [(vs[i], vs[(i + 1) % len(vs)]) for i in range(len(vs))]


def path(vs):
    return [(vs[i], vs[i + 1]) for i in range(len(vs) - 1)]


def largest(spark, edges, k):
    e = spark.createDataFrame(model.canonical(edges), "src bigint, dst bigint")
    core = k_core(e, k).edges
    ids = core.select(edge_ends().alias("id")).distinct()
    members, comp = largest_component(ids, core)
    return {r.id for r in members.collect()}, {(r.src, r.dst) for r in comp.collect()}


CASES = [
    ("two components", clique([1, 2, 3]) + clique([10, 11, 12, 13]), 2, {10, 11, 12, 13}),
    ("peel comes first", path(list(range(1, 11))) + clique([21, 22, 23]), 2, {21, 22, 23}),
    ("peeling splits", clique([1, 2, 3, 4]) + clique([11, 12, 13, 14, 15]) + [(4, 20), (11, 20)], 3,
     {11, 12, 13, 14, 15}),
    ("size is vertex count", clique([1, 2, 3, 4]) + cycle([11, 12, 13, 14, 15]), 2, {11, 12, 13, 14, 15}),
    ("tie goes to smallest id", clique([1, 2, 3]) + clique([7, 8, 9]), 2, {1, 2, 3}),
    ("deep peel", path(list(range(1, 61))), 2, set()),
    ("long diameter", cycle(list(range(1, 201))), 2, set(range(1, 201))),
    ("extreme ids", clique([-(2**63), 0, 2**63 - 1]), 2, {-(2**63), 0, 2**63 - 1}),
]


@pytest.mark.parametrize("name, edges, k, want", CASES, ids=[c[0] for c in CASES])
def test_largest_k_core_cases(spark, name, edges, k, want):
    got, got_edges = largest(spark, edges, k)
    assert got == want
    exp_v, exp_e = model.largest_k_core(edges, k)
    assert got == exp_v and got_edges == exp_e


def test_peeling_splits_at_k2_keeps_all_ten(spark):
    edges = clique([1, 2, 3, 4]) + clique([11, 12, 13, 14, 15]) + [(4, 20), (11, 20)]
    got, _ = largest(spark, edges, 2)
    assert got == {1, 2, 3, 4, 11, 12, 13, 14, 15, 20}


def test_deep_peel_counts_passes(spark):
    e = spark.createDataFrame(path(list(range(1, 61))), "src bigint, dst bigint")
    result = k_core(e, 2)
    assert result.edges.count() == 0
    trace = result.trace(60)
    assert trace[-1]["removed"] == 0 and trace[-1]["vertices_left"] == 0
    assert sum(r["removed"] for r in trace) == 60
    assert len(trace) == 31


def test_components_label_by_smallest_id_and_keep_isolated(spark):
    edges = [(5, 3), (3, 9), (100, 7), (8, 8)]
    v = spark.createDataFrame([(i,) for i in [3, 5, 7, 8, 9, 100, 42]], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {(r.id, r.component) for r in connected_components(v, e).collect()}
    assert got == {(3, 3), (5, 3), (9, 3), (7, 7), (100, 7), (8, 8), (42, 42)}
