"""Property tests: random small graphs against the in-memory model."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphpeel.operators import connected_components, k_core, nearest_group

from tests import model

ids = st.integers(min_value=-6, max_value=14)
graphs = st.sets(st.tuples(ids, ids).map(lambda e: (min(e), max(e))), min_size=0, max_size=30)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(edges=graphs, k=st.integers(min_value=1, max_value=4), flip=st.booleans())
def test_k_core_matches_model_and_laws(spark, edges, k, flip):
    rows = [(b, a) if flip else (a, b) for a, b in edges]
    e = spark.createDataFrame(rows, "src bigint, dst bigint").select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).repartition(3)
    core = k_core(e, k).edges
    got = {(r.src, r.dst) for r in core.collect()}
    _, want = model.k_core(edges, k)
    assert got == want
    # Idempotent, and nested inside the (k-1)-core.
    again = {(r.src, r.dst) for r in k_core(core, k).edges.collect()}
    assert again == got
    if k > 1:
        _, outer = model.k_core(edges, k - 1)
        assert got <= outer


@SETTINGS
@given(edges=graphs)
def test_components_match_union_find(spark, edges):
    verts = sorted({v for e in edges for v in e} | {99})
    v = spark.createDataFrame([(x,) for x in verts], "id bigint")
    e = spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == model.components(verts, edges)


@SETTINGS
@given(edges=graphs, members=st.dictionaries(ids, st.sampled_from([1, 2, 3]), max_size=5))
def test_nearest_groups_match_a_search_from_each(spark, edges, members):
    e = spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
    groups = spark.createDataFrame(list(members.items()), 'id bigint, `group` bigint')
    want = {v: (0, g) for v, g in members.items()}
    step = dict(want)
    while step:
        reached = {}
        for a, b in [*edges, *[(b, a) for a, b in edges]]:
            if a in step and b not in want:
                found = step[a][0] + 1, step[a][1]
                reached[b] = min(reached.get(b, found), found)
        want |= reached
        step = reached
    assert {r.id: (r.distance, r.group) for r in nearest_group(e, groups).collect()} == want
