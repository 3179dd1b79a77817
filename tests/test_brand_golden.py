"""The brand graph derived from the order tables: pass counts and core sizes."""

import pytest

from graphpeel.functions import edge_ends
from graphpeel.operators import k_core, largest_component
from graphpeel.plans.brand import brand_edges
from graphpeel.sources import load_table

# (scale, k, passes, core vertices, core edges, component, its vertices, its edges)
GOLDEN = [
    ("sf0.001", 3, 5, 106, 238, 11, 10, 23),
    ("sf0.001", 4, 6, 41, 106, 25, 9, 24),
    ("sf0.001", 5, 4, 7, 19, 26, 7, 19),
    ("sf0.01", 4, 21, 405, 1145, 31, 65, 207),
    ("sf0.01", 5, 10, 0, 0, None, 0, 0),
    ("sf0.1", 3, 7, 15821, 40931, 72, 737, 2096),
]


@pytest.mark.parametrize("scale, k, passes, nv, ne, comp, cv, ce", GOLDEN)
def test_brand_graph_core(spark, data_dir, scale, k, passes, nv, ne, comp, cv, ce):
    folder = f"{data_dir}/{scale}"
    edges = brand_edges(spark, folder)
    parts = load_table(spark, folder, "part").count()
    result = k_core(edges, k)
    assert len(result.trace(parts)) == passes
    core = result.edges
    ids = core.select(edge_ends().alias("id")).distinct()
    assert (ids.count(), core.count()) == (nv, ne)
    members, comp_edges = largest_component(ids, core)
    got = {r.id for r in members.collect()}
    assert (len(got), comp_edges.count()) == (cv, ce)
    if comp is not None:
        assert min(got) == comp
