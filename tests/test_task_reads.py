"""Steps of the graph loops read their largest table once, and leave it where it is."""

from graphpeel.operators import component_vertices, components, core, k_core


def test_a_peeling_pass_reads_the_arcs_once(spark, monkeypatch):
    plans = []
    write = core.StepStore.write

    def kept(self, df, name, **options):
        if name.startswith("cur/pass="):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(self, df, name, **options)

    monkeypatch.setattr(core.StepStore, "write", kept)
    # A triangle with a tail, which goes one vertex at a time.
    edges = [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (5, 6)]
    result = k_core(spark.createDataFrame(edges, "src bigint, dst bigint"), 2)
    assert {tuple(r) for r in result.edges.collect()} == {(1, 2), (2, 3), (1, 3)}
    assert [p["low"] for p in result.passes] == [1, 1, 1, 0]
    assert [p.count("bucket#") > 0 for p in plans[1:]] == [True] * 3
    # One scan of the arcs, one of the vertices removed last and one of all vertices.
    assert [p.count("Relation [") for p in plans[1:]] == [3] * 3


def test_arcs_into_a_group_are_left_out(spark, monkeypatch):
    arcs = []
    write = components.StepStore.write

    def kept(self, df, name, **options):
        if name == "arcs":
            arcs.extend((r.a, r.b) for r in df.collect())
        return write(self, df, name, **options)

    monkeypatch.setattr(components.StepStore, "write", kept)
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4), (4, 5)], "src bigint, dst bigint")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "id bigint, group bigint")
    found = {tuple(r) for r in components.nearest_group(edges, groups).select("id", "group", "distance").collect()}
    assert found == {(1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 1, 1), (5, 1, 2)}
    assert sorted(arcs) == [(3, 4), (4, 5), (5, 4)]


def test_members_of_one_component_are_not_gathered(spark):
    labels = spark.range(100).selectExpr("id", "id % 2 AS component")
    found = component_vertices(labels, spark.createDataFrame([(1,)], "component bigint"))
    assert found.count() == 50
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
