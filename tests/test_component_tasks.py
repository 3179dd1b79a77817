from graphpeel.operators import components, connected_components, graph_vertex_ids


def test_rows_per_task_stay_bounded_and_hubs_are_joined_in_place(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_ROWS", 10)
    monkeypatch.setattr(components, "HUB_EDGES", 5)
    star = [(1, v) for v in range(2, 100)]
    path = [(v, v + 1) for v in range(200, 230)]
    edges = spark.createDataFrame([*star, *path], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(v,) for v in [*range(1, 100), *range(200, 231), 500]], "id bigint")
    parts = []
    write = components.StepStore.write

    def watched(self, df, name, *args, **more):
        if name == "stars-00000":
            parts.append(df.rdd.getNumPartitions())
        return write(self, df, name, *args, **more)

    monkeypatch.setattr(components.StepStore, "write", watched)
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {v: 1 if v < 100 else 200 if v < 300 else 500 for v in got}
    assert len(got) == 131
    assert parts == [(len(star) + len(path)) // 10]


def test_ids_are_dealt_to_tasks_before_repeats_are_removed(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_ROWS", 10)
    nodes = spark.createDataFrame([(v,) for v in [None, 7, 7, 500]], "id bigint")
    edges = spark.createDataFrame([(1, v) for v in range(2, 100)], "src bigint, dst bigint")
    ids = graph_vertex_ids(nodes, edges)
    assert ids.rdd.getNumPartitions() == (4 + 2 * 98) // 10
    assert sorted(r.id for r in ids.collect()) == [*range(1, 100), 500]


def test_joined_edges_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_ROWS", 10)
    edges = spark.createDataFrame([(v % 50, v) for v in range(300)], "a bigint, b bigint")
    best = spark.createDataFrame([(v, v, 6) for v in range(50)], "a bigint, m bigint, n bigint")
    joined = components.join_groups(edges, best, ["a"], 300)
    assert joined.rdd.getNumPartitions() >= 300 // 10
    assert sorted((r.a, r.b, r.m) for r in joined.collect()) == sorted((v % 50, v, v % 50) for v in range(300))
