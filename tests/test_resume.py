"""A peeling job stopped after some passes resumes from its saved state."""

import pytest

from graphpeel.operators import connected_components, k_core
from graphpeel.operators import steps

from tests import model


class Stop(Exception):
    pass


def test_peeling_resumes_from_last_finished_pass(spark, scratch, monkeypatch):
    path = [(i, i + 1) for i in range(1, 30)] + [(40, 41), (41, 42), (40, 42)]
    e = spark.createDataFrame(path, "src bigint, dst bigint")
    whole = k_core(e, 2)
    saves = {"n": 0}
    original = steps.StepStore.save_state

    def stop_after_five(self, state):
        original(self, state)
        saves["n"] += 1
        if saves["n"] == 5:
            raise Stop()

    monkeypatch.setattr(steps.StepStore, "save_state", stop_after_five)
    with pytest.raises(Stop):
        k_core(e, 2, state_dir=f"{scratch}/state")
    monkeypatch.setattr(steps.StepStore, "save_state", original)
    resumed = k_core(e, 2, state_dir=f"{scratch}/state")
    assert resumed.passes == whole.passes
    assert {tuple(r) for r in resumed.edges.collect()} == model.k_core(path, 2)[1]


def test_components_resume_from_last_finished_step(spark, scratch, monkeypatch):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102)]
    verts = sorted({v for e in edges for v in e} | {500})
    v = spark.createDataFrame([(x,) for x in verts], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    saves = {"n": 0}
    original = steps.StepStore.save_state

    def stop_after_three(self, state):
        original(self, state)
        saves["n"] += 1
        if saves["n"] == 3:
            raise Stop()

    monkeypatch.setattr(steps.StepStore, "save_state", stop_after_three)
    with pytest.raises(Stop):
        connected_components(v, e, state_dir=f"{scratch}/cc")
    monkeypatch.setattr(steps.StepStore, "save_state", original)
    got = {r.id: r.component for r in connected_components(v, e, state_dir=f"{scratch}/cc").collect()}
    assert got == model.components(verts, edges)


def test_peeling_resumes_with_another_partition_count(spark, scratch, monkeypatch):
    path = [(i, i + 1) for i in range(1, 30)] + [(40, 41), (41, 42), (40, 42)]
    e = spark.createDataFrame(path, "src bigint, dst bigint")
    original = steps.StepStore.save_state

    def stop(self, state):
        original(self, state)
        if len(state["passes"]) == 3:
            raise Stop()

    monkeypatch.setattr(steps.StepStore, "save_state", stop)
    with pytest.raises(Stop):
        k_core(e, 2, state_dir=f"{scratch}/state", buckets=8)
    monkeypatch.setattr(steps.StepStore, "save_state", original)
    resumed = k_core(e, 2, state_dir=f"{scratch}/state", buckets=5)
    assert {tuple(r) for r in resumed.edges.collect()} == model.k_core(path, 2)[1]


def test_state_of_another_run_is_refused(spark, scratch):
    e = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4)], "src bigint, dst bigint")
    assert k_core(e, 1, state_dir=f"{scratch}/k").edges.count() == 4
    with pytest.raises(steps.ResumeError, match="another k"):
        k_core(e, 2, state_dir=f"{scratch}/k")
    with pytest.raises(steps.ResumeError, match="another input"):
        k_core(e.where("src < 3"), 1, state_dir=f"{scratch}/k")
    assert k_core(e, 1, state_dir=f"{scratch}/k").edges.count() == 4


def test_failed_merge_leaves_the_table(spark, scratch, monkeypatch):
    from graphpeel.plans import feed

    observed = "feed_id bigint, src bigint, dst bigint, source string, seen_at timestamp, loaded_at timestamp"
    rows = {"link_feed": spark.createDataFrame([], observed)}
    monkeypatch.setattr(feed, "load_table", lambda spark, folder, name: rows[name])
    rows["links"] = spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint")
    assert feed.merge_feed_into_links(spark, "", f"{scratch}/merged").count() == 2
    rows["links"] = spark.createDataFrame([(1, 2), (2, 1)], "src bigint, dst bigint")
    with pytest.raises(Exception, match="more than once"):
        feed.merge_feed_into_links(spark, "", f"{scratch}/merged")
    assert feed.merged_links(spark, f"{scratch}/merged").count() == 2


def test_largest_k_core_job_resumes_with_same_result(spark, data_dir, scratch):
    from graphpeel.plans import big_graph

    folder = f"{data_dir}/sf0.001"
    first = {tuple(r) for r in big_graph.largest_k_core_job(
        spark, folder, k=5, out_dir=f"{scratch}/out", stamp="s", state_dir=f"{scratch}/job").collect()}
    again = {tuple(r) for r in big_graph.largest_k_core_job(
        spark, folder, k=5, out_dir=f"{scratch}/out", stamp="s", state_dir=f"{scratch}/job").collect()}
    assert first == again and first
    lines = {r.value for r in spark.read.text(f"{scratch}/out/s-nodes.csv").collect()}
    assert lines == {f"{i},{n}" for i, n in first if n is not None and not any(c in n for c in ",\r\n")}
