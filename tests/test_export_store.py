"""Saved export results follow the queue: only what changed is redone."""

import os

import pytest
from pyspark.sql import functions as F

from graphpeel.plans import export_store, exports


def files(out):
    """Every result file with its text and time."""
    found = {}
    for folder, _, names in os.walk(out):
        for name in names:
            if name.endswith(".csv") and "_runs" not in folder:
                path = os.path.join(folder, name)
                found[os.path.relpath(path, out)] = open(path).read(), os.stat(path).st_mtime_ns
    return found


def texts(out):
    return {name: sorted(text.splitlines()) for name, (text, _) in files(out).items()}


@pytest.fixture()
def queue(spark, data_dir):
    return exports.load_queue(spark, f"{data_dir}/sf0.01")


def test_only_changed_exports_are_redone(spark, queue, scratch, monkeypatch):
    requests, nodes, edges = queue
    out = f"{scratch}/with space 100%"
    saved = export_store.SavedExports(spark, out)
    assert {r.action for r in saved.update(*queue).collect()} == {"redone"}
    first, vertices = files(out), {tuple(r) for r in saved.vertices().collect()}
    good = sorted(r.export_id for r in saved.manifest().where("status = 'ok'").collect())
    assert len(good) >= 2 and len(first) == 2 * len(good)

    # The same queue in another order: nothing is computed.
    with monkeypatch.context() as m:
        m.setattr(export_store, "ExportRun", None)
        again = export_store.SavedExports(spark, out)
        assert {r.action for r in again.update(requests, nodes.repartition(7), edges).collect()} == {"kept"}
        assert {tuple(r) for r in again.vertices().collect()} == vertices
    assert files(out) == first

    # Another k replaces the files of one export; a request that fails now loses its own.
    harder = F.when(F.col("export_id") == good[0], 3).when(F.col("export_id") == good[1], 0).otherwise(F.col("k")).cast("int")
    changed = requests.withColumn("k", harder)
    report = {r.export_id: r for r in saved.update(changed, nodes, edges).collect()}
    moved = {i for i, r in report.items() if r.action == "redone"}
    assert good[1] in moved and moved <= set(good[:2]) and report[good[1]].status == "bad_k"
    second = files(out)
    assert {f: v for f, v in first.items() if f.split("/")[0] not in map(str, moved)} == {
        f: v for f, v in second.items() if f.split("/")[0] not in map(str, moved)
    }
    fresh = export_store.SavedExports(spark, f"{scratch}/fresh")
    fresh.update(changed, nodes, edges)
    assert texts(out) == texts(f"{scratch}/fresh")
    left = {(r.export_id, r.id) for r in saved.vertices().collect()}
    for i, r in report.items():
        old, new = ({v for e, v in rows if e == i} for rows in ({t[:2] for t in vertices}, left))
        assert (r.added, r.removed) == (len(new - old), len(old - new))
    written = {(r.export_id, r.file, r.line) for r in saved.lines().collect()}
    assert written == {(int(f.split("/")[0]), f.split("/")[1], line) for f, lines in texts(out).items() for line in lines}


def test_a_run_stopped_while_moving_files_goes_on_there(spark, queue, scratch, monkeypatch):
    whole = export_store.SavedExports(spark, f"{scratch}/whole")
    whole.update(*queue)
    original, moves = export_store.fs.replace, []

    def stop(spark, src, dst):
        if len(moves) == 1:
            raise OSError("stopped")
        moves.append(dst)
        original(spark, src, dst)

    out = f"{scratch}/stopped"
    monkeypatch.setattr(export_store, "MOVES", 1)
    monkeypatch.setattr(export_store.fs, "replace", stop)
    with pytest.raises(OSError, match="stopped"):
        export_store.SavedExports(spark, out).update(*queue)
    monkeypatch.setattr(export_store.fs, "replace", original)
    monkeypatch.setattr(export_store, "ExportRun", None)  # nothing is computed again
    export_store.SavedExports(spark, out).update(*queue)
    assert texts(out) == texts(f"{scratch}/whole")
