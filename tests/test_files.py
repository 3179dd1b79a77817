"""The file-to-file job on the sample graph written as text files."""

import os

import pytest

from graphpeel.operators import MultigraphError
from graphpeel.plans.files import largest_k_core_files, live_core_files
from graphpeel.sources.text import LineError, read_edge_file, read_vertex_file, write_edges, write_vertices

from tests.test_samples import EDGES, VERTICES


def write(path, header, rows):
    # Made-up sample files for the test: no final newline, as in the sample inputs.
    with open(path, "w") as f:
        f.write("\n".join([header] + [",".join(str(x) for x in r) for r in rows]))


@pytest.fixture()
def sample(scratch):
    v, e = os.path.join(scratch, "vertices.csv"), os.path.join(scratch, "edges.csv")
    write(v, "Id,name", VERTICES)
    write(e, "IdSrc,IdDst", EDGES)
    return v, e


def test_sample_k2_written_and_returned(spark, sample, scratch):
    v, e = sample
    out = os.path.join(scratch, "out")
    verts, edges = largest_k_core_files(spark, v, e, 2, out, stamp="20260101_000000")
    got = {(r.id, r.name) for r in verts.collect()}
    assert got == {(10, "A"), (20, "B"), (33, "C"), (44, "E"), (60, "F"), (80, "F80"), (90, "E90")}
    nodes = open(os.path.join(out, "20260101_000000-nodes.csv")).read().splitlines()
    lines = open(os.path.join(out, "20260101_000000-edges.csv")).read().splitlines()
    assert sorted(nodes) == sorted(f"{i},{n}" for i, n in got)
    assert len(lines) == 15 and all(int(a) <= int(b) for a, b in (x.split(",") for x in lines))


def test_saved_files_read_back_without_header(spark, sample, scratch):
    v, e = sample
    out = os.path.join(scratch, "out")
    largest_k_core_files(spark, v, e, 2, out, stamp="s")
    back = read_vertex_file(spark, os.path.join(out, "s-nodes.csv"), header=False)
    assert back.count() == 7
    # Read with a header, the first saved line is taken as one and lost.
    assert read_vertex_file(spark, os.path.join(out, "s-nodes.csv")).count() == 6


def test_repeated_pair_file_fails_before_output(spark, scratch):
    v, e = os.path.join(scratch, "v.csv"), os.path.join(scratch, "e.csv")
    write(v, "Id,name", VERTICES)
    write(e, "IdSrc,IdDst", EDGES + [(60, 10)])
    out = os.path.join(scratch, "out")
    with pytest.raises(MultigraphError):
        largest_k_core_files(spark, v, e, 2, out, stamp="s")
    assert not os.path.exists(out)


def test_bad_line_and_header_copies(spark, scratch):
    e = os.path.join(scratch, "e.csv")
    write(e, "IdSrc,IdDst", [(1, 2), ("IdSrc", "IdDst"), (2, 3)])
    assert read_edge_file(spark, e).count() == 2
    write(e, "IdSrc,IdDst", [(1, 2), ("x", 3)])
    with pytest.raises(LineError):
        read_edge_file(spark, e)


def test_bad_k_fails_before_reading(spark, scratch):
    with pytest.raises(ValueError):
        largest_k_core_files(spark, "/nonexistent/v", "/nonexistent/e", 0, scratch)


def test_saved_files_with_header_read_back_whole(spark, sample, scratch):
    v, e = sample
    out = os.path.join(scratch, "out")
    first = largest_k_core_files(spark, v, e, 2, out, stamp="s", save_header=True)
    again = largest_k_core_files(spark, f"{out}/s-nodes.csv", f"{out}/s-edges.csv", 2, f"{out}/again", stamp="s")
    for one, other in zip(first, again, strict=True):
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))


def test_folders_of_any_name_are_read(spark, scratch):
    folder = os.path.join(scratch, "links of 100% [new]", "day 1")
    os.makedirs(folder)
    write(os.path.join(folder, "e d+ges.csv"), "IdSrc,IdDst", [(1, 2), (2, 3)])
    assert {(r.src, r.dst) for r in read_edge_file(spark, os.path.join(scratch, "links of 100% \\[new\\]")).collect()} == {(1, 2), (2, 3)}


def test_current_network_from_dated_dumps(spark, scratch):
    # Made-up dumps: a triangle, of which one side was given up and seen again, and a link that is gone.
    for name, header, rows in (
        ("nodes", "Id,name", [(1, "a"), (2, "b")]),
        ("links", "src,dst", [(1, 2), (3, 1), (3, 4), (4, 1)]),
        ("seen/dump 2026-01-01 100%", "src,dst,time", [(3, 2, "2026-01-01 10:00:00.5"), (2, 1, "2026-01-01 10:00:00")]),
        ("seen/dump 2026-01-03 100%", "src,dst,time", [(2, 3, "2026-01-03 10:00:00.000001")]),
        ("gone/dump 2026-01-02 100%", "src,dst,time", [(2, 3, "2026-01-03 10:00:00"), (4, 3, "2026-01-01 00:00:00")]),
    ):
        os.makedirs(os.path.join(scratch, name))
        write(os.path.join(scratch, name, "part 1.csv"), header, rows)
    paths = [os.path.join(scratch, name) for name in ("nodes", "links", "seen", "gone")]
    saved = live_core_files(spark, *paths, 2, os.path.join(scratch, "out"))
    assert [sorted(open(p).read().splitlines()) for p in saved] == [
        ["1,a", "2,b", "3,default", "Id,name"], ["1,2", "1,3", "2,3", "IdSrc,IdDst"]
    ]
    write(os.path.join(scratch, "gone/dump 2026-01-02 100%", "part 2.csv"), "src,dst,time", [(2, 3, "soon")])
    with pytest.raises(LineError):
        live_core_files(spark, *paths, 2, os.path.join(scratch, "out"))


def test_folders_with_headers_read_back_whole(spark, scratch):
    edges = spark.createDataFrame([(2, 1), (3, 2), (3, 1)], "src bigint, dst bigint").repartition(3)
    write_edges(edges, f"{scratch}/edges", single_file=False, header=True)
    write_vertices(spark.createDataFrame([(1, "A"), (2, "B")], "id bigint, name string").repartition(2), f"{scratch}/nodes", single_file=False, header=True)
    assert sorted((r.src, r.dst) for r in read_edge_file(spark, f"{scratch}/edges").collect()) == [(1, 2), (1, 3), (2, 3)]
    assert sorted((r.id, r.name) for r in read_vertex_file(spark, f"{scratch}/nodes").collect()) == [(1, "A"), (2, "B")]
