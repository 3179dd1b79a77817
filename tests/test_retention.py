"""Accounts worth holding, against peeling again with each one held."""

import random

import pytest

from graphpeel.operators import retention, retention_picks


def held_core(edges, k, held):
    alive = {v for e in edges for v in e}
    while True:
        inside = [e for e in edges if e[0] in alive and e[1] in alive]
        ends = [v for e in inside for v in e]
        weak = {v for v in alive - held if ends.count(v) < k}
        if not weak:
            return alive
        alive -= weak


def picks(edges, k, n):
    held, found = set(), []
    while len(found) < n:
        core = held_core(edges, k, held)
        outside = {v for e in edges for v in e} - core
        if not outside:
            break
        gained, pick = max((len(held_core(edges, k, held | {v})) - len(core), -v) for v in outside)
        held.add(-pick)
        found.append((len(found) + 1, -pick, gained))
    return found


@pytest.mark.parametrize(("seed", "size", "links", "k", "n"), [(1, 40, 70, 3, 6), (2, 50, 75, 3, 5), (3, 30, 75, 5, 5), (4, 12, 14, 2, 10)])
def test_picks_equal_peeling_with_each_vertex_held(spark, seed, size, links, k, n):
    rng = random.Random(seed)
    edges = sorted({tuple(sorted((rng.randrange(size), rng.randrange(size)))) for _ in range(links)})  # self-loops too
    table = spark.createDataFrame(edges, "src bigint, dst bigint")
    assert retention_picks(table, k, n) == picks(edges, k, n)


def test_large_pieces_give_the_same_picks(spark):
    rng = random.Random(5)
    edges = sorted({tuple(sorted((rng.randrange(40), rng.randrange(40)))) for _ in range(62)})
    assert retention_picks(spark.createDataFrame(edges, "src bigint, dst bigint"), 3, 3, piece_edges=12) == picks(edges, 3, 3)


def test_small_pieces_are_not_followed_step_by_step(spark, monkeypatch):
    monkeypatch.setattr(retention, "_in_reach", None)
    edges = [(i, i + d) for i in range(8) for d in (1, 2)]
    assert retention_picks(spark.createDataFrame(edges, "src bigint, dst bigint"), 3, 2) == picks(edges, 3, 2)


def test_nothing_to_hold_where_all_are_in_the_core(spark):
    assert retention_picks(spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint"), 1) == []
    assert retention_picks(spark.createDataFrame([], "src bigint, dst bigint"), 2) == []
