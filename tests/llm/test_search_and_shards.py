"""Lexical search, sharding and clustering against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from graphpeel.llm import clustering, lexical_search, sharding
from graphpeel.llm.tables import new_folder
from tests.llm.texts import no_documents, odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, queries, k):
    """``(query, rank, key, score)`` by scoring every document."""
    counts = [(r.doc_id, Counter(terms_of(r.text))) for r in docs]
    total, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * total // words
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms_of(text)
                if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize("small", [False, True])
def test_search_finds_what_scoring_everything_finds(spark, monkeypatch, small):
    if small:  # many segments and runs per segment, and long lists
        monkeypatch.setattr(lexical_search, "DOCUMENTS_AT_ONCE", 20)
        monkeypatch.setattr(lexical_search, "RUN", 4)
        monkeypatch.setattr(lexical_search, "SHORT_LIST", 0.2)
        monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 40)
    docs = odd_documents(spark)
    rows = docs.collect()
    items = [(i, r.text) for i, r in enumerate(rows[::3])] + [(1, "one one ONE two"), (1, None), (None, "words"), (7, "?")]
    queries = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    found = lexical_search.search_documents(docs, queries, k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == ranked(rows, items, 5)


def test_search_stops_early_and_stays_right():
    rng = np.random.default_rng(0)
    size, times = 30_000, {t: 10 + 600 * t for t in range(40)}
    held = [np.sort(rng.choice(size, n, replace=False)) for n in times.values()]
    lengths, counts = rng.integers(5, 400, size), np.array(list(times.values()))
    documents = np.concatenate(held)
    often = rng.geometric(0.5, len(documents))
    segment = lexical_search.Segment.of(lengths, np.arange(40), counts, documents, often, size, int(lengths.sum()))
    for _ in range(30):
        query = [(int(t), int(rng.integers(1, 9000))) for t in rng.choice(40, 6, replace=False)]
        score = np.zeros(size, np.int64)
        for t, weight in query:
            score[held[t]] += weight * segment.factors[segment.bounds[t] : segment.bounds[t + 1]]
        want = np.lexsort((np.arange(size), -score))[:10]
        found, scores = lexical_search.best_documents(segment, query, 10)
        order = np.lexsort((found, -scores))
        assert found[order].tolist() == want.tolist() and scores[order].tolist() == score[want].tolist()
        # What is known of other segments only rules documents out.
        again, _ = lexical_search.best_documents(segment, query, 10, int(score[want[4]]))
        assert set(want[:5].tolist()) <= set(again.tolist())


def test_search_without_documents_or_queries(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search_documents(none, queries).count() == 0
    assert lexical_search.search_documents(docs, queries.where("false")).count() == 0


def jump(key, shards):
    """The method as published, for one key."""
    shard, place = -1, 0
    while place < shards:
        shard = place
        key = (key * 2862933555777941757 + 1) % 2**64
        place = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_moves_keys_to_the_new_shard_only():
    rng = random.Random(1)
    hashes = np.array([rng.getrandbits(64) for _ in range(5000)], np.uint64)
    before = None
    for shards in range(1, 40):
        now = sharding.jump_hash(hashes, shards)
        assert now[:200].tolist() == [jump(h, shards) for h in hashes[:200].tolist()]
        if before is not None:
            moved = now != before
            assert (now[moved] == shards - 1).all() and abs(moved.mean() - 1 / shards) < 0.03
        before = now


def test_shards_of_documents(spark):
    docs = odd_documents(spark).repartition(5)
    found = sharding.assign_shards(docs, shards=4).collect()
    text = {(r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect()}
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == text
    slots, of_key = defaultdict(list), defaultdict(set)
    for r in found:
        assert r.grown_shard in (r.shard, 4)
        slots[r.shard].append(r.slot)
        of_key[r.doc_id].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_key.values())
    assert sum(map(len, slots.values())) == docs.count()
    assert sharding.assign_shards(no_documents(spark)).count() == 0

    path = new_folder(docs, "test-shards")
    sharding.write_shards(docs, path, shards=4)
    written = spark.read.parquet(path)
    assert Counter((r.doc_id, r.text, r.row) for r in written.collect()) == Counter((r.doc_id, r.text, r.row) for r in docs.collect())
    assert all(r.shard in of_key[r.doc_id] for r in written.collect())


def lloyd(vectors, clusters, rounds):
    """Clusters, distances and centroids by comparing every vector with every centroid."""
    first = sorted(vectors, key=lambda v: (hashlib.sha256(f"1:{v[0]}".encode()).hexdigest(), v[1]))[:clusters]
    centroids = [list(v) for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in vectors:
            groups[nearest(v)[1]].append(v)
        for i, own in groups.items():
            centroids[i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return Counter((key, *nearest(v)[::-1]) for key, v in vectors), centroids


@pytest.mark.parametrize("largest", [1.0, 1e6])
def test_clusters_equal_plain_comparison(spark, largest):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(5, 64))
    rows = [(i, [float(x) for x in (middles[i % 5] + rng.normal(size=64) / 3) * largest], "x") for i in range(150)]
    rows += [rows[3], rows[3], (7, rows[4][1], "x"), (500, [0.0] * 64, None)]
    odd = [(200, None, "x"), (201, [1.0] * 63, "x"), (202, [float("nan")] * 64, "x"), (203, [None, *[1.0] * 63], "x"), (204, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string")
    found, centroids = clustering.cluster_vectors(table.repartition(3), clusters=6)
    want, ends = lloyd([(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows], 6, 3)
    assert Counter((r.vec_id, r.cluster, r.distance) for r in found.collect()) == want
    assert centroids == ends


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0] * 64), (2, [2.0] * 64)], "vec_id long, embedding array<double>")
    found, centroids = clustering.cluster_vectors(table)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
    found, centroids = clustering.cluster_vectors(table.where("false"))
    assert centroids == [] and found.columns == ["vec_id", "cluster", "distance"] and found.count() == 0


def test_transform_is_undone():
    x = np.random.default_rng(2).integers(-1000, 1000, (20, 64))
    assert (clustering.restore(clustering.transform(x)) == x).all()
