"""Searches that skip what cannot matter, against counting and scoring everything."""

import math
import re
from collections import Counter

import numpy as np

from graphpeel.llm import personal_data, top_k
from graphpeel.llm.words import PUNCTUATION, hash_words


def test_top_k_over_several_blocks_stops_early(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", 700)
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 40)
    monkeypatch.setattr(top_k, "GROUP", 64)
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(20, 16)) * 5
    vectors = np.repeat(middles, 100, axis=0) + rng.normal(size=(2000, 16)) / 10
    vectors[1500:1700] = vectors[1500]  # equal scores
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    found = top_k.top_k(table, top_k.F.col("id") % 20 == 0, k=9).collect()
    whole = np.floor(64 * vectors).astype(int)
    want = set()
    for i in range(0, 2000, 20):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(2000), -scores)).tolist() if j != i][:9]
        want |= {(i, rank, j, int(scores[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)

    x = whole.astype(float)
    table = top_k.distances(x, top_k.choose_pivots(x))
    scored, ids = [], np.arange(2000)
    top_k.best_in_block(ids[::20], x[::20], table[::20], ids, x, table, 9, scored)
    assert sum(scored) < 0.6 * 100 * 2000


def test_revealing_terms_are_those_that_counting_finds(spark):
    # Made-up people and addresses.
    rng = np.random.default_rng(6)
    people = [(f"name{i}", f"p{i}@x.org") for i in range(12)]
    docs = []
    for at in range(400):
        name, address = people[rng.integers(12)]
        parts = [f"w{int(w)}" for w in rng.zipf(1.5, 12) if w < 500]
        parts += [address] * (rng.random() < 0.3) + [name] * (rng.random() < 0.3) + [f"{name} {address}"] * (rng.random() < 0.3)
        docs.append(f"{at} " + " ".join(parts))
    held = [set(re.findall(r"[0-9a-z]+", re.sub(r"\S+@\S+", " ", d))) for d in docs]
    entities = [set(re.findall(r"\S+@\S+", d)) for d in docs]
    n, want = Counter(t for s in held for t in s), {}
    n_entity = Counter(e for s in entities for e in s)
    for (t, e), both in Counter((t, e) for s, es in zip(held, entities, strict=True) for t in s for e in es).items():
        doubt = -math.log2(both / n[t])
        told = math.log2(both / n[t] * len(docs) / n_entity[e])
        if both >= personal_data.DIFFERENT and doubt <= personal_data.GENERALISE_BITS and told >= personal_data.TOLD_BITS:
            want[t] = min(want.get(t, 9), 4 if doubt <= personal_data.REMOVE_BITS else 5)
    assert want  # there is something to find
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {r.term: r.kind for r in personal_data.revealing_terms(table, "doc_id", "text", 3).collect()}
    hashes = hash_words([t.encode() for t in n], PUNCTUATION, 3).hashes.view(np.int64).tolist()
    names = dict(zip(hashes, n, strict=True))
    assert {names[t]: kind for t, kind in found.items()} == want
