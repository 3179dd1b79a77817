"""Exact copies, near copies and repeated passages against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from graphpeel.llm import exact_dedup, near_dedup, repeated_passages
from graphpeel.llm.suffix_arrays import common_prefixes, leading_words, suffix_array
from tests.llm.texts import no_documents, odd_documents


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def order(doc_id):
    return (doc_id is None, doc_id or 0)


def test_exact_copies(spark):
    docs = odd_documents(spark)
    texts = defaultdict(list)
    for r in docs.collect():
        texts[hashlib.sha256(normal(r.text).encode()).hexdigest()].append(r.doc_id)
    found = exact_dedup.group_exact_copies(docs).collect()
    assert Counter((r.text_sha256, r.doc_id) for r in found) == Counter((t, i) for t, ids in texts.items() for i in ids)
    for r in found:
        ids = texts[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(ids, key=order), len(ids))
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(dict.fromkeys(texts, 1))
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert Counter((normal(r.text), r.doc_id) for r in left.collect()) == Counter(
        (normal(r.text), min(texts[hashlib.sha256(normal(r.text).encode()).hexdigest()], key=order)) for r in left.collect()
    )
    assert left.count() == len(texts)


def components(rows, size, percent):
    """Smallest id of each row's component, by comparing all pairs."""
    sets = []
    for r in rows:
        w = (r.text or "").encode().lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if x == old else x for x in root]
    best = {}
    for r, x in zip(rows, root, strict=True):
        best[x] = min(best.get(x, r.doc_id), r.doc_id, key=order)
    return Counter((r.doc_id, len(s), best[x]) for r, s, x in zip(rows, sets, root, strict=True)), len(set(root))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_copies(spark, size, percent):
    docs = odd_documents(spark)
    want, groups = components(docs.collect(), size, percent)
    found = near_dedup.group_near_copies(docs, words=size, percent=percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert sum(r.kept for r in found) == groups
    left = near_dedup.drop_near_copies(docs, words=size, percent=percent)
    assert left.columns == docs.columns


def test_sets_linked_through_a_middle_one():
    middle = np.arange(100, dtype=np.uint64)
    sets = [np.sort(np.append(middle[middle != i], np.uint64(1000 + i))) for i in range(0, 90, 10)] + [middle]
    assert len(set(near_dedup.link_sets(sets, 98).tolist())) == 1
    assert len(set(near_dedup.link_sets(sets[:-1], 98).tolist())) == 9


def cut_passages(rows, length):
    texts = [(r.doc_id if r.doc_id is not None else 2**63, (r.text or "").encode()) for r in rows]
    first = {}
    for i, t in texts:
        for at in range(len(t) - length + 1):
            s = t[at : at + length]
            first[s] = min(first.get(s, i), i)
    out = Counter()
    for r, (i, t) in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - length + 1):
            if first[t[at : at + length]] < i:
                gone[at : at + length] = True
        left = np.frombuffer(t, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[r.doc_id, len(t), int(gone.sum()), spans, left] += 1
    return out


def test_repeated_passages(spark):
    docs = odd_documents(spark)
    found = repeated_passages.remove_repeated_passages(docs).collect()
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found)
    assert got == cut_passages(docs.collect(), repeated_passages.LENGTH)


def sources_of_passages(rows, length):
    texts = {(r.doc_id if r.doc_id is not None else 2**63, (r.text or "").encode()) for r in rows}
    first = {}
    for i, t in texts:
        for at in range(len(t) - length + 1):
            s = t[at : at + length]
            first[s] = min(first.get(s, i), i)
    out = Counter()
    for i, t in texts:
        held = defaultdict(lambda size=len(t): np.zeros(size + 1, int))
        for at in range(len(t) - length + 1):
            if first[t[at : at + length]] < i:
                held[first[t[at : at + length]]][at : at + length] = 1
        for source, covered in held.items():
            edges = np.flatnonzero(np.diff(covered, prepend=0))
            out.update((i if i < 2**63 else None, a, b - a, source) for a, b in edges.reshape(-1, 2).tolist())
    return out


def test_sources_of_repeated_passages(spark):
    docs = odd_documents(spark)
    want = sources_of_passages(docs.collect(), repeated_passages.LENGTH)
    assert want and Counter(tuple(r) for r in repeated_passages.find_passage_sources(docs).collect()) == want


def test_windows_with_equal_hashes_are_told_apart_by_their_anchors():
    hashes, anchors = np.array([5, 5, 1, 5], np.uint64), np.array([2, 9, 2, 2], np.uint64)
    order_, new = repeated_passages._distinct(hashes, anchors)
    parts = np.split(order_, new[1:])
    assert sorted(order_.tolist()) == [0, 1, 2, 3]
    assert all(len({(hashes[i], anchors[i]) for i in part}) == 1 for part in parts)


def test_shards_meet_by_binary_search(monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(97, 100, 400).astype(np.uint8)
    windows = [base[a : a + n] for a, n in zip(rng.integers(0, 300, 40), rng.integers(50, 100, 40), strict=True)]
    data, lengths, keys = np.concatenate(windows), np.array([len(w) for w in windows]), rng.permutation(40)
    whole = repeated_passages.earliest(data, lengths, keys)
    monkeypatch.setattr(repeated_passages, "SHARD", 300)
    assert (repeated_passages.earliest(data, lengths, keys) == whole).all()


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for n in range(1, 120):
        data = np.tile(rng.integers(0, 1 + n % 4, n).astype(np.uint8), 1 + n % 3)
        text, words = data.tobytes(), leading_words(data)
        order_ = suffix_array(data, words)
        assert order_.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        for a, b, n_same in zip(order_, order_[1:], common_prefixes(data, words, order_)[1:], strict=False):
            assert text[a : a + n_same] == text[b : b + n_same]
            assert text[a + n_same : a + n_same + 1] != text[b + n_same : b + n_same + 1]


def test_empty_tables(spark):
    docs = no_documents(spark)
    assert exact_dedup.group_exact_copies(docs).count() == exact_dedup.drop_exact_copies(docs).count() == 0
    assert near_dedup.group_near_copies(docs).count() == near_dedup.drop_near_copies(docs).count() == 0
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
    assert repeated_passages.find_passage_sources(docs).count() == 0
