"""A small in-memory model of the graph semantics, used as the expected answer."""

from __future__ import annotations

from collections import Counter, defaultdict


def canonical(edges):
    return [(min(a, b), max(a, b)) for a, b in edges]


def degrees(edges):
    d = Counter()
    for a, b in edges:
        d[a] += 1
        d[b] += 1
    return d


def k_core(edges, k):
    """Peel canonical simple edges to the k-core; return (vertices, edges)."""
    cur = set(canonical(edges))
    while True:
        d = degrees(cur)
        low = {v for v, n in d.items() if n < k}
        if not low:
            break
        cur = {(a, b) for a, b in cur if a not in low and b not in low}
    verts = {v for e in cur for v in e}
    return verts, cur


def components(vertices, edges):
    parent = {v: v for v in vertices}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def largest_k_core(edges, k):
    verts, core = k_core(edges, k)
    if not verts:
        return set(), set()
    labels = components(verts, core)
    sizes = Counter(labels.values())
    best = min(sizes, key=lambda c: (-sizes[c], c))
    members = {v for v, c in labels.items() if c == best}
    return members, {(a, b) for a, b in core if a in members}


def core_numbers(edges):
    edges = set(canonical(edges))
    verts = {v for e in edges for v in e}
    out = {v: 0 for v in verts}
    k = 1
    while True:
        vs, _ = k_core(edges, k)
        if not vs:
            return out
        for v in vs:
            out[v] = k
        k += 1
