"""Exact top-k search by inner product, with a table of distances to pivots.

For vectors q and x, 2 q·x = |q|² + |x|² - |q - x|², and no two distances to a
pivot p differ by more than |q - x|.  The largest such difference over many
pivots therefore bounds the score from above.  The distances of all vectors are
computed once and stay with them.

Queries and candidates are laid out as a grid of blocks of bounded size; each
cell returns its best k per query, and the best k of those are the result.
Within a cell, candidates near the same pivot make groups, and the range of a
group's distances bounds all its scores.  Queries near each other take the groups
in the order of their bounds; a query scores a group only if the bound reaches its
k-th best score, all such queries at once, and ends when no group is left that does.

Vectors are made of whole numbers, ``floor(scale * x)``, so scores are exact.

Defined cases: vectors that are null or hold nulls or non-finite numbers take
no part; vectors of different lengths are never compared; rows that repeat id
and vector count once; rows with the query's own id are not its neighbours;
ties go to the smaller id; a query with fewer than k candidates returns all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphpeel.llm.tables import keep
from graphpeel.sources.tables import load_table

PIVOTS = 32
#: Vectors that the pivots are chosen from, those with the smallest hashes.
PIVOT_SAMPLE = 2_000
CANDIDATES_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 4_000
#: Candidates of a group, and queries that take the groups together.
GROUP, TOGETHER = 1024, 256


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id``, ``v`` (integers) and ``dims`` of the rows that take part."""
    usable = F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return (
        rows.where(usable & F.col(key).isNotNull())
        .select(
            F.col(key).alias("id"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
        )
        .distinct()
        .withColumns({"dims": F.size("v"), "hash": F.xxhash64("v")})
    )


def choose_pivots(x: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """The origin, then vectors far from each other: each next one is farthest from those before."""
    chosen = [np.zeros(x.shape[1])]
    far = (x**2).sum(1)
    while len(chosen) < n and len(far) and far.max() > 0:
        chosen.append(x[far.argmax()])
        far = np.minimum(far, ((x - chosen[-1]) ** 2).sum(1))
    return np.array(chosen)


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0)).astype(np.float32)


def _by_pivot(table: np.ndarray) -> np.ndarray:
    """Rows in the order of their nearest pivot and the distance to it."""
    return np.lexsort((table.min(1), table.argmin(1)))


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's best ``k``, equal scores by id."""
    order = np.lexsort((ids, -scores, query))
    own = query[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own, "left") < k]


def best_in_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    query_table: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    table: np.ndarray,
    k: int,
    scored: list[int] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, row of the candidate and score of each query's best k.

    The tables hold each vector's distances to the same pivots.  ``scored`` takes
    the number of pairs that each step scores.
    """
    order = _by_pivot(table)
    x, table, own_ids = candidates[order].astype(float), table[order].astype(float), ids[order]
    starts = np.arange(0, len(x), GROUP)
    low, high = np.minimum.reduceat(table, starts), np.maximum.reduceat(table, starts)
    longest = np.maximum.reduceat((x**2).sum(1), starts)
    found = []
    in_turn = _by_pivot(query_table)
    for at in range(0, len(queries), TOGETHER):
        rows = in_turn[at : at + TOGETHER]
        q, to_pivots = queries[rows].astype(float), query_table[rows].astype(float)
        gap = np.zeros((len(q), len(starts)))
        for p in range(table.shape[1]):
            d = to_pivots[:, p, None]
            np.maximum(gap, np.maximum(low[:, p] - d, d - high[:, p]), out=gap)
        # Distances are rounded, so bounds get a margin.
        gap = np.maximum(gap * (1 - 1e-5) - 1e-3, 0)
        bound = ((q**2).sum(1)[:, None] + longest - gap**2) / 2 + 1
        best = np.full((len(q), k), -np.inf)
        hits, held = [np.empty((3, 0))], 0
        for group in np.argsort(-bound.max(0), kind="stable").tolist():
            active = np.flatnonzero(bound[:, group] >= best[:, 0])
            if not len(active):
                continue
            own = slice(starts[group], starts[group] + GROUP)
            scores = q[active] @ x[own].T
            if scored is not None:
                scored.append(scores.size)
            scores[query_ids[rows[active], None] == own_ids[own]] = -np.inf
            which, place = np.nonzero((scores >= best[active, :1]) & (scores > -np.inf))
            hits.append(np.stack([active[which], place + starts[group], scores[which, place]]))
            held += len(which)
            gained = np.unique(which)
            both = np.concatenate([best[active[gained]], scores[gained]], axis=1)
            best[active[gained]] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)
            if held > len(q) * (GROUP + k):  # many equal scores
                every = np.concatenate(hits, axis=1)
                hits = [every[:, _best(every[0], own_ids[every[1].astype(int)], every[2], k)]]
                held = hits[0].shape[1]
        query, place, scores = np.concatenate(hits, axis=1)
        place = place.astype(int)
        chosen = _best(query, own_ids[place], scores, k)
        found.append((rows[query[chosen].astype(int)], order[place[chosen]], scores[chosen]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def with_distances(rows: DataFrame) -> DataFrame:
    """``rows`` with ``far``: each vector's distances to the pivots of its length."""
    sample = rows.orderBy("hash").limit(PIVOT_SAMPLE).collect()
    of_length: dict[int, list] = {}
    for r in sample:
        of_length.setdefault(r["dims"], []).append(r["v"])
    pivots = {dims: choose_pivots(np.array(v, float).reshape(len(v), dims)) for dims, v in of_length.items()}

    @F.pandas_udf("array<float>")
    def far(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return vectors
        out = np.empty(len(vectors), object)
        lengths = vectors.map(len).to_numpy()
        for dims in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == dims)
            x = np.array(vectors.iloc[own].tolist(), float).reshape(len(own), dims)
            for place, row in zip(own, distances(x, pivots.get(dims, np.zeros((1, dims)))), strict=True):
                out[place] = row
        return pd.Series(out)

    return rows.withColumn("far", far("v"))


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The best ``k`` other rows for each row that ``is_query`` picks: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    rows = keep(with_distances(keep(whole_vectors(vectors, key, vector, scale), "whole-vectors")), "vectors")
    queries = rows.where(is_query).toDF(*rows.columns)
    sizes = {
        r["dims"]: (-(-r["q"] // QUERIES_PER_BLOCK), -(-r["n"] // CANDIDATES_PER_BLOCK))
        for r in rows.groupBy("dims").agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("q")).collect()
    }
    grid = vectors.sparkSession.createDataFrame([(d, *s) for d, s in sizes.items()], "d int, qs long, xs long")

    def spread(df: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        """Each row in one block of its side, once for every block of the other side."""
        block = F.pmod(F.xxhash64("id", "hash"), F.greatest(F.col(own_count), F.lit(1))).alias(own)
        return (
            df.join(F.broadcast(grid), F.col("dims") == F.col("d"))
            .where("qs > 0")
            .select("dims", "id", "v", "far", "hash", block, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)).alias(other))
        )

    def cell(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []})
        if not len(q) or not len(x):
            return empty
        sides = [(rows["id"].to_numpy(), np.array(rows["v"].tolist()), np.array(rows["far"].tolist())) for rows in (q, x)]
        at, row, score = best_in_block(*sides[0], *sides[1], k)
        return pd.DataFrame(
            {"query_id": q["id"].to_numpy()[at], "query": q["hash"].to_numpy()[at], "vec_id": x["id"].to_numpy()[row], "score": score.astype(np.int64)}
        )

    on = ["dims", "qb", "xb"]
    cells = (
        spread(queries, "qb", "qs", "xb", "xs")
        .groupBy(*on)
        .cogroup(spread(rows, "xb", "xs", "qb", "qs").groupBy(*on))
        .applyInPandas(cell, "query_id long, query long, vec_id long, score long")
    )
    # An id with several vectors has a query for each of them.
    ranked = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (
        cells.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all ``embeddings`` for every id that 20 divides."""
    return top_k(load_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)
