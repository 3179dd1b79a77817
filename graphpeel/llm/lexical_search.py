"""Ranked search for the documents that share the rarest words with a query.

1. Every task cuts its documents into segments of bounded size and writes each
   segment's postings: per word of any query, the documents that hold it and how
   often.  Counts over all segments give every word its weight.
2. A query runs against each segment.  Words in few documents are summed up
   first, word by word (term at a time).  Their sums are then one more list beside those of the
   frequent words, and all are walked through together in document order
   (document at a time).  Each list has a largest contribution: lists that
   together cannot reach the k-th best score so far bring up no documents of
   their own, and are looked into only for documents that others bring up and
   that can still get there.  Documents are taken in runs, so that numpy does the sums.
3. A task carries a query's k best from segment to segment, and Spark picks the
   best among all tasks.

A document's score sums, over the query's terms, ``w * ((10^9 tf) div (1000 tf +
8 m))``: ``w`` is the term's weight ``floor(1000 ln((2 N + 2) / (2 df + 1)))``,
``m`` the document's length in percent of the mean, three quarters of which count.

A term is a run of letters, digits and non-ASCII characters, with A-Z in lower case.

Defined cases: null texts have no terms; only scores above 0 count; equal scores
go by the document's key, nulls last; rows that repeat, of documents or of
queries, count each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphpeel.llm.tables import keep
from graphpeel.llm.words import PUNCTUATION, in_groups, new_seed, texts_of
from graphpeel.sources.tables import load_table

#: Terms of queries, repeats included, that are searched for in one pass over the documents.
TERMS_AT_ONCE = 1_000_000
#: Postings of one segment, and documents of one.
POSTINGS_AT_ONCE, DOCUMENTS_AT_ONCE = 500_000, 50_000
#: A list is short if it holds less than this share of a segment's documents.
SHORT_LIST = 1 / 32
#: Documents between two looks at the k-th best score.
RUN = 4096
LENGTH_SHARE = 75


def _terms(seed: int):
    """``row``, ``term`` and ``times`` of each query."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words in in_groups(texts_of(batch.column("text")), PUNCTUATION, seed=seed):
                for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
                    found, times = np.unique(words.hashes[first:last], return_counts=True)
                    rows = pa.array(np.full(len(found), batch.column("row")[at].as_py()))
                    yield pa.RecordBatch.from_arrays([rows, pa.array(found.view(np.int64)), pa.array(times)], ["row", "term", "times"])
                    at += 1

    return terms


def _segments(terms, seed: int, kind: pa.DataType):
    """One row per segment: its documents in the order of their keys, and the postings of all ``terms``, term by term."""

    def segment(ids: list[pa.Array], lengths: list[np.ndarray], postings: list[np.ndarray]) -> pa.RecordBatch:
        keys = pa.concat_arrays(ids)
        order = pc.sort_indices(keys).to_numpy()  # nulls last
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        term, document, times = np.concatenate(postings, axis=1)
        document = place[document]
        by_term = np.lexsort((document, term))
        used, counts = np.unique(term, return_counts=True)
        columns = [
            pa.array([keys.take(pa.array(order)).to_pylist()], pa.list_(kind)),
            *[
                pa.array([values], pa.list_(pa.int64() if name == "lengths" else pa.int32()))
                for name, values in (
                    ("lengths", np.concatenate(lengths)[order]),
                    ("terms", used),
                    ("counts", counts),
                    ("documents", document[by_term]),
                    ("times", times[by_term]),
                )
            ],
        ]
        return pa.RecordBatch.from_arrays(columns, ["ids", "lengths", "terms", "counts", "documents", "times"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = terms.value
        near = np.zeros(1 << (64 * len(wanted)).bit_length(), bool)  # most words are ruled out by their last bits
        near[wanted & np.uint64(len(near) - 1)] = True
        ids, lengths, postings, documents, held = [], [], [], 0, 0
        for batch in batches:
            at = 0
            for words in in_groups(texts_of(batch.column("text")), PUNCTUATION, seed=seed):
                size = len(words.bounds) - 1
                hits = np.flatnonzero(near[words.hashes & np.uint64(len(near) - 1)])
                term = np.minimum(np.searchsorted(wanted, words.hashes[hits]), len(wanted) - 1)
                known = wanted[term] == words.hashes[hits]
                hits, term = hits[known], term[known]
                owner = np.searchsorted(words.bounds, hits, "right") - 1
                pairs, times = np.unique(term * size + owner, return_counts=True)
                postings.append(np.stack([pairs // size, pairs % size + documents, times]))
                lengths.append(np.diff(words.bounds))
                ids.append(batch.column("id").slice(at, size))
                at, documents, held = at + size, documents + size, held + len(pairs)
                if held >= POSTINGS_AT_ONCE or documents >= DOCUMENTS_AT_ONCE:
                    yield segment(ids, lengths, postings)
                    ids, lengths, postings, documents, held = [], [], [], 0, 0
        if documents:
            yield segment(ids, lengths, postings)

    return segments


@dataclass
class Segment:
    """Postings of a segment: documents and what a term's weight is multiplied by, term by term."""

    size: int
    documents: np.ndarray
    factors: np.ndarray
    #: Postings ``bounds[i]`` to ``bounds[i + 1]`` belong to the term ``places`` maps to i.
    bounds: np.ndarray
    places: dict[int, int]
    #: Largest factor of each term.
    most: np.ndarray

    @classmethod
    def of(cls, lengths, terms, counts, documents, times, total: int, words: int) -> Segment:
        mean = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths.astype(np.int64) * total // max(words, 1)
        times = times.astype(np.int64)
        factors = 1_000_000_000 * times // (1000 * times + 8 * mean[documents])
        bounds = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        most = np.maximum.reduceat(factors, bounds[:-1]) if len(terms) else np.empty(0, np.int64)
        return cls(len(lengths), documents, factors, bounds, dict(zip(terms.tolist(), range(len(terms)), strict=True)), most)


def best_documents(segment: Segment, query: list[tuple[int, int]], k: int, reached: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores that may be among the best ``k``, given that ``reached`` is the k-th best so far.

    ``query`` has each term with its weight, times how often the query holds it.
    """
    lists = []
    short = np.zeros(segment.size, np.int64)
    for term, weight in query:
        place = segment.places.get(term)
        if place is None or not weight:
            continue
        own = slice(segment.bounds[place], segment.bounds[place + 1])
        if own.stop - own.start < SHORT_LIST * segment.size:
            short[segment.documents[own]] += weight * segment.factors[own]
        else:
            lists.append((weight * int(segment.most[place]), segment.documents[own], segment.factors[own], weight))
    if len(summed := np.flatnonzero(short)):
        lists.append((int(short.max()), summed, short[summed], 1))
    lists.sort(key=lambda item: item[0])
    most = np.cumsum([0, *(item[0] for item in lists)])  # what the first few lists give together at most
    found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for low in range(0, segment.size, RUN):
        if most[-1] < reached:
            break
        high = min(low + RUN, segment.size)
        # Documents that only the lists before this one hold cannot get there.
        leading = max(int(np.searchsorted(most, reached, "left")) - 1, 0)
        run = np.zeros(high - low, np.int64)
        for _, documents, factors, weight in lists[leading:]:
            first, last = np.searchsorted(documents, (low, high))
            run[documents[first:last] - low] += weight * factors[first:last]
        candidates = np.flatnonzero(run)
        sums = run[candidates]
        for at in range(leading - 1, -1, -1):
            left = sums + most[at + 1] >= reached
            candidates, sums = candidates[left], sums[left]
            if not len(candidates):
                break
            _, documents, factors, weight = lists[at]
            places = np.minimum(np.searchsorted(documents, candidates + low), len(documents) - 1)
            held = documents[places] == candidates + low
            sums[held] += weight * factors[places[held]]
        left = sums >= max(reached, 1)
        found, scores = np.append(found, candidates[left] + low), np.append(scores, sums[left])
        if len(found) > k:
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
        if len(found) == k:
            reached = max(reached, int(scores.min()))
    return found, scores


def _search(queries, k: int, total: int, words: int, kind: pa.DataType):
    """The best ``k`` of a task's segments for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple]] = defaultdict(list)  # in order: best score first, then smallest key
        for batch in batches:
            for row in range(batch.num_rows):
                values = [batch.column(c)[row].values for c in ("ids", "lengths", "terms", "counts", "documents", "times")]
                segment = Segment.of(*[v.to_numpy() for v in values[1:]], total, words)
                for query, terms in queries.value.items():
                    own = best[query]
                    found, scores = best_documents(segment, terms, k, -own[-1][0] if len(own) == k else 0)
                    for document, score in zip(found.tolist(), scores.tolist(), strict=True):
                        key = values[0][document].as_py()
                        own.append((-score, key is None, key))
                    if len(found):
                        own.sort(key=lambda item: item[:2] if item[1] else item)
                        del own[k:]
        rows = [(query, key, -score) for query, own in best.items() for score, _, key in own]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), kind, pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["row", "id", "score"])

    return search


def _search_block(docs: DataFrame, terms: DataFrame, seed: int, k: int) -> DataFrame | None:
    """Best documents for the queries of one block; null if no document has any of their terms."""
    context = docs.sparkSession.sparkContext
    queries: dict[int, list] = defaultdict(list)
    for r in terms.toLocalIterator():  # TERMS_AT_ONCE at most
        queries[r["row"]].append((r["term"], r["times"]))
    wanted = np.unique(np.array([t for q in queries.values() for t, _ in q], np.int64).view(np.uint64))
    name = docs.schema["id"].dataType.simpleString()
    kind = pa.array([], docs.limit(0).select("id").toArrow().schema.field("id").type).type
    ints = ", ".join(f"{c} array<int>" for c in ("terms", "counts", "documents", "times"))
    index = keep(
        docs.mapInArrow(_segments(context.broadcast(wanted), seed, kind), f"ids array<{name}>, lengths array<long>, {ints}"),
        "postings",
    )
    holders = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts").alias("n"))
    frequency = {r["terms"]: r["n"] for r in holders.toLocalIterator()}  # a row per term
    if not frequency:
        return None
    of_segment = [F.size(F.filter("lengths", lambda n: n > 0)), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)]
    total, words = index.select(*[c.alias(n) for c, n in zip(of_segment, "nl", strict=True)]).agg(F.sum("n"), F.sum("l")).first()
    number = dict(zip(wanted.view(np.int64).tolist(), range(len(wanted)), strict=True))
    weights = {t: floor(1000 * log((2 * total + 2) / (2 * n + 1))) for t, n in frequency.items()}
    weighted = {
        query: [(n, times * weights[n]) for t, times in own if (n := number[t]) in weights] for query, own in queries.items()
    }
    return index.mapInArrow(_search(context.broadcast(weighted), k, total, words, kind), f"row long, id {name}, score long")


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The best ``k`` documents of each query: ``query_key``, ``rank``, ``key`` and ``score``."""
    seed = new_seed()
    spark = docs.sparkSession
    asked = keep(
        queries.select(F.col(query_key).alias("query"), F.col(query_text).alias("text")).withColumn("row", F.monotonically_increasing_id()),
        "queries",
    )
    terms = keep(asked.select("row", "text").mapInArrow(_terms(seed), "row long, term long, times long"), "query-terms")
    blocks = -(-terms.count() // TERMS_AT_ONCE)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    found = spark.createDataFrame([], f"row long, id {docs.schema[key].dataType.simpleString()}, score long")
    for block in range(blocks):
        own = _search_block(rows, terms.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block), seed, k)
        found = found if own is None else found.unionByName(own)
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked.select("row", "query"), "row").select(
        F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten ``documents`` that match each ``benchmark`` item best."""
    return search_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
