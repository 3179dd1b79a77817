"""Near duplicates: documents whose sets of word shingles overlap by a given share.

1. Every document gets a MinHash signature.  Documents with equal shingle
   sets are one class from here on.
2. An LSH forest finds what may be similar: the signatures are sorted in
   ``TREES`` different orders of their numbers, and a document's candidates are
   the documents next to it, which share the longest prefixes with it.  The
   depth adapts by itself: where few documents share a first number, all of
   them are neighbours; where many do, only those that also share the next
   ones.  Range partitioning splits an order anywhere, also within a long run
   of equal signatures.
3. Candidates with similar signatures form loose clusters.  Within a cluster,
   links are confirmed on the full shingle sets: one document in the middle is
   compared with all, and then only those that it did not link.  Clusters with
   more shingles than a task should hold are compared block by block.
4. Connected documents make a group, and its first document stays.

Defined cases: texts without words (null ones too) are linked with nothing;
a text with fewer words than a shingle is one shingle; of a group the row
with the smallest key stays, null keys last, and one of rows that repeat it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphpeel.llm.repeats import RepeatFilter
from graphpeel.llm.shingles import shingle_sets
from graphpeel.llm.tables import keep
from graphpeel.llm.words import in_groups, mix, new_seed, texts_of
from graphpeel.operators.components import connected_components
from graphpeel.sources.tables import load_table

NUMBERS = 64
TREES = 16
#: Neighbours on one side that a document is compared with in each order.
REACH = 8
#: Standard errors by which a signature may fall short of the wanted similarity.
MARGIN = 4.5
#: Shingles that one comparison holds in memory.
SHINGLES_AT_ONCE = 3_000_000

_A = (mix(np.arange(1, NUMBERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_B = mix(np.arange(1001, NUMBERS + 1001, dtype=np.uint64)).astype(np.uint32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """``NUMBERS`` minima of a set under different hash functions."""
    low = np.full(NUMBERS, 2**32 - 1, np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        low = np.minimum(low, (_A[:, None] * values[at : at + 4096] + _B[:, None]).min(1))
    return low


def _sign(docs: DataFrame, key: str, text: str, size: int, seed: int) -> DataFrame:
    """Per row: ``id``, ``content`` (hash of the text), ``n_shingles``, ``digest`` of the set, ``numbers``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, numbers = [], [], []
            for words in in_groups(texts_of(batch.column("text")), seed=seed):
                for own in shingle_sets(words, size):
                    counts.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    numbers.append(signature(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("content"),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(numbers, pa.binary()),
                ],
                ["id", "content", "n_shingles", "digest", "numbers"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
        .mapInArrow(rows, f"id {kind}, content long, n_shingles long, digest binary, numbers binary")
        .withColumn("row", F.monotonically_increasing_id())
    )


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature once per tree: its first number there, and a byte of each of the others in turn."""
    for batch in batches:
        nodes = batch.column(0).to_numpy()
        numbers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, NUMBERS)
        small = numbers.astype(np.uint8)
        for tree in range(TREES):
            first = tree * NUMBERS // TREES
            rest = np.ascontiguousarray(np.roll(small, -first, axis=1))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(nodes), tree, np.int32)),
                    pa.array(numbers[:, first].astype(np.int64)),
                    pa.array([r.tobytes() for r in rest], pa.binary()),
                    pa.array(nodes),
                ],
                ["tree", "lead", "rest", "node"],
            )


def _neighbours(least: int):
    """Pairs of similar signatures within ``REACH`` of each other in a sorted partition."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            lead = batch.column("tree").to_numpy().astype(np.int64) << 32 | batch.column("lead").to_numpy()
            node = batch.column("node").to_numpy()
            rest = np.frombuffer(b"".join(batch.column("rest").to_pylist()), np.uint8).reshape(-1, NUMBERS)
            old = 0
            if kept:  # the rows before this batch
                old = len(kept[0])
                lead, node, rest = (np.concatenate(both) for both in zip(kept, (lead, node, rest), strict=True))
            near = np.full(len(node), -1)
            best, most = near.copy(), np.full(len(node), least - 1)
            for step in range(1, min(REACH, len(node) - 1) + 1):
                at = np.flatnonzero(lead[step:] == lead[:-step]) + step
                at = at[at >= old]
                alike = (rest[at] == rest[at - step]).sum(1)
                close = at[alike >= least]
                near[close] = np.where(near[close] < 0, close - step, near[close])
                better = alike > most[at]
                best[at[better]], most[at[better]] = at[better] - step, alike[better]
            kept = lead[-REACH:], node[-REACH:], rest[-REACH:]
            a = np.concatenate([np.flatnonzero(near >= 0), np.flatnonzero((best >= 0) & (best != near))])
            b = np.where(np.arange(len(a)) < (near >= 0).sum(), near[a], best[a])
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["src", "dst"])

    return pairs


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set, under links with 100 * intersection >= percent * union.

    Exact: only pairs whose two sets are known to be connected are skipped.
    """
    sizes = np.array([len(s) for s in sets])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    common = np.bincount(places)
    component = np.arange(len(sets))
    marked = np.zeros(len(common), bool)

    def link(at: int) -> None:
        own = places[starts[at] : starts[at] + sizes[at]]
        marked[own] = True
        both = np.add.reduceat(marked[places], starts, dtype=np.int64)
        marked[own] = False
        linked = np.unique(component[100 * both >= percent * (sizes + sizes[at] - both)])
        component[np.isin(component, linked)] = component[at]

    # The set in the middle shares most with the others.
    middle = int((np.add.reduceat(common[places], starts) / sizes).argmax())
    link(middle)
    for at in np.argsort(-sizes, kind="stable").tolist():
        if component[at] != component[middle]:
            link(at)
    return component


def _confirm(size: int, percent: int, seed: int):
    """Links within each cluster of a partition sorted by cluster and block."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, sets = None, [], []

        def found() -> pa.RecordBatch:
            own = np.array(nodes, np.int64)
            component = link_sets(sets, percent) if len(sets) > 1 else np.zeros(len(own), np.int64)
            _, first, which = np.unique(component, return_index=True, return_inverse=True)
            return pa.RecordBatch.from_arrays([pa.array(own), pa.array(own[first][which])], ["src", "dst"])

        for batch in batches:
            keys = zip(*[batch.column(c).to_pylist() for c in ("cluster", "low", "high", "node")], strict=True)
            texts = (s for words in in_groups(texts_of(batch.column("text")), seed=seed) for s in shingle_sets(words, size))
            for (*group, node), own in zip(keys, texts, strict=True):
                if group != current:
                    if nodes:
                        yield found()
                    current, nodes, sets = group, [], []
                if not nodes or nodes[-1] != node:  # a repeated row is there twice
                    nodes.append(node)
                    sets.append(own)
        if nodes:
            yield found()

    return links


def group_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``."""
    seed = new_seed()
    rows = keep(_sign(docs, key, text, words, seed), "signatures")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "content")
    classes = keep(
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(order).alias("first"), F.first("numbers").alias("numbers"), F.first("n_shingles").alias("n"))
        .withColumn("node", F.col("first.row")),
        "classes",
    )
    least = int(NUMBERS * (percent / 100 - MARGIN * sqrt(percent / 100 * (1 - percent / 100) / NUMBERS)))
    sort = ["tree", "lead", "rest", "tie"]
    forest = (
        classes.select("node", "numbers")
        .mapInArrow(_orders, "tree int, lead long, rest binary, node long")
        .withColumn("tie", F.xxhash64("node", "tree"))
    )
    candidates = (
        forest.repartitionByRange(*sort).sortWithinPartitions(*sort).mapInArrow(_neighbours(least), "src long, dst long")
    )
    candidates = keep(candidates.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "pairs")
    ends = candidates.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    clusters = connected_components(ends, candidates)

    members = clusters.join(classes.select(F.col("node").alias("id"), "first", "n"), "id")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / (SHINGLES_AT_ONCE / 2)).alias("blocks"))
    # Up to two blocks' worth is compared at once; beyond, every two blocks meet.
    members = keep(
        members.join(blocks, "component").select(
            F.col("component").alias("cluster"),
            F.col("id").alias("node"),
            F.col("first.id").alias("id"),
            F.col("first.content").alias("content"),
            F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1).alias("blocks"),
        ),
        "members",
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    texts = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    wanted = RepeatFilter(members, "content", members.count(), times=1)
    confirmed = keep(
        wanted.mark(texts, "content", "wanted")
        .where("wanted")
        .withColumnsRenamed({"id": "i", "content": "c"})
        .join(members, F.col("i").eqNullSafe(F.col("id")) & (F.col("c") == F.col("content")))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "text")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high", "node")
        .mapInArrow(_confirm(words, percent, seed), "src long, dst long")
        .where("src <> dst")
        .distinct(),
        "links",
    )
    labels = connected_components(confirmed.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), confirmed)

    grouped = classes.join(labels.withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    firsts = grouped.groupBy("component").agg(F.min("first").alias("best"))
    # Written, so that a class with very many rows can be split in the join.
    homes = keep(grouped.join(firsts, "component").select(F.col("digest").alias("d"), "best"), "groups")
    linked = rows.where("n_shingles > 0").join(homes, F.col("digest") == F.col("d"))
    alone = rows.where("n_shingles = 0")
    columns = [F.col("id").alias(key), "row", "content", "n_shingles"]
    return linked.select(
        *columns, F.col("best.id").alias("component_id"), (F.col("row") == F.col("best.row")).alias("kept")
    ).unionByName(alone.select(*columns, F.col("id").alias("component_id"), F.lit(True).alias("kept")))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group, whole rows with all their columns."""
    groups = group_near_copies(docs, key, text, **options)
    dropped = groups.groupBy(F.col(key).alias("__key"), F.col("content").alias("__content")).agg(
        F.count_if("kept").alias("__kept")
    ).where("__kept = 0")
    return docs.join(
        dropped, F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(text) == F.col("__content")), "left_anti"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, similarity 0.85."""
    groups = group_near_copies(load_table(spark, folder, "documents"), words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
