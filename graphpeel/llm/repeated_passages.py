"""Remove passages that already stand in an earlier document, exact to the byte.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a
document with a smaller key.

Every such string is found through its anchor, the smallest hash among the
``ANCHOR``-byte strings inside it.  Equal strings have equal anchors, so

1. anchors that stand in one document only are ruled out: hashes are counted
   by bucket, and the repeated ones set the bits of a filter of bounded size;
2. the strings of the other anchors go to the bucket of their anchor, each run
   of overlapping strings as one window of text;
3. a bucket puts its windows into shards and builds a suffix array of each.
   Common prefixes of ``LENGTH`` or more between neighbours tell equal strings,
   and with them the smallest key of each.  Strings of several shards meet by
   binary search in the sorted strings of the others;
4. every document looks up its windows, and cuts what an earlier one holds.

Defined cases: a null text is empty; null keys are larger than all others;
documents with the same key do not cut each other; a document shorter than
``LENGTH`` bytes stays whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphpeel.llm.repeats import RepeatFilter
from graphpeel.llm.suffix_arrays import common_prefixes, leading_words, suffix_array
from graphpeel.llm.tables import keep
from graphpeel.llm.words import mix, power_tables, texts_of
from graphpeel.sources.tables import load_table

LENGTH = 50
#: Long enough that unrelated texts hardly share one.
ANCHOR = 26
#: Bytes of text that are hashed together, and that one suffix array holds.
TEXT_AT_ONCE, SHARD = 1_000_000, 1_000_000
#: Bytes of text per bucket, before anything is ruled out.
BUCKET = 4_000_000
#: 64 MB, the most that is broadcast; when it is full, more windows travel.
MAX_FILTER_BITS = 2**29
NO_KEY = 2**63 - 1


@dataclass
class Runs:
    """Runs of overlapping strings with one anchor, in ``data``; ``last`` is the start of the last string."""

    data: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    running: np.ndarray


def _runs(texts: list[bytes]) -> Runs:
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    powers, inverses = power_tables(len(data) + 1)
    running = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])])
    n = len(data) - ANCHOR + 1
    if n <= LENGTH - ANCHOR:
        none = np.empty(0, np.int64)
        return Runs(data, none, offsets, none, none, none.astype(np.uint64), running)
    low = mix((running[ANCHOR:] - running[:-ANCHOR]) * inverses[:n])
    width = 1
    while width < LENGTH - ANCHOR + 1:  # minimum over all anchors within a string
        step = min(width, LENGTH - ANCHOR + 1 - width)
        low = np.minimum(low[: len(low) - step], low[step:])
        width += step
    text = np.repeat(np.arange(len(texts)), np.maximum(sizes - LENGTH + 1, 0))
    starts = np.arange(len(text)) + (offsets[:-1] - np.cumsum(np.maximum(sizes - LENGTH + 1, 0)))[text] + np.maximum(
        sizes - LENGTH + 1, 0
    )[text]
    low = mix(low[starts])  # minima are small; buckets want even hashes
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    ends = np.append(at[1:], len(low))[: len(at)] - 1
    return Runs(data, text[at], offsets, starts[at], starts[ends], low[at], running)


def _grouped(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a column in groups of bounded size, with the place of the first."""
    group, size, first = [], 0, 0
    for at, text in enumerate(texts_of(column)):
        own = (text or "").encode("utf-8", "replace")
        if group and size + len(own) > TEXT_AT_ONCE:
            yield first, group
            group, size, first = [], 0, at
        group.append(own)
        size += len(own)
    if group:
        yield first, group


def _split(order: np.ndarray, buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(buckets[part[0]]), part


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _anchor_keys(bucket_bits: int):
    """Per bucket, 32 bits of each document's anchors."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _grouped(batch.column(0)):
                runs = _runs(texts)
                order = np.argsort(runs.anchors, kind="stable")
                anchors, text = runs.anchors[order], runs.texts[order]
                other = np.ones(len(order), bool)  # once per document
                other[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                anchors = anchors[other]
                buckets = (anchors >> np.uint64(64 - bucket_bits)).astype(np.int64)
                small = (anchors >> np.uint64(32 - bucket_bits)).astype("<u4")
                rows = [(b, small[part].tobytes()) for b, part in _split(np.arange(len(buckets)), buckets)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                    ["bucket", "keys"],
                )

    return keys


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows of each bucket of a partition sorted by bucket."""
    current, rows = None, []
    for batch in batches:
        for row in (row for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
            if row["bucket"] != current and rows:
                yield current, rows
                rows = []
            current = row["bucket"]
            rows.append(row)
    if rows:
        yield current, rows


def _repeated_bits(slot_bits: int):
    """The part of the filter that each bucket owns."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _by_bucket(batches):
            keys = np.sort(np.frombuffer(b"".join(r["keys"] for r in rows), "<u4"))
            repeated = keys[1:][keys[1:] == keys[:-1]]
            own = np.zeros(2**slot_bits, bool)
            own[repeated >> np.uint32(32 - slot_bits)] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([np.packbits(own, bitorder="little").tobytes()], pa.binary())],
                ["bucket", "bits"],
            )

    return bits


def _distinct(hashes: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of windows by hash, and where another window begins in it.

    64 bits are too few to tell the windows of a large corpus apart; with those of the anchor
    they are enough.  Where two share a hash, one may begin more than once, which changes no result.
    """
    order = np.argsort(hashes)
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (anchors[order[1:]] != anchors[order[:-1]])
    return order, np.flatnonzero(new)


def _suspects(runs: Runs, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs whose anchor may be repeated, and hashes of their windows."""
    slots = runs.anchors >> np.uint64(64 - int(log2(8 * len(bits))))
    which = np.flatnonzero(bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
    first, end = runs.first[which], runs.last[which] + LENGTH
    inverses = power_tables(len(runs.data) + 1)[1]
    return which, mix((runs.running[end] - runs.running[first]) * inverses[first] + (end - first).astype(np.uint64))


def _windows(shared, bucket_bits: int):
    """Text of the suspect runs by bucket, each distinct window once with its smallest and largest key."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, texts in _grouped(batch.column(1)):
                runs = _runs(texts)
                which, hashes = _suspects(runs, shared.value)
                if not len(which):
                    continue
                owner = ids[at + runs.texts[which]]
                order, new = _distinct(hashes, runs.anchors[which])
                low, high = np.minimum.reduceat(owner[order], new), np.maximum.reduceat(owner[order], new)
                one, hashes = which[order[new]], hashes[order[new]]
                buckets = (runs.anchors[one] >> np.uint64(64 - bucket_bits)).astype(np.int64)
                lengths = runs.last[one] + LENGTH - runs.first[one]
                pack = zstandard.ZstdCompressor().compress
                rows = [
                    (
                        bucket,
                        pack(
                            np.stack(
                                [hashes[p].view(np.int64), runs.anchors[one[p]].view(np.int64), low[p], high[p], lengths[p]]
                            ).astype("<i8").tobytes()
                        ),
                        pack(runs.data[_gather(runs.first[one[p]], lengths[p])].tobytes()),
                    )
                    for bucket, p in _split(np.argsort(buckets, kind="stable"), buckets)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[0] for r in rows], pa.int32()),
                        pa.array([r[1] for r in rows], pa.binary()),
                        pa.array([r[2] for r in rows], pa.binary()),
                    ],
                    ["bucket", "about", "text"],
                )

    return windows


def _earliest_in_shard(data: np.ndarray, starts: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings at ``starts``: their order, the group of each in that order, and each group's smallest key."""
    words = leading_words(data)
    order = suffix_array(data, words)
    groups = np.cumsum(common_prefixes(data, words, order) < LENGTH)
    place = np.full(len(data), -1)
    place[starts] = np.arange(len(starts))
    chosen = place[order] >= 0
    at = place[order][chosen]
    _, group = np.unique(groups[chosen], return_inverse=True)
    heads = np.flatnonzero(np.append(True, np.diff(group) != 0))
    return at, group, np.minimum.reduceat(low[at], heads)


def earliest(data: np.ndarray, lengths: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each string in the windows laid end to end in ``data``: the smallest key that has it."""
    ends = np.cumsum(lengths)
    count = lengths - LENGTH + 1
    found = np.empty(count.sum(), np.int64)
    shards = []
    first = 0
    before = np.concatenate([[0], np.cumsum(count)])
    while first < len(lengths):
        start = ends[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(ends, start + SHARD, "right")))
        part = slice(first, last)
        own = data[start : ends[last - 1]]
        starts = _gather((ends - lengths)[part] - start, count[part])
        at, group, smallest = _earliest_in_shard(own, starts, np.repeat(low[part], count[part]))
        heads = starts[at[np.flatnonzero(np.append(True, np.diff(group) != 0))]]
        shards.append([before[first] + at, group, smallest, own, heads])
        first = last
    if len(shards) > 1:
        for shard in shards:  # one string of each group, in order
            shard[4] = np.lib.stride_tricks.sliding_window_view(shard[3], LENGTH)[shard[4]].copy().view(f"S{LENGTH}")[:, 0]
        merged = [s[2].copy() for s in shards]
        for a, one in enumerate(shards):
            for b, other in enumerate(shards):
                if a != b:
                    spot = np.minimum(np.searchsorted(other[4], one[4]), len(other[4]) - 1)
                    same = other[4][spot] == one[4]
                    merged[a][same] = np.minimum(merged[a][same], other[2][spot[same]])
        for shard, smallest in zip(shards, merged, strict=True):
            shard[2] = smallest
    for at, group, smallest, *_ in shards:
        found[at] = smallest[group]
    return found


def _earlier_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``window``, and runs ``first`` to ``last`` of its strings that stand in document ``earlier``."""
    unpack = zstandard.ZstdDecompressor().decompress
    for _, rows in _by_bucket(batches):
        about = np.concatenate([np.frombuffer(unpack(r["about"]), "<i8").reshape(5, -1) for r in rows], axis=1)
        data = np.frombuffer(b"".join(unpack(r["text"]) for r in rows), np.uint8)
        del rows
        hashes, anchors, low, high, lengths = about
        order, new = _distinct(hashes, anchors)
        low, high = np.minimum.reduceat(low[order], new), np.maximum.reduceat(high[order], new)
        one = order[new]
        data = data[_gather((np.cumsum(lengths) - lengths)[one], lengths[one])]
        smallest = earliest(data, lengths[one], low)
        count = lengths[one] - LENGTH + 1
        window = np.repeat(np.arange(len(one)), count)
        cut = np.ones(len(window), bool)
        cut[1:] = (window[1:] != window[:-1]) | (smallest[1:] != smallest[:-1])
        at = np.flatnonzero(cut)
        last = np.append(at[1:], len(window)) - 1
        useful = smallest[at] < high[window[at]]
        at, last = at[useful], last[useful]
        base = (np.cumsum(count) - count)[window[at]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (hashes[one][window[at]], anchors[one][window[at]], at - base, last - base, smallest[at])],
            ["window", "anchor", "first", "last", "earlier"],
        )


def _places(shared):
    """Where the suspect windows stand: ``id``, ``content``, ``start``, ``window``, ``anchor``."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in _grouped(batch.column(1)):
                runs = _runs(texts)
                which, hashes = _suspects(runs, shared.value)
                text = runs.texts[which]
                rows = pa.array(at + text)
                start = runs.first[which] - runs.offsets[text]
                marks = [pa.array(marks.view(np.int64)) for marks in (hashes, runs.anchors[which])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(2).take(rows), pa.array(start), *marks],
                    ["id", "content", "start", "window", "anchor"],
                )

    return places


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the spans of each text: what is left, and how much went."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data = (text or "").encode("utf-8", "replace")
            merged: list[list[int]] = []
            for span in sorted((s["first"], s["last"]) for s in spans or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(e for span in merged for e in span), len(data)]
            left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((len(data), len(data) - len(left), len(merged), left))
        columns = list(zip(*out, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _with_content(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))


def _earlier_strings(rows: DataFrame) -> DataFrame:
    """Bytes ``first`` to ``last`` of each document that also stand in ``earlier``, a document with a
    smaller key: ``(id, content, first, last, earlier)``.  Overlapping ones may have the same source."""
    spark = rows.sparkSession
    ranked = rows.select(F.coalesce(F.col("id").cast("long"), F.lit(NO_KEY)).alias("id"), "text", "content")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(24, max(2, ceil(log2(max(total, 1) / BUCKET + 1))))
    filter_bits = min(int(log2(MAX_FILTER_BITS)), max(bucket_bits + 3, 16, ceil(log2(total / 4 + 1))))
    filter_bits = min(filter_bits, bucket_bits + 32)

    def in_buckets(df: DataFrame) -> DataFrame:
        return df.repartition(2**bucket_bits if bucket_bits < 10 else 2**10, "bucket").sortWithinPartitions("bucket")

    anchors = ranked.select("text").mapInArrow(_anchor_keys(bucket_bits), "bucket int, keys binary")
    parts = in_buckets(anchors).mapInArrow(_repeated_bits(filter_bits - bucket_bits), "bucket int, bits binary")
    bits = np.zeros((2**bucket_bits, 2 ** (filter_bits - bucket_bits) // 8), np.uint8)
    for part in keep(parts, "repeated-anchors").toLocalIterator():  # MAX_FILTER_BITS in all
        bits[part["bucket"]] = np.frombuffer(part["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(bits.reshape(-1))

    windows = ranked.mapInArrow(_windows(shared, bucket_bits), "bucket int, about binary, text binary")
    runs = keep(
        in_buckets(windows).mapInArrow(_earlier_runs, "window long, anchor long, first long, last long, earlier long"),
        "earlier-runs",
    )
    return (
        ranked.mapInArrow(_places(shared), "id long, content long, start long, window long, anchor long")
        .join(runs, ["window", "anchor"])
        .where("earlier < id")
        .select(
            "id", "content", (F.col("start") + F.col("first")).alias("first"),
            (F.col("start") + F.col("last") + LENGTH).alias("last"), "earlier",
        )
    )


def find_passage_sources(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which earlier document holds each passage that :func:`remove_repeated_passages` cuts.

    One row per passage and source: ``key``, its place ``first_byte`` and ``n_bytes``, and
    ``source``, the smallest key that has every string of ``LENGTH`` bytes in it.  Together the
    rows of a document cover just the bytes that it loses.  Neighbouring passages of different
    sources overlap where strings of ``LENGTH`` bytes from both cover the same bytes.
    The source may have lost part of the passage to a document before it; its own rows tell.
    Null keys stay null; rows that are equal in key and text are named once.
    """
    own = Window.partitionBy("id", "content", "earlier").orderBy("first", "last")
    furthest = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    strings = _earlier_strings(_with_content(docs, key, text)).withColumn("new", F.coalesce(F.col("first") > furthest, F.lit(True)))
    passages = (
        strings.withColumn("passage", F.sum(F.col("new").cast("long")).over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "content", "earlier", "passage")
        .agg(F.min("first").alias("first_byte"), F.max("last").alias("end"))
    )
    kind = docs.schema[key].dataType
    return passages.select(
        F.when(F.col("id") != NO_KEY, F.col("id")).cast(kind).alias(key),
        "first_byte",
        (F.col("end") - F.col("first_byte")).alias("n_bytes"),
        F.col("earlier").cast(kind).alias("source"),
    )


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes that are ``kept``."""
    rows = _with_content(docs, key, text)
    spans = keep(
        _earlier_strings(rows).groupBy("id", "content")
        .agg(F.collect_set(F.struct("first", "last")).alias("spans")),  # spans of one document
        "repeated-spans",
    )
    touched = RepeatFilter(spans, "content", spans.count(), times=1).mark(rows, "content", "touched")
    found = touched.where("touched").join(
        spans.withColumnsRenamed({"id": "i", "content": "c"}),
        (F.coalesce(F.col("id").cast("long"), F.lit(NO_KEY)) == F.col("i")) & (F.col("content") == F.col("c")),
        "left",
    )
    kind = docs.schema[key].dataType.simpleString()
    cut = found.select("id", "text", "spans").mapInArrow(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    data = F.coalesce("text", F.lit("")).cast("binary")
    none = F.lit(0).cast("long")
    whole = touched.where("NOT touched").select(
        "id", F.octet_length(data).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), data.alias("kept")
    )
    return whole.unionByName(cut).withColumnRenamed("id", key)


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all ``documents`` when each passage stays in its first document only."""
    left = remove_repeated_passages(load_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def passage_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per passage that :func:`unrepeated_passages` removes from ``documents``, the earlier document that holds it."""
    return find_passage_sources(load_table(spark, folder, "documents"))
