"""Pack documents into as few training sequences of fixed length as possible.

A document is its token ids and an end token; only longer ones are cut.
What fits where depends on lengths alone, and there are at most as many
lengths as a sequence has tokens.  So the plan is made on the table of
lengths and counts (:func:`plan_sequences`), and Spark then gives every piece
its place in it.

The plan goes from long to short.  For the gap that a length leaves it looks
for one, two or three lengths that fill it exactly, as often as all of them
are there; where none do, the longest that fits goes in, and the rest is a
new gap.  Every such step uses up a length, so plans are short.

Defined cases: null and empty texts are the end token alone; rows that
repeat are packed each.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphpeel.llm.tables import keep
from graphpeel.llm.tokens import WordEncoder, encode_texts
from graphpeel.llm.words import texts_of
from graphpeel.sources.tables import load_table

SEQUENCE_LENGTH = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: Pieces of one length that one task puts in order.
PIECES_AT_ONCE = 200_000


def default_tokenizer() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def cut_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Token pieces of at most ``length``: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32`` (and ``ids``)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer_file)
        for batch in batches:
            keys, rows = [], []
            for at, ids in enumerate(encode_texts(encoder, texts_of(batch.column(1)))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    own = ids[start : start + length]
                    keys.append(at)
                    rows.append((piece, start, len(own), zlib.crc32(own.tobytes()), own if with_ids else None))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            arrays = [
                batch.column(0).take(pa.array(keys, pa.int64())),
                pa.array(columns[0], pa.int32()),
                *[pa.array(c, pa.int64()) for c in columns[1:4]],
            ]
            if with_ids:
                arrays.append(pa.array(columns[4], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names)

    names = [key, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(key, text).mapInArrow(pieces, schema)


class _Lengths:
    """How many pieces of each length are left, with an index of the sums of two lengths."""

    def __init__(self, counts: dict[int, int], length: int):
        self.left = np.zeros(length + 1, np.int64)
        for size, n in counts.items():
            self.left[size] = n
        self.indexed = -1
        self.sums = np.zeros(length + 1, bool)

    def _pair_sums(self) -> np.ndarray:
        """Which sums two lengths have; made anew whenever a length has run out."""
        there = self.left > 0
        if there.sum() != self.indexed:
            self.indexed = there.sum()
            spectrum = np.fft.rfft(there.astype(float), 2 * len(there))
            self.sums = np.fft.irfft(spectrum * spectrum)[: len(there)] > 0.5
        return self.sums

    def _pair(self, gap: int) -> tuple[int, ...]:
        """Two lengths that add up to ``gap``, the first as long as possible."""
        if self._pair_sums()[gap]:
            longer = np.arange((gap + 1) // 2, gap)
            hits = np.flatnonzero((self.left[longer] > 0) & (self.left[gap - longer] > (longer * 2 == gap)))
            if len(hits):
                return int(longer[hits[-1]]), gap - int(longer[hits[-1]])
        return ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths that fill ``gap``; none if there are none."""
        if self.left[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        first = np.flatnonzero((self.left[1:gap] > 0) & self._pair_sums()[gap - 1 : 0 : -1]) + 1
        for size in first[::-1].tolist():
            two = gap - size
            rest = np.arange(1, two)
            need = 1 + (rest == size).astype(int) + (rest * 2 == two)
            hits = np.flatnonzero((self.left[rest] >= need) & (self.left[two - rest] >= 1 + (two - rest == size)))
            hits = hits[(rest[hits] != size) | (two - rest[hits] != size) | (self.left[size] >= 3)]
            if len(hits):
                return size, int(rest[hits[-1]]), two - int(rest[hits[-1]])
        return ()

    def longest(self, gap: int) -> tuple[int, ...]:
        """The longest length that fits into ``gap``."""
        fits = np.flatnonzero(self.left[: gap + 1])
        return (int(fits[-1]),) if len(fits) else ()


def plan_sequences(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple[int, list[int]]]:
    """``(how many sequences, lengths in each)`` that hold ``counts[n]`` pieces of each length n."""
    lengths = _Lengths(counts, length)
    plan = []
    while longest := lengths.longest(length):
        taken = list(longest)
        lengths.left[longest[0]] -= 1
        gap = length - longest[0]
        while gap and (more := lengths.exact(gap) or lengths.longest(gap)):
            for size in more:
                lengths.left[size] -= 1
                gap -= size
            taken += more
        # The same sequence again, as often as all of its lengths are left.
        sizes, each = np.unique(taken, return_counts=True)
        again = int((lengths.left[sizes] // each).min())
        lengths.left[sizes] -= again * each
        plan.append((1 + again, taken))
    return plan


def _plan_table(spark: SparkSession, plan: list[tuple[int, list[int]]]) -> DataFrame:
    """The plan by length: ranks ``first`` to ``last`` go to sequences from ``sequence`` on, ``each`` in one."""
    rows = []
    used: dict[int, int] = {}
    sequence = 0
    for times, taken in plan:
        offset = 0
        sizes, each = np.unique(taken, return_counts=True)
        for size, n in zip(sizes.tolist(), each.tolist(), strict=True):
            first = used.get(size, 0)
            used[size] = first + n * times
            rows.append((size, first, used[size], sequence, n, offset))
            offset += n * size
        sequence += times
    return spark.createDataFrame(
        rows, "size long, first long, last long, sequence long, each long, base long"
    )


def place_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; read twice, so it should be a written table."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # `length` rows at most
    plan = _plan_table(spark, plan_sequences(counts, length))

    # Ranks within a length, made in salted parts so that no task orders them all.
    salts = max(1, -(-max(counts.values(), default=1) // PIECES_AT_ONCE))
    plain = [f for f in pieces.columns if f != "ids"]
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(*plain), F.lit(salts)))
    running = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        salted.groupBy(F.col("length").alias("size"), F.col("salt").alias("part"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("size", "part", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("before"))
    )
    in_part = Window.partitionBy("length", "salt").orderBy(*plain)
    ranked = salted.withColumn("rank", F.row_number().over(in_part) - 1)
    if salts > 1:
        ranked = ranked.join(before, (F.col("length") == F.col("size")) & (F.col("salt") == F.col("part"))).withColumn(
            "rank", F.col("rank") + F.col("before")
        ).drop("size", "part")
    # At most one row per length and step of the plan: bounded by `length`.
    place = F.col("rank") - F.col("first")
    return ranked.join(
        F.broadcast(plan),
        (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")),
    ).select(
        *pieces.columns,
        (F.col("sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("base") + place % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = SEQUENCE_LENGTH,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``with_ids`` adds the token ids, so that the sequences can be written out.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    return place_pieces(keep(cut_pieces(docs, tokenizer_file, length, key, text, with_ids), "pieces"), length)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents``, packed into sequences of 4,096 tokens."""
    return pack_documents(load_table(spark, folder, "documents"))
