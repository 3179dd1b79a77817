"""Token counts that follow edits without encoding a text anew.

A document's words are cut into segments of ``WORDS`` words.  The token counts
of the segments are the leaves of a binary tree of sums, whose root counts the
document.  An edit touches few segments: only those are encoded again, with
the words that the edit joins to them at their ends, and only the sums above
them change.

For vocabularies that drop white space: there, a word's tokens depend on the
word alone, so segments that begin with a word can be counted apart.

Edits are arrays of ``(first, last, put)``: code points ``first`` to ``last`` of
the old text are replaced by ``put``.  They must not overlap.

Defined cases: null and empty texts have one empty segment and 0 tokens; an
edit beyond the end of a text adds to its end; rows that repeat key and text
are one document, with one row in the result for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphpeel.llm.repeats import RepeatFilter
from graphpeel.llm.tokens import WordEncoder, encode_texts
from graphpeel.llm.words import code_points, in_groups, texts_of

WORDS = 64
SPACE = " \t\n\x0b\x0c\r"
TREE = "segments array<int>, sums array<int>"


def sum_tree(leaves: np.ndarray) -> np.ndarray:
    """Sums in heap order: node i has the children 2i and 2i + 1, the root is 1."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros(2 * width, np.int32)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        width //= 2
        tree[width : 2 * width] = tree[2 * width : 4 * width : 2] + tree[2 * width + 1 : 4 * width : 2]
    return tree


def _trees(tokenizer_file: str):
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer_file)
        for batch in batches:
            segments, sums = [], []
            for words in in_groups(texts_of(batch.column("text")), seed=encoder.seed):
                before = np.concatenate([[0], np.cumsum(encoder.encode(words)[1])])
                for at, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                    cuts = np.arange(first + WORDS, last, WORDS)  # words that begin a segment, but for the first
                    end = (words.offsets[at + 1] if at + 1 < len(words.offsets) else len(words.data)) - 1
                    starts = code_points(words, at)[0][cuts - first]
                    length = int((np.frombuffer(words.data[words.offsets[at] : end], np.uint8) & 0xC0 != 0x80).sum())
                    segments.append(np.diff(np.concatenate([[0], starts, [length]])).astype(np.int32))
                    sums.append(sum_tree(np.diff(before[np.concatenate([[first], cuts, [last]])])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("content"), *[pa.array(c, pa.list_(pa.int32())) for c in (segments, sums)]],
                ["id", "content", "segments", "sums"],
            )

    return trees


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tree of every document: ``id``, ``content`` (hash of the text), ``segments`` (their lengths), ``sums``."""
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    return rows.mapInArrow(_trees(tokenizer_file), f"id {kind}, content long, {TREE}")


def edit_tree(
    encoder: WordEncoder, text: str, segments: list[int], sums: list[int], edits: list[dict]
) -> tuple[np.ndarray, np.ndarray, int]:
    """New lengths and sums after the edits, and how many code points were encoded."""
    lengths, tree = np.array(segments, np.int32), np.array(sums, np.int32)
    ends = np.cumsum(lengths)
    width = len(tree) // 2
    edits = sorted(edits, key=lambda e: (e["first"], e["last"]))
    encoded = at = 0
    while at < len(edits):
        low = min(int(np.searchsorted(ends, edits[at]["first"], "right")), len(ends) - 1)
        place = int(ends[low] - lengths[low])
        high, new = low, []
        while True:
            # All edits that begin in these segments; they may reach into later ones.
            while at < len(edits) and (edits[at]["first"] < ends[high] or high == len(ends) - 1):
                first, last = edits[at]["first"], edits[at]["last"]
                new += [text[place:first], edits[at]["put"] or ""]
                place = max(place, last)
                high = max(high, min(int(np.searchsorted(ends, last)), len(ends) - 1))
                at += 1
            rest = text[place : ends[high]]
            tail = rest or next((part for part in reversed(new) if part), SPACE)
            if high == len(ends) - 1 or tail[-1] in SPACE:
                break
            high += 1  # the last word goes on in the next segment
        whole = "".join([*new, rest])
        encoded += len(whole)
        lengths[low : high + 1] = 0
        lengths[low] = len(whole)
        for leaf in range(low, high + 1):
            node = width + leaf
            change = (len(next(encode_texts(encoder, [whole]))) if leaf == low else 0) - tree[node]
            while node:
                tree[node] += change
                node //= 2
    return lengths, tree, encoded


def _edited(tokenizer_file: str):
    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer_file)
        for batch in batches:
            rest = [batch.column(c).to_pylist() for c in ("segments", "sums", "edits")]
            found = [
                edit_tree(encoder, text or "", *row)
                for text, *row in zip(texts_of(batch.column("text")), *rest, strict=True)
            ]
            columns = list(zip(*found, strict=True)) or [()] * 3
            kinds = [pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("content"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["id", "content", "segments", "sums", "encoded"],
            )

    return edited


def recount_tokens(
    docs: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Trees after the edits, for all documents.

    ``edits`` has ``id``, ``content`` and ``edits``, one row per edited document;
    only their texts are read.  Returns ``id``, ``content``, ``tokens_before``,
    ``tokens``, ``encoded`` (code points that were encoded again), ``segments``
    and ``sums``.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    touched = RepeatFilter(edits, "content", edits.count(), times=1).mark(rows, "content", "touched").where("touched")

    def same(other: DataFrame):
        return other.withColumnsRenamed({"id": "i", "content": "c"}), F.col("id").eqNullSafe(F.col("i")) & (
            F.col("content") == F.col("c")
        )

    once = touched.dropDuplicates(["id", "content"]).select("id", "content", "text").join(*same(edits)).drop("i", "c")
    new = (
        once.join(*same(trees.dropDuplicates(["id", "content"])))
        .select("id", "content", "text", "segments", "sums", "edits")
        .mapInArrow(_edited(tokenizer_file), f"id {kind}, content long, {TREE}, encoded long")
    )
    joined = trees.withColumnsRenamed({"segments": "old_segments", "sums": "old_sums"}).join(*same(new), "left")
    return joined.select(
        "id",
        "content",
        F.element_at("old_sums", 2).alias("tokens_before"),
        F.element_at(F.coalesce("sums", "old_sums"), 2).alias("tokens"),
        F.coalesce("encoded", F.lit(0)).alias("encoded"),
        F.coalesce("segments", "old_segments").alias("segments"),
        F.coalesce("sums", "old_sums").alias("sums"),
    )
