"""Score text quality by how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are built, one from labelled good text and one
from bad.  Every text is compressed with both, block by block and whole; the
difference of the two sizes, as a share of the compressed and of the plain
size, and the share that is left of the text become a probability by logistic
regression on other labelled rows.

The fit reads a bounded sample of the labelled documents, ``SAMPLE_ROWS`` of
each label.  From half of them the dictionaries take up to ``TEXT_BLOCKS`` blocks
each, spread evenly over the text, so that no text crowds out others however long
it is; the other half is compressed whole.  Scoring reads every row whole.

Defined cases: null and empty texts get the score that the fit gives to no
difference at all; without labelled documents of both kinds every score is the
share of good labels, 0.5 if there are none, and the filter keeps all documents;
a row whose label is null is not learned from, and neither are ids that have both
labels; of several texts with one id the fit reads one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphpeel.llm.words import texts_of
from graphpeel.sources.tables import load_table

#: Labelled documents of each kind that the fit reads, picked by a hash of their id.
SAMPLE_ROWS = 3000
DICTIONARY_BYTES = 112_640
#: Blocks are compressed apart, so that a long text cannot be its own dictionary.
BLOCK_BYTES = 512
#: Most blocks of one text that a dictionary learns from: 6 MB of each kind in all.
TEXT_BLOCKS = 8
LEVEL = 3
#: Score from which a text counts as good.
GOOD = 0.7


def _spread_blocks(text: bytes) -> list[bytes]:
    """All blocks of a short text, ``TEXT_BLOCKS`` evenly spread ones of a long text."""
    starts = range(0, len(text), BLOCK_BYTES)
    if len(starts) > TEXT_BLOCKS:
        starts = [i * (len(text) - BLOCK_BYTES) // (TEXT_BLOCKS - 1) for i in range(TEXT_BLOCKS)]
    return [text[at : at + BLOCK_BYTES] for at in starts]


def _dictionary(blocks: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"".join(blocks)[:DICTIONARY_BYTES] or b"\n" * 8


class _Sizes:
    """Compressed sizes of texts under both dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False
                )
            )

    def features(self, text: bytes) -> tuple[float, float, float]:
        if not text:
            return 0.0, 0.0, 1.0
        blocks = [text[at : at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
        good, bad = (sum(map(len, map(c.compress, blocks))) for c in self.compressors)
        return (bad - good) / max(good, bad), (bad - good) / len(text), good / len(text)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the coefficients of the logistic score."""

    good: bytes
    bad: bytes
    mean: tuple
    scale: tuple
    weights: tuple

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        if not self.good:
            return np.array([self.weights[0] for _ in texts], float)
        sizes = _Sizes(self.good, self.bad)
        x = np.array([sizes.features(t) for t in texts]).reshape(-1, 3)
        z = ((x - self.mean) / self.scale) @ np.array(self.weights[1:]) + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = penalty * len(x) * np.diag([0.0] + [1.0] * (len(w) - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Fit on the labelled rows among ``docs``; half of the sample makes the dictionaries."""
    spark = docs.sparkSession
    kinds = (
        labels.where(F.col(label).isin(0, 1))
        .groupBy(F.col(key).alias("__key"))
        .agg(F.min(label).alias("__label"), F.max(label).alias("__other"))
        .where("__label = __other")
        .join(docs.select(F.col(key).alias("__key")), "__key", "left_semi")
    )
    counts = {int(r["__label"]): r["count"] for r in kinds.groupBy("__label").count().collect()}
    if len(counts) < 2:
        share = float(counts.get(1, 0) > 0) if counts else 0.5
        return QualityModel(b"", b"", (), (), (share,))
    learned, held = [], []
    for kind in (0, 1):
        some = kinds.where(F.col("__label") == kind).orderBy(F.xxhash64("__key"), "__key").limit(sample_rows)
        rows = [(r["__key"], kind) for r in some.select("__key").collect()]
        learned += rows[::2]
        held += rows[1::2] or rows

    def read(sample: list[tuple], value: Column) -> list:
        """Label and ``value`` of each document of the sample, in a fixed order."""
        chosen = spark.createDataFrame(sample, f"__key {kinds.schema['__key'].dataType.simpleString()}, __label int")
        found = docs.join(F.broadcast(chosen), F.col(key) == F.col("__key")).select("__key", "__label", value.alias("value"))
        return found.groupBy("__key", "__label").agg(F.min("value").alias("value")).orderBy("__label", "__key").collect()

    @F.pandas_udf("array<binary>")
    def blocks(texts: pd.Series) -> pd.Series:
        return pd.Series([_spread_blocks((t or "").encode("utf-8", "replace")) for t in texts])

    parts = read(learned, blocks(F.col(text)))
    good, bad = (_dictionary([bytes(b) for r in parts if r["__label"] == kind for b in r["value"]]) for kind in (1, 0))
    shared = spark.sparkContext.broadcast((good, bad))

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = _Sizes(*shared.value)
        for texts in batches:
            yield pd.Series([list(sizes.features((t or "").encode("utf-8", "replace"))) for t in texts])

    measured = read(held, features(F.col(text)))
    x, y = np.array([r["value"] for r in measured]), np.array([float(r["__label"]) for r in measured])
    mean, scale = x.mean(0), x.std(0) + 1e-9
    w = _logistic((x - mean) / scale, y)
    # The sample holds both kinds about equally; the corpus does not.
    w[0] += np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return QualityModel(good, bad, tuple(mean), tuple(scale), tuple(w))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries: under 1 MB

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            # Few texts are Python objects at a time.
            yield pa.array(shared.value.scores((t or "").encode("utf-8", "replace") for t in texts_of(batch)), pa.float64())

    return docs.withColumn(column, score(F.col(text)))


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", least: float = GOOD) -> DataFrame:
    """The documents whose score is at least ``least``, with all their columns; all if the model learned nothing."""
    if not model.good:
        return docs
    return score_quality(docs, model, text, "__score").where(F.col("__score") >= least).drop("__score")


def is_held_out(key: Column) -> Column:
    """Rows kept from the fit: the CRC-32 of the key as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learned from the ``labels`` that are not held out."""
    docs = load_table(spark, folder, "documents")
    labels = load_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
