"""Prepare a document collection for training: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, folder)``, works on all documents that the
stage before it kept, and returns the documents that go on, with their
columns; the last one returns where each piece of text lies in the packed
training sequences.  :func:`run` writes each stage's result as a table under
the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphpeel.llm import exact_dedup, mixing, near_dedup, packing, quality
from graphpeel.llm.tables import keep
from graphpeel.sources.tables import load_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier, fitted on ``labels``, takes for good."""
    return quality.keep_good(docs, quality.fit_quality(docs, load_table(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.8 or more."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their sources' target weights ask for, better ones first."""
    model = quality.fit_quality(docs, load_table(spark, folder, "labels"))
    return mixing.take_mix(quality.score_quality(docs, model, column="__quality"), weight="__quality").drop("__quality")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents, with their places in sequences of 4,096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
