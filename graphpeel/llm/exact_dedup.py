"""Exact duplicates: documents whose texts are equal but for white space.

A two-pass Bloom filter (:mod:`graphpeel.llm.repeats`) finds the rows whose
digest may be repeated.  Only those are shuffled and grouped, and only their
digests and ids; every other row passes straight through.  All steps are
DataFrame functions.

Defined cases: a null text counts as empty; all empty texts are equal.  Of
rows with equal texts the one with the smallest key stays, a null key being
larger than any other; of rows that repeat both, one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphpeel.llm.repeats import RepeatFilter
from graphpeel.llm.tables import SPACE, keep
from graphpeel.sources.tables import load_table


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text with each run of white space as one space."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")
    return F.unhex(F.sha2(plain, 256))


def group_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its digest, the document that stays for it, and its group's size.

    Columns: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (hex).
    """
    rows = keep(
        docs.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("digest")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "digests",
    )
    marked = RepeatFilter(rows, "digest", rows.count()).mark(rows, "digest", "suspect")
    suspects = marked.where("suspect")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    # Written, so that both sides of the join are plain shuffles and a digest
    # with very many rows can be split over tasks.
    groups = keep(suspects.groupBy("digest").agg(first, F.count(F.lit(1)).alias("n")), "groups")
    repeated = suspects.join(groups, "digest").select(
        "id",
        F.col("first.id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "digest",
    )
    single = marked.where("NOT suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    return single.unionByName(repeated).select(
        F.col("id").alias(key), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, whole rows with all their columns.

    Texts that occur once never leave their partition.
    """
    content = F.xxhash64(text)
    digests = keep(
        docs.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("digest"), content.alias("content")), "digests"
    )
    marked = RepeatFilter(digests, "digest", digests.count()).mark(digests, "digest", "suspect")
    suspects = marked.where("suspect").select("id", "digest", "content")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "content")).alias("first")
    groups = keep(suspects.groupBy("digest").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1"), "groups")
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("content") == F.col("first.content"))
    repeated = keep(suspects.join(groups, "digest").select("id", "content", stays.alias("stays")), "repeated")
    # From here on a row is known by its key and a hash of its text, which cost
    # less than its digest.  Those that stay are here too: they may be repeated.
    rows = RepeatFilter(repeated, "content", repeated.count(), times=1).mark(
        docs.withColumn("__content", content), "__content", "__suspect"
    )
    gone = repeated.where("NOT stays").select(F.col("id").alias("__id"), F.col("content").alias("__c"))
    staying = (
        rows.where("__suspect")
        .join(gone, F.col(key).eqNullSafe(F.col("__id")) & (F.col("__content") == F.col("__c")), "left_anti")
        .dropDuplicates([key, "__content"])
    )
    return rows.where("NOT __suspect").select(*docs.columns).unionByName(staying.select(*docs.columns))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate groups of the whole ``documents`` table."""
    return group_exact_copies(load_table(spark, folder, "documents"))


#: What :func:`exact_copies` returns, for tables without repeated ids.
EXACT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM d WINDOW same AS (PARTITION BY text_sha256)
"""
