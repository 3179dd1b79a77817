"""Mix sources of documents to target weights.

A document's size is its number of words.  Each source has a target, in
words.  As often as the target holds the whole source, the source is taken
in complete epochs; what is left is filled by weighted sampling without
replacement (Efraimidis and Spirakis, 2006): every document draws an
exponential key scaled by its quality weight, and documents are taken in key
order until the target is met.

The prefix sums are made in two steps, so that no task sorts a whole source:
sizes are first summed by key range, which tells the one range in which the
source's target is reached, and only that range is sorted.

Defined cases: a null text has size 0; a null source is a source of its own,
ordered last; a document without words is taken 0 words; keys come from a
hash of the document's key and a seed, so reruns agree; a quality weight that is null or below
``LEAST_WEIGHT`` counts as that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphpeel.llm.quality import fit_quality, score_quality
from graphpeel.llm.tables import WORD, keep
from graphpeel.sources.tables import load_table

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the input.
SHARE = 1.5
#: No source is taken more often than this.
MAX_EPOCHS = 2
LEAST_WEIGHT = 0.01
#: Key ranges per source; one of them is sorted.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for texts whose words have a usual mean length (3 to 10), else 1/4."""
    mean = F.length(text) / F.greatest(size, F.lit(1)) - 1
    return F.when(mean.between(3, 10), 1.0).otherwise(0.25)


def source_targets(
    totals: DataFrame, weights: tuple = SOURCE_WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """``totals`` (``source``, ``source_size``) with each source's ``target``.

    Every source gets words in proportion to its weight, but at most
    ``max_epochs`` times its size; what that leaves is shared anew among the
    others.  That fills all sources to one common level of words per weight,
    found here in order of the level at which each source is full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = totals.withColumn(
        "weight",
        F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1
        ),
    ).withColumn("cap", (F.col("source_size") * max_epochs).cast("double"))
    whole = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        ranked.withColumn("level", level)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
        .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(whole))
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), F.col("cap")).otherwise(F.col("common") * F.col("weight")).alias("target"),
        )
    )


def _draw(key: str, text: str, size: Column, weight: str | None, seed: int) -> Column:
    """A document's sampling key: the smaller, the sooner it is taken."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(2**53)
    if weight is None:
        return -F.log(uniform) / quality_weight(F.coalesce(text, F.lit("")), size)
    return -F.log(uniform) / F.greatest(F.nanvl(F.col(weight).cast("double"), F.lit(0.0)), F.lit(LEAST_WEIGHT))


def _sampled(
    docs: DataFrame, key: str, text: str, source: str, weights: tuple, share: float, seed: int, weight: str | None
) -> DataFrame:
    """Every document with what its source takes and whether the sample holds it."""
    size = word_count(F.col(text))
    sized = keep(
        docs.select(
            F.col(key).alias("id"), F.col(source).alias("source"), size.alias("size"), _draw(key, text, size, weight, seed).alias("draw")
        )
        # A monotone map of the key to (0, 1), cut into ranges.
        .withColumn("range", F.floor((1 - F.exp(-F.col("draw"))) * RANGES).cast("int")),
        "sizes",
    )
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share)
    # In words: how much of each source the sample takes beyond its epochs.
    targets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = keep(
        ranges.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .drop("s"),
        "ranges",
    )
    placed = sized.join(
        plan.withColumnsRenamed({"source": "s", "range": "r"}),
        (F.col("range") == F.col("r")) & F.col("source").eqNullSafe(F.col("s")),
    )
    cut = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))
    in_order = Window.partitionBy("source", "range").orderBy("draw", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The document that reaches the target is taken if that comes nearer to it.
    at_cut = placed.where(cut).withColumn(
        "sampled", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("rest")
    )
    elsewhere = placed.where(~cut).withColumn("sampled", F.col("before") + F.col("words") <= F.col("rest"))
    return at_cut.unionByName(elsewhere)


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple = SOURCE_WEIGHTS,
    share: float = SHARE,
    seed: int = 17,
    weight: str | None = None,
) -> DataFrame:
    """One row per document: how many of its words the mix takes.

    Columns: ``key``, ``size``, ``source_size``, ``target`` (the last two of its
    source) and ``taken``: its size times the complete epochs of its source,
    once more if the sample holds it.  ``weight`` names the column of quality
    weights; without it, texts of unusual words weigh less.
    """
    return _sampled(docs, key, text, source, weights, share, seed, weight).select(
        F.col("id").alias(key),
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("epochs") + F.col("sampled").cast("long"))).alias("taken"),
    )


def take_mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple = SOURCE_WEIGHTS,
    share: float = SHARE,
    seed: int = 17,
    weight: str | None = None,
) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sources` takes it.

    The sample of a source ends at one sampling key, so every document is told
    by its own key how often it is taken, and no text is shuffled.  Rows that
    repeat a key are taken equally often.
    """
    place = F.struct("draw", "id")
    ends = keep(
        _sampled(docs, key, text, source, weights, share, seed, weight)
        .groupBy(F.col("source").alias("__source"))
        .agg(F.max("epochs").alias("__epochs"), F.max(F.when(F.col("sampled"), place)).alias("__end")),
        "sample-ends",
    )
    own = F.struct(_draw(key, text, word_count(F.col(text)), weight, seed).alias("draw"), F.col(key).alias("id"))
    more = F.coalesce((own <= F.col("__end")).cast("long"), F.lit(0))
    return (
        docs.join(ends, F.col(source).eqNullSafe(F.col("__source")))
        .withColumn("__copies", F.when(F.col(text).rlike(WORD), F.col("__epochs") + more).otherwise(0).cast("int"))
        .where("__copies > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*docs.columns)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``, better ones first, as a classifier learned from ``labels`` sees them."""
    docs = load_table(spark, folder, "documents")
    scored = score_quality(docs, fit_quality(docs, load_table(spark, folder, "labels")))
    return mix_sources(scored, weight="score")
