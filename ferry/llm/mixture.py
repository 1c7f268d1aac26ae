"""Mix document sources to target weights by repeating or thinning their documents.

Each source gets a share of all words. A source that would have to repeat its
documents too often stops at a limit, and what it leaves over goes to the
others by weight. The ratio of target to size is a source's repetition rate:
every document is emitted ``floor(rate)`` times, plus once more with a
probability equal to the fraction. That choice depends on a hash of the document
and a seed. Where few or very unequal documents make up a source, chance alone could
miss the target widely, so each source uses that seed of a fixed list with which its
words come nearest. A rerun over the same documents emits the same rows.

Only DataFrame functions run here. Sizes are summed per source before any
shuffle, so one source may hold any part of the documents.

Odd rows: a null text has no words; a null source is a source of its own, last
in order; repeated rows share one decision; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.saved import saved

#: A word: a run of characters other than space, tab and the four line controls.
WORD = r"[^\x20\x09-\x0D]+"
#: Up to so many sources, their rates are sent to every executor (about 100 bytes each).
BROADCAST_SOURCES = 100_000
#: Seeds that each source can choose from.
SEEDS = 32


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has (source, size), one row per document. Sources in code-point
    order, null last, weigh ``weights``, repeating. Targets share the sum of all
    sizes by weight; none exceeds ``max_repeats`` times its source's size, and
    what such a source leaves over is shared again until none is above.

    With the sources ordered by limit per unit of weight, those below some point
    stop at their limit and the rest share what is left, so two running sums over
    one row per source settle it without a loop.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = per_source.withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    ).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limited = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    per_weight = (F.sum("source_size").over(everything) - limited) / open_weight
    settled = weighed.withColumn("per_weight", per_weight).withColumn(
        "level", F.max(F.when(F.col("per_weight") * F.col("weight") <= F.col("limit"), F.col("per_weight"))).over(everything)
    )
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return settled.select("source", "source_size", target.alias("target"))


def _fraction_drawn(draw: Column, seed: Column, rate: Column) -> Column:
    """Whether a document with hash ``draw`` is taken once more than ``floor(rate)`` times under ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(seed, draw), 11) * F.lit(2.0**-53) < rate - F.floor(rate)


def source_rates(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """(source, source_size, target, rate, seed) from ``sizes``, which has (source, size, draw) per document."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = saved(source_targets(sizes, weights, max_repeats).withColumn("rate", rate))
    drawn = _joined(sizes.toDF("of", "size", "draw"), "of", targets)
    words = [F.sum(F.when(_fraction_drawn(F.col("draw"), F.lit(s), F.col("rate")), F.col("size")).otherwise(0)) for s in range(SEEDS)]
    missing = F.first("target") - F.floor(F.first("rate")) * F.first("source_size")
    nearest = F.array_min(F.array(*(F.struct(F.abs(w - missing).alias("off"), F.lit(s).alias("seed")) for s, w in enumerate(words))))
    seeds = drawn.groupBy("source").agg(nearest["seed"].alias("seed")).withColumnRenamed("source", "of")
    return _joined(seeds, "of", targets).select("source", "source_size", "target", "rate", "seed")


def _joined(rows: DataFrame, source: str, targets: DataFrame) -> DataFrame:
    """Rows with their source's saved targets; a null source is one like any other."""
    few = targets.count() <= BROADCAST_SOURCES
    return rows.join(F.broadcast(targets) if few else targets, F.col(source).eqNullSafe(targets["source"]))


def with_copies(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """Each document as a struct ``document``, with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    ``documents`` has doc_id, text and source, and any further columns.
    """
    draw = F.xxhash64("doc_id", "text")
    sizes = saved(documents.select("source", word_count("text").alias("size"), draw.alias("draw")))
    rates = saved(source_rates(sizes, weights, max_repeats))
    matched = _joined(documents.select(F.struct("*").alias("document")), "document.source", rates)
    extra = _fraction_drawn(F.xxhash64("document.doc_id", "document.text"), F.col("seed"), F.col("rate"))
    copies = F.floor("rate") + extra.cast("long")
    return matched.select(
        "document", word_count("document.text").alias("size"), "source_size", "target", copies.alias("copies")
    )


def mix(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns it came with."""
    copied = with_copies(documents, weights, max_repeats)
    return copied.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("document.*")


def mixture_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes from it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return with_copies(documents).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
