"""Mixing sources to target weights with nested hash thresholds.

Every document has a fixed hash. A source that gives only part of its words
gives the documents below a hash threshold. The threshold is found from sums of
words by source and hash bucket; only the bucket that holds the budget's edge
is split again, so nothing is sorted and no document list is gathered. A larger
budget always keeps what a smaller one took, and reruns agree.

Defined cases: a null text has no words; a null source is a source of its own,
last in order; repeated rows share their hash and are taken together; an empty
table gives no rows. Only ``doc_id``, ``text`` and ``source`` are read, so other
columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horizoncast.session import Workspace

HASH_BITS = 60
LEVEL_BITS = 12
LEVELS = 4

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Words each source should give: source, source_size, target.

    Sources share the size of all documents by weight. No target exceeds
    ``most_repeats`` times its source; what it leaves is shared by the others.
    The common level of the uncapped targets is found by taking the sources in
    the order in which a rising level would cap them.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights)))))
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(onward))
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.max(F.when(fits, F.col("level"))).over(everything)
    return sources.select("source", "source_size",
                          F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def _threshold(work: Workspace, sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """source and the hash below which its documents' sizes come nearest to ``budget``."""
    edge = budgets.select("source", "budget", F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("below"))
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - LEVEL_BITS * level
        inside = sized.alias("d").join(
            edge.alias("e"),
            F.col("d.source").eqNullSafe(F.col("e.source"))
            & (F.shiftright("d.hash", shift + LEVEL_BITS) == F.col("e.bucket")),
        )
        sums = inside.groupBy("d.source", "e.budget", "e.below", F.shiftright("d.hash", shift).alias("bucket")).agg(
            F.sum("d.size").alias("size"))
        upto = F.col("below") + F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        sums = sums.withColumn("upto", upto)
        edge = sums.filter(F.col("upto") >= F.col("budget")).groupBy("source", "budget").agg(
            F.min_by(F.struct("bucket", (F.col("upto") - F.col("size")).alias("below"), "upto"), "bucket").alias("at"))
        edge = work.store(edge.select("source", "budget", "at.*"), f"edge-{level}")
    nearer = F.col("upto") - F.col("budget") <= F.col("budget") - F.col("below")
    return edge.select("source", F.shiftleft(F.col("bucket") + nearer.cast("long"), shift).alias("threshold"))


def document_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.col("text").cast("string")), 64 - HASH_BITS)


def mixing_plan(work: Workspace, docs: DataFrame, weights: Sequence[float], most_repeats: int) -> tuple[DataFrame, DataFrame]:
    """(sizes and hashes of ``docs``, what the mix takes of each source).

    The plan has source, source_size, target, whole (how often every document
    is taken) and threshold (documents with smaller hashes are taken once more).
    """
    text = F.col("text").cast("string")
    sized = work.store(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                                   count_words(text).alias("size"), document_hash().alias("hash")), "sized")
    targets = source_targets(sized, weights, most_repeats)
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    targets = targets.withColumn("whole", whole.cast("long"))
    targets = work.store(targets.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    thresholds = _threshold(work, sized, targets.filter("budget > 0").select("source", "budget"))
    plan = targets.alias("t").join(thresholds.alias("h"), F.col("t.source").eqNullSafe(F.col("h.source")), "left").select(
        "t.source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold"))
    return sized, work.store(plan, "plan")


def _copies(hashed: Column) -> Column:
    return F.col("p.whole") + (hashed < F.col("p.threshold")).cast("long")


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (1, 2, 3),
                most_repeats: int = 3) -> DataFrame:
    """How much the mix takes of each of ``docs`` (doc_id, text, source).

    ``weights`` repeat over the sources in code-point order. Returns doc_id,
    source, size (words), source_size, target, copies and taken (words, repeats
    counted).
    """
    sized, plan = mixing_plan(Workspace(spark, "mixing"), docs, weights, most_repeats)
    return sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "d.source", "size", "source_size", "target", _copies(F.col("d.hash")).alias("copies"),
        (F.col("size") * _copies(F.col("d.hash"))).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, columns unchanged."""
    _, plan = mixing_plan(Workspace(spark, "mixing"), docs, weights, most_repeats)
    hashed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("source").cast("string").alias("source"),
                         document_hash().alias("hash"))
    taken = hashed.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    copies = F.array_repeat(F.lit(1), _copies(F.col("d.hash")).cast("int"))
    return taken.select("doc", F.explode(copies)).select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(spark, docs).select("doc_id", "size", "source_size", "target", "taken")
