"""Mix sources to target weights by capped water-filling.

Every source asks for a share of the words by its weight. A source that would be
read more than ``max_epochs`` times stops there, and what it leaves is shared among
the others by weight until none is above its limit. A target of 2.4 times a source
reads all its documents twice and a seeded choice of whole documents once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.llm.common import spread, written

BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has (source, size), many rows per source. Sources in code-point order,
    null last, take the ``weights`` in turn. The targets sum to the sum of all sizes.
    The table has one row per source, so its windows stay small.
    """
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    asks = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", F.get(cycle, F.col("turn") % len(weights)))
            .withColumn("cap", F.col("source_size") * float(max_epochs))
            .withColumn("ratio", F.col("cap") / F.col("weight")))
    # The sources that stop at their limit are those of the smallest ratios. With the first k of
    # them stopped, the rest take `level` words per unit of weight; the highest level that the next
    # source can still supply is where the repeated sharing ends.
    before = Window.orderBy("ratio", "turn").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("ratio", "turn").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    feasible = F.when(F.col("level") <= F.col("ratio") * (1 + 1e-12), F.col("level"))
    return (asks.withColumn("level", level)
            .withColumn("target", F.least("cap", F.max(feasible).over(everything) * F.col("weight")))
            .select("source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target")))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3) -> DataFrame:
    """How often each source is read: (source, source_size, target, whole, cutoff).

    ``sizes`` has (source, size, draw), where ``draw`` is a :func:`spread` value of the
    document. All documents are taken ``whole`` times, and those with ``draw <= cutoff``
    once more. The cutoff lies where the words below it come nearest to the fraction
    of the target. Only the bucket of draws that holds it is sorted. The plan is a written
    table, whose known size lets Spark broadcast it unless there are very many sources.
    """
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (source_targets(sizes, weights, max_epochs).withColumn("whole", F.floor(share + 1e-9))
               .withColumn("need", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))))
    bucket = F.floor(F.col("draw") / F.lit(float(2**63)) * BUCKETS)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("inside"))
               .withColumn("start", F.coalesce(F.sum("inside").over(before), F.lit(0)))
               .select(F.col("source").alias("of"), "bucket", "start", "inside"))
    same = F.col("source").eqNullSafe(F.col("of"))
    split = (targets.join(buckets, same)
             .where((F.col("start") <= F.col("need")) & (F.col("need") < F.col("start") + F.col("inside")))
             .select("of", "bucket", "start", "need"))
    so_far = Window.partitionBy("of").orderBy("draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cutoffs = (sizes.withColumn("at", bucket).join(split, same & (F.col("at") == F.col("bucket")))
               .withColumn("middle", F.col("start") + F.sum("size").over(so_far) - F.col("size") / 2)
               .groupBy("of").agg(F.max(F.when(F.col("middle") <= F.col("need"), F.col("draw"))).alias("last"),
                                  F.min("draw").alias("first")))
    return written(targets.join(cutoffs, same, "left")
                   .select("source", "source_size", "target", "whole",
                           F.coalesce("last", F.col("first") - 1, F.lit(-1)).alias("cutoff")), "plan")


def times_taken() -> Column:
    """Repetitions of a document that carries ``draw`` and its source's plan."""
    return (F.col("whole") + (F.col("draw") <= F.col("cutoff")).cast("long")).cast("long")


def mix(docs: DataFrame, seed: int = 0, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, repeated as the plan says.

    Sources are weighed by words. Null and blank texts count no words and follow their
    source's repetitions. Rows equal in ``doc_id`` and text share one draw. Reruns with
    the same seed agree. An empty table gives an empty table.
    """
    text = F.col("row.text")
    drawn = docs.select(F.struct("*").alias("row")).withColumn("draw", spread("row.doc_id", F.xxhash64(text), seed=seed))
    sizes = written(drawn.select(F.col("row.source").alias("source"), word_count(text).alias("size"), "draw"), "sizes")
    plan = mixing_plan(sizes, weights, max_epochs)
    return (drawn.join(plan, F.col("row.source").eqNullSafe(F.col("source")))
            .withColumn("copy", F.explode(F.expr("sequence(1L, whole + 1L)")))
            .where(F.col("copy") <= times_taken())
            .select("row.*"))


def mix_report(docs: DataFrame, seed: int = 0, weights: Sequence[float] = (5, 2, 1),
               max_epochs: float = 3) -> DataFrame:
    """What :func:`mix` takes, per document: (doc_id, size, source_size, target, taken)."""
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                spread("doc_id", F.xxhash64("text"), seed=seed).alias("draw")), "sizes")
    plan = mixing_plan(sizes, weights, max_epochs).withColumnRenamed("source", "of")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when the corpus is mixed 5:2:1 over its sources."""
    return mix_report(spark.read.parquet(f"{root}/documents.parquet"))
