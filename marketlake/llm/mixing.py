"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source's share is met by taking the documents whose
hash lies below the source's threshold, so mixes for growing budgets are nested and no
rows are sorted. Thresholds come from histograms: word counts per source and hash
bucket show the bucket in which the budget runs out, and only that bucket is split
further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored, table, words
from marketlake.operators.joins import bounded_broadcast

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BUCKET_BITS = 12
LEVELS = 3


def document_rank(doc_id: Column, text: Column) -> Column:
    """A document's place in its source: a hash of id and text, so that neither rows
    without an id nor copies of a text share one place."""
    return F.xxhash64(doc_id, text)


def _leading_bits(rank: Column, bits: int) -> Column:
    return F.shiftrightunsigned(rank, 64 - bits)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from ``sizes(source, source_size)``, one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share the sum
    of all sizes. No target exceeds ``max_repeats`` times its source's size; what a
    capped source leaves is shared by the others by weight. Seen as a water level that
    fills every source in proportion to its weight, the sources capped first are those
    with the least cap per weight, and the level is the highest one any prefix of them
    gives.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    caps = (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    by_cap = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"),
                                                  F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (caps.withColumn("level", level)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def mixing_thresholds(ranked: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                      max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source of ``ranked(source, size, rank)``: ``source_size``, ``target``, the
    number of full ``passes`` over the source, and the ``threshold`` on the leading bits
    of the rank below which documents are taken once more."""
    sizes = ranked.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    found = (source_targets(sizes, weights, max_repeats)
             .withColumn("passes", F.coalesce(passes, F.lit(0)))
             .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
             .withColumn("threshold", F.lit(0).cast("long"))
             .withColumn("before", F.lit(0).cast("long")))
    kept = ["source", "source_size", "target", "passes", "rest"]
    for level in range(1, LEVELS + 1):
        inside = ranked.withColumn("bucket", _leading_bits(F.col("rank"), BUCKET_BITS * level))
        if level > 1:
            edge = found.select(F.col("source").alias("s"), F.col("threshold").alias("t"))
            inside = inside.join(
                bounded_broadcast(edge),
                F.col("source").eqNullSafe(F.col("s"))
                & (F.shiftright("bucket", BUCKET_BITS) == F.col("t")), "left_semi")
        histogram = (inside.groupBy(F.col("source").alias("s"), "bucket")
                     .agg(F.sum("size").alias("words")))
        running = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))
        sums = histogram.withColumn("upto", running)
        # The first bucket whose running sum passes the budget is split at the next level.
        found = stored(
            found.select(*kept, "before")
            .join(sums, F.col("source").eqNullSafe(F.col("s"))
                  & (F.col("before") + F.col("upto") > F.col("rest")), "left")
            .groupBy(*kept, "before")
            .agg(F.min(F.struct("bucket", "upto", "words")).alias("edge"))
            .select(*kept, F.coalesce("edge.bucket", F.lit(0)).alias("threshold"),
                    (F.col("before") + F.coalesce(F.col("edge.upto") - F.col("edge.words"),
                                                  F.lit(0))).alias("before"),
                    F.coalesce("edge.words", F.lit(0)).alias("words")),
            f"mix-thresholds-{level}")
    # What is left in the last bucket is taken if that comes nearer to the budget.
    nearer = 2 * (F.col("rest") - F.col("before")) >= F.col("words")
    return found.select("source", "source_size", "target", "passes",
                        (F.col("threshold") + F.when(nearer & (F.col("words") > 0), 1).otherwise(0))
                        .alias("threshold"))


def _ranked(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                       document_rank(F.col("doc_id"), F.col("text")).alias("rank"))


def _copies(rank: Column) -> Column:
    """How often the mix takes a document joined to its source's thresholds."""
    below = _leading_bits(rank, BUCKET_BITS * LEVELS) < F.col("threshold")
    return F.col("passes") + F.when(below, 1).otherwise(0)


def mix_report(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
               max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per row of ``docs(doc_id, source, text)``: ``doc_id, size, source_size, target,
    taken``, where ``taken`` counts the words the mix takes, repeats included.

    A null text has size 0; rows without a source form a source of their own. Repeated
    rows share one hash, and so are taken or left together.
    """
    ranked = stored(_ranked(docs), "mix-ranks")
    limits = mixing_thresholds(ranked, weights, max_repeats).withColumnRenamed("source", "s")
    return (ranked.join(bounded_broadcast(limits), F.col("source").eqNullSafe(F.col("s")), "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * _copies(F.col("rank"))).alias("taken")))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, left out or repeated as the mix takes them."""
    limits = mixing_thresholds(stored(_ranked(docs), "mix-ranks"), weights, max_repeats)
    rows = docs.select(F.struct("*").alias("doc"))
    return (rows.join(bounded_broadcast(limits), F.col("doc.source").eqNullSafe(F.col("source")))
            .withColumn("copies", _copies(document_rank(F.col("doc.doc_id"), F.col("doc.text"))))
            .where("copies > 0")
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("doc.*"))


def mixing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the sources by weight and report what is taken of each document."""
    return mix_report(table(spark, source_dir, "documents"))
