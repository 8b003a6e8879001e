"""Removing lines that repeat an earlier line, exactly or with one character changed.

Exact repeats are found by the lines' hashes, whatever their length. Longer lines are also
compared with those one edit away.

Two lines are one edit apart (a character changed, added or missing) exactly when
deleting at most one character from each makes them equal. So every line's deletion
variants are hashed, lines that share a variant are joined, their edit distance is
verified, and the earliest line stays.

Long lines have many variants and few partners. Therefore lines are first compared by
context: a line is cut in parts, and one edit leaves everything outside one part as it
was. Only lines that share such a context with another line, first with few parts and
then with many, get variants, and only of the part in question.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import stored, table
from marketlake.operators.joins import bounded_broadcast

# One edit can make another word or number of a shorter line; only its exact repeats go.
MIN_CHARS = 32
# Number of parts, and the number of characters that their length is a multiple of, so
# that lines of nearly equal length are cut alike.
PARTS, STEP = 4, 8
FINE_PARTS, FINE_STEP = 16, 2
BLANKS = " \t\n\x0b\x0c\r"


def _part_sizes(chars: Column, parts: int, step: int) -> list[Column]:
    """The part size for a line of ``chars`` characters. Where a new size starts, a partner
    that is one shorter has the old one, so that comes second (else null)."""
    size = (F.floor(chars / (parts * step)) * step).cast("int")
    return [size, F.when((chars % (parts * step) == 0) & (size > step), size - step)]


def _context(line: Column, chars: Column, size: Column, k: Column, parts: int) -> Column:
    """Hash of the line without its part ``k``, and of where that was."""
    return F.xxhash64(size, k, F.substr(line, F.lit(1), size * k),
                      F.substr(line, chars - size * (F.lit(parts - 1) - k) + 1))


def _lines(docs: DataFrame) -> DataFrame:
    """The lines that are not blank, with their place, hash and text, per document."""
    line = F.btrim("raw", F.lit(BLANKS))
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"),
                        F.posexplode(F.split("text", "\n")).alias("at", "raw"))
            .where(line != "")
            .select("doc_key", F.struct(F.col("doc_id").isNull().alias("no_id"),
                                        F.col("doc_id").cast("long").alias("doc_id"),
                                        F.col("at").alias("line")).alias("place"), line.alias("line"))
            .withColumn("hash", F.xxhash64("line")))


def _hashed(docs: DataFrame) -> DataFrame:
    """The lines with their contexts, which are null for lines under ``MIN_CHARS``."""
    line, chars = F.col("line"), F.col("chars")
    return (_lines(docs).withColumn("chars", F.char_length("line"))
            .select("doc_key", "place", "hash",
                    *[F.when((chars >= MIN_CHARS) & size.isNotNull(),
                             _context(line, chars, size, F.lit(k), PARTS)).alias(f"context{i * PARTS + k}")
                      for i, size in enumerate(_part_sizes(chars, PARTS, STEP)) for k in range(PARTS)]))


def _shared(contexts: DataFrame) -> DataFrame:
    """The rows of ``contexts(hash, context)`` whose context two or more lines have."""
    shared = (contexts.groupBy("context").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
              .where("low != high").select("context"))
    return contexts.join(shared, "context")


def deletion_variants(text: str, first: int, last: int) -> tuple[np.ndarray, np.uint64]:
    """Hashes of ``text`` with the character at each of ``first..last-1`` left out, and of
    the whole text: polynomials over 64-bit words, so one pass serves all positions."""
    with np.errstate(over="ignore"):
        base = np.uint64(0x9E3779B97F4A7C15)
        inverse = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        chars = (chars + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        chars ^= chars >> np.uint64(32)
        powers = np.cumprod(np.full(len(chars), base))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chars * powers, dtype=np.uint64)))
        at = np.arange(first, last)
        return sums[at] + (sums[-1] - sums[at + 1]) * inverse, sums[-1]


def _variants(candidates: DataFrame) -> DataFrame:
    """``key, kind, hash`` of every deletion variant in the parts where a line may differ.

    Kind 0 keys hold the place of the deletion, so lines that share one differ in that
    character only. Kind 1 keys don't; they meet the line that is the variant, kind 2.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line_hash, text, sizes, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys, kinds = [], []
                for size, k in zip(sizes, parts, strict=True):
                    first, last = k * size, len(text) - (FINE_PARTS - 1 - k) * size
                    found, whole = deletion_variants(text, first, last)
                    with np.errstate(over="ignore"):
                        placed = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                        placed += np.arange(first, last).astype(np.uint64)
                    keys += [placed, found, np.array([whole])]
                    kinds += [np.repeat(np.array([0, 1], np.int8), last - first), np.array([2], np.int8)]
                key = np.concatenate(keys).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(np.concatenate(kinds)),
                     pa.array(np.full(len(key), line_hash, np.int64))], names=["key", "kind", "hash"])

    return candidates.select("hash", "line", "cuts.size", "cuts.k").mapInArrow(
        run, "key long, kind tinyint, hash long")


def near_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The ``hash`` of every distinct line with an earlier line one edit away.

    ``distinct`` has the line hashes of ``docs`` with their first place and contexts.
    """
    columns = F.array(*[f"context{k}" for k in range(2 * PARTS)])
    alike = stored(_shared(distinct.select("hash", F.explode(columns).alias("context"))
                           .where("context is not null")).select("hash").distinct(), "alike-lines")
    texts = stored(_lines(docs).where(F.char_length("line") >= MIN_CHARS)
                   .select("hash", "line").join(bounded_broadcast(alike), "hash", "left_semi")
                   .groupBy("hash").agg(F.min("line").alias("line")), "line-texts")

    chars = F.char_length("line")
    cuts = (texts.select("hash", "line", F.explode(F.array(*_part_sizes(chars, FINE_PARTS, FINE_STEP)))
                         .alias("size")).where("size is not null")
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(FINE_PARTS - 1))).alias("k"))
            .select("hash", F.struct("size", "k").alias("cut"),
                    _context(F.col("line"), chars, F.col("size"), F.col("k"), FINE_PARTS).alias("context")))
    candidates = stored(_shared(cuts).groupBy("hash").agg(F.collect_set("cut").alias("cuts"))
                        .join(texts, "hash"), "line-candidates")
    variants = (_variants(candidates).join(distinct.select("hash", "first"), "hash")
                .withColumn("indel", F.col("kind") > 0))
    this = F.struct("first", "hash")
    groups = (variants.groupBy("key", "indel")
              .agg(F.min(F.when(F.col("kind") < 2, this)).alias("variant"),
                   F.min(F.when(F.col("kind") == 2, this)).alias("whole"),
                   F.min("hash").alias("low"), F.max("hash").alias("high"))
              .where("low != high").drop("low", "high"))
    earlier = F.when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("variant"))
    pairs = (variants.join(groups, ["key", "indel"])
             .select("hash", "first", earlier.alias("other"))
             .where("other.first < first").select("hash", F.col("other.hash").alias("other")).distinct())
    other = texts.select(F.col("hash").alias("other"), F.col("line").alias("other_line"))
    return (pairs.join(texts, "hash").join(other, "other")
            .where(F.levenshtein("line", "other_line", 1) >= 0).select("hash").distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_key, removed``: per document that loses lines, their numbers from 0.

    ``doc_key`` is ``xxhash64(doc_id, text)``.
    """
    lines = stored(_hashed(docs), "lines")
    contexts = [f"context{k}" for k in range(2 * PARTS)]
    distinct = stored(lines.groupBy("hash").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"),
        *[F.min(c).alias(c) for c in contexts]), "distinct-lines")
    near = near_lines(docs, distinct).withColumn("near", F.lit(True))
    suspects = stored(distinct.select("hash", "first", "n").join(near, "hash", "left")
                      .where("n > 1 or near"), "repeated-lines")
    return (lines.select("doc_key", "place", "hash").join(suspects, "hash")
            .where("near or place != first")
            .groupBy("doc_key").agg(F.collect_set("place.line").alias("removed")))


def _without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``doc``, with ``n_lines``, ``removed`` and the remaining ``text``."""
    removed = stored(repeated_lines(docs.select("doc_id", "text")), "removed-lines")
    lines = F.split("doc.text", "\n")
    return (docs.select(F.struct("*").alias("doc"))
            .withColumn("doc_key", F.xxhash64("doc.doc_id", "doc.text"))
            .join(removed, "doc_key", "left")
            .withColumn("text", F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
                F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("removed", i)), "\n")))
            .select("doc", "text", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed")))


def _has_lines(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS)) != ""


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one.

    Earlier means a smaller doc_id (null last), then a smaller line number. Lines are
    compared without the white space around them; those under ``MIN_CHARS`` characters
    go only if they are equal to an earlier one. A document goes when only blank lines are
    left of it. Rows that repeat an id and a text stand at the same place and are treated
    alike; null and empty texts stay.
    """
    return (_without_repeats(docs)
            .where((F.size("removed") == 0) | _has_lines(F.col("text")))
            .select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*"))


def line_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the lines it keeps, and the numbers of those removed."""
    return _without_repeats(table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_lines", F.array_sort("removed").alias("removed_lines"), "text")
