"""Exact document dedup with a two-pass Bloom filter.

The first pass counts the rows per text hash, which shuffles a small key for nearly every
row, and sets a filter bit for each hash that occurs more than once. The second pass tests
every row against the filter: only rows that hit a set bit are grouped by their text, and the
rest pass straight through.

The filter grows with the number of repeated hashes, so about one unique row in ``BITS_PER_HASH``
takes the grouped way. It is broadcast, so it stops growing at ``MAX_FILTER_BITS``; beyond that
more rows are grouped, with the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import lower_ascii, stored, table

BITS_PER_HASH = 16
# 2**30 bits are 128 MB, in bitmaps of 4 KB.
MIN_FILTER_BITS, MAX_FILTER_BITS = 1 << 15, 1 << 30


def _bit_is_set(bitmap: Column, position: Column) -> Column:
    byte = F.substr(bitmap, (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (position % 8).cast("int")) == 1


def filter_size(repeated_hashes: int) -> int:
    """Bits of a filter for that many hashes: a power of two, within the bounds."""
    wanted = 1 << (BITS_PER_HASH * repeated_hashes).bit_length()
    return min(max(wanted, MIN_FILTER_BITS), MAX_FILTER_BITS)


def _cell(bits: int) -> Column:
    """The filter bit of a row's hash."""
    return F.pmod("hash", F.lit(bits))


def bloom_filter(repeated: DataFrame, bits: int) -> DataFrame:
    """The Bloom filter over the column ``hash``, as bitmaps ``(bucket, bitmap)``. One hash
    function places each row."""
    return (repeated.select(_cell(bits).alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap")))


def group_equal_texts(docs: DataFrame, filter_bits: int | None = None) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: the row that stays of its equal texts.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty.
    Of equal texts the row with the largest ``doc_id`` stays; null ids come last, and of
    repeated rows with the same id exactly one stays. Returns ``doc_id, keep_id,
    group_size, kept, text_sha256``, one row per input row; an empty table gives none.
    ``filter_bits`` sets the size of the filter, which otherwise follows the corpus.
    """
    digest = F.sha2(F.coalesce(lower_ascii(F.col("text")), F.lit("")), 256)
    rows = stored(docs.select("doc_id", digest.alias("text_sha256"))
                  .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    rows = rows.withColumn("hash", F.xxhash64("text_sha256"))
    repeated_hashes = stored(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                             .select("hash"), "repeated-hashes")
    bits = filter_bits or filter_size(repeated_hashes.count())
    bloom = stored(bloom_filter(repeated_hashes, bits), "bloom")

    tested = (rows.withColumn("cell", _cell(bits)).withColumn("bucket", F.bitmap_bucket_number("cell"))
              # MAX_FILTER_BITS / 8 bytes at most
              .join(F.broadcast(bloom), "bucket", "left")
              .withColumn("hit", F.coalesce(
                  _bit_is_set(F.col("bitmap"), F.bitmap_bit_position("cell")), F.lit(False)))
              .select("doc_id", "text_sha256", "row", "hit"))
    unique = tested.where(~F.col("hit")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    hits = tested.where("hit")
    # Written first, so that the join below shares no exchange with the grouping and Spark
    # can split a text that very many rows have.
    groups = stored(hits.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")),
        "repeated-texts")
    repeated = hits.join(groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
    return unique.unionByName(repeated)


def exact_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return group_equal_texts(table(spark, source_dir, "documents"))
