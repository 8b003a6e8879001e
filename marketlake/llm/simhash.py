"""SimHash near-duplicates, found by anchor points.

Anchors are the codewords of a covering code: every fingerprint has one of them, its
home, within the covering radius. Two fingerprints that differ in few bits meet at the
home of either when each is also sent to every anchor within the radius plus the allowed
difference, so they need to be compared per anchor only.

The code is the binary Golay code on two blocks of 23 bits. It is perfect: each block
value lies within 3 bits of exactly one of 4,096 codewords. That makes 2**24 anchors; a
fingerprint has one home and about 60 anchors in reach at 2 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import stored, table
from marketlake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

BLOCK = 23
RADIUS = 3
# Generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY = 0b110001110101


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    span = min(shingle_words, len(parts))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(parts) - span + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts.tolist(), ends[span - 1:].tolist(), strict=True)],
                      np.uint64)
    # Set bits per position, from how often each byte value occurs in each of 8 bytes.
    values = np.arange(256)
    bits = (values[:, None] >> np.arange(8)) & 1
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ bits for k in range(8)])
    return int(sum(1 << k for k in np.flatnonzero(2 * counts > len(hashes)).tolist()))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``fingerprint``, as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.array([text_fingerprint(t.as_py() or b"", shingle_words) for t in texts],
                             np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in others), pa.array(found.view(np.int64))],
                names=[*others, "fingerprint"])

    others = [c for c in docs.columns if c != "text"]
    schema = ", ".join(f"{name} {kind}" for name, kind in docs.dtypes if name != "text")
    return docs.select(*others, "text").mapInArrow(run, f"{schema}, fingerprint long")


class Anchors:
    """The anchors near block values, looked up by their remainder modulo the generator."""

    def __init__(self, max_bits: int):
        blocks = np.arange(1 << BLOCK, dtype=np.int32)
        weights = np.bitwise_count(blocks)
        self.remainders = self._remainders()
        self.reach = []
        for beyond in range(max_bits + 1):
            near = blocks[weights <= RADIUS if beyond == 0 else weights == RADIUS + beyond]
            at = self.remainder(near)
            order = np.argsort(at, kind="stable")
            counts = np.bincount(at, minlength=1 << (BLOCK - 12))
            places = np.arange(len(near)) - np.repeat(np.cumsum(counts) - counts, counts)
            rows = np.full((len(counts), counts.max()), -1, np.int64)
            rows[at[order], places] = near[order]
            self.reach.append(rows)

    @staticmethod
    def _remainders() -> np.ndarray:
        found = []
        for bit in range(BLOCK):
            value = 1 << bit
            for high in range(BLOCK - 1, 10, -1):
                if value >> high & 1:
                    value ^= GOLAY << (high - 11)
            found.append(value)
        return np.array(found, np.int64)

    def remainder(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(values), np.int64)
        for bit, part in enumerate(self.remainders):
            out ^= np.where(values >> bit & 1, part, 0)
        return out

    def near(self, values: np.ndarray, beyond: int) -> np.ndarray:
        """Codeword numbers at ``beyond`` bits past the covering radius (0: within it), one
        row per value, padded with -1."""
        errors = self.reach[beyond][self.remainder(values)]
        return np.where(errors < 0, -1, (values[:, None] ^ errors) >> 11)


def near_anchors(marks: np.ndarray, anchors: Anchors, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (row, anchor) pair in reach of the fingerprints. The bits by which the two
    blocks pass the covering radius add up to ``max_bits`` at most."""
    low = marks & ((1 << BLOCK) - 1)
    high = (marks >> BLOCK) & ((1 << BLOCK) - 1)
    rows, found = [], []
    for a in range(max_bits + 1):
        left = anchors.near(low, a)
        for b in range(max_bits + 1 - a):
            right = anchors.near(high, b)
            pairs = np.where((left[:, :, None] < 0) | (right[:, None, :] < 0), -1,
                             left[:, :, None] << 12 | right[:, None, :]).reshape(len(marks), -1)
            row, column = np.nonzero(pairs >= 0)
            rows.append(row)
            found.append(pairs[row, column])
    return np.concatenate(rows), np.concatenate(found)


def _at_anchors(marks: DataFrame, max_bits: int) -> DataFrame:
    """``anchor, fingerprint`` for every anchor within the radius plus ``max_bits``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(max_bits)
        for batch in batches:
            for start in range(0, len(batch), 2000):
                values = batch.column(0).slice(start, 2000).to_numpy(zero_copy_only=False)
                rows, found = near_anchors(values, anchors, max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int32)), pa.array(values[rows])],
                    names=["anchor", "fingerprint"])
    return marks.select("fingerprint").mapInArrow(run, "anchor int, fingerprint long")


def near_pairs(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    homes = _at_anchors(marks, 0).withColumnRenamed("fingerprint", "home")
    visitors = _at_anchors(marks, max_bits)
    return (visitors.join(homes, "anchor")
            .where((F.col("fingerprint") != F.col("home"))
                   & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("home"))) <= max_bits))
            .select(F.least("fingerprint", "home").alias("a"), F.greatest("fingerprint", "home").alias("b"))
            .distinct())


def near_duplicate_groups(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, component, component_id`` for the distinct fingerprints of
    ``marked(doc_id, fingerprint)``. Fingerprints at most ``max_bits`` bits apart share a
    ``component``, and ``component_id`` is the smallest doc_id in it."""
    marks = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                   "simhash-marks")
    joined = connected_components(near_pairs(marks, max_bits))
    grouped = (marks.join(joined, marks["fingerprint"] == joined["node"], "left")
               .select("fingerprint", "first_id",
                       F.coalesce("component", "fingerprint").alias("component")))
    # Written first, so that Spark can split the join where one component is very large.
    smallest = stored(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash-smallest")
    return stored(grouped.drop("first_id").join(smallest, "component"), "simhash-groups")


def simhash_report(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id among its near-duplicates, itself included.

    Texts without words (null, empty or blank) share fingerprint 0, which links like any
    other. Repeated rows and ids get a row each. Null ids are passed over as component
    ids; a component of nothing else has none.
    """
    marked = stored(fingerprints(docs.select("doc_id", "text"), shingle_words), "simhash")
    return (marked.join(near_duplicate_groups(marked, max_bits), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row of each group stays, that with
    the smallest doc_id (null ids last)."""
    rows = docs.select(F.struct("*").alias("doc"))
    key = [F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.text").alias("text_hash")]
    marked = stored(fingerprints(rows.select(*key, "doc.text"), shingle_words), "simhash")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    texts = stored(marked.join(near_duplicate_groups(marked, max_bits), "fingerprint")
                   .groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")), "simhash-texts")
    first = stored(texts.groupBy("component").agg(F.min(place).alias("first")), "simhash-first")
    verdicts = stored(texts.join(first, "component").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "n",
        (place == F.col("first")).alias("stays")), "simhash-verdicts")

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    kept = rows.select("doc", *key).join(verdicts.where(~F.col("stays")), same, "left_anti")
    repeated = verdicts.where("stays and n > 1")
    if repeated.take(1):  # rows that repeat both id and text
        kept = kept.join(repeated, same, "left_anti").unionByName(
            kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]))
    return kept.select("doc.*")


def simhash_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate groups of all documents."""
    return simhash_report(table(spark, source_dir, "documents"))
