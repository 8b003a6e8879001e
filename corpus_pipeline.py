"""From raw documents to tokens: clean, deduplicate, mix and encode.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. Its result is written
as Parquet and read again as the next stage's ``docs``, so a stage can be rerun alone.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.byte_bpe import default_ranks, encode_documents
from marketlake.llm.common import stored, table
from marketlake.llm.line_dedup import drop_repeated_lines
from marketlake.llm.mixing import mix_documents
from marketlake.llm.quality_rules import clean_documents
from marketlake.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take out lines that are not prose, and documents that consist of them."""
    return clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier document's."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources meet their target weights."""
    return mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the texts; the digest of the decoded bytes shows that nothing was lost."""
    return encode_documents(docs, default_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
