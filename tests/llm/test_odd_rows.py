"""Every operator takes odd and empty tables, and columns named like its own."""

import os

import pytest
from pyspark.sql import functions as F

from marketlake.llm import (byte_bpe, exact_dedup, license_scan, line_dedup, mixing, quality_model,
                            quality_rules, simhash, token_counts, warc)

CLASHING = ["size", "text_hash", "words", "lines", "line", "removed", "kept", "fingerprint", "component",
            "threshold", "passes", "copies", "s", "hash", "n", "doc_key", "clean_text", "hit", "row", "col"]

REPORTS = {
    "quality_rules": lambda d: quality_rules.measured(d).select("doc.doc_id", "kept"),
    "mixing": mixing.mix_report,
    "exact_dedup": exact_dedup.group_equal_texts,
    "simhash": simhash.simhash_report,
    "byte_bpe": lambda d: byte_bpe.encode_documents(d, byte_bpe.default_ranks()),
    "token_counts": lambda d: token_counts.token_counts(
        d, os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)),
    "quality_model": lambda d: quality_model.score_quality(
        d, d.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))),
    "license_scan": lambda d: license_scan.scan_licences(
        d.select(F.concat_ws("/", "source", F.col("doc_id").cast("string")).alias("path"), "text")),
}
FILTERS = {
    "quality_rules": quality_rules.clean_documents,
    "line_dedup": line_dedup.drop_repeated_lines,
    "simhash": simhash.drop_near_duplicates,
    "mixing": mixing.mix_documents,
}


def clashing(df):
    return df.select("*", *[F.lit("extra").alias(c) for c in CLASHING])


@pytest.mark.parametrize("name", REPORTS)
def test_reports_give_a_row_per_row(odd_docs, name):
    assert REPORTS[name](clashing(odd_docs)).count() == odd_docs.count()
    assert REPORTS[name](odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_the_columns_they_get(odd_docs, name):
    out = FILTERS[name](clashing(odd_docs))
    assert out.columns == clashing(odd_docs).columns
    assert {r["size"] for r in out.collect()} == {"extra"}
    assert FILTERS[name](odd_docs.limit(0)).count() == 0


def test_archives_of_odd_pages(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a/\nx", "<p>é</p>", 0), (2, None, "<p>é</p>", 0), (3, "http://b", None, 0), (4, "http://c", "", 0),
         (4, "http://c", "", 0), (None, "http://d", "only here", 0)],
        "page_id long, url string, html string, shard int")
    warc.write_archives(pages, f"file://{tmp_path}/all")
    rows = warc.read_archives(spark, f"file://{tmp_path}/all").collect()
    found = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows}
    assert len(rows) == 6 and found == {
        ("urn:page:1", "revisit", "urn:page:2", 9), ("urn:page:2", "response", None, 9),
        ("urn:page:3", "revisit", "urn:page:4", 0), ("urn:page:4", "response", None, 0),
        ("urn:page:4", "revisit", "urn:page:4", 0), ("urn:page:", "response", None, 9)}
    warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")
    assert warc.read_archives(spark, f"file://{tmp_path}/none").count() == 0
