import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs(spark):
    """Documents from (doc_id, text[, source]) tuples."""
    def make(rows):
        full = [(i, t, "en", rest[0] if rest else "web", len(t or "")) for i, t, *rest in rows]
        return spark.createDataFrame(full, SCHEMA)
    return make


@pytest.fixture
def odd_docs(docs):
    """Made-up odd rows: nulls, empty, blank and very long texts, repeated ids and rows."""
    long_text = "\n".join(f"Line {i} of a rather long text, which goes on for a while." for i in range(3000))
    return docs([(None, None, None), (None, "a null id, and a text.", None), (1, "", "a"), (2, " \n\t ", "a"),
                 (3, long_text, "b"), (4, long_text.upper(), "b"), (5, "x" * 100_000, "b"),
                 (6, "twice the same row", "c"), (6, "twice the same row", "c"), (6, "another text", "c"),
                 (8, "A plain paragraph of prose, with enough different words in it to count as a document: it says one "
                     "thing, then another, and stops before anyone gets tired of reading.", "c"),
                 (7, "Ünïcödé 漢字 \U0001f600 <|endoftext|> text", "é")])


@pytest.fixture
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
