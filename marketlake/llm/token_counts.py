"""Token counts of whole texts, without keeping the tokens.

Texts reach the tokenizer in Arrow batches that are regrouped by bytes, so a few long
texts weigh as much as many short ones. A text longer than a group is split at safe
boundaries. The tokenizer gets each group's words in one call, those it has counted before
left out, and only their numbers of tokens are kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import table
from marketlake.llm.safe_split import long_pieces, word_pieces

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
BATCH_BYTES = 4_000_000
KNOWN_PIECES = 500_000


def piece_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, for the tokenizer file at ``path``."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in
                          tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _balanced(texts: list[str], batch_bytes: int, splits: bool) -> Iterator[list[tuple[int, str]]]:
    """Groups of about ``batch_bytes`` UTF-8 bytes of numbered texts; a longer text comes in parts."""
    group, size = [], 0
    for i, text in enumerate(texts):
        for part in long_pieces(text, batch_bytes) if splits else [text]:
            group.append((i, part))
            size += len(part) if part.isascii() else len(part.encode())
            if size >= batch_bytes:
                yield group
                group, size = [], 0
    if group:
        yield group


def count_batches(batches: Iterator[pa.RecordBatch], path: str, splits: bool,
                  limit: int, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    """Token counts for Arrow batches of ``(doc_id, text)``."""
    count = piece_counter(path)
    known: dict[str, int] = {}

    def counted(parts: list[str]) -> list[int]:
        if not splits:
            return count(parts)
        if len(known) > KNOWN_PIECES:
            known.clear()
        words = [word_pieces(part) for part in parts]
        new = list({word: None for part in words for word in part if word not in known})
        known.update(zip(new, count(new), strict=True))
        return [sum(map(known.__getitem__, part)) for part in words]

    for batch in batches:
        texts = batch.column("text").fill_null("")
        n_bytes = pa.compute.binary_length(texts).cast(pa.int64())
        n_tokens = [0] * len(batch)
        for group in _balanced(texts.to_pylist(), batch_bytes, splits):
            for (i, _), n in zip(group, counted([part for _, part in group]), strict=True):
                n_tokens[i] += n
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), n_bytes, pa.array(n_tokens, pa.int64()),
             pa.array([n > limit for n in n_tokens], pa.bool_())],
            names=["doc_id", "n_bytes", "n_tokens", "over_limit"])


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more tokens than ``limit``).

    ``tokenizer_path`` is a ``.json`` or ``.model`` file that every executor can open. No
    begin, end or padding tokens are added and nothing is truncated. A null or empty text
    has no tokens. Only byte-level tokenizers take split texts; for others the texts stay
    whole. Repeated rows and ids get a row each; an empty table gives none.
    """
    splits = is_byte_level(tokenizer_path)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: count_batches(batches, tokenizer_path, splits, limit, batch_bytes),
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def is_byte_level(path: str) -> bool:
    """Whether the tokenizer file splits texts by the byte-level pattern and nothing else."""
    if not path.endswith(".json"):
        return False
    import json
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    split = config.get("pre_tokenizer") or {}
    return (config.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] or "\n" in t["content"]
                        for t in config.get("added_tokens", [])))


def token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, by the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts(table(spark, source_dir, "documents"), path)
