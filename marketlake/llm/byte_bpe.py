"""Byte-level BPE encoding and decoding with a local rank file.

The tiktoken library encodes; long texts reach it in pieces cut at safe boundaries, so a
task holds the tokens of one piece besides the batch. Decoding joins raw bytes, since a
token may end within a character.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import table
from marketlake.llm.safe_split import long_pieces

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern these rank files were trained with.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")
PIECE_CHARS = 200_000
BATCH_ROWS = 1_000
# Runs of white space too long for the library's pattern matching; the pattern takes
# such a run in one piece, but for its last character when a word follows.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


class ByteBpe:
    """Encoder and decoder for the rank file at ``path``, without special tokens."""

    def __init__(self, path: str, piece_chars: int = PIECE_CHARS):
        import tiktoken
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.piece_chars = piece_chars
        self.by_pattern = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                            special_tokens={})
        self.unsplit = tiktoken.Encoding("ranks-unsplit", pat_str=r"(?s:.+)",
                                         mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> Iterator[list[int]]:
        """The text's token ids, one list for each piece."""
        start = 0
        for blank in LONG_BLANK.finditer(text) if len(text) >= 50_000 else ():
            end = blank.end() - (blank.end() < len(text))
            yield from self._encode_pieces(text[start:blank.start()])
            yield self.unsplit.encode_ordinary(text[blank.start():end])
            start = end
        yield from self._encode_pieces(text[start:])

    def _encode_pieces(self, text: str) -> Iterator[list[int]]:
        for piece in long_pieces(text, self.piece_chars):
            yield self.by_pattern.encode_ordinary(piece)

    def decode(self, ids: list[int]) -> bytes:
        return self.by_pattern.decode_bytes(ids)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(docs: DataFrame, rank_path: str, keep_ids: bool = True) -> DataFrame:
    """Encode every text, decode it again, and keep the tokens with digests of both.

    Per row of ``docs(doc_id, text)``: ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas), ``decoded_sha256`` (of the decoded bytes), both in lower-case hex,
    and, unless ``keep_ids`` is off, the ``ids``. A null text counts as empty.
    ``rank_path`` must be readable on every executor.
    """
    def encoded(bpe: ByteBpe, decimal: list[str], text: str) -> tuple:
        count, of_ids, of_bytes, kept = 0, hashlib.sha256(), hashlib.sha256(), []
        for ids in bpe.encode(text):
            if ids:
                of_ids.update(("," * bool(count) + ",".join(map(decimal.__getitem__, ids))).encode())
                of_bytes.update(bpe.decode(ids))
                count += len(ids)
                if keep_ids:
                    kept.append(np.array(ids, np.int32))
        return count, of_ids.hexdigest(), of_bytes.hexdigest(), *(
            [np.concatenate(kept) if kept else np.zeros(0, np.int32)] if keep_ids else [])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(rank_path)
        decimal = [str(i) for i in range(bpe.by_pattern.n_vocab)]
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                columns = zip(*(encoded(bpe, decimal, text.as_py() or "") for text in part.column("text")),
                              strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     *(pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True))],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:len(kinds) + 1])

    kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())][:3 + keep_ids]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
             + ", ids array<int>" * keep_ids)


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, bytes`` from ``encoded(doc_id, ids)``: the tokens' raw bytes, joined."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(rank_path)
        for batch in batches:
            texts = [bpe.decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary())], names=["doc_id", "bytes"])
    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(
        run, "doc_id long, bytes binary")


def byte_bpe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document by the multilingual ranks in ``$TOKENIZER_DIR``."""
    return encode_documents(table(spark, source_dir, "documents"), default_ranks(), keep_ids=False)
