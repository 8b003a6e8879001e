"""Writing web pages as WARC archives, and reading them back.

The writer is deterministic: the same pages give the same files whatever the cluster or
the order of its tasks. Records are dealt to shards by ranges of a hash, sorted in their
shard and written to files that roll over at a compressed size. Headers and digests are
made anew from the payloads. Tasks write under temporary names; a manifest of the
attempts that Spark accepted says which files get their final names, so lost executors
and repeated attempts leave no doubled records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import stored, table
from marketlake.operators.joins import bounded_broadcast
from marketlake.session import scratch_path

SHARD_BYTES = 128_000_000
FILE_BYTES = 64_000_000
MIN_REVISIT_BYTES = 0
CAPTURE_DATE = "1970-01-01T00:00:00Z"
ID_PREFIX = "urn:page:"

MANIFEST = "name string, written_as string, records long, bytes long"
RECORD = ("record_id string, record_type string, url string, payload_bytes long, "
          "payload_digest string, refers_to string, payload binary")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own, without a time stamp."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {CAPTURE_DATE}",
             *(f"{name}: {value}" for name, value in headers.items()),
             f"WARC-Block-Digest: sha1:{digest(block)}", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(wbits=31)
    return b"".join((packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n"),
                     packer.compress(block), packer.compress(b"\r\n\r\n"), packer.flush()))


def page_record(page_id: int | None, url: str | None, payload: bytes, size: int, sha1: bytes,
                refers_to: int | None, revisit: bool) -> bytes:
    """A response with its payload, or a revisit that has only the HTTP headers."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    headers = {"WARC-Record-ID": f"<{ID_PREFIX}{'' if page_id is None else page_id}>",
               "WARC-Target-URI": "".join((url or "").splitlines()),
               "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
               "Content-Type": "application/http; msgtype=response"}
    if not revisit:
        return record("response", headers, http + payload)
    headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": f"<{ID_PREFIX}{'' if refers_to is None else refers_to}>"}
    return record("revisit", headers, http)


def _write_shards(root: str, file_bytes: int):
    """A task that writes the shards it gets, in order, and reports its files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        attempt = f"{folder}/attempts/{uuid.uuid4().hex}"
        out, shard, part, records, size, last = None, None, 0, 0, 0, None

        def closed() -> pa.RecordBatch:
            out.close()
            name = f"pages-{shard:06d}-{part:04d}.warc.gz"
            return pa.RecordBatch.from_pylist([{"name": name, "written_as": f"{attempt}/{name}",
                                                "records": records, "bytes": size}])

        for batch in batches:
            for start in range(0, len(batch), 100):
                for row in batch.slice(start, 100).to_pylist():
                    if out and (row["shard"] != shard or size >= file_bytes):
                        yield closed()
                        out, part = None, part + 1 if row["shard"] == shard else 0
                    if out is None:
                        store.create_dir(attempt, recursive=True)
                        shard, records = row["shard"], 0
                        name = f"pages-{shard:06d}-{part:04d}.warc.gz"
                        out = store.open_output_stream(f"{attempt}/{name}", compression=None)
                        info = record("warcinfo", {"WARC-Record-ID": f"<urn:file:{name}>",
                                                   "WARC-Filename": name,
                                                   "Content-Type": "application/warc-fields"},
                                      b"format: WARC File Format 1.1\r\n")
                        out.write(info)
                        size = len(info)
                    # Rows that repeat page and payload are neighbours: the first responds.
                    this = row["page_id"], row["sha1"]
                    again = row["repeated"] and this == last
                    data = page_record(row["page_id"], row["url"], row["payload"] or b"", row["size"],
                                       row["sha1"], row["keep_id"], row["revisit"] or again)
                    out.write(data)
                    records, size, last = records + 1, size + len(data), this
        if out:
            yield closed()
    return run


def _commit(root: str):
    """A task that gives the listed files their final names; doing it twice does no harm."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        for batch in batches:
            for row in batch.to_pylist():
                if store.get_file_info(row["written_as"]).type != fs.FileType.NotFound:
                    store.move(row["written_as"], f"{folder}/{row['name']}")
            yield batch
    return run


def write_archives(pages: DataFrame, root: str, shard_bytes: int = SHARD_BYTES,
                   file_bytes: int = FILE_BYTES, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives in the new folder ``root``; returns
    the manifest of its files.

    ``root`` is a URI that executors can write to. A null html is an empty payload. Of equal
    payloads of at least ``min_revisit_bytes`` bytes, the page with the largest id holds
    the response and the others revisit it; of rows that repeat that page, the first.
    An empty table gives no files.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.octet_length(html).alias("size"),
                        F.unhex(F.sha1(html)).alias("sha1"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    repeated = stored(rows.where(F.col("size") >= min_revisit_bytes).groupBy("sha1")
                      .agg(F.max("page_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("sha1", "keep_id", F.lit(True).alias("repeated")), "repeated-payloads")
    place = F.xxhash64("page_id", "sha1")
    revisit = F.coalesce(F.col("repeated") & ~F.col("page_id").eqNullSafe(F.col("keep_id")), F.lit(False))
    written = stored(
        rows.join(bounded_broadcast(repeated), "sha1", "left")
        .select("page_id", "url", "size", "sha1", "keep_id", "repeated", revisit.alias("revisit"),
                F.when(~revisit, F.col("payload")).alias("payload"), place.alias("place"),
                F.shiftright(F.shiftrightunsigned(place, 33) * shards, 31).cast("int").alias("shard"))
        .repartition(shards, "shard").sortWithinPartitions("shard", "place", "page_id", "url")
        .mapInArrow(_write_shards(root, file_bytes), MANIFEST), "archive-attempts")
    written.mapInArrow(_commit(root), MANIFEST).write.parquet(f"{root}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{root}/manifest")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an unpacked archive."""
    while stream.readline():  # the version line
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        yield headers, block


def read_archives(spark: SparkSession, root: str, payloads: bool = True) -> DataFrame:
    """The page records of the archives that the manifest in ``root`` lists, one row each.

    A response's length and digest are taken from its payload, and an archive whose
    headers disagree is an error; a revisit's are those of the payload it stands for.
    Without ``payloads`` that column is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{folder}/{name}", compression=None) as packed, \
                        gzip.open(packed) as unpacked:
                    for headers, block in parse_records(io.BufferedReader(unpacked, 1 << 16)):
                        if headers["warc-type"] == "warcinfo":
                            continue
                        row = page_row(headers, block)
                        held += len(row["payload"] or b"") if payloads else 100
                        rows.append(row if payloads else row | {"payload": None})
                        if held > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    text, whole = pa.string(), pa.int64()
    schema = pa.schema([("record_id", text), ("record_type", text), ("url", text), ("payload_bytes", whole),
                        ("payload_digest", text), ("refers_to", text), ("payload", pa.binary())])
    files = spark.read.schema(MANIFEST).parquet(f"{root}/manifest").select("name")
    return files.repartition(max(1, files.count()), "name").mapInArrow(run, RECORD)


def page_row(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    expected = headers["warc-payload-digest"].removeprefix("sha1:")
    size = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
    revisit = headers["warc-type"] == "revisit"
    if not revisit and (digest(payload), len(payload)) != (expected, size):
        raise ValueError(f"damaged record {headers['warc-record-id']}")
    return {"record_id": headers["warc-record-id"][1:-1], "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"], "payload_bytes": size, "payload_digest": expected,
            "refers_to": headers["warc-refers-to"][1:-1] if revisit else None,
            "payload": None if revisit else payload}


def warc_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page under the shared folder, then list the records read back."""
    root = scratch_path(spark, "archives")
    write_archives(table(spark, source_dir, "pages"), root)

    def page(column: str):
        number = F.substring(column, len(ID_PREFIX) + 1, 30)
        return F.when(number != "", number).cast("long")

    return read_archives(spark, root, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "url")
