"""WARC archives of pages, written by all tasks and read back as a table of payload chunks.

Pages with equal payloads are stored once: the first is a ``response`` record, the others are
``revisit`` records that refer to it.  The reader never holds a whole record: it yields a row per
chunk with the SHA-1 of the payload up to there, so the last chunk carries the payload's digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmart.llm.shared_files import attempt_file, located
from blockmart.llm.stored import look_up, stored, with_chunk
from blockmart.operators.sizing import broadcast_if_small

RECORD = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
MOST_BROADCAST_REVISITS = 100_000
CHUNKS = (
    "record_id string, record_type string, refers_to string, target_uri string, stated_digest string, "
    "stated_bytes long, chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean"
)


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int) -> DataFrame:
    """``id, digest, refers_to`` of every page whose payload a page with a smaller id has too."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.unhex(F.sha1(payload)).alias("digest"), F.octet_length(payload).alias("bytes"))
    rows = stored(with_chunk(rows.where(F.col("bytes") >= least_bytes)), "payload-digests")
    first = rows.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return look_up(rows, first, ["digest"]).where("id <> refers_to").select("id", "digest", "refers_to").distinct()


def write_record(out, record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> None:
    """Append one record as a gzip member of its own."""
    stated = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kept = payload if refers_to is None else b""
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD}{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(hashlib.sha1(payload).digest())}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(stated) + len(kept)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <{RECORD}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
        member.write("\r\n".join(fields).encode() + b"\r\n\r\n" + stated)
        for i in range(0, len(kept), CHUNK_BYTES):
            member.write(kept[i : i + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write one archive per task below ``folder``; returns ``path, records`` of the archives that count.

    A null payload is empty.  Payloads of at least ``least_bytes`` that several pages have are stored
    with the smallest id; rows that repeat an id and its payload are all stored.  A row without an id is
    stored whole, as a record without one.
    """
    again = broadcast_if_small(revisits(pages, id_col, payload_col, least_bytes), MOST_BROADCAST_REVISITS)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    told = given.withColumn("digest", F.unhex(F.sha1("payload"))).join(again, ["id", "digest"], "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = attempt_file(folder, task.partitionId(), task.taskAttemptId(), ".warc.gz")
        out, records = None, 0
        for batch in batches:
            if out is None:
                system, place = located(path)
                system.create_dir(located(folder)[1], recursive=True)
                out = system.open_output_stream(place)
            for record_id, url, data, refers_to in zip(*batch.columns, strict=True):
                write_record(out, record_id.as_py() or "", url.as_py(), data.as_py(), refers_to.as_py(), date)
            records += batch.num_rows
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    texts = told.select(F.col("id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    return stored(texts.mapInArrow(write, "path string, records long"), "archives")


def _fields(stream) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(uri: str | None) -> str | None:
    return (uri or "").strip("<>").removeprefix(RECORD) or None


def read_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for every record of an archive; a payload without bytes has one empty chunk."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        record = _fields(stream)
        length = int(record["content-length"])
        status = stream.readline()
        at = len(status)
        stated = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            stated[name.lower()] = value.strip()
            at += len(line)
        missing, so_far, chunk, digest = length - at - 2, 0, 0, hashlib.sha1()
        shared = (
            _page(record["warc-record-id"]),
            record["warc-type"],
            _page(record.get("warc-refers-to")),
            record.get("warc-target-uri"),
            record["warc-payload-digest"].removeprefix("sha1:"),
            int(stated["content-length"]),
        )
        while chunk == 0 or missing > 0:
            data = stream.read(min(chunk_bytes, missing)) if missing else b""
            if missing and not data:
                raise EOFError("the archive ends within a record")
            digest.update(data)
            missing, so_far = missing - len(data), so_far + len(data)
            yield (*shared, chunk, data, so_far, base32_sha1(digest.digest()), missing == 0)
            chunk += 1


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table (``CHUNKS``) of the archives that ``write_archives`` returned."""
    names = [x.split()[0] for x in CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = located(path)
                rows, held = [], 0
                with system.open_input_stream(place) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in read_chunks(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row[7]) + 500
                        if held >= BATCH_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return archives.select("path").repartition(archives.count() or 1, "path").mapInArrow(read, CHUNKS)


def payloads(chunks: DataFrame) -> DataFrame:
    """One row per record: ``record_id, payload_bytes, payload_digest, record_type, refers_to``.

    A response's size and digest are those of the bytes read, which must agree with what it states;
    a revisit has only what it states.
    """
    read = F.col("record_type") == "response"
    differs = read & ((F.col("digest_so_far") != F.col("stated_digest")) | (F.col("bytes_so_far") != F.col("stated_bytes")))
    return chunks.where("last").select(
        "record_id",
        F.when(differs, F.raise_error(F.concat(F.lit("damaged record "), "record_id"))).otherwise(F.col("stated_bytes")).cast("long").alias("payload_bytes"),
        F.when(read, F.col("digest_so_far")).otherwise(F.col("stated_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
