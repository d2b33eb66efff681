"""Write pages as WARC archives and read archives back as a table of payload chunks.

A record's payload is written and read piece by piece: the chunk table has one row per record and chunk
number, with the size and SHA-1 so far, so that no task holds a whole oversized record again.  Records
whose payload was stored before become short ``revisit`` records that refer to the first one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.llm.common import text_slices, written
from fairscope.session import output_path

CHUNK_BYTES = 1 << 20
ROW_BYTES = 8 << 20
#: Signs that stand for themselves in a URL, beside letters and digits.
URL_SIGNS = "%/:?#[]@!$&'()*+,;=~-._"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
CHUNKS = ("archive string, record_id bigint, record_type string, refers_to bigint, chunk int, data binary, "
          "bytes_so_far bigint, sha1_so_far binary, is_last boolean, declared_bytes bigint, declared_digest string")


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a URI (file, hdfs, s3, gs)."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def record_head(page: int | None, url: str | None, date: str, kind: str, refers_to: int | None, digest: str, payload: int, block: int) -> bytes:
    """WARC header lines; ids are URNs of the page ids, or random ones for pages without id.

    A page without URL has its record's URN as target.  White space and control characters of a URL are escaped.
    """
    urn = f"urn:uuid:{uuid.uuid4()}" if page is None else f"urn:page:{page}"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{urn}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url, safe=URL_SIGNS) if url else urn}"]
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {payload}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {block}"]
    return "\r\n".join([*lines, "", ""]).encode()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one compressed archive per task into ``folder``; returns their paths and record counts.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``refers_to`` (null: store the payload).  A task that runs again
    writes a new file; only the files listed in the result count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        store, root = opened(folder)
        store.create_dir(root, recursive=True)
        name, records = f"{root}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for part in text_slices(batches, "html", ROW_BYTES):
                for i, (page, url, refers) in enumerate(zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "refers_to")), strict=True)):
                    value = part.column("html")[i].as_buffer()
                    payload = memoryview(value) if value is not None else memoryview(b"")
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    http = HTTP_HEAD % len(payload)
                    stored = refers is None
                    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
                        member.write(record_head(page, url, date, "response" if stored else "revisit", refers, digest, len(payload), len(http) + len(payload) * stored))
                        member.write(http)
                        for at in range(0, len(payload) * stored, CHUNK_BYTES):
                            member.write(payload[at:at + CHUNK_BYTES])
                        member.write(b"\r\n\r\n")
                    records += 1
        yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})

    return written(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "archive string, records bigint"), "archives")


def record_chunks(stream, archive: str, chunk_bytes: int, with_data: bool):
    """Rows of the chunk table from one uncompressed archive stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        head = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(": ")
            head[key] = value
        number = lambda key: None if (x := head.get(key, "<urn:uuid:")).startswith("<urn:uuid:") else int(x.removeprefix("<urn:page:").removesuffix(">"))
        left = number("Content-Length")
        while left and (line := stream.readline()):
            left -= len(line)
            if line == b"\r\n":
                break
        digest, size, chunk = hashlib.sha1(), 0, 0
        while left or not chunk:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"{archive} ends within record {number('WARC-Record-ID')}")
            left -= len(data)
            size += len(data)
            digest.update(data)
            yield (archive, number("WARC-Record-ID"), head["WARC-Type"], number("WARC-Refers-To"), chunk, data if with_data else None,
                   size, digest.digest(), not left, number("X-Payload-Length"), head["WARC-Payload-Digest"].removeprefix("sha1:"))
            chunk += 1


def read_archives(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives listed in ``archives`` (under ``folder``), one task per archive.

    A stored record without payload has one empty chunk, as has a revisit.  ``declared_*`` repeat the
    header, which for a revisit describes the full payload.
    """
    names = [x.split()[0] for x in CHUNKS.split(", ")]

    def run(batches):
        store, _ = opened(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(name, compression=None, buffer_size=1 << 20) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in record_chunks(stream, name, chunk_bytes, with_data):
                        rows.append(row)
                        size += len(row[5] or b"") + 200
                        if size >= ROW_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.bool_(), pa.int64(), pa.string()]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(run, CHUNKS)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``refers_to``: the smallest page id with an equal payload, null for that page itself.

    Payloads under ``min_bytes`` are always stored.  A page without id is never referred to; rows that
    repeat the first page's id are stored as it is.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.when(F.octet_length("html") >= min_bytes, F.sha2("html", 256)).alias("digest")
    repeated = (pages.select("page_id", digest).where("digest is not null").groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (pages.select("page_id", "url", "html", digest).join(repeated, "digest", "left")
            .select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and report each record's payload."""
    folder = output_path(spark, "warc", uuid.uuid4().hex)
    archives = write_archives(with_revisits(spark.read.parquet(f"{base_dir}/pages.parquet")), folder)
    last = read_archives(archives, folder, with_data=False).where("is_last")

    def digests(batches):
        for b in batches:
            revisit = [x == "revisit" for x in b.column("record_type").to_pylist()]
            read = [base64.b32encode(x).decode() for x in b.column("sha1_so_far").to_pylist()]
            told = b.column("declared_digest").to_pylist()
            sizes = [d if r else s for r, s, d in zip(revisit, b.column("bytes_so_far").to_pylist(), b.column("declared_bytes").to_pylist(), strict=True)]
            if bad := [p for p, r, x, y in zip(b.column("record_id").to_pylist(), revisit, read, told, strict=True) if not r and x != y]:
                raise ValueError(f"payload digest of record {bad[0]} differs from its header")
            yield pa.RecordBatch.from_arrays([b.column("record_id"), pa.array(sizes, pa.int64()), pa.array(told, pa.string()), b.column("record_type"), b.column("refers_to")],
                                             names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return last.mapInArrow(digests, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
