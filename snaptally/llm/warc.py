"""Web archives: write pages as WARC records and stream them back in chunks.

Archives are WARC 1.1 files with one gzip member per record.  A payload that
another record holds already is written as a revisit.  Reading gives a table
with a row per chunk of a record, so no task ever holds a whole payload; each
row carries the length and the SHA-1 digest of the payload up to its end.

Files are opened with pyarrow's file systems, so the folder may be local and
shared, or in any store these know.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.plans.output import new_version_path, write_table

CHUNK = 1 << 20
#: Shorter payloads are always written out.
MIN_REVISIT = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("page_id long, chunk long, data binary, bytes long, digest string, record_type string, "
          "refers_to long, complete boolean, record_id string")


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    folder = re.sub(r"^file:/(?!/)", "file:///", folder)
    return fs.FileSystem.from_uri(folder)


def _digest_header(hex_digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def record_parts(page_id: int | None, url: str | None, payload: memoryview, digest: str,
                 refers_to: int | None) -> Iterator[bytes]:
    """A record's bytes, in pieces of at most CHUNK."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = len(payload) if refers_to is None else 0
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: {_digest_header(digest)}",
            "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(http) + body}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    yield ("\r\n".join(head) + "\r\n\r\n").encode() + http
    for at in range(0, body, CHUNK):
        yield payload[at:at + CHUNK]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record under ``folder``.

    Of records with equal payloads of at least MIN_REVISIT bytes, the one with
    the largest page_id holds the payload and the others refer to it.  A null
    html is an empty payload.  Returns (path, records), the files of tasks
    that succeeded; what a lost task left behind is not listed.
    """
    html = F.coalesce(pages["html"].cast("string"), F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"),
                        pages["url"].cast("string").alias("url"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    holders = (rows.where(F.octet_length("payload") >= MIN_REVISIT).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
               .where("n > 1").select("digest", "holder"))
    rows = rows.join(holders, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i] for c in batch.schema.names}
                    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=5, mtime=0) as member:
                        for part in record_parts(row["page_id"].as_py(), row["url"].as_py(),
                                                 memoryview(row["payload"].as_buffer()),
                                                 row["digest"].as_py(), row["refers_to"].as_py()):
                            member.write(part)
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return (rows.select("page_id", "url", "payload", "digest", "refers_to")
            .mapInArrow(run, "path string, records long"))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to an empty one, names in lower case."""
    found: dict[str, str] = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page(value: str) -> int | None:
    number = re.search(r"page:(\d+|-\d+)>", value)
    return int(number[1]) if number else None


def _sha1(value: str) -> str | None:
    """The hex form of a digest header in base 32 or hex; None for other digests."""
    kind, _, text = value.strip().partition(":")
    if kind.lower() != "sha1" or len(text) not in (32, 40):
        return None
    return text.lower() if len(text) == 40 else base64.b32decode(text, casefold=True).hex()


def _skip(stream: io.BufferedIOBase, count: int) -> None:
    while count > 0 and (data := stream.read(min(count, CHUNK))):
        count -= len(data)


def read_records(stream: io.BufferedIOBase, size: int = CHUNK) -> Iterator[tuple]:
    """The chunk rows of an opened archive, see CHUNKS.

    Records other than responses and revisits are passed over.  A payload is
    checked against its SHA-1 digest where the record states one.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines that end a record
        head = _headers(stream)
        left = int(head["content-length"])
        if head["warc-type"] not in ("response", "revisit"):
            _skip(stream, left)
            continue
        stated = _sha1(head.get("warc-payload-digest", ""))
        http = {}
        in_http = head.get("content-type", "").startswith("application/http")
        if in_http and left > 0:
            left -= len(stream.readline())
        while in_http and left > 0:
            line = stream.readline()
            left -= len(line)
            if not line.strip():
                break
            name, _, value = line.decode("utf-8", "replace").partition(":")
            http[name.strip().lower()] = value.strip()
        page = _page(head["warc-record-id"])
        if head["warc-type"] == "revisit":
            length = http.get("content-length", "")
            yield (page, 0, b"", int(length) if length.isdecimal() else None, stated, "revisit",
                   _page(head.get("warc-refers-to", "")), True, head["warc-record-id"])
            _skip(stream, left)
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(size, left))
            left -= len(data)
            done += len(data)
            digest.update(data)
            last = left <= 0 or not data
            if last and (left > 0 or stated not in (None, digest.hexdigest())):
                raise ValueError(f"record {head['warc-record-id']} is damaged")
            yield (page, chunk, data, done, digest.copy().hexdigest(), "response", None, last,
                   head["warc-record-id"])
            chunk += 1
            if last:
                break


def read_archives(files: DataFrame) -> DataFrame:
    """The chunk table of archives listed in ``files`` (path).

    record_id and chunk (from 0) name a row; page_id is null in archives that
    this module did not write; data is the chunk; bytes and
    digest are those of the payload up to here; complete marks the last chunk.
    A revisit is one row with no data and with the full payload's length and
    digest, or null where the record doesn't state them.
    """
    columns = [c.split()[0] for c in CHUNKS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("chunk", pa.int64()), ("data", pa.binary()),
                            ("bytes", pa.int64()), ("digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("complete", pa.bool_()), ("record_id", pa.string())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, at = open_folder(path)
                rows, held = [], 0
                with system.open_input_stream(at, compression=None) as raw, \
                        gzip.GzipFile(fileobj=raw) as stream:
                    for row in read_records(io.BufferedReader(stream, CHUNK)):
                        rows.append(row)
                        held += len(row[2]) + 200
                        if held > 4 * CHUNK:
                            yield pa.RecordBatch.from_pylist(
                                [dict(zip(columns, r)) for r in rows], schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows], schema)

    return files.select("path").mapInArrow(run, CHUNKS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back, and report what they hold.

    One row per row of ``pages``: page_id, payload_bytes, payload_digest,
    record_type (response or revisit) and refers_to.
    """
    spark = pages.sparkSession
    folder = new_version_path(spark, "archives")
    files = write_table(write_archives(pages, folder), new_version_path(spark, "archive_files"))
    count = max(files.count(), 1)
    return (read_archives(files.repartition(count, "path")).where("complete")
            .select("page_id", F.col("bytes").alias("payload_bytes"),
                    F.col("digest").alias("payload_digest"), "record_type", "refers_to"))
