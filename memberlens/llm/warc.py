"""WARC archives: writing crawled pages and reading archives in parallel byte ranges.

Every record is a gzip member of its own.  The reader cuts each archive into
byte ranges and gives each range to a task.  A task looks for the gzip magic
bytes, accepts a candidate only if it unpacks to a WARC header, and then owns
every record that starts inside its range, reading past the end of the range to
finish the last one.  So one archive is read by many tasks, and each record by
exactly one.  A page may be an archive itself, whose records a range that begins
inside it takes for its own; what lies inside the last record of an earlier range
is therefore dropped.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.workers import share
from memberlens.session import output_dir

GZIP_MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 17
# Up to this many repeated payloads (about 100 MB of digests) are sent to every task; beyond it the pages are shuffled.
MOST_BROADCAST = 1_000_000
RECORD_SCHEMA = ("archive string, offset long, record_type string, record_id string, refers_to string, "
                 "target_uri string, payload_digest string, payload_bytes long, payload binary, error string")


def _file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system a path or URI lies on, and the path there."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path))


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# ---------------------------------------------------------------- writing

def record(kind: str, record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}"]
    if refers_to:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add record_id and refers_to to ``pages`` (page_id, url, html).

    Of the pages whose payloads are equal and have at least ``least_bytes``
    bytes, the one with the largest page_id is kept whole (refers_to null) and
    the others refer to it; null html is an empty payload.  Repeated rows are told
    apart by a running number, so the numbered pages are stored first: a task
    that is run again then finds the same numbers.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    numbered = f"{output_dir(pages.sparkSession, 'pages')}/numbered"
    (pages.select("page_id", "url", "html", F.monotonically_increasing_id().alias("place"), F.sha1(payload).alias("content"))
     .write.parquet(numbered))
    keyed = pages.sparkSession.read.parquet(numbered)
    repeated = f"{numbered.rpartition('/')[0]}/repeated"
    (keyed.where(F.length(payload) >= least_bytes).groupBy("content")
     .agg(F.max(F.struct("page_id", "place")).alias("whole"), F.count("*").alias("copies"))
     .where("copies > 1").select("content", "whole").write.parquet(repeated))
    wholes = pages.sparkSession.read.parquet(repeated)
    if wholes.count() <= MOST_BROADCAST:  # so that no payload has to be shuffled
        wholes = F.broadcast(wholes)

    def name(page: Column, place: Column) -> Column:
        return F.concat_ws(":", F.lit("urn:page"), F.coalesce(page.cast("string"), F.lit("none")), place.cast("string"))

    own = name(F.col("page_id"), F.col("place"))
    whole = name(F.col("whole.page_id"), F.col("whole.place"))
    return (keyed.join(wholes, "content", "left")
            .select("page_id", "url", "html", own.alias("record_id"),
                    F.when(F.col("whole").isNotNull() & (own != whole), whole).alias("refers_to")))


def archive(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` under the new folder ``folder``; returns archive, bytes and records of each file.

    Each task writes one archive under a name of its own attempt.  The list of the
    archives that count is stored beside them, so what a failed or repeated
    attempt leaves behind is never read.  A missing url
    becomes the record's own ID.
    """
    target = folder.rstrip("/")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"{target}/pages-{uuid.uuid4().hex}.warc.gz"
        system, path = _file(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        size = count = 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for url, html, own, other in zip(batch["url"], batch["html"], batch["record_id"], batch["refers_to"],
                                                 strict=True):
                    uri = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if isinstance(url, str) and url else own
                    payload = html.encode() if isinstance(html, str) else b""
                    other = other if isinstance(other, str) else None
                    size += out.write(record("revisit" if other else "response", own, uri, date, payload, other))
                    count += 1
        yield pd.DataFrame({"archive": [name], "bytes": [size], "records": [count]})

    share(pages, None)
    spark, listed = pages.sparkSession, f"{target}/archives.parquet"
    (mark_revisits(pages, least_bytes).drop("page_id")
     .mapInPandas(pack, "archive string, bytes long, records long").write.parquet(listed))
    return spark.read.parquet(listed)


# ---------------------------------------------------------------- reading

@dataclass
class _Window:
    """Bytes of a file from ``start`` on, read as they are needed and dropped once used."""

    stream: object
    size: int
    start: int
    held: bytes = b""
    read_to: int = field(init=False)

    def __post_init__(self) -> None:
        self.read_to = self.start

    def more(self) -> bool:
        """Read on; False at the end of the file."""
        if self.read_to >= self.size:
            return False
        self.stream.seek(self.read_to)
        got = self.stream.read(min(READ_BYTES, self.size - self.read_to))
        self.held += got
        self.read_to += len(got)
        return bool(got)

    def skip(self, count: int) -> None:
        self.held = self.held[count:]
        self.start += count


def _next_record(window: _Window, end: int) -> bool:
    """Move to the next gzip member that starts before ``end`` and unpacks to a WARC header."""
    while window.start < end:
        at = window.held.find(GZIP_MAGIC)
        if at < 0:
            window.skip(max(0, len(window.held) - len(GZIP_MAGIC) + 1))
            if not window.more():
                return False
            continue
        window.skip(at)
        if window.start >= end:
            return False
        while len(window.held) < 4096 and window.more():
            pass
        try:
            head = zlib.decompressobj(31).decompress(window.held[:4096], 16)
        except zlib.error:
            head = b""
        if head.startswith(b"WARC/"):
            return True
        window.skip(1)
    return False


def _unpack(window: _Window) -> bytes:
    """Unpack the member at the window's start and move behind it; ``EOFError`` if the file ends inside it."""
    unpacker, parts = zlib.decompressobj(31), []
    while True:
        parts.append(unpacker.decompress(window.held))
        if unpacker.eof:
            window.skip(len(window.held) - len(unpacker.unused_data))
            return b"".join(parts)
        window.skip(len(window.held))
        if not window.more():
            raise EOFError("the archive ends inside a record")


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def _records(data: bytes) -> Iterator[bytes]:
    """The records of an unpacked member one by one; what follows them and is no record comes last, as it is."""
    start = 0
    while start < len(data):
        if not data.startswith(b"WARC/", start):
            yield data[start:]
            return
        body = data.find(b"\r\n\r\n", start) + 4
        if body < 4:
            body = len(data)
        header, _ = _headers(data[start:body])
        end = body + int(header.get("content-length") or 0)
        yield data[start:end]
        start = end
        while data[start:start + 1] in (b"\r", b"\n"):
            start += 1


def _parse(data: bytes, with_payload: bool) -> dict:
    header, rest = _headers(data)
    block = rest[:int(header.get("content-length") or 0)]
    http, body = _headers(block) if "application/http" in header.get("content-type", "") else ({}, block)
    whole = header.get("warc-type") != "revisit"
    stated = header.get("warc-payload-digest", "").removeprefix("sha1:") or None
    stated_bytes = http.get("content-length", "")
    return {"record_type": header.get("warc-type"), "record_id": header.get("warc-record-id", "").strip("<>") or None,
            "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
            "target_uri": header.get("warc-target-uri"), "payload_digest": base32_sha1(body) if whole else stated,
            "payload_bytes": len(body) if whole else int(stated_bytes) if stated_bytes.isdigit() else None,
            "payload": body if whole and with_payload else None,
            "error": "payload differs from its digest" if whole and stated and stated != base32_sha1(body) else None}


def read_range(archive: str, start: int, end: int, with_payload: bool = True) -> Iterator[dict]:
    """The records of ``archive`` that start at ``start`` or later and before ``end``.

    A damaged record gives a row with ``error`` and no content; reading goes on
    at the next sound one.  A gzip member may hold several records, which then share its offset.
    """
    system, path = _file(archive)
    with system.open_input_file(path) as stream:
        window = _Window(stream, stream.size(), start)
        while _next_record(window, end):
            offset = window.start
            try:
                data = _unpack(window)
            except (zlib.error, EOFError) as problem:
                yield {"archive": archive, "offset": offset, "error": str(problem)}
                window = _Window(stream, window.size, offset + 1)
                continue
            for part in _records(data):
                found = _parse(part, with_payload) if part.startswith(b"WARC/") else {"error": "bytes after a record are no record"}
                yield {"archive": archive, "offset": offset, "end": window.start, **found}


def read(spark: SparkSession, archives: DataFrame, range_bytes: int = 64 << 20, with_payload: bool = True) -> DataFrame:
    """All records of ``archives`` (archive, bytes), read in ranges of ``range_bytes``.

    One row a record: archive, offset, record_type, record_id, refers_to,
    target_uri, payload_digest (bare base32 SHA-1), payload_bytes, payload and
    error.  Digest and length of a revisit are those it states.
    """
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    ranges = archives.where("bytes > 0").select(
        "archive", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, start in zip(batch["archive"], batch["start"], strict=True):
                rows, held = [], 0
                for row in read_range(archive, int(start), int(start) + range_bytes, with_payload):
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 500
                    if held > 16 << 20:
                        yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    def overhangs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How far a range's records reach, for each later range that they reach."""
        for batch in batches:
            for archive, start in zip(batch["archive"], batch["start"], strict=True):
                end = max((row.get("end", 0) for row in read_range(archive, int(start), int(start) + range_bytes, False)), default=0)
                later = range(int(start) + range_bytes, end, range_bytes)
                yield pd.DataFrame({"of_archive": archive, "of_range": [x // range_bytes for x in later], "reached": end})

    share(archives, None)
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared = ranges.join(archives.where(F.col("bytes") > range_bytes).select("archive"), "archive", "left_semi").repartition(tasks, "archive", "start")
    inside = shared.mapInPandas(overhangs, "of_archive string, of_range long, reached long").groupBy("of_archive", "of_range").agg(F.max("reached").alias("reached"))
    return (ranges.repartition(tasks, "archive", "start").mapInPandas(scan, RECORD_SCHEMA)
            .join(inside, (F.col("archive") == F.col("of_archive")) & (F.floor(F.col("offset") / range_bytes) == F.col("of_range"))
                  & (F.col("offset") < F.col("reached")), "left_anti"))
