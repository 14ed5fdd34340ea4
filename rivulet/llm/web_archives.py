"""Writing pages to WARC archives and reading these in parallel.

Every record is a gzip member of its own.  Of pages with equal content one is
stored as a response, and the others are revisits that refer to it.

Archives can be read from any place: a task looks for gzip magic in its range
of bytes, accepts a candidate if it decodes to a record header, and owns the
records that begin inside its range, also where they end beyond it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_folder, ship_library
from rivulet.sources.tables import read_table

#: Smaller payloads are always stored.
LEAST_SHARED = 1000
#: Bytes that a reading task looks for records in.
RANGE = 8 << 20
#: Bytes read at once.
CHUNK = 1 << 20
#: Tasks that read archives at most; with more ranges each reads several.
MOST_TASKS = 10_000
MAGIC = b"\x1f\x8b\x08"
_ID = "urn:page:"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``, and its name there."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member."""
    body = b"" if refers_to is not None else payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             f"X-Payload-Length: {len(payload)}", "Content-Type: text/html", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=')}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives below
    ``folder``; returns ``path`` and ``length`` of each.

    A null html is an empty payload.  Of equal payloads from ``LEAST_SHARED``
    bytes the one with the largest page id is stored.  A task writes a file of
    a new name; files of tasks that failed are not in the result.
    """
    ship_library(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    full = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (full.where((F.octet_length("payload") >= LEAST_SHARED) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.max("page_id").alias("stored"), F.min("page_id").alias("least")).where("stored <> least"))
    keyed = full.join(shared.select("digest", "stored"), "digest", "left")

    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, name = file_system(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        store.create_dir(name.rpartition("/")[0], recursive=True)
        length = 0
        with store.open_output_stream(name, compression=None) as out:
            for frame in frames:
                for page_id, url, payload, digest, stored in frame.itertuples(index=False):
                    page_id, stored = (None if pd.isna(x) else int(x) for x in (page_id, stored))
                    member = record(page_id, url, payload, digest, None if stored == page_id else stored)
                    out.write(member)
                    length += len(member)
        yield pd.DataFrame({"path": [f"{folder}/{name.rpartition('/')[2]}"], "length": [length]})

    return (keyed.select(F.col("page_id").cast("string"), "url", "payload", "digest", F.col("stored").cast("string"))
            .mapInPandas(write, "path string, length long").checkpoint())


class Window:
    """Bytes of a file from a moving place on, read when needed."""

    def __init__(self, file, start: int, size: int):
        self.file, self.size = file, size
        self.start, self.held = start, b""

    def at(self, place: int, n: int) -> bytes:
        """``n`` bytes from ``place``, fewer at the end of the file."""
        if place < self.start or place + n > self.start + len(self.held):
            self.file.seek(place)
            self.start, self.held = place, self.file.read(min(max(n, CHUNK), self.size - place))
        return self.held[place - self.start:place - self.start + n]


def read_member(window: Window, place: int) -> tuple[dict[str, str], bytes, int] | None:
    """Header, content and end of the record whose member begins at ``place``;
    null if none does."""
    unpack = zlib.decompressobj(31)
    parts, at, checked = [], place, False
    try:
        while not unpack.eof:
            data = window.at(at, 1 << 16)
            if not data:
                return None
            parts.append(unpack.decompress(data))
            at += len(data)
            if not checked and (parts[0] or len(parts) > 1):
                if not b"".join(parts)[:5] == b"WARC/"[:len(b"".join(parts)[:5])]:
                    return None
                checked = len(b"".join(parts)) >= 5
    except zlib.error:
        return None
    head, found, body = b"".join(parts).partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        return None
    header = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    return header, body[:int(header["content-length"])], at - len(unpack.unused_data)


def records(path: str, low: int, high: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records that begin from ``low`` to before ``high``."""
    store, name = file_system(path)
    with store.open_input_file(name) as file:
        window, at = Window(file, low, file.size()), low
        while at < high:
            data = window.at(at, min(CHUNK // 2, high - at + len(MAGIC) - 1))
            found = data.find(MAGIC)
            if found < 0:
                at += max(len(data) - len(MAGIC) + 1, 1)
                continue
            at += found
            if at >= high:
                return
            member = read_member(window, at)
            if member is None:
                at += 1
                continue
            yield member[:2]
            at = member[2]


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix(f"<{_ID}").rstrip(">")
    return int(digits) if digits else None


def read_archives(files: DataFrame) -> DataFrame:
    """A row for each record of ``files`` (``path``, ``length``): ``page_id``,
    ``url``, ``html`` (null for a revisit), ``payload_bytes``,
    ``payload_digest`` (SHA-1 in hex), ``record_type`` and ``refers_to``.  The
    digest of a stored payload is checked."""
    ship_library(files.sparkSession)
    ranges = (files.select("path", "length", F.explode(F.sequence(F.lit(0), F.floor((F.greatest("length", F.lit(1)) - 1) / RANGE))).alias("k"))
              .select("path", (F.col("k") * RANGE).alias("low"), F.least("length", (F.col("k") + 1) * RANGE).alias("high")))

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "url", "html", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for frame in frames:
            rows = []
            for path, low, high in frame.itertuples(index=False):
                for head, body in records(path, low, high):
                    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                    stored = head["warc-type"] == "response"
                    if stored and hashlib.sha1(body).hexdigest() != digest:
                        raise ValueError(f"a record in {path} does not have the content that its digest states")
                    url = head.get("warc-target-uri")
                    rows.append((_number(head["warc-record-id"]), None if url is None else unquote(url), body.decode() if stored else None,
                                 int(head["x-payload-length"]), digest, head["warc-type"], _number(head.get("warc-refers-to"))))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    # a stated number keeps Spark from joining the small rows of all ranges in one task
    return (ranges.repartition(min(max(ranges.count(), 1), MOST_TASKS), "path", "low")
            .mapInPandas(read, "page_id long, url string, html string, payload_bytes long, payload_digest string, "
                               "record_type string, refers_to long"))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Writes all ``pages`` to archives and lists the records read back."""
    pages = read_table(spark, base, "pages")
    return read_archives(write_archives(pages, run_folder(spark, "archives"))).drop("url", "html")
