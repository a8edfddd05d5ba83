"""Web pages as WARC archives, and a reader that gets past damage.

Pages are written as one record each, every record a gzip member of its own. A page
whose content another one has as well refers to that one instead of repeating it.

The reader checks every record: the gzip checksum, the version line, the length
and the digest of the content. Where a check fails it looks for the next gzip member
or version line that begins a valid record, goes on from there and reports the bytes
between as a gap. One damaged byte costs one record, not the rest of the file.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.files import located

LEAST_SHARED = 1000      # bytes from which equal content is stored once
FILE_BYTES = 1 << 30     # size at which a task begins another file
ROWS_OUT, BYTES_OUT = 5000, 1 << 23
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
RECORD_SCHEMA = ("file string, offset long, length long, problem string, record_type string, "
                 "page_id string, url string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload binary")


# --- writing -----------------------------------------------------------------

def _record(kind: str, page: object, url: str | None, payload: bytes, refers_to: object,
            date: str) -> bytes:
    def name(key: object) -> str:
        return f"<{_PAGE}{quote(str(key), safe='')}>" if key is not None else uuid.uuid4().urn.join("<>")

    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head if kind == "revisit" else head + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {"WARC-Type": kind, "WARC-Record-ID": name(page), "WARC-Date": date,
              "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
              "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Refers-To": name(refers_to) if kind == "revisit" else None,
              "WARC-Profile": PROFILE if kind == "revisit" else None,
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = [f"{key}: {value}" for key, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _same_content(html: str) -> list[Column]:
    """What equal contents share; their SHA-1 digests alone could be made to collide."""
    text = F.coalesce(html, F.lit(""))
    return [F.sha1(text.cast("binary")).alias("digest"), F.octet_length(text).alias("bytes"),
            F.xxhash64(text).alias("hash")]


def revisits(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id, digest, bytes, hash, refers_to`` of pages whose content a page with a
    larger id has as well."""
    pages.select("page_id", *_same_content("html")).write.parquet(f"{folder}/contents")
    contents = (pages.sparkSession.read.parquet(f"{folder}/contents")
                .where(F.col("bytes") >= LEAST_SHARED))
    same = ["digest", "bytes", "hash"]
    shared = (contents.groupBy(*same).agg(F.max("page_id").alias("refers_to"),
                                          F.count("*").alias("pages"))
              .where("pages > 1").drop("pages"))
    return contents.join(shared, same).where("page_id < refers_to").distinct()


def write_warc(pages: DataFrame, folder: str, compress: bool = True,
               file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives under ``folder``.

    Of pages with equal content of at least :data:`LEAST_SHARED` bytes, the one with
    the largest id is a response and the others revisit it. A null ``html`` is empty;
    a page without an id is always a response. Repeated rows are repeated records.
    Returns the written files (``file, bytes, records``); those that lost tasks left
    are not among them. Without pages there are none.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    found = revisits(pages, folder)
    own = pages.select("page_id", "url", "html", *_same_content("html"))
    told = own.join(found, ["page_id", "digest", "bytes", "hash"], "left").select(
        "page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = sink = None
        size = records = 0

        def finished() -> pa.RecordBatch:
            sink.close()
            return pa.RecordBatch.from_pydict({"file": [path], "bytes": [size], "records": [records]})

        for batch in batches:
            columns = (batch[name] for name in ("page_id", "url", "html", "refers_to"))
            for page, url, html, refers_to in zip(*columns):
                if sink is None:
                    ending = ".warc.gz" if compress else ".warc"
                    path = posixpath.join(folder, "archives", uuid.uuid4().hex + ending)
                    files, plain = located(path)
                    files.create_dir(posixpath.dirname(plain), recursive=True)
                    # Members are compressed here, so the stream must not do it again.
                    sink = files.open_output_stream(plain, compression=None)
                    size = records = 0
                other = refers_to.as_py()
                data = _record("response" if other is None else "revisit", page.as_py(), url.as_py(),
                               (html.as_py() or "").encode(), other, date)
                if compress:
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = member.compress(data) + member.flush()
                sink.write(data)
                size, records = size + len(data), records + 1
                if size >= file_bytes:
                    yield finished()
                    sink = None
        if sink is not None:
            yield finished()

    told.mapInArrow(write, "file string, bytes long, records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


# --- reading -----------------------------------------------------------------

class Damaged(Exception):
    """A record fails a check."""


_STARTS = re.compile(rb"\x1f\x8b\x08|(?<=\n)WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
# A version line, then fields with a name each and perhaps continued lines.
_HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*+\r\n")
_STEP, _WINDOW, _HEAD = 1 << 14, 1 << 22, 1 << 16


class _Source:
    """Random access to a file through one window of it."""

    def __init__(self, path: str):
        files, plain = located(path)
        self.file = files.open_input_file(plain)
        self.size, self.low, self.window = self.file.size(), 0, b""

    def read(self, at: int, count: int) -> bytes:
        count = max(0, min(count, self.size - at))
        if not (self.low <= at and at + count <= self.low + len(self.window)):
            self.low = at
            self.window = self.file.read_at(max(count, min(_WINDOW, self.size - at)), at)
        return self.window[at - self.low:at - self.low + count]


@dataclass
class Record:
    fields: dict[str, str]
    payload: bytes
    payload_bytes: int
    payload_digest: str


def _member(source: _Source, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and where it ends."""
    unzip, parts = zlib.decompressobj(31), []
    while not unzip.eof:
        data = source.read(at, _STEP)
        if not data:
            raise Damaged("gzip member is cut short")
        try:
            parts.append(unzip.decompress(data))
        except zlib.error as error:
            raise Damaged(f"gzip: {error}") from None
        at += len(data)
    return b"".join(parts), at - len(unzip.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return {key.strip().lower(): value.strip() for key, _, value in (
        line.partition(":") for line in lines[1:] if line)}


def _record_fields(head: bytes) -> dict[str, str]:
    if not _HEADER.fullmatch(head):
        raise Damaged("header is malformed")
    return _fields(head)


def _digest(field: str) -> str | None:
    """A ``sha1:`` field as lower-case hex; null if it is none."""
    text = field.removeprefix("sha1:")
    if text == field:
        return None
    try:
        return text.lower() if len(text) == 40 else base64.b32decode(text, casefold=True).hex()
    except ValueError:
        raise Damaged("digest field is malformed") from None


def _length(fields: dict[str, str]) -> int:
    text = fields.get("content-length", "")
    if not (text.isascii() and text.isdigit()):
        raise Damaged("no content length")
    return int(text)


def _checked(fields: dict[str, str], block: bytes) -> Record:
    payload, stated, kind = block, None, fields.get("warc-type")
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        stated = _fields(head).get("content-length")
    digest = hashlib.sha1(payload).hexdigest()
    known = _digest(fields.get("warc-payload-digest", ""))
    if kind == "revisit":  # its payload lies in the record that it refers to
        size = int(stated) if stated and stated.isdigit() else len(payload)
        return Record(fields, b"", size, known or digest)
    if known not in (None, digest):
        raise Damaged("payload digest differs")
    return Record(fields, payload, len(payload), digest)


def _parsed(data: bytes, at: int) -> tuple[Record, int]:
    """The record that begins at ``at`` of ``data``, and where it ends."""
    if not _VERSION.match(data, at):
        raise Damaged("no version line")
    body = data.find(b"\r\n\r\n", at) + 4
    if body < 4:
        raise Damaged("header is cut short")
    fields = _record_fields(data[at:body])
    end = body + _length(fields)
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("length differs")
    return _checked(fields, data[body:end]), end + 4


def _records_at(source: _Source, at: int) -> tuple[list[Record], int]:
    """The records of the gzip member, or the plain record, at ``at``."""
    if source.read(at, 2) == b"\x1f\x8b":
        data, end = _member(source, at)
        found, place = [], 0
        while place < len(data) or not found:
            record, place = _parsed(data, place)
            found.append(record)
        return found, end
    if not _VERSION.match(source.read(at, 16)):
        raise Damaged("no version line")
    size = _HEAD
    while (body := source.read(at, size).find(b"\r\n\r\n")) < 0:
        if at + size >= source.size:
            raise Damaged("header is cut short")
        size *= 2
    length = body + 8 + _length(_record_fields(source.read(at, body + 4)))
    if at + length > source.size:
        raise Damaged("record is cut short")
    record, _ = _parsed(source.read(at, length), 0)
    return [record], at + length


def _possible_starts(source: _Source, at: int) -> Iterator[int]:
    """``at`` itself, then every later place that looks like the start of a record."""
    yield at
    while at + 1 < source.size:
        low = at
        data = source.read(low, _WINDOW // 4)
        for match in _STARTS.finditer(data, 1):
            yield low + match.start()
        at = max(low + len(data) - 12, low + 1)
        if low + len(data) >= source.size:
            return


def salvaged(path: str) -> Iterator[tuple[int, int, str | None, Record | None]]:
    """All of a file in order: ``offset, length, None, record`` for every valid record,
    and ``offset, length, problem, None`` for every gap between them."""
    source = _Source(path)
    at = 0
    while at < source.size:
        problem, records, end = None, [], source.size
        for start in _possible_starts(source, at):
            try:
                records, end = _records_at(source, start)
                break
            except Damaged as failed:
                problem = problem or str(failed)
        else:
            start = source.size
        if start > at:
            yield at, start - at, problem, None
        for record in records:
            yield start, end - start, None, record
        at = end


def read_warc(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of ``files`` (``file``), and every gap that damage left.

    Gaps have a ``problem`` and no other columns than where they lie. ``page_id`` and
    ``refers_to`` are texts, null for records that other tools named. Digests are
    lower-case hex SHA-1; a revisit has those of the content that it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                           for name, kind in (f.split() for f in RECORD_SCHEMA.split(", "))])
        rows, size = [], 0

        def page(name: str | None) -> str | None:
            found = re.fullmatch(f"<{_PAGE}(.*)>", name or "")
            return unquote(found[1]) if found else None

        for batch in batches:
            for file in batch["file"].to_pylist():
                for offset, length, problem, record in salvaged(file):
                    row = {"file": file, "offset": offset, "length": length, "problem": problem}
                    if record:
                        fields = record.fields
                        row |= {"record_type": fields.get("warc-type"),
                                "page_id": page(fields.get("warc-record-id")),
                                "url": fields.get("warc-target-uri"),
                                "refers_to": page(fields.get("warc-refers-to")),
                                "payload_digest": record.payload_digest,
                                "payload_bytes": record.payload_bytes,
                                "payload": record.payload if with_payload else None}
                        size += len(record.payload) if with_payload else 0
                    rows.append(row)
                    if len(rows) >= ROWS_OUT or size >= BYTES_OUT:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)

    # The list of files is small, so without a number Spark would give it to one task.
    count = files.count()
    return files.select("file").repartition(max(count, 1)).mapInArrow(read, RECORD_SCHEMA)
