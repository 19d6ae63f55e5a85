"""Web archives (WARC): writing pages, mending whole-file gzip, reading back.

An archive is a row ``path, content``, as Spark's ``binaryFile`` source gives.
Many tools compress an archive as one gzip stream, which can only be read from
its start.  :func:`normalise_archives` gives every record a gzip member of its
own and lists the members, so that :func:`read_records` opens only those asked for.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import stage

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROLS = re.compile(r"[\x00-\x1f\x7f]")
_ENTRY = pa.struct([("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string())])
_NORMALISED = "path string, content binary, error string, records array<struct<offset:bigint,length:bigint,record_type:string,record_id:string,target_uri:string>>"
_RECORD = "record_id string, record_type string, refers_to string, target_uri string, payload binary, payload_bytes bigint, payload_digest string, intact boolean"


def _digest_label(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One page as a WARC record: a response, or a revisit without its payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", _CONTROLS.sub(lambda c: f"%{ord(c[0]):02X}", url)))
    fields.append(("WARC-Payload-Digest", _digest_label(payload)))
    if refers_to:
        fields += [("WARC-Profile", _SAME_PAYLOAD), ("WARC-Refers-To", f"<{refers_to}>")]
    else:
        block += payload
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _head(stream: io.BufferedIOBase) -> list[bytes]:
    """The lines up to the next empty one, which is left out; none at the end."""
    lines: list[bytes] = []
    while line := stream.readline():
        if line.strip():
            lines.append(line)
        elif lines:
            return lines
    if lines:
        raise EOFError("the last record is cut short")
    return lines


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def split_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, header bytes and block of each record of an inflated archive."""
    while lines := _head(stream):
        if not lines[0].startswith(b"WARC/"):
            raise ValueError("text between records")
        fields = _fields(lines[1:])
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError("the last record is cut short")
        yield fields, b"".join(lines), block


def _write(archive_bytes: int, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, held, size = TaskContext.get().partitionId(), 0, [], 0
        stream = zlib.compressobj(wbits=31)

        def finished() -> pa.RecordBatch:
            content = b"".join([*held, stream.flush()])
            return pa.RecordBatch.from_arrays([pa.array([f"{task:06d}-{made:06d}.warc.gz"]), pa.array([content], pa.binary())], ["path", "content"])

        for batch in batches:
            for record_id, url, payload, refers_to in zip(*(c for c in batch.columns)):
                record = page_record(record_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)
                held.append(stream.compress(record))
                size += len(record)
                if size >= archive_bytes:
                    yield finished()
                    stream, made, held, size = zlib.compressobj(wbits=31), made + 1, [], 0
        if size:
            yield finished()

    return run


def write_archives(pages: DataFrame, least_bytes: int = 1000, archive_bytes: int = 64 << 20, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages as web archives of about ``archive_bytes``: ``path, content``.

    Every page becomes one record with its html in UTF-8; a null html is empty.
    Of pages with equal html of at least ``least_bytes`` bytes, the one with the
    largest ``page_id`` is stored and the others refer to it.  Pages without an id
    are stored whole under their digest, a null url is left out, and control
    characters in a url are percent-encoded.  Other columns are ignored; an empty
    table gives no archive.

    Each archive is a single gzip stream, written by the task that read the
    pages; only ids and digests are shuffled to find equal pages.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    keys = stage(rows.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest"), "digests")
    stored = keys.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = keys.join(stored, "digest").where("page_id < stored").select("page_id", "digest", "stored").distinct()
    name = lambda c: F.concat(F.lit("urn:page:"), c.cast("string"))
    records = rows.join(repeats, ["page_id", "digest"], "left").select(
        F.coalesce(name(F.col("page_id")), F.concat(F.lit("urn:sha1:"), "digest")).alias("record_id"), "url", "payload", name(F.col("stored")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return records.mapInArrow(_write(archive_bytes, date), "path string, content binary")


def _inflated(content: bytes) -> io.BufferedIOBase:
    """The archive as a stream, whether it is compressed or not."""
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content.startswith(b"\x1f\x8b") else raw


def normalise(content: bytes) -> tuple[bytes, list[dict], str | None]:
    """The archive with a gzip member for each record, where each one lies, and
    what stopped the reading of a damaged archive."""
    members, entries, at = [], [], 0
    try:
        for fields, head, block in split_records(_inflated(content)):
            members.append(gzip.compress(head + b"\r\n" + block + b"\r\n\r\n", mtime=0))
            names = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri"}
            entries.append({"offset": at, "length": len(members[-1])} | {k: fields.get(v) for k, v in names.items()})
            at += len(members[-1])
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as problem:
        return b"".join(members), entries, f"{type(problem).__name__}: {problem}"
    return b"".join(members), entries, None


def _normalise_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            members, entries, error = normalise(content.as_py() or b"")
            columns = [pa.array([path.as_py()], pa.string()), pa.array([members], pa.binary()), pa.array([error], pa.string()), pa.array([entries], pa.list_(_ENTRY))]
            yield pa.RecordBatch.from_arrays(columns, ["path", "content", "error", "records"])


def normalise_archives(archives: DataFrame, folder: str) -> None:
    """Rewrite archives so that every record can be opened on its own.

    ``archives`` holds ``path`` and ``content``: gzip streams of any number of
    members, or plain text.  Two tables are written, which must not exist yet:
    ``folder/archives`` with ``path``, the new ``content`` and ``error``, and
    ``folder/index`` with ``path, offset, length, record_type, record_id,
    target_uri`` for every record.  Of a damaged archive all records before the
    damage are kept, and ``error`` says what is wrong.  A null content counts as
    an empty archive.

    An archive is inflated once, as a stream, by one task, which holds its
    compressed bytes and one record.
    """
    done = stage(archives.select(F.col("path").cast("string"), "content").mapInArrow(_normalise_all, _NORMALISED), "normalised")
    done.select("path", "content", "error").write.parquet(f"{folder}/archives")
    done.select("path", F.inline("records")).write.parquet(f"{folder}/index")


def _open_member(member: bytes) -> tuple:
    fields, _, block = next(split_records(_inflated(member)))
    lines, _, body = block.partition(b"\r\n\r\n")
    http = _fields(lines.split(b"\r\n")[1:]) if lines.startswith(b"HTTP/") else {}
    kind, label = fields.get("warc-type"), fields.get("warc-payload-digest")
    if kind == "revisit":
        size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        body, intact = None, None
    else:
        body = body if http else block
        size, intact = len(body), label == _digest_label(body) if label else None
    digest = base64.b32decode(label[5:]).hex() if label and re.fullmatch("sha1:[A-Z2-7]{32}", label) else None
    refers_to = fields.get("warc-refers-to")
    return fields.get("warc-record-id", "").strip("<>"), kind, refers_to and refers_to.strip("<>"), fields.get("warc-target-uri"), body, size, digest, intact


def _open_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    names = [part.split()[0] for part in _RECORD.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for content, spans in zip(*batch.columns):
            data, rows, size = content.as_py(), [], 0
            for span in spans.as_py():
                rows.append(_open_member(data[span["offset"] : span["offset"] + span["length"]]))
                size += len(rows[-1][4] or b"")
                if size >= 16 << 20:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


def read_records(archives: DataFrame, index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, read from normalised archives.

    Filter the index to open only some records.  Returns ``record_id,
    record_type, refers_to, target_uri, payload, payload_bytes, payload_digest``
    (hex) and ``intact``, which is false where the payload does not match its
    digest.  For a revisit, size and digest are those of the payload it refers
    to, and ``payload`` and ``intact`` are null.
    """
    spans = index.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("spans"))
    return archives.join(spans, "path").select("content", "spans").mapInArrow(_open_all, _RECORD)


def read_pages(archives: DataFrame, index: DataFrame) -> DataFrame:
    """The pages that :func:`write_archives` stored, with their ``page_id``;
    ``refers_to`` is the page that holds a revisit's payload."""
    page = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    records = read_records(archives, index)
    return records.select(page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"), "payload", "payload_bytes", "payload_digest", "intact")
