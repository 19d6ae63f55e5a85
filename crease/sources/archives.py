"""Expanding stored ZIP archives into member files.

One task reads an archive's directory and cuts out its members as they are
stored, still compressed.  These are spread over all tasks, which first check
and then expand them, so one large archive is the work of many tasks.  An
archive with a damaged member yields one error row and none of its members.
"""

from __future__ import annotations

import io
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import base_name
from crease.session import stage

_PACKED = "archive_row long, archive string, position int, member string, deflated boolean, size long, crc long, packed binary, error string"
_NAMES = ["archive_row", "archive", "position", "member", "deflated", "size", "crc", "packed", "error"]

# Emit a batch once this many member bytes are buffered.
_BATCH_BYTES = 64 << 20

# Ship this module's functions to the Python workers by value, so executors
# need no installed copy of the package to expand archives.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _stored_members(data: bytes) -> Iterator[tuple]:
    """Position, name, whether deflated, size, checksum and stored bytes of
    every member.  Members packed by rarer methods are expanded here."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        for position, info in enumerate(archive.infolist()):
            with archive.open(info) as member:  # checks the member's own header
                if info.is_dir():
                    continue
                if info.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
                    yield position, info.filename, False, info.file_size, info.CRC, member.read()
                    continue
            start = info.header_offset + 30 + sum(struct.unpack_from("<HH", data, info.header_offset + 26))
            yield position, info.filename, info.compress_type == zipfile.ZIP_DEFLATED, info.file_size, info.CRC, data[start : start + info.compress_size]


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        for key, path, content in zip(batch["archive_row"], batch["path"], batch["content"]):
            try:
                for member in _stored_members(bytes(content)):
                    rows.append((key, path, *member, None))
                    size += len(member[-1])
                    if size >= _BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=_NAMES)
                        rows, size = [], 0
            except Exception as exc:  # a damaged archive can fail in any way
                rows.append((key, path, -1, None, False, 0, 0, None, f"{type(exc).__name__}: {exc}"))
    if rows:
        yield pd.DataFrame(rows, columns=_NAMES)


def _body(deflated: bool, size: int, crc: int, packed: bytes) -> bytes:
    """A member's content; raises if it is damaged."""
    if deflated:
        packed = zlib.decompressobj(-zlib.MAX_WBITS).decompress(packed, size) if size else b""
    body = bytes(packed[:size])
    if len(body) != size or zlib.crc32(body) != crc:
        raise ValueError("content does not match its checksum")
    return body


def _damaged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, path, member, *stored in batch.itertuples(index=False, name=None):
            try:
                _body(*stored)
            except Exception as exc:
                rows.append((key, path, f"member {member!r}: {exc}"))
        yield pd.DataFrame(rows, columns=["archive_row", "archive", "error"])


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, size = [], 0
        for path, member, *stored in batch.itertuples(index=False, name=None):
            rows.append((path, member, _body(*stored)))
            size += len(rows[-1][-1])
            if size >= _BATCH_BYTES:
                yield pd.DataFrame(rows, columns=["archive", "member", "content"])
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=["archive", "member", "content"])


def unzip_archives(archives: DataFrame) -> DataFrame:
    """One row per member of every readable archive row (``archive, stem,
    member, content``), and one error row per unreadable archive row.

    An archive without content is unreadable; an empty one has no rows.  The
    stored members are staged once, so each archive is read once, and rows of
    the same path stay apart.
    """
    rows = archives.select(F.monotonically_increasing_id().alias("archive_row"), "path", "content")
    split = rows.mapInPandas(_split, _PACKED)
    split = stage(split.repartition(F.xxhash64("archive_row", "position")), "archive-members")
    stored = ["member", "deflated", "size", "crc", "packed"]
    members = split.where("error is null")
    damaged = members.select("archive_row", "archive", *stored).mapInPandas(_damaged, "archive_row long, archive string, error string")
    failed = split.where("error is not null").select("archive_row", "archive", "error").unionByName(damaged)
    failed = stage(failed.groupBy("archive_row", "archive").agg(F.min("error").alias("error")), "unreadable-archives")
    good = members.join(failed, "archive_row", "left_anti").select("archive", *stored).mapInPandas(_expand, "archive string, member string, content binary")
    stem = F.regexp_replace(base_name("archive"), r"\.zip\z", "").alias("stem")
    return good.unionByName(failed.select("archive", "error"), allowMissingColumns=True).select("archive", stem, "member", "content", "error")


def member_files(unzipped: DataFrame, extract_root: str) -> DataFrame:
    """Stored-file rows for the members of readable archives:
    ``<extract_root>/<stem>/<member>`` with the member's bytes and length."""
    good = unzipped.where(F.col("error").isNull())
    return good.select(
        F.concat(F.lit(extract_root.rstrip("/") + "/"), F.col("stem"), F.lit("/"), F.col("member")).alias("path"),
        F.length("content").cast("bigint").alias("length"),
        "content",
    )
