"""Web archives: pages come back as they were, damage is reported."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from crease.llm import warc

PAGES = [
    (1, "http://a.example/1", "<p>" + "long " * 400),
    (2, "http://a.example/2", "<p>" + "long " * 400),
    (3, None, "<p>" + "long " * 400),
    (4, "http://a.example/é?q=1%20\r\nWARC-Type: x", "short"),
    (5, "http://a.example/5", "short"),
    (6, "http://a.example/6", None),
    (7, "", ""),
    (8, "http://a.example/8", "WARC/1.1\r\nContent-Length: 5\r\n\r\n\r\n\r\né" * 40),
    (9, "http://a.example/9", "x" * 300_000),
    (-3, "http://a.example/n", "é" * 500),
    (-4, "http://a.example/n", "é" * 500),
    (10, "http://a.example/n", "é" * 499),
    (11, "http://a.example/n", "é" * 499),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*p, "x", 1) for p in PAGES] + [(None, "http://a.example/none", "<p>" + "long " * 400, "x", 1)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, content string, digest int").repartition(2)


@pytest.fixture(scope="module")
def stored(spark, pages, scratch):
    folder = f"{scratch}/web-archives"
    warc.normalise_archives(warc.write_archives(pages, archive_bytes=5000), folder)
    return spark.read.parquet(f"{folder}/archives"), spark.read.parquet(f"{folder}/index")


def test_pages_come_back(stored):
    archives, index = stored
    assert archives.where("error is not null").count() == 0
    assert archives.count() > 2
    got = {r.page_id: r for r in warc.read_pages(archives, index).collect()}
    holder = {1: 3, 2: 3, -4: -3}
    assert got.keys() == {p[0] for p in PAGES} | {None}
    for page_id, url, html in PAGES:
        row, payload = got[page_id], (html or "").encode()
        assert row.refers_to == holder.get(page_id)
        assert row.record_type == ("revisit" if page_id in holder else "response")
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload == (None if page_id in holder else payload)
        assert row.intact == (None if page_id in holder else True)
        assert row.url == (url and url.replace("\r\n", "%0D%0A"))
    assert got[None].record_type == "response" and bytes(got[None].payload).startswith(b"<p>long")


def test_only_listed_records_are_opened(stored):
    archives, index = stored
    some = warc.read_pages(archives, index.where(F.col("target_uri") == "http://a.example/5"))
    assert [r.page_id for r in some.collect()] == [5]


def test_every_record_is_a_gzip_member_of_its_own(stored):
    archives, index = stored
    contents = {r.path: bytes(r.content) for r in archives.collect()}
    ends = dict.fromkeys(contents, 0)
    for r in index.orderBy("path", "offset").collect():
        assert r.offset == ends[r.path]
        ends[r.path] += r.length
        record = gzip.decompress(contents[r.path][r.offset : ends[r.path]])
        assert record.startswith(b"WARC/1.1\r\n") and record.count(r.record_id.encode()) == 1
    assert ends == {path: len(c) for path, c in contents.items()}


def test_damaged_and_foreign_archives():
    record = warc.page_record("urn:page:1", "http://a", b"payload", None, "2026-01-01T00:00:00Z")
    info = b"WARC/1.0\nWARC-Type: warcinfo\nContent-Length: 3\n\nabc\n\n"
    whole, split = gzip.compress(info + record * 2), gzip.compress(info) + gzip.compress(record * 2)
    for content in (whole, split, info + record * 2):
        members, entries, error = warc.normalise(content)
        assert [e["record_type"] for e in entries] == ["warcinfo", "response", "response"] and error is None
        assert gzip.decompress(members).endswith(record * 2)
        assert warc.normalise(members) == (members, entries, None)
    # Invented damage: cut short, text between records, no length, not gzip at all.
    noise = gzip.compress(bytes(range(256)) * 40)
    for content, kept in [(whole[:-40], None), (record + record[:-20], 1), (record + b"text\r\n\r\n", 1), (b"WARC/1.0\r\nA: b\r\n\r\n", 0), (noise, 0), (b"\x1f\x8b-", 0)]:
        members, entries, error = warc.normalise(content)
        assert error and (kept is None or len(entries) == kept)
        assert sum(e["length"] for e in entries) == len(members)
    assert warc.normalise(b"") == (b"", [], None)
    assert list(warc.split_records(io.BytesIO(b"\r\n\r\n"))) == []


def test_empty_table(spark, pages, scratch):
    folder = f"{scratch}/no-archives"
    warc.normalise_archives(warc.write_archives(pages.limit(0)), folder)
    assert warc.read_pages(spark.read.parquet(f"{folder}/archives"), spark.read.parquet(f"{folder}/index")).collect() == []
