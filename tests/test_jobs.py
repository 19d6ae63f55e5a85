"""Whole jobs: build, CSV round trip, publish, reports, ingestion, streams."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
import zipfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from crease.operators import clean, flatten
from crease.plans import build, from_files, ingest, reports
from crease.sources import csv_tables, files
from crease.streaming import snapshots, upkeep


def _bag(df):
    def norm(v):
        if isinstance(v, list):
            return tuple(v)
        if isinstance(v, dict):
            return tuple(sorted((k, tuple(x) if isinstance(x, list) else x) for k, x in v.items()))
        return v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_build_twice_gives_same_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="crease-build-")
    first = {r.table_name: r.rows for r in build.build_tables(from_files.table(spark, root, "match_files"), out).collect()}
    again = {r.table_name: r.rows for r in build.build_tables(from_files.table(spark, root, "match_files"), out).collect()}
    assert first == again and set(first) == {"matches", "deliveries", "rejected_files"}
    matches, deliveries = build.read_built(spark, out)
    assert _bag(matches) == _bag(from_files.clean_matches(spark, root))
    assert os.path.isdir(f"{out}/matches/format=odi") or first["matches"] == 0
    assert first["deliveries"] == from_files.flatten_deliveries(spark, root).count()
    assert deliveries.where("batter = '' or bowler = ''").count() == 0


def test_csv_round_trip_restores_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = from_files.clean_matches(spark, root)
    d = build.delivery_table(from_files.documents(spark, root))
    folder = tempfile.mkdtemp(prefix="crease-csv-")
    counts = {r.table_name: r.rows for r in csv_tables.write_csv(m, d, folder).collect()}
    assert counts["deliveries"] == d.count()
    assert _bag(csv_tables.read_csv_matches(spark, folder)) == _bag(m)
    assert _bag(csv_tables.read_csv_deliveries(spark, folder)) == _bag(d)
    with open(next(os.path.join(f"{folder}/odi_matches", f) for f in os.listdir(f"{folder}/odi_matches") if f.endswith(".csv"))) as fh:
        assert fh.readline().startswith("match_id,match_type,season,")


def test_csv_keeps_awkward_text(spark):
    # Invented rows with commas, quotes, line breaks and text that looks numeric.
    rows = [("test", "1", "test", "2019/20", 'V, "quoted"', "line\nbreak", ["a,b", 'c"d'], ["X"], " NA  ", None,
             None, None, None, None, "  ", 1, 6, None, None, None, {"umpires": ["U, 1"]}, None, None)]
    from crease.schemas import CLEAN_MATCH_SCHEMA, DELIVERY_SCHEMA

    m = spark.createDataFrame(rows, CLEAN_MATCH_SCHEMA)
    d = spark.createDataFrame([], DELIVERY_SCHEMA)
    folder = tempfile.mkdtemp(prefix="crease-csv-")
    csv_tables.write_csv(m, d, folder).collect()
    assert _bag(csv_tables.read_csv_matches(spark, folder)) == _bag(m)
    assert csv_tables.read_csv_deliveries(spark, folder).count() == 0


def test_publish_replaces_and_reports_failures(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = from_files.clean_matches(spark, root)
    d = build.delivery_table(from_files.documents(spark, root))
    base = tempfile.mkdtemp(prefix="crease-serving-")
    store = build.parquet_store(base)
    one = {r.table_name: (r.rows, r.status) for r in build.publish_tables(m, d, store).collect()}
    two = {r.table_name: (r.rows, r.status) for r in build.publish_tables(m, d, store).collect()}
    assert one == two
    assert one["deliveries"] == (d.count(), "ok")
    assert one["odi_matches"][0] == m.where("format = 'odi'").count()
    write, count = store

    def failing_write(df, name):
        if name == "odi_matches":
            raise RuntimeError("target refused the write")
        write(df, name)

    mixed = {r.table_name: (r.rows, r.status) for r in build.publish_tables(m, d, (failing_write, count)).collect()}
    assert mixed["odi_matches"] == (None, "failed") and mixed["deliveries"][1] == "ok"


def test_run_all_reports(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="crease-reports-")
    m, d = from_files.clean_matches(spark, root), from_files.flatten_deliveries(spark, root)
    status = build.run_all_reports(m, d, out).collect()
    assert [r.report for r in status] == [name for name, _ in reports.REPORT_ORDER]
    assert [r.position for r in status] == list(range(1, 21))
    for r in status:
        assert r.status in ("ok", "empty")
        assert os.path.isdir(f"{out}/{r.report}") == (r.status == "ok")
    top = spark.read.parquet(f"{out}/top_batters").collect()
    assert [tuple(x) for x in top] == [tuple(x) for x in reports.top_batters(m, d).collect()]


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, body in members.items():
            zf.writestr(name, body)
    return buf.getvalue()


# Invented index page linking the three allowed archives.
PAGE = (
    '<a href="/downloads/tests_json.zip">JSON</a><a href="/downloads/odis_json.zip">JSON</a>'
    '<a href="/downloads/t20s_json.zip">JSON</a>'
)


def test_ingest_appends_once(spark):
    work = tempfile.mkdtemp(prefix="crease-ingest-")
    t0 = dt.datetime(2026, 12, 1)
    pages = spark.createDataFrame([(1, "https://h.example/matches/", t0, PAGE)], "page_id long, url string, fetched_at timestamp, html string")
    log_rows = [("tests_json", "extracted", t0, None)]
    good = _zip({"README.txt": b"r", "1.json": b"{}", "more/2.json": b"{}"})
    archives_rows = [
        ("file:/d/odis_json.zip", t0, good),
        ("file:/d/t20s_json.zip", t0, good[:40]),
        ("file:/d/tests_json.zip", t0, good),
    ]
    files_table, log_table = f"{work}/match_files", f"{work}/fetch_log"
    pq.write_table(pa.table({"file_name": [r[0] for r in log_rows], "stage": [r[1] for r in log_rows],
                             "logged_at": [r[2] for r in log_rows], "bytes": pa.array([None], pa.int64())}),
                   os.makedirs(log_table) or f"{log_table}/part-0.parquet")
    archives = spark.createDataFrame(archives_rows, "path string, modified_at timestamp, content binary")
    preview = ingest.ingest_archives(pages, spark.read.parquet(log_table), archives).collect()
    assert sorted(r.path for r in preview) == [
        "file:/srv/cricket/extracted/odis_json/1.json",
        "file:/srv/cricket/extracted/odis_json/README.txt",
        "file:/srv/cricket/extracted/odis_json/more/2.json",
    ]
    report = {r.file_name: r.status for r in ingest.run_ingest(pages, spark.read.parquet(log_table), archives, files_table, log_table, t0).collect()}
    assert report == {"odis_json.zip": "ok", "t20s_json.zip": "unreadable"}
    assert spark.read.parquet(files_table).count() == 3
    log = {(r.file_name, r.stage) for r in spark.read.parquet(log_table).collect()}
    assert {("odis_json", "extracted"), ("odis_json.zip", "downloaded")} <= log
    assert not any(n.startswith("t20s") for n, _ in log)
    assert ingest.ingest_archives(pages, spark.read.parquet(log_table), archives).count() == 0


def _doc(match_type: str, batter: str) -> bytes:
    # Invented one-ball document.
    return json.dumps({"info": {"match_type": match_type, "season": "2020", "teams": ["A", "B"],
                                "event": {"name": "Cup"}, "venue": "V", "city": "C"},
                       "innings": [{"team": "A", "overs": [{"over": 0, "deliveries": [
                           {"batter": batter, "bowler": "b", "non_striker": "n",
                            "runs": {"batter": 1, "extras": 0, "total": 1}}]}]}]}).encode()


def test_streams_follow_latest_versions_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="crease-stream-")
    source, t = f"{work}/source", dt.datetime(2026, 10, 1)
    os.makedirs(source)
    h = dt.timedelta(hours=1)
    chunks = [
        [("file:/x/a/1.json", t + 2 * h, _doc("ODI", "new"))],
        [("file:/x/a/1.json", t, _doc("ODI", "old")), ("file:/x/a/2.json", t, _doc("T20", "keep"))],
        [("file:/x/a/2.json", t, _doc("T20", "keep")), ("file:/x/a/3.json", t, _doc("Test", "gone"))],
        [("file:/x/a/3.json", t + h, b"{broken")],
    ]
    all_rows = [r for c in chunks for r in c]
    for phase in (chunks[:2], chunks[2:]):
        for i, c in enumerate(phase):
            rows = [(p, m, len(b), b) for p, m, b in c]
            spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary").coalesce(1).write.mode("append").parquet(source)
        for start, out in ((upkeep.start_deliveries, f"{work}/d"), (upkeep.start_matches, f"{work}/m")):
            q = start(upkeep.file_stream(spark, source, max_files_per_trigger=1), out, f"{out}-ck")
            q.processAllAvailable()
            q.stop()
    batch = spark.createDataFrame([(p, m, len(b), b) for p, m, b in all_rows], "path string, modified_at timestamp, length long, content binary")
    docs = files.read_documents(files.parse_documents(files.current_files(batch)))
    expected_d = flatten.flatten_deliveries(docs)
    got_d = upkeep.current_deliveries(spark, f"{work}/d")
    assert _bag(got_d) == _bag(expected_d)
    assert sorted(r.batter for r in got_d.collect()) == ["keep", "new"]
    assert [r.path for r in upkeep.current_rejected(spark, f"{work}/d").collect()] == ["file:/x/a/3.json"]
    assert [r.path for r in upkeep.current_rejected_matches(spark, f"{work}/m").collect()] == ["file:/x/a/3.json"]
    expected_m = clean.clean_matches(flatten.with_format(flatten.flatten_matches(docs)))
    assert _bag(upkeep.current_matches(spark, f"{work}/m")) == _bag(expected_m)


def _match(match_type, venue, city, event, teams, number=None) -> bytes:
    # Invented match header without balls.
    info = {"match_type": match_type, "season": "2020", "venue": venue, "teams": teams}
    if city is not None:
        info["city"] = city
    if event is not None:
        info["event"] = {"name": event, **({"match_number": number} if number is not None else {})}
    return json.dumps({"info": info}).encode()


def test_stream_matches_refills_when_a_new_donor_arrives(spark):
    work = tempfile.mkdtemp(prefix="crease-stream-")
    source, t = f"{work}/source", dt.datetime(2026, 10, 1)
    os.makedirs(source)
    batches = [
        [("file:/x/t/50.json", t, _match("Test", "V", None, None, ["X", "Y"])),
         ("file:/x/t/60.json", t, _match("T20", "V", "C2", "E2", ["X", "Y"])),
         ("file:/x/t/70.json", t, _match("Test", "W", "C9", "E1", ["P", "Q"], 4))],
        [("file:/x/t/40.json", t, _match("Test", "V", "C1", "E1", ["Y", "X"]))],
        [("file:/x/t/70.json", t + dt.timedelta(hours=1), b"[]")],
    ]
    out = f"{work}/m"
    for rows in batches:
        data = [(p, m, len(b), b) for p, m, b in rows]
        spark.createDataFrame(data, "path string, modified_at timestamp, length long, content binary").coalesce(1).write.mode("append").parquet(source)
        q = upkeep.start_matches(upkeep.file_stream(spark, source), out, f"{out}-ck")
        q.processAllAvailable()
        q.stop()
    all_rows = [(p, m, len(b), b) for rows in batches for p, m, b in rows]
    batch = spark.createDataFrame(all_rows, "path string, modified_at timestamp, length long, content binary")
    docs = files.read_documents(files.parse_documents(files.current_files(batch)))
    expected = clean.clean_matches(flatten.with_format(flatten.flatten_matches(docs)))
    got = upkeep.current_matches(spark, out)
    assert _bag(got) == _bag(expected)
    row = {r.match_id: (r.city, r.event_name, r.event_match_number) for r in got.collect()}
    assert row["50"] == ("C1", "E1", 2) and row["40"] == ("C1", "E1", 1) and "70" not in row


def _stored(folder):
    return {os.path.relpath(d, folder) for d, _, found in os.walk(folder) if any(f.endswith(".parquet") for f in found)}


def test_a_small_batch_rewrites_few_buckets(spark):
    work = tempfile.mkdtemp(prefix="crease-stream-")
    t = dt.datetime(2026, 10, 1)

    def batch(rows):
        return spark.createDataFrame([(p, m, len(b), b) for p, m, b in rows], "path string, modified_at timestamp, length long, content binary")

    store = snapshots.Snapshots(spark, work, buckets=8)
    upkeep.merge_deliveries(store, batch([(f"/x/{n}.json", t, _doc("ODI", str(n))) for n in range(40)]), 0)
    first = _stored(work)
    assert len(first) == 16 and all("v=0" in f for f in first)
    for number in (1, 2):
        upkeep.merge_deliveries(store, batch([("/x/7.json", t + number * dt.timedelta(hours=1), _doc("ODI", f"new{number}"))]), number)
        assert len([f for f in _stored(work) if f"v={number}" in f]) == 2
    assert len(_stored(work)) == 16 + 2  # the bucket as of the commit before is still there
    got = [r.batter for r in upkeep.current_deliveries(spark, work).collect()]
    assert sorted(got) == sorted([str(n) for n in range(40) if n != 7] + ["new2"])
    # A batch that runs again starts from the same commit and changes nothing.
    upkeep.merge_deliveries(snapshots.Snapshots(spark, work), batch([("/x/7.json", t + dt.timedelta(hours=2), _doc("ODI", "new2"))]), 2)
    assert sorted(got) == sorted(r.batter for r in upkeep.current_deliveries(spark, work).collect())


def test_versions_follow_time_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        store = snapshots.Snapshots(spark, tempfile.mkdtemp(prefix="crease-stream-"), buckets=2)
        # 01:50 before and 01:10 after the clocks went back an hour.
        for number, (time, batter) in enumerate([("05:50", "old"), ("06:10", "new"), ("05:55", "late")]):
            batch = spark.createDataFrame([("/x/1.json", _doc("ODI", batter))], "path string, content binary")
            batch = batch.selectExpr("path", f"timestamp'2026-11-01 {time}:00Z' as modified_at", "1L as length", "content")
            upkeep.merge_deliveries(store, batch, number)
        assert [r.batter for r in upkeep.current_deliveries(spark, store.folder).collect()] == ["new"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_inputs_give_empty_tables(spark):
    from crease.schemas import MATCH_FILES_SCHEMA

    empty = spark.createDataFrame([], MATCH_FILES_SCHEMA)
    out = tempfile.mkdtemp(prefix="crease-empty-")
    counts = {r.table_name: r.rows for r in build.build_tables(empty, out).collect()}
    assert counts == {"matches": 0, "deliveries": 0, "rejected_files": 0}
    m, d = build.read_built(spark, out)
    status = {r.report: r.status for r in build.run_all_reports(m, d, tempfile.mkdtemp(prefix="crease-empty-")).collect()}
    assert set(status.values()) <= {"empty", "ok"}
    assert status["match_correlations"] == "ok"
    assert reports.margin_histogram(m).count() == 0 and reports.margin_density(m).count() == 0
