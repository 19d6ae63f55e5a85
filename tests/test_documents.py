"""Parsing, quarantine and flattening of small hand-written documents."""

from __future__ import annotations

import datetime as dt
import json

from crease.operators import flatten
from crease.schemas import MATCH_FILES_SCHEMA
from crease.sources import files
from tests import brute

T0 = dt.datetime(2026, 10, 1)

# Invented match document with an innings win, an empty innings, a retirement
# followed by a run-out and fielder entries without a usable name.
TEN = {
    "info": {
        "match_type": "Test", "season": 2019, "venue": "V1", "city": "C1",
        "dates": ["2019-08-01", "2019-08-02"], "teams": ["A", "B"],
        "toss": {"winner": "A", "decision": "bat"},
        "outcome": {"winner": "A", "by": {"innings": 1, "runs": 45}},
        "event": {"name": "Cup", "match_number": 2},
        "officials": {"umpires": ["U1", "U2"]}, "player_of_match": ["P O'Neil", "a2"],
    },
    "innings": [
        {"team": "B"},
        {"team": "A", "overs": [{"over": 7, "deliveries": [
            {"batter": "a1", "bowler": "b1", "non_striker": "a2",
             "runs": {"batter": 4, "extras": 0, "total": 4}, "wickets": []},
            {"batter": "a1", "bowler": "b1", "non_striker": "a2",
             "runs": {"batter": 0, "extras": 0, "total": 0},
             "wickets": [{"kind": "bowled", "player_out": "a1"}]},
            {"batter": "a3", "bowler": "b1", "non_striker": "a2",
             "runs": {"batter": 0, "extras": 1, "total": 1},
             "wickets": [{"kind": "retired hurt", "player_out": "a3"},
                         {"kind": "run out", "player_out": "a2",
                          "fielders": [{"name": "b2"}, {}, {"name": ""}]}]}]}]},
    ],
}


def file_rows(spark, entries):
    rows = []
    for path, content, *when in entries:
        data = content if isinstance(content, bytes) else content.encode("utf-8")
        rows.append((path, when[0] if when else T0, len(data), data))
    return spark.createDataFrame(rows, MATCH_FILES_SCHEMA)


def parsed(spark, entries):
    return files.parse_documents(files.current_files(file_rows(spark, entries)))


def test_document_flattens_to_expected_rows(spark):
    p = parsed(spark, [("file:/x/tests_json/10.json", json.dumps(TEN))])
    docs = files.read_documents(p)
    m = flatten.flatten_matches(docs).collect()[0]
    assert (m.match_id, m.match_type, m.season, m.outcome_type, m.outcome_by) == ("10", "test", "2019", "innings", 1)
    assert m.player_of_match == ["P O'Neil", "a2"] and m.officials == {"umpires": ["U1", "U2"]}
    assert m.event_match_number == "2"
    d = sorted(
        (r.innings, r.over, r.delivery_in_over, r.runs_total, r.wicket_kind, r.wicket_player_out, r.wicket_fielders)
        for r in flatten.flatten_deliveries(docs).collect()
    )
    assert d == [
        (2, 7, 1, 4, None, None, None),
        (2, 7, 2, 0, "bowled", "a1", []),
        (2, 7, 3, 1, "run out", "a2", ["b2"]),
    ]
    lw = sorted((r.delivery_in_over, r.wickets_on_ball, r.wicket_kind) for r in flatten.last_wicket(docs).collect())
    assert lw == [(2, 1, "bowled"), (3, 2, "run out")]


def test_margin_takes_first_key_in_document_order(spark):
    doc = dict(TEN, info=dict(TEN["info"], outcome={"by": {"runs": 45, "innings": 1}}))
    empty = dict(TEN, info=dict(TEN["info"], outcome={"winner": "A", "by": {}}))
    p = parsed(spark, [("file:/x/a/1.json", json.dumps(doc)), ("file:/x/a/2.json", json.dumps(empty))])
    got = {r.match_id: (r.outcome_type, r.outcome_by) for r in flatten.outcome_margin(files.read_documents(p)).collect()}
    assert got == {"1": ("runs", 45), "2": (None, None)}


def test_rejections_and_acceptances(spark):
    good = json.dumps(TEN)
    entries = [
        ("file:/x/t/ok.json", good),
        ("file:/x/t/empty_object.json", "{}"),
        ("file:/x/t/truncated.json", good[:-5]),
        ("file:/x/t/array.json", "[" + good + "]"),
        ("file:/x/t/bom.json", b"\xef\xbb\xbf" + good.encode()),
        ("file:/x/t/latin1.json", '{"info": {"city": "Z\xfcrich"}}'.encode("latin-1")),
        ("file:/x/t/empty.json", b""),
        ("file:/x/t/overs_text.json", '{"info": {"overs": "20"}}'),
        ("file:/x/t/trailing.json", good + " x"),
        ("file:/x/t/two.json", good + good),
        ("file:/x/t/README.txt", "not a document"),
    ]
    p = parsed(spark, entries)
    accepted = {r.match_id for r in files.read_documents(p).collect()}
    rejected = {r.match_id: r.reason for r in files.quarantine_documents(p).collect()}
    assert accepted == {"ok", "empty_object"}
    assert set(rejected) == {"truncated", "array", "bom", "latin1", "empty", "overs_text", "trailing", "two"}
    assert all(rejected.values())


def test_empty_object_gives_match_row_but_no_balls(spark):
    p = parsed(spark, [("file:/x/t/5.json", "{}")])
    docs = files.read_documents(p)
    m = flatten.flatten_matches(docs).collect()
    assert len(m) == 1 and m[0].match_type == "" and m[0].teams == [] and m[0].player_of_match is None
    assert flatten.flatten_deliveries(docs).count() == 0
    assert flatten.route_formats(flatten.flatten_matches(docs)).count() == 0


def test_match_id_and_latest_version(spark):
    later = T0 + dt.timedelta(days=3)
    rows = file_rows(
        spark,
        [
            ("file:/x/odis_json/7.v2.json", "{}"),
            ("file:/x/odis_json/8.json", '{"info": {"match_type": "ODI"}}'),
            ("file:/x/odis_json/8.json", '{"info": {"match_type": "IT20"}}', later),
            ("file:/x/odis_json/8.json", '{"info": {"match_type": "IT20"}}', later),
            ("file:/x/tests_json/8.json", '{"info": {"match_type": "MDM"}}'),
        ],
    )
    cur = files.current_files(rows)
    assert cur.count() == 3
    ids = sorted((r.path.split("/")[-2], r.match_id) for r in files.match_ids(cur).collect())
    assert ids == [("odis_json", "7.v2"), ("odis_json", "8"), ("tests_json", "8")]
    routed = flatten.route_formats(flatten.flatten_matches(files.read_documents(files.parse_documents(cur))))
    assert {(r.path.split("/")[-2], r.format) for r in routed.collect()} == {("odis_json", "t20")}


def test_text_after_the_object_is_rejected(spark):
    bad = ["{}]", '{"info":{}}] trailing', "{} {}", '{},"a":1', "{}}", '{},"end":1', '[{}]']
    good = ["{}", ' {"info": {"season": 2019}} \n']
    rows = [(f"x/{k}.json", None, len(t), t.encode()) for k, t in enumerate(bad + good)]
    current = spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")
    rejected = {r.match_id for r in files.quarantine_documents(files.parse_documents(current)).collect()}
    assert rejected == {str(k) for k in range(len(bad))}


def test_text_fields_take_text_only(spark):
    def doc(**info):
        return json.dumps({"info": {"season": 2019, "event": {"match_number": 3}, **info}})

    def ball(**fields):
        return json.dumps({"innings": [{"overs": [{"deliveries": [{"batter": "A"}, {"batter": "B", **fields}]}]}]})

    good = [
        doc(), doc(season="true", city="false", venue="12", teams=["{x}", "[1]", None], dates=["2019-01-01"]), doc(season=1.5, city="{\n}"),
        doc(officials={"umpires": ["-7", None]}, gender=None), ball(bowler="1e5", wickets=[{"kind": "{}", "fielders": [{"name": "9"}, {}]}]),
    ]
    bad = [
        doc(city={"a": 1}), doc(city=True), doc(venue=5), doc(season=False), doc(season=[2019]), doc(event={"name": 1.5}), doc(event={"match_number": {}}),
        doc(teams=["A", 5]), doc(officials={"umpires": ["U", True]}), doc(toss={"winner": ["A"]}), ball(bowler=7), ball(wickets=[{"kind": "x", "fielders": [{"name": "B"}, {"name": 2}]}]),
        '{"info":{}},"end":1} trailing', '{"info":{}},"end":1', '{"info":{}} {}', '{"info":{}},"document":{"info":{}}',
    ]
    entries = [(f"/x/{n:02}.json", text) for n, text in enumerate(good + bad)]
    result = parsed(spark, entries)
    assert [r.path for r in files.read_documents(result).orderBy("path").collect()] == [path for path, _ in entries[: len(good)]]
    for path, text in entries:
        assert (brute.parse(text.encode())[1] is None) == (path < entries[len(good)][0]), text
