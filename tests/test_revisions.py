"""Republished match files against a plain comparison of their versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from crease.plans import revisions
from crease.plans.from_files import table
from crease.schemas import MATCH_COLUMNS
from tests import brute

NAMES = sorted(name for name, _ in MATCH_COLUMNS)


def _expected(rows: list[dict]) -> Counter:
    versions = defaultdict(dict)
    for r in rows:
        if r["path"].endswith(".json"):
            doc, reason = brute.parse(r["content"])
            if reason is None:
                versions[r["path"]][r["modified_at"]] = ({r["path"]: doc})
    out = Counter()
    for path, found in versions.items():
        times = sorted(found)
        for before, now in zip(times, times[1:]):
            old, new = (brute.flat_matches(found[t])[0] for t in (before, now))
            changed = tuple(n for n in NAMES if old[n] != new[n])
            out[path, now, before, changed, brute.deliveries(found[before]) != brute.deliveries(found[now])] += 1
    return out


def _got(df) -> Counter:
    return Counter((r.path, r.modified_at, r.previous_at, tuple(r.changed_fields), r.deliveries_changed) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_stored_versions(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = _got(revisions.revision_history(table(spark, root, "match_files")))
    assert got == _expected(brute.load(root, "match_files"))


def test_each_kind_of_change(spark):
    ball = {"batter": "A", "bowler": "B", "runs": {"total": 1}}
    info = {"city": "", "teams": ["x", "y"], "officials": {"umpires": ["u", "v"], "referees": ["w"]}}
    game = lambda balls=(ball, {**ball, "batter": "C"}), **changes: {"info": info | changes, "innings": [{"overs": [{"over": 0, "deliveries": list(balls)}]}]}
    versions = [
        game(),
        game(officials={"referees": ["w"], "umpires": ["u", "v"]}) | {"meta": 1},
        game(city=None),
        "not a document",
        game(city=None, teams=["y", "x"], officials={"referees": ["w"], "umpires": ["v", "u"]}),
        game(({**ball, "batter": "C"}, ball), city="z", teams=["y", "x"], officials={"referees": ["w"], "umpires": ["v", "u"]}),
    ]
    rows = []
    for day, doc in enumerate(versions, start=1):
        rows += [("/a/1.json", datetime(2026, 1, day, tzinfo=timezone.utc), bytearray(json.dumps(doc).encode()))] * (1 + day % 2)
    rows += [("/a/2.json", *rows[0][1:]), ("/a/2.json", datetime(2026, 1, 2, tzinfo=timezone.utc), bytearray(b"{")), ("/a/3.txt", *rows[0][1:]), ("/a/3.txt", *rows[-1][1:])]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp, content binary")
    got = [(r.modified_at.day, r.previous_at.day, r.changed_fields, r.deliveries_changed) for r in revisions.revision_history(df).orderBy("modified_at").collect()]
    assert got == [(2, 1, [], False), (3, 2, ["city"], False), (5, 3, ["officials", "teams"], False), (6, 5, ["city"], True)]
