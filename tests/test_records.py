"""Player, pair, team and extraction records against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pytest

from crease.plans import from_files, recheck
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, brute.documents(root)[0]


def _rows(df):
    return Counter(tuple(row) for row in df.collect())


def test_player_careers(spark, case):
    root, accepted = case
    formats = defaultdict(list)
    for m in brute.clean(accepted):
        formats[m["match_id"]].append(m["format"])
    totals, seen = defaultdict(Counter), defaultdict(set)
    for ball in brute.deliveries(accepted):
        for fmt in formats[ball["match_id"]]:
            roles = [
                (ball["batter"], {"faced": 1, "runs": ball["runs_batter"] or 0}),
                (ball["non_striker"], {}),
                (ball["bowler"], {"bowled": 1, "conceded": ball["runs_total"] or 0, "wickets": int(ball["wicket_kind"] is not None)}),
                (ball["wicket_player_out"], {"out": 1}),
                *((name, {"fielded": 1}) for name in set(ball["wicket_fielders"] or [])),
            ]
            for player, added in roles:
                if player is not None:
                    totals[fmt, player].update(added)
                    seen[fmt, player].add(ball["match_id"])
    ratio = lambda a, b: a / b if b else None
    expected = Counter(
        (*key, len(seen[key]), t["faced"], t["runs"], t["out"], ratio(t["runs"], t["out"]), t["bowled"], t["conceded"], t["wickets"], ratio(t["conceded"], t["wickets"]), t["fielded"])
        for key, t in totals.items()
    )
    assert _rows(from_files.player_careers(spark, root)) == expected


def test_event_standings(spark, case):
    root, accepted = case
    events = defaultdict(lambda: defaultdict(list))
    for m in brute.clean(accepted):
        for team in set(m["teams"]) - {None}:
            events[m["format"], m["season"], m["event_name"], m["gender"]][team].append(m["outcome_winner"])
    expected = Counter()
    for event, teams in events.items():
        wins = {team: winners.count(team) for team, winners in teams.items()}
        for team, winners in teams.items():
            undecided = winners.count(None)
            share = float(brute.round_half_up(Decimal(100 * wins[team]) / len(winners), 2))
            expected[(*event, team, len(winners), wins[team], len(winners) - wins[team] - undecided, undecided, share, 1 + sum(n > wins[team] for n in wins.values()))] += 1
    assert _rows(from_files.event_standings(spark, root)) == expected


def test_partnerships(spark, case):
    root, accepted = case
    formats = {m["path"]: brute.route(m["match_type"]) for m in brute.flat_matches(accepted)}
    expected = Counter()
    for (path, innings), balls in groupby(brute.deliveries(accepted), key=lambda b: (b["path"], b["innings"])):
        if formats[path] is None:
            continue
        pair = lambda b: tuple(sorted((b["batter"], b["non_striker"]), key=lambda p: (p is not None, (p or "").encode())))
        for n, (players, run) in enumerate(groupby(balls, key=pair), start=1):
            run = list(run)
            expected[path, brute.match_id(path), formats[path], innings, n, *players, len(run), sum(b["runs_total"] or 0 for b in run), run[-1]["wicket_fielders"] is not None] += 1
    assert _rows(from_files.partnerships(spark, root)) == expected


def test_recheck_extractions_over_stored_tables(spark, case):
    root, _ = case
    listed = {}
    for row in brute.load(root, "unpack_log"):
        if row["path"] not in listed or row["listed_at"] > listed[row["path"]]["listed_at"]:
            listed[row["path"]] = row
    stored = brute.current_files(brute.load(root, "match_files"))
    folders = defaultdict(lambda: [0, 0, 0])
    for path, row in listed.items():
        tail = path.partition("/extracted/")[2]
        counts = folders[tail.partition("/")[0] if "/" in tail else None]
        counts[0] += 1
        file = stored.get(path)
        if file is None or file["modified_at"] < row["listed_at"]:
            counts[1] += 1
        elif row["length"] is not None and row["length"] != file["length"]:
            counts[2] += 1
    expected = Counter((folder, *counts, not any(counts[1:])) for folder, counts in folders.items())
    assert _rows(from_files.recheck_extractions(spark, root)) == expected


def test_incomplete_folders_are_released(spark, scratch):
    # Invented log: one whole archive, one with a missing and a damaged member.
    day = lambda n: f"timestamp'2026-01-0{n} 00:00:00'"
    listed = spark.sql(f"""select * from values ('/extracted/a/1', {day(1)}, 5L), ('/extracted/b/1', {day(1)}, 5L),
        ('/extracted/b/2', {day(3)}, 5L), ('/elsewhere/3', {day(1)}, null) as t(path, listed_at, length)""")
    files = spark.sql(f"""select * from values ('/extracted/a/1', {day(2)}, 5L), ('/extracted/b/1', {day(2)}, 4L),
        ('/extracted/b/2', {day(2)}, 5L), ('/elsewhere/3', {day(2)}, 1L) as t(path, modified_at, length)""")
    log = spark.sql("select * from values ('a', 'extracted'), ('b', 'extracted'), ('b', 'downloaded'), ('B', 'extracted') as t(file_name, stage)")
    result = recheck.recheck_extractions(listed, files, log, f"{scratch}/problems", f"{scratch}/log")
    assert _rows(result) == Counter([("a", 1, 0, 0, True), ("b", 2, 1, 1, False), (None, 1, 0, 0, True)])
    assert _rows(spark.read.parquet(f"{scratch}/log")) == Counter([("a", "extracted"), ("b", "downloaded"), ("B", "extracted")])
    assert _rows(spark.read.parquet(f"{scratch}/problems")) == Counter([("/extracted/b/1", "b", "damaged"), ("/extracted/b/2", "b", "missing")])
