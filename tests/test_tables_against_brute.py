"""The jobs over the stored tables agree with a row-by-row Python statement.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import pytest

from crease.plans import from_files
from tests import brute

ROOTS = ["sf0.01", "odd", "sf0.001"]


@pytest.fixture(scope="module", params=ROOTS)
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    accepted, rejected = brute.documents(root)
    return {
        "root": root,
        "accepted": accepted,
        "rejected": rejected,
        "clean": brute.clean(accepted),
        "deliveries": brute.deliveries(accepted),
    }


def _bag(rows, cols):
    def norm(v):
        if isinstance(v, list):
            return tuple(v)
        if isinstance(v, dict):
            return tuple(sorted((k, tuple(x) if isinstance(x, list) else x) for k, x in v.items()))
        return v

    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def test_current_files_one_row_per_path(spark, case):
    df = from_files.current_files(spark, case["root"])
    paths = [r.path for r in df.select("path").collect()]
    assert len(paths) == len(set(paths))
    cur = brute.current_files(brute.load(case["root"], "match_files"))
    assert set(paths) == set(cur)
    got = {r.path: r.modified_at for r in df.select("path", "modified_at").collect()}
    assert got == {p: r["modified_at"] for p, r in cur.items()}


def test_accepted_and_rejected_split(spark, case):
    rejected = {r.path for r in from_files.quarantine_documents(spark, case["root"]).collect()}
    accepted = {r.path for r in from_files.documents(spark, case["root"]).select("path").collect()}
    assert rejected == set(case["rejected"])
    assert accepted == set(case["accepted"])
    assert not rejected & accepted
    reasons = [r.reason for r in from_files.quarantine_documents(spark, case["root"]).collect()]
    assert all(reasons)


def test_flatten_deliveries(spark, case):
    cols = [
        "path", "match_id", "innings", "batting_team", "over", "delivery_in_over", "batter", "bowler",
        "non_striker", "runs_batter", "runs_extras", "runs_total", "wicket_kind", "wicket_player_out",
        "wicket_fielders",
    ]
    got = [r.asDict() for r in from_files.flatten_deliveries(spark, case["root"]).collect()]
    assert _bag(got, cols) == _bag(case["deliveries"], cols)


def test_clean_matches(spark, case):
    cols = [
        "format", "match_id", "match_type", "season", "venue", "city", "dates", "teams", "toss_winner",
        "toss_decision", "outcome_result", "outcome_winner", "outcome_type", "outcome_by", "event_name",
        "event_match_number", "balls_per_over", "match_type_number", "overs", "gender", "officials",
        "player_of_match", "team_type",
    ]
    got = [r.asDict() for r in from_files.clean_matches(spark, case["root"]).collect()]
    assert list(from_files.clean_matches(spark, case["root"]).columns) == cols
    assert _bag(got, cols) == _bag(case["clean"], cols)


def _odi_join(case, fmt):
    ids = Counter(m["match_id"] for m in case["clean"] if m["format"] == fmt)
    for d in case["deliveries"]:
        for _ in range(ids.get(d["match_id"], 0)):
            yield d


def _top(counts: dict, k: int, desc=True):
    def key(item):
        player, v = item
        nulls = (v is None) if desc else (v is not None)
        return (nulls, -v if (desc and v is not None) else (v if v is not None else 0), player is not None, player or "")

    return sorted(counts.items(), key=key)[:k]


def test_top_batters(spark, case):
    totals: dict = {}
    for d in _odi_join(case, "odi"):
        cur = totals.get(d["batter"])
        r = d["runs_batter"]
        totals[d["batter"]] = cur if r is None else (r if cur is None else cur + r)
        totals.setdefault(d["batter"], None)
    expected = _top(totals, 10)
    got = [(r.player, r.total_runs) for r in from_files.top_batters(spark, case["root"]).collect()]
    assert got == expected


def test_top_bowlers(spark, case):
    counts = Counter(d["bowler"] for d in _odi_join(case, "t20") if d["wicket_kind"] is not None)
    got = [(r.player, r.wickets) for r in from_files.top_bowlers(spark, case["root"]).collect()]
    assert got == _top(dict(counts), 10)


def test_best_economy(spark, case):
    n, runs = Counter(), {}
    for d in _odi_join(case, "test"):
        n[d["bowler"]] += 1
        runs.setdefault(d["bowler"], None)
        if d["runs_total"] is not None:
            runs[d["bowler"]] = (runs[d["bowler"]] or 0) + d["runs_total"]
    econ = {
        b: (None if runs[b] is None else float(brute.round_half_up(Decimal(runs[b]) / Decimal(n[b]), 4)))
        for b in n
        if n[b] > 50
    }
    expected = [(p, e, n[p]) for p, e in _top(econ, 5, desc=False)]
    got = [(r.player, r.economy, r.deliveries) for r in from_files.best_economy(spark, case["root"]).collect()]
    assert got == expected


def test_deliveries_by_season(spark, case):
    season = {}
    for m in case["clean"]:
        if m["format"] == "odi":
            season.setdefault(m["match_id"], []).append(m["season"])
    counts = Counter()
    for d in case["deliveries"]:
        for s in season.get(d["match_id"], []):
            counts[s] += 1
    got = {r.season: r.total_deliveries for r in from_files.deliveries_by_season(spark, case["root"]).collect()}
    assert got == dict(counts)


def test_simple_counts(spark, case):
    m = case["clean"]
    got = {r.outcome_result: r["count"] for r in from_files.outcome_distribution(spark, case["root"]).collect()}
    assert got == dict(Counter(x["outcome_result"] for x in m))
    got = {r.venue: r["count"] for r in from_files.top_venues(spark, case["root"]).collect()}
    assert got == dict(_top(dict(Counter(x["venue"] for x in m)), 10))
    got = {r.city: r["count"] for r in from_files.top_cities(spark, case["root"]).collect()}
    assert got == dict(_top(dict(Counter(x["city"] for x in m)), 10))
    t20 = [x for x in m if x["format"] == "t20"]
    got = {(r.toss_decision, r.outcome_result): r["count"] for r in from_files.toss_vs_outcome(spark, case["root"]).collect()}
    assert got == dict(Counter((x["toss_decision"], x["outcome_result"]) for x in t20))
    got = {r.team: r.wins for r in from_files.top_winners(spark, case["root"]).collect()}
    wins = Counter(x["outcome_winner"] for x in t20 if x["outcome_result"] == "win")
    assert got == dict(_top(dict(wins), 5))


def test_player_of_match_frequency(spark, case):
    odi = [x for x in case["clean"] if x["format"] == "odi" and x["player_of_match"] is not None]
    counts = Counter(x["player_of_match"][0] if x["player_of_match"] else None for x in odi)
    got = [(r.player, r.frequency) for r in from_files.player_of_match_frequency(spark, case["root"]).collect()]
    assert got == _top(dict(counts), 10)


def test_win_percentage(spark, case):
    tests = [x for x in case["clean"] if x["format"] == "test"]
    n = Counter(tuple(x["teams"]) for x in tests)
    w = Counter(tuple(x["teams"]) for x in tests if x["outcome_result"] == "win")
    got = {tuple(r.teams): (r.total_matches, r.wins, r.win_percentage) for r in from_files.win_percentage(spark, case["root"]).collect()}
    expected = {t: (n[t], w[t], float(brute.round_half_up(Decimal(100 * w[t]) / n[t], 2))) for t in n}
    assert got == expected


def test_margin_statistics(spark, case):
    odi = [x for x in case["clean"] if x["format"] == "odi" and x["outcome_type"] == "runs"]
    values = [Decimal(x["outcome_by"]) for x in odi if x["outcome_by"] is not None]
    got = [tuple(r) for r in from_files.margin_histogram(spark, case["root"]).collect()]
    expected = brute.histogram(values, 20)
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert [g[3] for g in got] == [e[3] for e in expected]
    for g, e in zip(got, expected):
        assert math.isclose(g[1], e[1], rel_tol=1e-9) and math.isclose(g[2], e[2], rel_tol=1e-9)
    dens = [tuple(r) for r in from_files.margin_density(spark, case["root"]).collect()]
    exp = brute.kde([float(v) for v in values], 20)
    assert len(dens) == len(exp)
    for g, e in zip(dens, exp):
        assert g[0] == e[0] and math.isclose(g[1], e[1], rel_tol=1e-9) and math.isclose(g[2], e[2], rel_tol=1e-6, abs_tol=1e-12)


def test_overs_statistics(spark, case):
    tests = [x for x in case["clean"] if x["format"] == "test" and x["overs"] is not None]
    values = [Decimal(x["overs"]) for x in tests]
    got = [tuple(r) for r in from_files.overs_histogram(spark, case["root"]).collect()]
    assert [g[3] for g in got] == [e[3] for e in brute.histogram(values, 15)]
    dens = [tuple(r) for r in from_files.overs_density(spark, case["root"]).collect()]
    assert len(dens) == len(brute.kde([float(v) for v in values], 15))


def test_rejection_summary(spark, case):
    got = {r.folder: (r.json_files, r.rejected) for r in from_files.rejection_summary(spark, case["root"]).collect()}
    expected = Counter(), Counter()
    for p in list(case["accepted"]) + list(case["rejected"]):
        expected[0][p.rsplit("/", 1)[0]] += 1
    for p in case["rejected"]:
        expected[1][p.rsplit("/", 1)[0]] += 1
    assert got == {f: (expected[0][f], expected[1][f]) for f in expected[0]}


def test_venue_city_conflicts(spark, case):
    routed = [dict(m, format=brute.route(m["match_type"])) for m in brute.flat_matches(case["accepted"])]
    routed = [m for m in routed if m["format"] and m["venue"] is not None]
    cities, n = {}, Counter()
    for m in routed:
        n[m["venue"]] += 1
        if not brute.blank(m["city"]):
            cities.setdefault(m["venue"], set()).add(m["city"])
    expected = {v: (len(c), n[v]) for v, c in cities.items() if len(c) > 1}
    got = {r.venue: (r.cities, r.matches) for r in from_files.venue_city_conflicts(spark, case["root"]).collect()}
    assert got == expected


def test_event_number_gaps(spark, case):
    groups = {}
    for m in case["clean"]:
        key = (m["format"], m["season"], m["event_name"])
        groups.setdefault(key, []).append(m["event_match_number"])
    expected = {}
    for key, nums in groups.items():
        largest = max(nums)
        missing = max(largest, 0) - len({n for n in nums if 1 <= n <= largest})
        if missing > 0:
            expected[key] = (len(nums), largest, missing)
    got = {(r.format, r.season, r.event_name): (r.matches, r.largest, r.missing)
           for r in from_files.event_number_gaps(spark, case["root"]).collect()}
    assert got == expected
