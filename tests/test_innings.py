"""Expected runs against plain Python."""

from __future__ import annotations

from collections import defaultdict
from statistics import mean, median

import pytest

from crease.plans import from_files
from tests import brute


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_runs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    accepted = brute.documents(root)[0]
    seen = defaultdict(list)
    for m in brute.flat_matches(accepted):
        fmt = brute.route(m["match_type"])
        if fmt not in ("odi", "t20") or m["overs"] is None:
            continue
        innings = [[o["balls"] for o in i["overs"] if o["balls"]] for i in accepted[m["path"]]["innings"]]
        overs = next((o for o in innings if o), [])
        for k in range(len(overs)):
            lost = sum(bool(ball["wickets"]) for over in overs[:k] for ball in over)
            runs = sum(ball["runs_total"] or 0 for over in overs[k:] for ball in over)
            if m["overs"] - k >= 1:
                seen[fmt, m["gender"], m["overs"] - k, lost].append(runs)
    expected = {key: (len(runs), pytest.approx(mean(runs)), median(runs)) for key, runs in seen.items()}
    rows = from_files.expected_runs(spark, root).collect()
    assert len(rows) == len(expected)
    assert {tuple(r[:4]): tuple(r[4:]) for r in rows} == expected
