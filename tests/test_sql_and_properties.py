"""Ad-hoc SQL over the serving views, and randomised checks of the whole
cleaning against the row-by-row statement."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crease.operators import clean, flatten
from crease.plans import build, from_files, reports
from crease.plans.sql import register_tables, run_sql
from crease.schemas import MATCH_FILES_SCHEMA
from crease.sources import files
from tests import brute


def test_sql_over_serving_views(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = from_files.clean_matches(spark, root)
    d = from_files.flatten_deliveries(spark, root)
    assert set(register_tables(m, d)) == {"test_matches", "odi_matches", "t20_matches", "deliveries"}
    got = run_sql(
        spark,
        """SELECT d.batter AS player, CAST(SUM(d.runs_batter) AS BIGINT) AS total_runs
           FROM deliveries d JOIN odi_matches m ON d.match_id = m.match_id
           GROUP BY d.batter ORDER BY total_runs DESC NULLS LAST, player ASC NULLS FIRST LIMIT :k""",
        {"k": 10},
    ).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in reports.top_batters(m, d).collect()]


# Small pools of values make donors, shared venues and team keys likely.
VENUES = ["V1", "V2", "V3, North", None]
CITIES = ["C1", "C2", "", " C1", None, "absent"]
EVENTS = ["Cup", "Shield", "", None, "absent"]
NUMBERS = [1, 2, "3", "final", "", None, "absent", 2.5]
TYPES = ["Test", "ODI", "T20", "IT20", "MDM", "odi"]
TEAMS = [["A", "B"], ["B", "A"], ["C", "A"], []]


def _doc(rnd: random.Random) -> bytes:
    # Invented match header; "absent" leaves the key out.
    info = {"match_type": rnd.choice(TYPES), "season": rnd.choice(["2019", "2019/20", 2020, None]),
            "venue": rnd.choice(VENUES), "teams": rnd.choice(TEAMS)}
    city = rnd.choice(CITIES)
    if city != "absent":
        info["city"] = city
    event = rnd.choice(EVENTS)
    if event != "absent":
        ev = {"name": event}
        number = rnd.choice(NUMBERS)
        if number != "absent":
            ev["match_number"] = number
        info["event"] = ev
    if rnd.random() < 0.5:
        info["outcome"] = {"by": {"runs": rnd.randrange(1, 9)}}
    return json.dumps({"info": info}).encode()


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10**6), size=st.integers(1, 40))
def test_cleaning_matches_row_by_row_statement(spark, seed, size):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 10, 1)
    rows, stored = [], {}
    for i in range(size):
        folder = rnd.choice(["tests_json", "odis_json"])
        path = f"file:/x/{folder}/{rnd.randrange(90, 130)}.json"
        when = t0 + dt.timedelta(minutes=rnd.randrange(3))
        # A path stored twice at the same time is an exact copy.
        data = stored.setdefault((path, when), _doc(rnd))
        rows.append((path, when, len(data), data))
    df = spark.createDataFrame(rows, MATCH_FILES_SCHEMA).repartition(rnd.randrange(1, 5))
    docs = files.read_documents(files.parse_documents(files.current_files(df)))
    got = clean.clean_matches(flatten.with_format(flatten.flatten_matches(docs)))

    latest = {}
    for path, when, _, data in rows:
        if path not in latest or when > latest[path][0]:
            latest[path] = (when, data)
    accepted = {p: brute.parse(d)[0] for p, (_, d) in latest.items() if brute.parse(d)[1] is None}
    expected = brute.clean(accepted)
    cols = got.columns

    def bag(rs):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rs)

    assert bag(tuple(r[c] for c in cols) for r in got.collect()) == bag(tuple(r[c] for c in cols) for r in expected)
