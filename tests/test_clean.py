"""Gap filling on a hand-written case that exercises every rule."""

from __future__ import annotations

from crease.operators import clean
from crease.schemas import STRINGS
from pyspark.sql import types as T

ROUTED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("match_type", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("dates", STRINGS),
        T.StructField("teams", STRINGS),
        T.StructField("toss_winner", T.StringType()),
        T.StructField("toss_decision", T.StringType()),
        T.StructField("outcome_result", T.StringType()),
        T.StructField("outcome_winner", T.StringType()),
        T.StructField("outcome_type", T.StringType()),
        T.StructField("outcome_by", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_match_number", T.StringType()),
        T.StructField("balls_per_over", T.IntegerType()),
        T.StructField("match_type_number", T.IntegerType()),
        T.StructField("overs", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("officials", T.MapType(T.StringType(), STRINGS)),
        T.StructField("player_of_match", STRINGS),
        T.StructField("team_type", T.StringType()),
    ]
)

# id, format, season, venue, city, teams, event, number, margin type, result
CASE = [
    ("10", "test", "2019", "V1", "C1", ["A", "B"], "Cup", "2", "innings", None),
    ("11", "test", "2019", "V1", "C1", ["A", "B"], "Cup", None, None, None),
    ("9", "test", "2019", "V1", None, ["B", "A"], None, None, None, "draw"),
    ("100", "test", "2019", "V2", "C2", ["A", "B"], "Shield", None, "runs", None),
    ("20", "odi", "2019", "V2", "C2", ["B", "A"], None, None, "runs", None),
    ("21", "odi", "2019", "V3", "C3", ["C", "D"], None, None, None, "tie"),
    ("22", "odi", "2019", "V4", "C4", ["A", "B"], None, None, "wickets", None),
    ("23", "odi", None, "V6", "C6", ["E", "F"], "Plate", "1", "runs", None),
    ("30", "t20", "2020", "V5", "C5", ["A", "B"], "Bash", "final", None, "no result"),
    ("31", "t20", "2020", "V5", None, ["A", "B"], None, None, "runs", None),
    ("32", "t20", "2020", "V6", None, ["F", "E"], None, None, "runs", None),
]

# id -> (city, event, number, result); absent ids are dropped.
EXPECTED = {
    "10": ("C1", "Cup", 2, "win"),
    "11": ("C1", "Cup", 3, None),
    "9": ("C1", "Cup", 4, "draw"),
    "100": ("C2", "Shield", 1, "win"),
    "20": ("C2", "Shield", 1, "win"),
    "22": ("C4", "Cup", 1, "win"),
    "30": ("C5", "Bash", 1, "no result"),
    "31": ("C5", "Cup", 1, "win"),
    "32": ("C6", "Plate", 1, "win"),
}


def routed(spark, rows=CASE):
    data = []
    for mid, fmt, season, venue, city, teams, event, number, mtype, result in rows:
        data.append(
            (f"file:/x/{fmt}/{mid}.json", mid, fmt, fmt, season, venue, city, [], teams, None, None, result, None,
             mtype, 1 if mtype else None, event, number, 6, None, None, None, None, None, None)
        )
    return spark.createDataFrame(data, ROUTED_SCHEMA)


def test_worked_case(spark):
    got = {
        r.match_id: (r.city, r.event_name, r.event_match_number, r.outcome_result)
        for r in clean.clean_matches(routed(spark)).collect()
    }
    assert got == EXPECTED


def test_tiers_and_keys(spark):
    r = routed(spark)
    tier1 = {x.match_id: x.event_tier1 for x in clean.impute_event_by_city(r).collect()}
    assert tier1["31"] == "Cup" and tier1["22"] is None and tier1["21"] is None
    teams = {x.match_id: x.teams_key for x in clean.teams_key(r).collect()}
    assert teams["9"] == teams["10"] == ["A", "B"]
    nums = {x.match_id: x.number for x in clean.coerce_match_number(r).collect()}
    assert nums["30"] is None and nums["10"] == 2


def test_number_coercion(spark):
    texts = ["12", " 7 ", "3.5", "-2.9", "1e2", "", "final", "TBC", "NaN", "Infinity", None, "+4", ".5"]
    rows = [("p%d" % i, str(i), "odi", "odi", "2020", "V", "C", [], ["A"], None, None, None, None, None, None,
             "E", t, 6, None, None, None, None, None, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, ROUTED_SCHEMA)
    got = [r.number for r in clean.coerce_match_number(df).orderBy("path").collect()]
    by_text = dict(zip(["p%d" % i for i in range(len(texts))], texts))
    expected = {"12": 12, " 7 ": 7, "3.5": 3, "-2.9": -2, "1e2": 100, "+4": 4, ".5": 0}
    ordered = sorted(by_text)
    assert got == [expected.get(by_text[p]) for p in ordered]


def test_result_does_not_depend_on_partitioning(spark):
    r = routed(spark)
    a = sorted(map(tuple, clean.clean_matches(r).collect()), key=str)
    b = sorted(map(tuple, clean.clean_matches(r.repartition(7)).collect()), key=str)
    assert a == b
