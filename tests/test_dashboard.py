"""The dashboard's tables give back the tables they were built from."""

from __future__ import annotations

from collections import Counter

import pytest

from crease.plans import build, dashboard, from_files


def _plain(value):
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    return tuple(map(_plain, value)) if isinstance(value, list) else value


def _rows(df, names=None, columns=None):
    """All rows; with ``names``, keys are turned back into names."""
    back = {c: names[dimension] for dimension, members in (columns or {}).items() for c in members}

    def value(c, v):
        if c in back and v is not None:
            v = [None if k is None else back[c][k] for k in v] if isinstance(v, list) else back[c][v]
        return _plain(v)

    return Counter(tuple(value(c, v) for c, v in zip(df.columns, row)) for row in df.collect())


def _check_model(spark, matches, deliveries, folder):
    counts = {r.table_name: r.rows for r in dashboard.build_dashboard_model(matches, deliveries, build.parquet_store(folder)).collect()}
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in counts}
    assert counts == {name: df.count() for name, df in tables.items()}
    names = {}
    for dimension in ("players", "teams", "venues"):
        rows = tables[dimension].collect()
        names[dimension] = {r.key: r.name for r in rows}
        assert len(names[dimension]) == len(set(names[dimension].values())) == len(rows)
        assert None not in names[dimension].values()
    assert tables["fact_matches"].columns == matches.columns and tables["fact_deliveries"].columns == deliveries.columns
    assert _rows(tables["fact_matches"], names, dashboard.MATCH_NAMES) == _rows(matches)
    assert _rows(tables["fact_deliveries"], names, dashboard.DELIVERY_NAMES) == _rows(deliveries)
    return names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_names_put_back_give_the_tables(spark, data_dir, scratch, folder):
    _check_model(spark, *from_files.built(spark, f"{data_dir}/{folder}"), f"{scratch}/dashboard-{folder}")


def test_repeated_rows_nulls_and_earlier_output(spark, data_dir, scratch):
    matches, deliveries = from_files.built(spark, f"{data_dir}/sf0.001")
    _check_model(spark, matches, deliveries, f"{scratch}/dashboard")
    ball = deliveries.limit(1).selectExpr(*[{"batter": "'X' as batter", "bowler": "'x ' as bowler", "wicket_fielders": "array('X', null, 'x', 'X') as wicket_fielders", "match_id": "'none' as match_id"}.get(c, c) for c in deliveries.columns])
    names = _check_model(spark, matches.limit(3).union(matches.limit(3)), ball.union(ball), f"{scratch}/dashboard")
    assert {"X", "x", "x "} <= set(names["players"].values())


def test_wrong_keys_are_refused(spark):
    fact = spark.sql("select 1L as venue union all select 3L union all select null")
    twice = spark.sql("select 1L as key, 'a' as name union all select 1L, 'b'")
    with pytest.raises(ValueError, match="2 keys"):
        dashboard._check(fact, {"venues": ["venue"]}, {"venues": twice})
