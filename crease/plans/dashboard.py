"""Tables behind an interactive dashboard: facts linked by keys to names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.ranking import number_rows
from crease.session import scratch, stage

#: The columns of each fact table whose names are replaced, by dimension.
MATCH_NAMES = {"players": ["player_of_match"], "teams": ["toss_winner", "outcome_winner", "teams"], "venues": ["venue"]}
DELIVERY_NAMES = {"players": ["batter", "bowler", "non_striker", "wicket_player_out", "wicket_fielders"], "teams": ["batting_team"]}


def _is_list(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() == "array"


def _values(df: DataFrame, column: str) -> Column:
    """The entries of a list column, or the one value of another."""
    return F.coalesce(F.col(column), F.array()) if _is_list(df, column) else F.array(column)


def _names(df: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """The distinct names of every match: ``match_id, dimension, name``."""

    def of(dimension: str) -> Callable[[Column], Column]:
        return lambda name: F.struct(F.lit(dimension).alias("dimension"), name.alias("name"))

    found = [F.transform(_values(df, c), of(dimension)) for dimension, members in columns.items() for c in members]
    names = df.select("match_id", F.explode(F.array_distinct(F.concat(*found))).alias("found"))
    return names.select("match_id", "found.*").where("name is not null").distinct()


def _with_keys(df: DataFrame, columns: dict[str, list[str]], names: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace names by their keys, in lists too, where order and NULLs stay.

    A match has few names, so its keys travel as one small map: each row is joined
    once, however many names it holds.
    """
    entry = F.struct(F.struct("dimension", "name"), "key")
    maps = names.join(keys, ["dimension", "name"]).groupBy("match_id").agg(F.map_from_entries(F.collect_list(entry)).alias("_keys"))

    def key_in(dimension: str) -> Callable[[Column], Column]:
        entry = lambda name: F.struct(F.lit(dimension).alias("dimension"), name.alias("name"))
        return lambda name: F.when(name.isNotNull(), F.try_element_at("_keys", entry(name)))

    replaced = {
        c: F.transform(c, key_in(dimension)) if _is_list(df, c) else key_in(dimension)(F.col(c))
        for dimension, members in columns.items()
        for c in members
    }
    return df.join(maps, "match_id", "left").select(*[replaced.get(c, F.col(c)).alias(c) for c in df.columns])


def _check(fact: DataFrame, columns: dict[str, list[str]], tables: dict[str, DataFrame]) -> None:
    """Fail unless each key of a fact table occurs exactly once in its dimension."""
    for dimension, members in columns.items():
        keys = fact.select(F.explode(F.concat(*[_values(fact, c) for c in members])).alias("key")).where("key is not null").distinct()
        times = tables[dimension].groupBy("key").count()
        wrong = keys.join(times, "key", "left").where("coalesce(count, 0) != 1").count()
        if wrong:
            raise ValueError(f"{wrong} keys do not occur exactly once in {dimension}")


def build_dashboard_model(matches: DataFrame, deliveries: DataFrame, store: tuple[Callable[[DataFrame, str], None], Callable[[SparkSession, str], int]]) -> DataFrame:
    """Replace names by integer keys and write facts and dimensions to ``store``.

    ``players``, ``teams`` and ``venues`` hold ``key`` and ``name``, one row for each
    distinct name as it is written.  ``fact_matches`` and ``fact_deliveries`` are the
    two tables with keys in place of names.  Everything is built and checked first
    and then replaces the earlier tables in ``store``, a ``(write, count)`` pair such
    as :func:`crease.plans.build.parquet_store`.  Returns ``table_name, rows``.

    Names are numbered over range partitions, so no task sees them all.
    """
    spark = matches.sparkSession
    write, count = store
    with scratch(spark):
        match_names, delivery_names = stage(_names(matches, MATCH_NAMES), "names"), stage(_names(deliveries, DELIVERY_NAMES), "names")
        distinct = match_names.unionByName(delivery_names).select("dimension", "name").distinct()
        keys = stage(number_rows(distinct, ["dimension", "name"], "key"), "keys")
        tables = {name: keys.where(F.col("dimension") == name).select("key", "name") for name in MATCH_NAMES}
        facts = {
            "fact_matches": (stage(_with_keys(matches, MATCH_NAMES, match_names, keys), "facts"), MATCH_NAMES),
            "fact_deliveries": (stage(_with_keys(deliveries, DELIVERY_NAMES, delivery_names, keys), "facts"), DELIVERY_NAMES),
        }
        for fact, columns in facts.values():
            _check(fact, columns, tables)
        tables |= {name: fact for name, (fact, _) in facts.items()}
        for name, table in tables.items():
            write(table, name)
    return spark.createDataFrame([(name, count(spark, name)) for name in tables], "table_name string, rows bigint")
