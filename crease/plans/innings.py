"""How innings develop: what a side still scores from any point on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators import flatten


def _overs_of_first_innings() -> Column:
    """Runs and wicket balls of each over with a ball, in the first innings that
    has any, in document order."""

    def entries(over: Column) -> Column:
        return F.coalesce(over["deliveries"], F.array())

    def summary(over: Column) -> Column:
        runs = F.aggregate(entries(over), F.lit(0).cast("long"), lambda total, ball: total + F.coalesce(ball["runs"]["total"], F.lit(0)))
        wickets = F.size(F.filter(entries(over), lambda ball: F.coalesce(F.size(ball["wickets"]) > 0, F.lit(False))))
        return F.struct(runs.alias("runs"), wickets.alias("wickets"))

    played = F.transform(F.col("doc.innings"), lambda innings: F.filter(F.coalesce(innings["overs"], F.array()), lambda over: F.size(entries(over)) > 0))
    return F.transform(F.get(F.filter(played, lambda overs: F.size(overs) > 0), F.lit(0)), summary)


def _at_each_over() -> Column:
    """For every over of ``overs``: its place from 0, the wickets before it and the
    runs from its start to the end of the innings, in one pass from the first."""
    total = F.aggregate("overs", F.lit(0).cast("long"), lambda runs, over: runs + over["runs"])
    none = F.array().cast("array<struct<place:int,wickets:int,runs:bigint>>")
    start = F.struct(none.alias("seen"), F.lit(0).alias("place"), F.lit(0).alias("wickets"), total.alias("left"))

    def step(state: Column, over: Column) -> Column:
        now = F.struct(state["place"].alias("place"), state["wickets"].alias("wickets"), state["left"].alias("runs"))
        return F.struct(
            F.array_append(state["seen"], now).alias("seen"),
            (state["place"] + 1).alias("place"),
            (state["wickets"] + over["wickets"]).alias("wickets"),
            (state["left"] - over["runs"]).alias("left"),
        )

    return F.aggregate("overs", start, step, lambda state: state["seen"])


def expected_runs(docs: DataFrame) -> DataFrame:
    """Runs that a side batting first still makes, by overs left and wickets lost.

    ``docs`` are accepted documents; ODI and T20 matches with a scheduled number
    of overs count.  Every start of an over in the first innings with a ball is
    one observation.  Overs are counted as they were bowled, whatever their
    numbers; overs beyond the scheduled number are left out, though their runs
    belong to those before them.  A missing total counts as no run.

    Each document turns into its observations where it is read; groups keep the
    number of times each count of runs occurred, which makes the median exact.
    """
    matches = flatten.with_format(flatten.flatten_matches(docs.withColumn("overs_bowled", _overs_of_first_innings()), keep=("overs_bowled",)))
    counting = matches.where(F.col("format").isin("odi", "t20") & F.col("overs").isNotNull() & F.col("overs_bowled").isNotNull())
    starts = counting.withColumnRenamed("overs", "scheduled").withColumnRenamed("overs_bowled", "overs")
    starts = starts.select("format", "gender", "scheduled", F.explode(_at_each_over()).alias("start"))
    seen = starts.select("format", "gender", (F.col("scheduled") - F.col("start.place")).alias("overs_left"), F.col("start.wickets").alias("wickets_lost"), "start.runs")
    return seen.where("overs_left >= 1").groupBy("format", "gender", "overs_left", "wickets_lost").agg(
        F.count("*").alias("innings"), F.avg("runs").alias("mean_runs"), F.percentile("runs", 0.5).alias("median_runs")
    )
