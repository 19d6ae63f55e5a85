"""Strength of teams on one scale, from their results against each other."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.ranking import number_rows
from crease.session import stage

_TOLERANCE = 1e-13
_MOST_ITERATIONS = 1000


def _sparse(size: int, plus: Column, minus: Column) -> Column:
    """A vector with 1 at one place and, unless it is NULL, -1 at another."""

    def build(a, b):
        return Vectors.sparse(size, {a: 1.0} if b is None else {a: 1.0, b: -1.0})

    return F.udf(build, VectorUDT())(plus, minus)


def team_ratings(matches: DataFrame) -> DataFrame:
    """Every team's chance of beating a side of average strength.

    Formats and genders are rated apart.  A match counts when it has two
    different teams and one of them won.  A team of strength ``s`` beats one of
    strength ``t`` with the chance ``1 / (1 + exp(t - s))``; the strengths are those
    that make the results most likely, each held towards 0 by ``s * s / 2``, so
    teams that never met or never lost are comparable too.  ``rating`` is
    ``1 / (1 + exp(-s))``.

    Results are first counted per pair of teams.  The fit is a logistic regression
    without intercept whose only features are the two sides of a pair: its
    gradients are summed over the pairs on the executors, and the driver holds one
    number for each team.
    """
    group = ["format", "gender"]
    first, second, winner = F.col("teams")[0], F.col("teams")[1], F.col("outcome_winner")
    counting = matches.where((F.size("teams") == 2) & (first != second) & ((winner == first) | (winner == second)))
    a, b = F.least(first, second), F.greatest(first, second)
    won = F.count_if(winner == a).alias("a_wins"), F.count_if(winner == b).alias("b_wins")
    pairs = stage(counting.groupBy(*group, a.alias("a"), b.alias("b")).agg(*won), "pairs")

    side = lambda name: F.struct(F.col(name).alias("team"), F.col(f"{name}_wins").alias("wins"), (F.col("a_wins") + F.col("b_wins")).alias("matches"))
    sides = pairs.select(*group, F.explode(F.array(side("a"), side("b"))).alias("side")).select(*group, "side.*")
    teams = number_rows(sides.groupBy(*group, "team").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins")), [*group, "team"])
    size, total = teams.count(), pairs.agg(F.sum(F.col("a_wins") + F.col("b_wins"))).first()[0]
    if not size:
        return teams.select(*group, "team", "matches", "wins", F.lit(0.0).alias("rating"))

    def numbered(df: DataFrame, side: str) -> DataFrame:
        t = teams.select(F.col("format").alias("_f"), F.col("gender").alias("_g"), F.col("team").alias("_t"), F.col("number").cast("int").alias(f"{side}_number"))
        same = (df["format"] == t["_f"]) & df["gender"].eqNullSafe(t["_g"]) & (df[side] == t["_t"])
        return df.join(t, same).drop("_f", "_g", "_t")

    outcomes = F.array(F.struct(F.lit(1.0).alias("label"), F.col("a_wins").cast("double").alias("n")), F.struct(F.lit(0.0).alias("label"), F.col("b_wins").cast("double").alias("n")))
    results = numbered(numbered(pairs, "a"), "b").select(_sparse(size, F.col("a_number"), F.col("b_number")).alias("features"), F.explode(outcomes).alias("outcome"))
    results = results.select("features", "outcome.*").where("n > 0")
    regression = LogisticRegression(
        weightCol="n", fitIntercept=False, standardization=False, regParam=1.0 / total, family="binomial", tol=_TOLERANCE, maxIter=_MOST_ITERATIONS
    )
    model = regression.fit(results)
    alone = teams.withColumn("features", _sparse(size, F.col("number").cast("int"), F.lit(None).cast("int")))
    return model.transform(alone).select(*group, "team", "matches", "wins", vector_to_array("probability")[1].alias("rating"))
