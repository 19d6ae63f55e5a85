"""Player, pair and team records over the built tables.

Balls are combined per match before anything is joined or counted across
matches, so what is shuffled grows with players and matches, not with balls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import route_format
from crease.operators import flatten

_CAREER = ["balls_faced", "runs", "dismissals", "balls_bowled", "runs_conceded", "wickets", "fielded"]


def _part(player: Column, **measures: Column | int) -> Column:
    """What one ball adds to the record of a player who took part in it."""
    value = lambda name: F.coalesce(F.lit(measures.get(name, 0)).cast("long"), F.lit(0).cast("long"))
    return F.struct(player.alias("player"), *[value(name).alias(name) for name in _CAREER])


def player_careers(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Batting, bowling and fielding totals of every player in each format.

    Every ball entry counts, extras included, and every kind of dismissal
    counts for batter and bowler.  ``matches`` counts the match identifiers
    whose balls name the player in any role; a match row that occurs twice
    counts its balls twice.  Averages are NULL where their divisor is zero.
    """
    fielders = F.array_distinct(F.coalesce("wicket_fielders", F.array().cast("array<string>")))
    parts = F.concat(
        F.array(
            _part(F.col("batter"), balls_faced=1, runs=F.col("runs_batter")),
            _part(F.col("non_striker")),
            _part(F.col("bowler"), balls_bowled=1, runs_conceded=F.col("runs_total"), wickets=F.col("wicket_kind").isNotNull()),
            _part(F.col("wicket_player_out"), dismissals=1),
        ),
        F.transform(fielders, lambda name: _part(name, fielded=1)),
    )
    played = deliveries.select("match_id", F.explode(parts).alias("part")).select("match_id", "part.*").where("player is not null")
    per_match = played.groupBy("match_id", "player").agg(*[F.sum(name).alias(name) for name in _CAREER])
    times = matches.groupBy("format", "match_id").agg(F.count("*").alias("times"))
    careers = (
        per_match.join(times, "match_id")
        .groupBy("format", "player")
        .agg(F.count("*").alias("matches"), *[F.sum(F.col(name) * F.col("times")).alias(name) for name in _CAREER])
    )
    return careers.select(
        "format", "player", "matches", "balls_faced", "runs", "dismissals",
        F.try_divide("runs", "dismissals").alias("batting_average"),
        "balls_bowled", "runs_conceded", "wickets",
        F.try_divide("runs_conceded", "wickets").alias("bowling_average"),
        "fielded",
    )


def event_standings(matches: DataFrame) -> DataFrame:
    """Final table of every event: results and place of each team.

    An event is one format, season, event name and gender.  Teams with equally
    many wins share a place; the percentage of wins is rounded half up to two
    decimals in whole numbers.
    """
    event = ["format", "season", "event_name", "gender"]
    sides = matches.select(*event, "outcome_winner", F.explode(F.array_distinct("teams")).alias("team")).where("team is not null")
    won = F.col("outcome_winner") == F.col("team")
    table = sides.groupBy(*event, "team").agg(
        F.count("*").alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(~won).alias("lost"),
        F.count_if(F.col("outcome_winner").isNull()).alias("undecided"),
    )
    percentage = F.expr("((20000 * won + played) div (2 * played)) / 100").cast("double")
    place = F.rank().over(Window.partitionBy(*event).orderBy(F.col("won").desc())).cast("long")
    return table.withColumn("win_percentage", percentage).withColumn("place", place)


def partnerships(docs: DataFrame) -> DataFrame:
    """Every unbroken run of balls with the same two players at the wicket.

    ``docs`` are accepted documents; those of no known format are left out.
    Balls count in document order, whatever their over numbers, and a pair
    that comes together again starts a new partnership.
    """
    kind = route_format(F.lower(F.coalesce(F.col("doc.info.match_type"), F.lit(""))))
    routed = docs.withColumn("format", kind).where("format is not null")
    balls = routed.select("path", "match_id", "format", F.posexplode(flatten.ball_array()).alias("position", "_ball"))
    balls = balls.select("path", "match_id", "format", "position", *flatten.ball_columns())

    innings = Window.partitionBy("path", "innings").orderBy("position")
    balls = balls.withColumn("pair", F.sort_array(F.array("batter", "non_striker")))
    balls = balls.withColumn("starts", (~F.col("pair").eqNullSafe(F.lag("pair").over(innings))).cast("int"))
    balls = balls.withColumn("partnership", F.sum("starts").over(innings).cast("int"))
    together = balls.groupBy("path", "match_id", "format", "innings", "partnership").agg(
        F.first("pair").alias("pair"),
        F.count("*").alias("balls"),
        F.coalesce(F.sum("runs_total"), F.lit(0)).cast("long").alias("runs"),
        F.max_by(F.coalesce(F.size("_wickets") > 0, F.lit(False)), "position").alias("broken"),
    )
    return together.select(
        "path", "match_id", "format", "innings", "partnership",
        F.col("pair")[0].alias("player_a"), F.col("pair")[1].alias("player_b"), "balls", "runs", "broken",
    )
