"""The twenty reports and the chart statistics derived from them.

Every report is ``f(matches, deliveries, **params) -> DataFrame`` over the
cleaned match table ``M`` and the delivery table ``D``.  Joins of ``D`` to
one format's matches are inner equi-joins on ``match_id``: a ``match_id`` that
occurs twice in ``M`` counts its balls twice.

Ball-level reports first combine ``D`` per ``(match_id, player)`` (or per
``match_id``): the balls of one match sit in the same input partition, so the
map-side partial aggregation shrinks the delivery rows by roughly the number
of balls a player takes part in per match before anything is shuffled, and
the join to ``M`` then moves aggregates, not balls.  Top-k lists use
``orderBy().limit()``, which Spark runs as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators import stats

# The result columns of the two wide tables: category value -> column name.
RESULT_COLUMNS = {"draw": "draw", "no_result": "no result", "tie": "tie", "win": "win", "null_result": None}


def _format(matches: DataFrame, fmt: str) -> DataFrame:
    return matches.where(F.col("format") == fmt)


def _per_match_player(deliveries: DataFrame, player: str, aggs: dict) -> DataFrame:
    return deliveries.groupBy("match_id", F.col(player).alias("player")).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def _batter_runs_by_match(deliveries: DataFrame) -> DataFrame:
    return _per_match_player(deliveries, "batter", {"runs": F.sum("runs_batter")})


def top_batters(matches: DataFrame, deliveries: DataFrame, fmt: str = "odi", k: int = 10) -> DataFrame:
    """The ``k`` batters with the most runs off the bat in one format."""
    joined = _batter_runs_by_match(deliveries).join(_format(matches, fmt).select("match_id"), "match_id")
    totals = joined.groupBy("player").agg(F.sum("runs").cast("bigint").alias("total_runs"))
    return stats.top_k(totals, "total_runs", "player", k)


def top_bowlers(matches: DataFrame, deliveries: DataFrame, fmt: str = "t20", k: int = 10) -> DataFrame:
    """The ``k`` bowlers with the most balls on which a wicket fell (every
    dismissal kind counts, a ball once)."""
    per_match = _per_match_player(
        deliveries.where(F.col("wicket_kind").isNotNull()), "bowler", {"n": F.count(F.lit(1))}
    )
    joined = per_match.join(_format(matches, fmt).select("match_id"), "match_id")
    totals = joined.groupBy("player").agg(F.sum("n").cast("bigint").alias("wickets"))
    return stats.top_k(totals, "wickets", "player", k)


def win_percentage(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "test") -> DataFrame:
    """Per ordered team list: matches, matches with result ``'win'`` and
    their percentage, rounded half away from zero to 2 places."""
    g = (
        _format(matches, fmt)
        .groupBy("teams")
        .agg(
            F.count(F.lit(1)).alias("total_matches"),
            F.count_if(F.col("outcome_result") == "win").alias("wins"),
        )
    )
    pct = F.round(F.col("wins").cast("decimal(20,0)") * 100 / F.col("total_matches"), 2).cast("double")
    return g.withColumn("win_percentage", pct).orderBy(
        F.col("win_percentage").desc(), F.col("teams").asc_nulls_first()
    )


def outcome_distribution(matches: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Matches per result over all formats, NULL a group of its own."""
    return matches.groupBy("outcome_result").agg(F.count(F.lit(1)).alias("count"))


def avg_margin_by_season(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "odi") -> DataFrame:
    """Mean margin (as ``decimal(10,2)``) of matches won by runs, per season."""
    return (
        _format(matches, fmt)
        .where(F.col("outcome_type") == "runs")
        .groupBy("season")
        .agg(F.avg(F.col("outcome_by").cast("decimal(10,2)")).alias("avg_margin"))
        .orderBy(F.col("season").asc_nulls_first())
    )


def top_batters_trend(matches: DataFrame, deliveries: DataFrame, fmt: str = "odi", k: int = 5) -> DataFrame:
    """Runs per season of the ``k`` leading batters overall.

    The leaders are a list of exactly ``k`` rows, so broadcasting them for
    the semi-join is bounded by ``k`` whatever the data size.
    """
    leaders = top_batters(matches, deliveries, fmt, k).select("player")
    runs = _batter_runs_by_match(deliveries).join(
        _format(matches, fmt).select("match_id", "season"), "match_id"
    )
    picked = runs.join(F.broadcast(leaders), runs["player"].eqNullSafe(leaders["player"]), "left_semi")
    return (
        picked.groupBy("season", "player")
        .agg(F.sum("runs").cast("bigint").alias("total_runs"))
        .orderBy(F.col("season").asc_nulls_first(), F.col("player").asc_nulls_first())
    )


def wins_by_season(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "test") -> DataFrame:
    return (
        _format(matches, fmt)
        .where(F.col("outcome_result") == "win")
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("wins"))
        .orderBy(F.col("season").asc_nulls_first())
    )


def toss_vs_outcome(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "t20") -> DataFrame:
    return _format(matches, fmt).groupBy("toss_decision", "outcome_result").agg(F.count(F.lit(1)).alias("count"))


def margin_distribution(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "odi") -> DataFrame:
    """One margin per match row won by runs, as ``decimal(10,2)``."""
    return (
        _format(matches, fmt)
        .where(F.col("outcome_type") == "runs")
        .select(F.col("outcome_by").cast("decimal(10,2)").alias("margin"))
    )


def top_venues(matches: DataFrame, deliveries: DataFrame | None = None, k: int = 10) -> DataFrame:
    counts = matches.groupBy("venue").agg(F.count(F.lit(1)).alias("count"))
    return stats.top_k(counts, "count", "venue", k)


def top_winners(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "t20", k: int = 5) -> DataFrame:
    counts = (
        _format(matches, fmt)
        .where(F.col("outcome_result") == "win")
        .groupBy(F.col("outcome_winner").alias("team"))
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    return stats.top_k(counts, "wins", "team", k)


def player_of_match_frequency(
    matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "odi", k: int = 10
) -> DataFrame:
    """Most frequent first-named award winners; ``[]`` gives a NULL player."""
    counts = (
        _format(matches, fmt)
        .where(F.col("player_of_match").isNotNull())
        .groupBy(F.get(F.col("player_of_match"), 0).alias("player"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return stats.top_k(counts, "frequency", "player", k)


def overs_distribution(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "test") -> DataFrame:
    return _format(matches, fmt).where(F.col("overs").isNotNull()).select("overs")


def number_vs_overs(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "t20") -> DataFrame:
    return _format(matches, fmt).select("match_type_number", "overs")


def deliveries_by_season(matches: DataFrame, deliveries: DataFrame, fmt: str = "odi") -> DataFrame:
    """Ball entries per season of the match, extras included."""
    per_match = deliveries.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_match.join(_format(matches, fmt).select("match_id", "season"), "match_id")
    return (
        joined.groupBy("season")
        .agg(F.sum("n").cast("bigint").alias("total_deliveries"))
        .orderBy(F.col("season").asc_nulls_first())
    )


def best_economy(
    matches: DataFrame, deliveries: DataFrame, fmt: str = "test", minimum: int = 50, k: int = 5
) -> DataFrame:
    """The ``k`` bowlers with the fewest runs per ball among those with more
    than ``minimum`` balls; a ball with NULL runs still counts as a ball."""
    per_match = _per_match_player(deliveries, "bowler", {"n": F.count(F.lit(1)), "runs": F.sum("runs_total")})
    joined = per_match.join(_format(matches, fmt).select("match_id"), "match_id")
    g = joined.groupBy("player").agg(
        F.sum("n").cast("bigint").alias("deliveries"), F.sum("runs").cast("decimal(20,0)").alias("_runs")
    )
    g = g.where(F.col("deliveries") > minimum).select(
        "player",
        F.round(F.col("_runs") / F.col("deliveries"), 4).cast("double").alias("economy"),
        "deliveries",
    )
    return stats.top_k(g, "economy", "player", k, ascending=True)


def toss_winner_frequency(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "odi") -> DataFrame:
    return (
        _format(matches, fmt)
        .groupBy(F.col("toss_winner").alias("team"))
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.col("frequency").desc(), F.col("team").asc_nulls_first())
    )


def outcome_trends(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "t20") -> DataFrame:
    return (
        _format(matches, fmt)
        .groupBy("season", "outcome_result")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("season").asc_nulls_first(), F.col("outcome_result").asc_nulls_first())
    )


def top_cities(matches: DataFrame, deliveries: DataFrame | None = None, k: int = 10) -> DataFrame:
    counts = matches.groupBy("city").agg(F.count(F.lit(1)).alias("count"))
    return stats.top_k(counts, "count", "city", k)


def match_correlations(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "odi") -> DataFrame:
    """Pearson matrix of match type number, scheduled overs and margin for
    matches with a margin (run and wicket margins mixed)."""
    rows = (
        _format(matches, fmt)
        .where(F.col("outcome_by").isNotNull())
        .select(
            F.col("match_type_number").cast("double").alias("match_type_number"),
            F.col("overs").cast("double").alias("overs"),
            F.col("outcome_by").cast("double").alias("outcome_by_numeric"),
        )
    )
    return stats.correlation_matrix(rows, ["match_type_number", "overs", "outcome_by_numeric"])


# ------------------------------------------------------ chart statistics


def toss_outcome_pivot(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "t20") -> DataFrame:
    long = toss_vs_outcome(matches, deliveries, fmt)
    return stats.wide_counts(long, "toss_decision", "outcome_result", "count", RESULT_COLUMNS)


def outcome_trends_pivot(matches: DataFrame, deliveries: DataFrame | None = None, fmt: str = "t20") -> DataFrame:
    long = outcome_trends(matches, deliveries, fmt)
    wide = stats.wide_counts(long, "season", "outcome_result", "count", RESULT_COLUMNS)
    return wide.orderBy(F.col("season").asc_nulls_first())


def outcome_shares(matches: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    return stats.shares(outcome_distribution(matches, deliveries))


def margin_histogram(matches: DataFrame, deliveries: DataFrame | None = None, bins: int = 20) -> DataFrame:
    return stats.histogram(margin_distribution(matches, deliveries), "margin", bins)


def margin_density(matches: DataFrame, deliveries: DataFrame | None = None, bins: int = 20) -> DataFrame:
    return stats.density_curve(margin_distribution(matches, deliveries), "margin", bins)


def overs_histogram(matches: DataFrame, deliveries: DataFrame | None = None, bins: int = 15) -> DataFrame:
    return stats.histogram(overs_distribution(matches, deliveries), "overs", bins)


def overs_density(matches: DataFrame, deliveries: DataFrame | None = None, bins: int = 15) -> DataFrame:
    return stats.density_curve(overs_distribution(matches, deliveries), "overs", bins)


# The twenty reports in their fixed running order.
REPORT_ORDER = [
    ("top_batters", top_batters),
    ("top_bowlers", top_bowlers),
    ("win_percentage", win_percentage),
    ("outcome_distribution", outcome_distribution),
    ("avg_margin_by_season", avg_margin_by_season),
    ("top_batters_trend", top_batters_trend),
    ("wins_by_season", wins_by_season),
    ("toss_vs_outcome", toss_vs_outcome),
    ("margin_distribution", margin_distribution),
    ("top_venues", top_venues),
    ("top_winners", top_winners),
    ("player_of_match_frequency", player_of_match_frequency),
    ("overs_distribution", overs_distribution),
    ("number_vs_overs", number_vs_overs),
    ("deliveries_by_season", deliveries_by_season),
    ("best_economy", best_economy),
    ("toss_winner_frequency", toss_winner_frequency),
    ("outcome_trends", outcome_trends),
    ("top_cities", top_cities),
    ("match_correlations", match_correlations),
]
