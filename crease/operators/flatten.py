"""Flattening of accepted match documents into match rows and ball rows.

All functions take the output of :func:`crease.sources.files.read_documents`
(``path, match_id, doc``) and are narrow: each document turns into its rows
inside the task that parsed it, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import col_of, route_format


def outcome_margin(docs: DataFrame) -> DataFrame:
    """Margin type and size: the first entry of ``info.outcome.by`` in the
    document's own key order (the map keeps insertion order).  Both are NULL
    when ``by`` is absent, null or empty."""
    first = F.try_element_at(F.map_entries(F.col("doc.info.outcome.by")), F.lit(1))
    return docs.select(
        "path",
        "match_id",
        first["key"].alias("outcome_type"),
        first["value"].alias("outcome_by"),
    )


def flatten_matches(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One flat match row per accepted document, ``{}`` included, before
    format routing and cleaning.  ``match_type`` is lower-cased (``''`` when
    absent), ``dates`` and ``teams`` are ``[]`` when absent, and everything
    else is copied as parsed, NULL when absent.  Columns named in ``keep``
    are carried through."""

    def info(name: str):
        return F.col(f"doc.info.{name}")

    first = F.try_element_at(F.map_entries(info("outcome.by")), F.lit(1))
    empty = F.array().cast("array<string>")
    return docs.select(
        *keep,
        "path",
        "match_id",
        F.lower(F.coalesce(info("match_type"), F.lit(""))).alias("match_type"),
        info("season").alias("season"),
        info("venue").alias("venue"),
        info("city").alias("city"),
        F.coalesce(info("dates"), empty).alias("dates"),
        F.coalesce(info("teams"), empty).alias("teams"),
        info("toss.winner").alias("toss_winner"),
        info("toss.decision").alias("toss_decision"),
        info("outcome.result").alias("outcome_result"),
        info("outcome.winner").alias("outcome_winner"),
        first["key"].alias("outcome_type"),
        first["value"].alias("outcome_by"),
        info("event.name").alias("event_name"),
        info("event.match_number").alias("event_match_number"),
        info("balls_per_over").alias("balls_per_over"),
        info("match_type_number").alias("match_type_number"),
        info("overs").alias("overs"),
        info("gender").alias("gender"),
        info("officials").alias("officials"),
        info("player_of_match").alias("player_of_match"),
        info("team_type").alias("team_type"),
    )


def with_format(matches: DataFrame) -> DataFrame:
    """Flattened match rows with their ``format``; unrouted rows removed."""
    return matches.withColumn("format", route_format("match_type")).where(F.col("format").isNotNull())


def route_formats(matches: DataFrame) -> DataFrame:
    """``path, match_id, match_type, format`` for routed rows only."""
    return with_format(matches).select("path", "match_id", "match_type", "format")


def ball_array(doc: str = "doc") -> Column:
    """Every ball entry of a document as one array, in document order.

    Each element carries ``innings`` (every innings counts from 1, empty ones
    and super overs too), ``batting_team``, the over's own ``over`` number,
    ``delivery_in_over`` (every entry of the over counts from 1) and the
    entry itself.  Absent or empty lists contribute nothing.
    """
    none = F.array()

    def over_balls(inn, i):
        def entries(o):
            return F.coalesce(
                F.transform(
                    o["deliveries"],
                    lambda d, k: F.struct(
                        (i + 1).cast("int").alias("innings"),
                        inn["team"].alias("batting_team"),
                        o["over"].alias("over"),
                        (k + 1).cast("int").alias("delivery_in_over"),
                        d.alias("d"),
                    ),
                ),
                none,
            )

        return F.flatten(F.coalesce(F.transform(inn["overs"], entries), F.array(none)))

    return F.flatten(F.coalesce(F.transform(F.col(f"{doc}.innings"), over_balls), F.array(none)))


def ball_columns(ball: str | Column = "_ball") -> list[Column]:
    b = col_of(ball)
    return [
        b["innings"].alias("innings"),
        b["batting_team"].alias("batting_team"),
        b["over"].alias("over"),
        b["delivery_in_over"].alias("delivery_in_over"),
        b["d"]["batter"].alias("batter"),
        b["d"]["bowler"].alias("bowler"),
        b["d"]["non_striker"].alias("non_striker"),
        b["d"]["runs"]["batter"].alias("runs_batter"),
        b["d"]["runs"]["extras"].alias("runs_extras"),
        b["d"]["runs"]["total"].alias("runs_total"),
        b["d"]["wickets"].alias("_wickets"),
    ]


def balls(docs: DataFrame) -> DataFrame:
    """One row per ball entry with its positions and raw wickets list."""
    exploded = docs.select("path", "match_id", F.explode(ball_array()).alias("_ball"))
    return exploded.select("path", "match_id", *ball_columns())


def last_wicket_columns(wickets: str | Column = "_wickets") -> list:
    """``wicket_kind``, ``wicket_player_out`` and ``wicket_fielders`` from
    the last entry of a ball's wickets list."""
    w = F.try_element_at(col_of(wickets), F.lit(-1))
    names = F.filter(F.transform(w["fielders"], lambda f: f["name"]), lambda n: n.isNotNull() & (n != ""))
    return [
        w["kind"].alias("wicket_kind"),
        w["player_out"].alias("wicket_player_out"),
        F.when(w.isNotNull(), F.coalesce(names, F.array().cast("array<string>"))).alias("wicket_fielders"),
    ]


def flatten_deliveries(docs: DataFrame) -> DataFrame:
    """The delivery table with ``path``: one row per ball entry, the last
    wicket of the ball in ``wicket_kind``/``wicket_player_out`` and its named
    fielders in ``wicket_fielders`` (``[]`` when none, NULL without a wicket)."""
    b = balls(docs)
    return b.select(*[c for c in b.columns if c != "_wickets"], *last_wicket_columns())


def last_wicket(docs: DataFrame) -> DataFrame:
    """Balls with at least one wicket and the last entry of their list."""
    b = balls(docs).where(F.size("_wickets") > 0)
    cols = last_wicket_columns()
    return b.select(
        "path",
        "match_id",
        "innings",
        "over",
        "delivery_in_over",
        F.size("_wickets").alias("wickets_on_ball"),
        cols[0],
        cols[1],
    )


def wicket_fielders(docs: DataFrame) -> DataFrame:
    """Balls with at least one wicket and the named fielders of the last one."""
    b = balls(docs).where(F.size("_wickets") > 0)
    return b.select("path", "match_id", "innings", "over", "delivery_in_over", last_wicket_columns()[2])
