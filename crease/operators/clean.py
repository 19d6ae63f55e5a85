"""Gap filling of routed match rows.

Input everywhere is the routed match table: flattened rows with a ``format``
(:func:`crease.operators.flatten.with_format`).  The *donor pool* is that
table before any filling, ordered by format (test, odi, t20), then
``match_id`` as text, then ``path``.  "First donor" means the smallest donor
in that order, so every lookup is an aggregation ``min_by(value, order)`` per
key: Spark combines it map-side, so a key shared by a huge number of rows
(one ground, one team) costs one partial row per task, not one row per match.

Only rows that need a value are joined to the lookups; the other rows bypass
the joins and are unioned back, so the big majority of rows is never
shuffled for a lookup it does not use.  A row that needs only an event name
may carry a NULL venue into the city lookup join; such rows cannot match,
and AQE splits a join partition that grows skewed, or broadcasts the lookup
when its runtime size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import decimal_number, donor_order, is_blank, not_blank, null_if_empty
from crease.operators.ranking import number_within_groups
from crease.schemas import CLEAN_MATCH_SCHEMA, text_columns
from crease.session import stage

NUMBER_GROUP = ["format", "season", "event_name"]


def with_teams_key(routed: DataFrame) -> DataFrame:
    """Add ``teams_key``: the team list sorted by exact (binary) text,
    duplicates kept, so that ``[B, A]`` and ``[A, B]`` share a key."""
    return routed.withColumn("teams_key", F.array_sort("teams"))


def teams_key(routed: DataFrame) -> DataFrame:
    return with_teams_key(routed).select("path", "match_id", "format", "teams", "teams_key")


# ----------------------------------------------------------------- city (C1)


def city_donors(routed: DataFrame) -> DataFrame:
    """First non-blank city per venue, over all formats."""
    return (
        routed.where(F.col("venue").isNotNull() & not_blank("city"))
        .groupBy("venue")
        .agg(F.min_by("city", donor_order()).alias("_donor_city"))
    )


def needs_city() -> Column:
    """A blank city at a known venue: the rows that look for a donor city."""
    return is_blank("city") & F.col("venue").isNotNull()


def impute_city(routed: DataFrame) -> DataFrame:
    return fill_gaps(routed).select("path", "match_id", "format", "venue", "city", "city_filled")


# --------------------------------------------------------------- result (C2)


def filled_result() -> Column:
    """``'win'`` for a blank result of a match with a margin type."""
    return F.when(F.col("outcome_type").isNotNull() & is_blank("outcome_result"), F.lit("win")).otherwise(
        F.col("outcome_result")
    )


def impute_result(routed: DataFrame) -> DataFrame:
    return routed.select(
        "path", "match_id", "outcome_type", "outcome_result", filled_result().alias("outcome_result_filled")
    )


# ----------------------------------------------------------- event (C3–C5)


def team_event_donors(keyed: DataFrame) -> DataFrame:
    """Per ``teams_key``: the first non-blank event name of any donor
    (``_event_any``), and of donors whose city is not ``''`` (NULL allowed)
    (``_event_city_not_empty``)."""
    city_ok = F.col("city").isNull() | (F.col("city") != "")
    order = donor_order()
    return (
        keyed.where(not_blank("event_name"))
        .groupBy("teams_key")
        .agg(
            F.min_by("event_name", order).alias("_event_any"),
            F.min_by(F.when(city_ok, F.col("event_name")), F.when(city_ok, order)).alias("_event_city_not_empty"),
        )
    )


def city_event_donors(keyed: DataFrame) -> DataFrame:
    """Per ``(teams_key, city)`` with a non-blank city: the first non-blank
    event name."""
    return (
        keyed.where(not_blank("event_name") & not_blank("city"))
        .groupBy("teams_key", "city")
        .agg(F.min_by("event_name", donor_order()).alias("_event_same_city"))
    )


def fill_gaps(routed: DataFrame, pool: DataFrame | None = None) -> DataFrame:
    """Routed rows with ``teams_key``, ``city_filled``, ``event_tier1``,
    ``event_tier2``, ``event_name_filled`` and ``outcome_result_filled``.

    Only rows that need a city or an event name are joined to the three
    donor lookups; all lookups are built from the raw pool, and tier 1 uses
    the row's original city, so a filled value is never donated.  For a
    blank event name, ``event_tier1`` follows the original city: a non-blank
    city needs a donor with exactly that city, a NULL city accepts donors
    whose city is not ``''``, and a ``''`` city accepts every donor;
    ``event_tier2`` is the first same-teams donor whatever its city, season
    or format.  The filled name is the original non-blank name, else tier
    1, else tier 2, else the original blank value.

    ``pool`` is the donor pool when it is not the rows themselves (an
    incremental refill of a few rows against the whole table).
    """
    keyed = with_teams_key(routed)
    donors = keyed if pool is None else with_teams_key(pool)
    needs = needs_city() | is_blank("event_name")
    todo = (
        keyed.where(needs)
        .join(city_donors(donors), "venue", "left")
        .join(city_event_donors(donors), ["teams_key", "city"], "left")
        .join(team_event_donors(donors), "teams_key", "left")
    )
    blank_event = is_blank("event_name")
    tier1 = (
        F.when(~blank_event, F.lit(None).cast("string"))
        .when(not_blank("city"), F.col("_event_same_city"))
        .when(F.col("city").isNull(), F.col("_event_city_not_empty"))
        .otherwise(F.col("_event_any"))
    )
    todo = (
        todo.withColumn("city_filled", F.when(needs_city(), F.coalesce("_donor_city", "city")).otherwise(F.col("city")))
        .withColumn("event_tier1", tier1)
        .withColumn("event_tier2", F.when(blank_event, F.col("_event_any")))
        .drop("_donor_city", "_event_same_city", "_event_city_not_empty", "_event_any")
    )
    done = (
        keyed.where(~needs)
        .withColumn("city_filled", F.col("city"))
        .withColumn("event_tier1", F.lit(None).cast("string"))
        .withColumn("event_tier2", F.lit(None).cast("string"))
    )
    filled = done.unionByName(todo)
    event = F.when(~is_blank("event_name"), F.col("event_name"))
    return filled.withColumn(
        "event_name_filled", F.coalesce(event, "event_tier1", "event_tier2", "event_name")
    ).withColumn("outcome_result_filled", filled_result())


def impute_event_by_city(routed: DataFrame) -> DataFrame:
    return (
        fill_gaps(routed)
        .where(is_blank("event_name"))
        .select("path", "match_id", "city", "teams_key", "event_tier1")
    )


def impute_event_by_teams(routed: DataFrame) -> DataFrame:
    return fill_gaps(routed).select("path", "match_id", "event_name", "event_tier2", "event_name_filled")


# ------------------------------------------------------- numbering (C6–C8)


def coerce_match_number(routed: DataFrame) -> DataFrame:
    return routed.select(
        "path", "match_id", "event_match_number", decimal_number("event_match_number").alias("number")
    )


def kept_rows(routed: DataFrame) -> DataFrame:
    """Filled rows with a season and a (filled) event name, ``event_name``
    replaced by the filled name; ``''`` is a valid value of both."""
    filled = fill_gaps(routed)
    kept = filled.where(F.col("season").isNotNull() & F.col("event_name_filled").isNotNull())
    return kept.withColumn("event_name", F.col("event_name_filled"))


def drop_unkeyed_matches(routed: DataFrame) -> DataFrame:
    return kept_rows(routed).select("path", "match_id", "format", "season", "event_name")


def fill_numbers(kept: DataFrame, number: str = "number", out: str = "event_match_number") -> DataFrame:
    """Within each ``(format, season, event_name)`` group, rows without a
    number get ``max + 1, max + 2, …`` (or ``1, 2, …``) in order of
    ``match_id`` as text, ties by ``path``; numbered rows keep theirs and
    holes and repeats stay.

    Only the keys of rows without a number are sorted and counted, safe from
    skew; numbered rows are not shuffled, but for one maximum a group and task.
    """
    rows = stage(kept.withColumn("_row", F.monotonically_increasing_id()), "filled")
    missing = rows.where(F.col(number).isNull())
    largest = rows.where(F.col(number).isNotNull()).groupBy(*NUMBER_GROUP).agg(F.max(number).alias("_largest"))
    ranked = number_within_groups(missing.select("_row", *NUMBER_GROUP, "match_id", "path"), NUMBER_GROUP, ["match_id", "path"], out="_rank")
    following = F.coalesce("_largest", F.lit(0)) + F.col("_rank")
    found = ranked.join(largest, NUMBER_GROUP, "left").select("_row", following.alias("_filled"))
    numbered = rows.where(F.col(number).isNotNull()).withColumn(out, F.col(number))
    return numbered.drop("_row").unionByName(missing.join(found, "_row").withColumn(out, F.col("_filled")).drop("_row", "_filled"))


def fill_match_number(routed: DataFrame) -> DataFrame:
    kept = kept_rows(routed).withColumn("number", decimal_number("event_match_number"))
    return fill_numbers(kept.select("path", "match_id", *NUMBER_GROUP, "number")).select(
        "path", "match_id", "format", "season", "event_name", "event_match_number"
    )


def clean_columns(numbered: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The clean table's columns in order, ``''`` made NULL in text columns;
    columns named in ``extra`` are kept in front."""
    text = set(text_columns(CLEAN_MATCH_SCHEMA))
    cols = [
        null_if_empty(f.name).alias(f.name) if f.name in text else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in CLEAN_MATCH_SCHEMA.fields
    ]
    return numbered.select(*extra, *cols)


def filled_rows(routed: DataFrame, pool: DataFrame | None = None) -> DataFrame:
    """Kept rows with filled city, result and event name and the coerced
    original ``number``, before numbering."""
    filled = fill_gaps(routed, pool)
    kept = filled.where(F.col("season").isNotNull() & F.col("event_name_filled").isNotNull())
    kept = kept.withColumn("event_name", F.col("event_name_filled"))
    kept = kept.withColumn("city", F.col("city_filled")).withColumn("outcome_result", F.col("outcome_result_filled"))
    return kept.withColumn("number", decimal_number("event_match_number")).drop("event_match_number")


def clean_matches(routed: DataFrame, keep_path: bool = False) -> DataFrame:
    """The cleaned match table.

    Routed rows with city, result, event name and match number filled, rows
    without a season or event name dropped, and ``''`` made NULL in every
    text column (arrays and maps unchanged).  Nothing is de-duplicated.
    """
    numbered = fill_numbers(filled_rows(routed))
    return clean_columns(numbered, ("path",) if keep_path else ())
