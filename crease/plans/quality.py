"""Data-quality views of the stored files and of the filling rules.

* :func:`rejection_summary` counts, per stored folder, the current ``.json``
  files and how many of them are set aside, so a damaged archive or a change
  of document layout shows up as one folder's rising share.
* :func:`event_number_gaps` counts, per format, season and event of the
  cleaned matches, the numbers between 1 and the largest that no match
  carries, where the numbering leaves holes.
* :func:`venue_city_conflicts` lists venues whose matches name more than one
  non-blank city.  City filling takes the first donor city of a venue, so at
  these venues the filled city depends on donor order and deserves a look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import not_blank


def rejection_summary(parsed: DataFrame) -> DataFrame:
    """``folder, json_files, rejected, rejected_share`` from the output of
    :func:`crease.sources.files.parse_documents`; ``folder`` is the path
    without its file name."""
    folder = F.regexp_replace("path", r"/[^/]*$", "")
    return (
        parsed.groupBy(folder.alias("folder"))
        .agg(
            F.count(F.lit(1)).alias("json_files"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        )
        .withColumn("rejected_share", (F.col("rejected") / F.col("json_files")).cast("double"))
        .orderBy(F.col("rejected_share").desc(), "folder")
    )


def venue_city_conflicts(routed: DataFrame) -> DataFrame:
    """``venue, cities, matches`` for venues whose routed matches name more
    than one distinct non-blank city (``cities`` is that number).  Distinct
    ``(venue, city)`` pairs are aggregated first, so a venue with very many
    matches costs one row per city, not one per match."""
    pairs = (
        routed.where(F.col("venue").isNotNull())
        .groupBy("venue", F.when(not_blank("city"), F.col("city")).alias("city"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("venue")
        .agg(F.count("city").alias("cities"), F.sum("n").cast("bigint").alias("matches"))
        .where(F.col("cities") > 1)
        .orderBy(F.col("matches").desc(), "venue")
    )


def event_number_gaps(clean: DataFrame) -> DataFrame:
    """``format, season, event_name, matches, largest, missing`` for groups
    of the cleaned match table whose numbers leave holes between 1 and the
    largest number.  Distinct ``(group, number)`` pairs are aggregated
    first, so a very large event costs one row per number."""
    keys = ["format", "season", "event_name"]
    numbers = clean.groupBy(*keys, "event_match_number").agg(F.count(F.lit(1)).alias("n"))
    # Every number is at most the group's largest, so the distinct numbers
    # from 1 up are exactly those >= 1.
    groups = numbers.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("matches"),
        F.max("event_match_number").alias("largest"),
        F.count_if(F.col("event_match_number") >= 1).alias("_present"),
    )
    return (
        groups.withColumn("missing", F.greatest(F.col("largest"), F.lit(0)) - F.col("_present"))
        .where(F.col("missing") > 0)
        .drop("_present")
        .orderBy(F.col("missing").desc(), *[F.col(k).asc_nulls_first() for k in keys])
    )
