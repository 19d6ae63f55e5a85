"""What republished match files changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators import flatten
from crease.sources import files


def _republished(match_files: DataFrame) -> DataFrame:
    """One row for each version of the ``.json`` files that have several.

    Only paths and times are compared to find them, so the contents of files
    stored once are never shuffled.
    """
    stored = files.json_files(match_files.select("path", "modified_at", "content"))
    several = stored.groupBy("path").agg(F.min("modified_at").alias("first"), F.max("modified_at").alias("last")).where("first < last")
    return stored.join(several.select("path"), "path", "left_semi").dropDuplicates(["path", "modified_at"])


def _deliveries_digest() -> Column:
    """A digest of a document's delivery rows that depends on their order."""

    def row(ball: Column) -> Column:
        *columns, wickets = flatten.ball_columns(ball)
        return F.struct(*columns, *flatten.last_wicket_columns(wickets))

    return F.sha2(F.to_json(F.transform(flatten.ball_array(), row)), 256)


def revision_history(match_files: DataFrame) -> DataFrame:
    """The published values that each new version of a match file changed.

    One row per version that follows an accepted one: ``path, modified_at,
    previous_at``, the names of the match columns whose values differ
    (``changed_fields``, ascending) and whether any delivery row does
    (``deliveries_changed``).  Versions that cannot be accepted as documents are
    passed over and exact repeats count once.  NULL equals NULL and differs from
    ``''``; the order of a list counts, that of the officials' roles does not.

    Versions are compared by the text of their match columns and one digest of
    their deliveries, so the rows that meet per path are small.
    """
    parsed = files.parse_documents(_republished(match_files), keep=("modified_at",))
    docs = parsed.where(F.col("reason").isNull()).withColumn("deliveries", _deliveries_digest())
    matches = flatten.flatten_matches(docs, keep=("modified_at", "deliveries"))
    matches = matches.withColumn("officials", F.array_sort(F.map_entries("officials")))
    names = sorted(set(matches.columns) - {"path", "modified_at", "deliveries"})
    texts = F.array(*[F.to_json(F.struct(F.col(name).alias("value"))) for name in names]).alias("texts")
    versions = matches.select("path", "modified_at", "deliveries", texts)

    before = Window.partitionBy("path").orderBy("modified_at")
    pairs = versions.select("*", F.lag(F.struct("modified_at", "deliveries", "texts")).over(before).alias("old")).where("old is not null")
    changed = [F.when(F.col("texts")[i] != F.col("old.texts")[i], F.lit(name)) for i, name in enumerate(names)]
    return pairs.select(
        "path",
        F.col("modified_at").cast("timestamp").alias("modified_at"),
        F.col("old.modified_at").cast("timestamp").alias("previous_at"),
        F.array_compact(F.array(*changed)).alias("changed_fields"),
        (F.col("deliveries") != F.col("old.deliveries")).alias("deliveries_changed"),
    )
