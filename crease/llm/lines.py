"""Removal of lines that many documents repeat.

Runs on DataFrame functions only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import stage

_TRIMMED = " \t\n\u000b\f\r"


def _key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    line = F.btrim(line, F.lit(_TRIMMED))
    plain = F.octet_length(line) == F.length(line)  # ASCII alone, which is lower-cased much faster
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def _without(lines: Column, lost: Column) -> Column:
    """An array without the places in ``lost``, which are in order.

    Copies the runs between them, so long texts take time in proportion.
    """
    runs = lambda held: F.zip_with(
        F.concat(F.array(F.lit(-1)), lost), F.concat(lost, F.array(F.size(held))), lambda before, end: F.slice(held, before + 2, end - before - 1)
    )
    return F.flatten(F.transform(F.array(lines), lambda held: F.flatten(runs(held))))  # splits the text once, not for each run


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_documents: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every line that at least ``min_documents`` documents hold.

    Lines are compared by their trimmed, lower-cased key; keys shorter than
    ``min_length`` code points never count.  The document with the largest
    ``doc_id`` keeps the line, every other one loses all its copies.  Kept
    lines stay as they were, in order, joined by newlines.

    Returns ``docs`` with ``text`` replaced and two columns added: ``n_lines``
    (before dropping) and ``n_dropped``; columns of these names in ``docs`` are
    replaced.  A null or empty text is one empty line and comes back as an
    empty text; a document that loses all lines gets an empty text.  An empty
    table stays empty.  ``doc_id`` must be unique and not null.

    Each line's key is hashed to 128 bits once and kept with its place.  Lines
    are counted with map-side partial sums, and the few that repeat are staged,
    so that Spark knows their size: it sends them to the tasks when they are
    small and otherwise splits the tasks of very common lines.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    each = docs.select(F.col(doc_id).alias("doc"), F.posexplode(lines).alias("at", "line")).where(F.length("line") >= min_length)
    key = _key(F.col("line"))
    held = stage(each.where(F.length(key) >= min_length).select("doc", "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")), "long-lines")
    seen = held.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("doc").alias("first"), F.max("doc").alias("keeper"))
    seen = stage(seen.where((F.col("n") >= min_documents) & (F.col("first") < F.col("keeper"))).select("h1", "h2", "keeper"), "repeated-lines")
    holders = held.join(seen, ["h1", "h2"]).select("h1", "h2", "keeper", "doc").distinct()  # a line may repeat within a document
    common = stage(holders.groupBy("h1", "h2", "keeper").count().where(F.col("count") >= min_documents).drop("count"), "common-lines")
    lost = (
        held.join(common, ["h1", "h2"]).where("doc < keeper")
        .groupBy(F.col("doc").alias("__doc")).agg(F.array_sort(F.collect_list("at")).alias("__lost"))
    )
    joined = docs.join(lost, F.col(doc_id) == F.col("__doc"), "left")
    kept = F.when(F.col("__lost").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(F.array_join(_without(lines, F.col("__lost")), "\n"))
    counts = {"n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce(F.array_size("__lost"), F.lit(0)).cast("long")}
    return joined.withColumns(counts | {text: kept}).drop("__doc", "__lost")
