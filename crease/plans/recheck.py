"""Extractions that broke off, found by what their archives listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import stage

_FOLDER = r"/extracted/([^/]*)/"


def recheck_extractions(unpack_log: DataFrame, files: DataFrame, fetch_log: DataFrame, problems_table: str, log_table: str) -> DataFrame:
    """Compare listed archive members with the stored files, per folder.

    A listed path is missing when no version was stored since its latest
    listing, and damaged when the stored length differs from the listed one.
    Writes those paths to ``problems_table`` (``path, folder, problem``) and the
    manifest without the extraction entries of incomplete folders to
    ``log_table``, so that the next acquisition unpacks these archives again.
    Returns ``folder, listed_files, missing_files, damaged_files, complete``.
    File contents are never read.
    """
    listed = unpack_log.groupBy("path").agg(F.max("listed_at").alias("listed_at"), F.max_by("length", "listed_at").alias("listed_length"))
    stored = files.groupBy("path").agg(F.max("modified_at").alias("modified_at"), F.max_by("length", "modified_at").alias("length"))
    missing = F.col("modified_at").isNull() | (F.col("modified_at") < F.col("listed_at"))
    problem = F.when(missing, "missing").when(F.col("listed_length") != F.col("length"), "damaged")
    folder = F.when(F.col("path").rlike(_FOLDER), F.regexp_extract("path", _FOLDER, 1))
    checked = stage(listed.join(stored, "path", "left").select("path", folder.alias("folder"), problem.alias("problem")), "listed-files")
    checked.where("problem is not null").write.parquet(problems_table)

    folders = checked.groupBy("folder").agg(
        F.count("*").alias("listed_files"),
        F.count_if(F.col("problem") == "missing").alias("missing_files"),
        F.count_if(F.col("problem") == "damaged").alias("damaged_files"),
    )
    folders = folders.withColumn("complete", F.col("missing_files") + F.col("damaged_files") == 0)
    released = folders.where("not complete").select("folder")
    again = (F.col("stage") == "extracted") & (F.col("file_name") == F.col("folder"))
    fetch_log.join(released, again, "left_anti").write.parquet(log_table)
    return folders
