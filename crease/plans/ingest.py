"""Acquisition: unpack the allowed archives that are not yet extracted.

The links on the stored index pages name the allowed archives; the manifest
(``fetch_log``) says which were downloaded and extracted.  For each archive
still to extract, the latest stored download is expanded, its members become
stored files under ``<extract_root>/<stem>/``, and the manifest records the
extraction, so a second run finds nothing to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import base_name
from crease.session import scratch, stage
from crease.sources import archives as archive_source
from crease.sources import links

# Where the service stores extracted match files.
EXTRACTED_ROOT = "file:/srv/cricket/extracted"


def archives_to_extract(pages: DataFrame, fetch_log: DataFrame, archives: DataFrame, allowed=links.ALLOWED_ARCHIVES) -> DataFrame:
    """Latest stored download of every allowed archive that still needs
    extracting: the ``archives`` row whose path ends in ``/<file name>``
    with the greatest ``modified_at``."""
    pending = links.pending_archives(pages, fetch_log, allowed).where(F.col("needs_extract")).select("file_name")
    named = archives.withColumn("file_name", base_name("path"))
    wanted = named.join(pending, "file_name", "left_semi")
    w = Window.partitionBy("file_name").orderBy(F.col("modified_at").desc(), F.col("path").desc())
    return wanted.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def ingest_archives(
    pages: DataFrame,
    fetch_log: DataFrame,
    archives: DataFrame,
    allowed=links.ALLOWED_ARCHIVES,
    extract_root: str = EXTRACTED_ROOT,
) -> DataFrame:
    """The files a run would add: ``path, length, content`` for every member
    of every readable archive still to extract."""
    picked = archives_to_extract(pages, fetch_log, archives, allowed)
    return archive_source.member_files(archive_source.unzip_archives(picked), extract_root)


def run_ingest(
    pages: DataFrame,
    fetch_log: DataFrame,
    archives: DataFrame,
    files_table: str,
    log_table: str,
    run_time: dt.datetime | None = None,
    allowed=links.ALLOWED_ARCHIVES,
    extract_root: str = EXTRACTED_ROOT,
) -> DataFrame:
    """Append the new files to ``files_table`` stamped with ``run_time``, and
    manifest rows to ``log_table`` for each archive that unpacked:
    ``(stem, 'extracted')`` and, if missing, ``(file name, 'downloaded')``.
    Unreadable archives add nothing and are listed in the result, which has
    ``archive, file_name, status, files, error`` per archive handled.

    The expanded archives are staged once, so the files, the manifest rows
    and the report all come from one expansion.  Files are appended before
    the manifest: a run that stops in between repeats the extraction next
    time, and the repeated files are newer versions of the same paths.
    """
    spark = pages.sparkSession
    with scratch(spark):
        report = _ingest(pages, fetch_log, archives, files_table, log_table, run_time, allowed, extract_root)
        rows = report.collect()
    return spark.createDataFrame(rows, report.schema)


def _ingest(pages, fetch_log, archives, files_table, log_table, run_time, allowed, extract_root) -> DataFrame:
    stamp = F.lit(run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    picked = archives_to_extract(pages, fetch_log, archives, allowed).select(
        "path", "content", "file_name", F.length("content").cast("bigint").alias("archive_bytes")
    )
    unzipped = stage(
        archive_source.unzip_archives(picked).join(
            picked.select(F.col("path").alias("archive"), "file_name", "archive_bytes"), "archive"
        ),
        "unzipped",
    )
    new_files = archive_source.member_files(unzipped, extract_root)
    new_files.select("path", stamp.alias("modified_at"), "length", "content").write.mode("append").parquet(files_table)

    good = unzipped.where(F.col("error").isNull()).select("archive", "file_name", "stem", "archive_bytes").distinct()
    downloaded = fetch_log.where(F.col("stage") == "downloaded").select("file_name").distinct()
    extracted_rows = good.select(
        F.col("stem").alias("file_name"), F.lit("extracted").alias("stage"), stamp.alias("logged_at"),
        F.lit(None).cast("bigint").alias("bytes"),
    )
    downloaded_rows = good.join(downloaded, "file_name", "left_anti").select(
        "file_name", F.lit("downloaded").alias("stage"), stamp.alias("logged_at"), F.col("archive_bytes").alias("bytes")
    )
    extracted_rows.unionByName(downloaded_rows).write.mode("append").parquet(log_table)

    return unzipped.groupBy("archive", "file_name").agg(
        F.when(F.max("error").isNull(), F.lit("ok")).otherwise(F.lit("unreadable")).alias("status"),
        F.count("member").alias("files"),
        F.max("error").alias("error"),
    )
