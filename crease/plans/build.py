"""Whole jobs: build the tables, publish them, run all reports.

Each job writes its outputs with ``mode('overwrite')`` and computes them
deterministically from its inputs, so a run that stops midway and is started
again leaves the same tables as one uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.columns import null_if_empty
from crease.operators import clean, flatten
from crease.plans import reports
from crease.schemas import CLEAN_MATCH_SCHEMA, DELIVERY_SCHEMA, MATCH_SCHEMA, text_columns
from crease.session import scratch, stage
from crease.sources import csv_tables, files, jdbc

log = logging.getLogger(__name__)

BUILT_TABLES = ("matches", "deliveries", "rejected_files")


def delivery_table(docs: DataFrame) -> DataFrame:
    """The published delivery table: the 14 delivery columns with ``''``
    made NULL in text columns."""
    d = flatten.flatten_deliveries(docs)
    text = set(text_columns(DELIVERY_SCHEMA))
    return d.select(*[null_if_empty(c).alias(c) if c in text else F.col(c) for c in DELIVERY_SCHEMA.fieldNames()])


def build_tables(match_files: DataFrame, out: str) -> DataFrame:
    """Current match files to ``matches`` (partitioned by format),
    ``deliveries`` and ``rejected_files`` under ``out``.

    The current files are parsed once and staged in the work folder; the
    three outputs are then written from the staged documents, each reading
    only the columns it needs, and the staged folders are removed at the end.
    Returns ``table_name, rows`` per table.
    """
    spark = match_files.sparkSession
    out = out.rstrip("/")
    with scratch(spark):
        parsed = stage(files.parse_documents(files.current_files(match_files)), "documents")
        docs = files.read_documents(parsed)
        outputs = {
            "matches": clean.clean_matches(flatten.with_format(flatten.flatten_matches(docs))),
            "deliveries": delivery_table(docs),
            "rejected_files": files.quarantine_documents(parsed),
        }
        for name, df in outputs.items():
            writer = df.write.mode("overwrite")
            if name == "matches":
                writer = writer.partitionBy("format")
            writer.parquet(f"{out}/{name}")
        counts = [(name, spark.read.schema(df.schema).parquet(f"{out}/{name}").count()) for name, df in outputs.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def read_built(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The ``matches`` and ``deliveries`` tables of a build, columns in
    schema order."""
    out = out.rstrip("/")
    m = spark.read.schema(CLEAN_MATCH_SCHEMA).parquet(f"{out}/matches")
    m = m.select("format", *MATCH_SCHEMA.fieldNames())
    return m, spark.read.schema(DELIVERY_SCHEMA).parquet(f"{out}/deliveries")


# ---------------------------------------------------------------- publish

SERVING_TABLES = ("test_matches", "odi_matches", "t20_matches", "deliveries")


def serving_sources(matches: DataFrame, deliveries: DataFrame) -> dict[str, DataFrame]:
    sources = {
        f"{fmt}_matches": matches.where(F.col("format") == fmt).select(*MATCH_SCHEMA.fieldNames())
        for fmt in ("test", "odi", "t20")
    }
    sources["deliveries"] = deliveries.select(*DELIVERY_SCHEMA.fieldNames())
    return sources


def parquet_store(base: str) -> tuple[Callable[[DataFrame, str], None], Callable[[SparkSession, str], int]]:
    """Parquet folders ``<base>/<table>``."""
    base = base.rstrip("/")
    schemas: dict = {}

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        schemas[name] = df.schema

    def count(spark: SparkSession, name: str) -> int:
        reader = spark.read.schema(schemas[name]) if name in schemas else spark.read
        return reader.parquet(f"{base}/{name}").count()

    return write, count


def catalog_store(database: str | None = None) -> tuple[Callable, Callable]:
    """Tables in the session catalog, replaced with ``saveAsTable``."""

    def qualified(name: str) -> str:
        return f"{database}.{name}" if database else name

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").saveAsTable(qualified(name))

    def count(spark: SparkSession, name: str) -> int:
        return spark.table(qualified(name)).count()

    return write, count


def jdbc_store(url: str, properties: dict[str, str] | None = None, batch_rows: int = jdbc.BATCH_ROWS):
    """A JDBC database; each table replaced in batches of ``batch_rows``."""

    def write(df: DataFrame, name: str) -> None:
        jdbc.write_jdbc(df, url, name, properties, batch_rows)

    def count(spark: SparkSession, name: str) -> int:
        return jdbc.count_jdbc(spark, url, name, properties)

    return write, count


def publish_tables(matches: DataFrame, deliveries: DataFrame, store) -> DataFrame:
    """Replace each serving table whole in ``store`` (a ``(write, count)``
    pair such as :func:`parquet_store`); one table's failure does not stop
    the others.  Returns ``table_name, rows, status``."""
    spark = matches.sparkSession
    write, count = store
    results = []
    for name, df in serving_sources(matches, deliveries).items():
        try:
            write(df, name)
            results.append((name, count(spark, name), "ok"))
        except Exception as exc:
            log.error("publishing %s failed: %s", name, exc)
            results.append((name, None, "failed"))
    return spark.createDataFrame(results, "table_name string, rows bigint, status string")


def load_tables(spark: SparkSession, csv_folder: str, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Load the four CSV exports under ``csv_folder`` into a JDBC database,
    each table created if absent and replaced in batches of 50,000 rows."""
    matches = csv_tables.read_csv_matches(spark, csv_folder)
    deliveries = csv_tables.read_csv_deliveries(spark, csv_folder)
    return publish_tables(matches, deliveries, jdbc_store(url, properties))


# ------------------------------------------------------------ all reports


def run_all_reports(matches: DataFrame, deliveries: DataFrame, out: str) -> DataFrame:
    """Run the twenty reports in order over shared inputs, writing each
    non-empty result to ``<out>/<report>``.  Returns ``position, report,
    rows, status`` with status ``ok``, ``empty`` or ``failed``."""
    spark = matches.sparkSession
    out = out.rstrip("/")
    results = []
    for position, (name, fn) in enumerate(reports.REPORT_ORDER, start=1):
        try:
            result = fn(matches, deliveries).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                rows = result.count()
                if rows:
                    result.write.mode("overwrite").parquet(f"{out}/{name}")
                results.append((position, name, rows, "ok" if rows else "empty"))
            finally:
                result.unpersist()
        except Exception as exc:
            log.error("report %s failed: %s", name, exc)
            results.append((position, name, None, "failed"))
    return spark.createDataFrame(results, "position int, report string, rows bigint, status string")
