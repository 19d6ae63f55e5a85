"""Command line for the batch jobs, for use with ``spark-submit``.

    spark-submit --py-files crease.zip crease/__main__.py build   --files /data/cricket/match_files --out /data/cricket/built
    spark-submit --py-files crease.zip crease/__main__.py publish --built /data/cricket/built --out /data/cricket/serving
    spark-submit --py-files crease.zip crease/__main__.py reports --built /data/cricket/built --out /data/cricket/reports
    spark-submit --py-files crease.zip crease/__main__.py csv     --built /data/cricket/built --out /data/cricket/csv
    spark-submit --py-files crease.zip crease/__main__.py ingest  --pages P --log L --archives A --files-table F --log-table T

(``crease.zip`` is the zipped package), or ``python -m crease …`` with a
local session.  Each command prints its
status table.  The session's ``spark.checkpoint.dir`` names the shared folder
for staged intermediate tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from crease.plans import build, ingest
from crease.sources import csv_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crease", description="Ball-by-ball cricket data jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("build", help="current match files to matches, deliveries and rejected_files")
    p.add_argument("--files", required=True, help="stored match-file log (Parquet)")
    p.add_argument("--out", required=True)
    for name, text in (
        ("publish", "built tables to the four serving tables (Parquet folders)"),
        ("reports", "run the twenty reports over built tables"),
        ("csv", "export built tables as CSV"),
    ):
        q = sub.add_parser(name, help=text)
        q.add_argument("--built", required=True, help="output folder of the build command")
        q.add_argument("--out", required=True)
    g = sub.add_parser("ingest", help="unpack allowed archives not yet extracted")
    for flag in ("--pages", "--log", "--archives", "--files-table", "--log-table"):
        g.add_argument(flag, required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"crease-{args.command}").getOrCreate()
    if args.command == "build":
        result = build.build_tables(spark.read.parquet(args.files), args.out)
    elif args.command == "ingest":
        result = ingest.run_ingest(
            spark.read.parquet(args.pages),
            spark.read.parquet(args.log),
            spark.read.parquet(args.archives),
            args.files_table,
            args.log_table,
        )
    else:
        matches, deliveries = build.read_built(spark, args.built)
        if args.command == "publish":
            result = build.publish_tables(matches, deliveries, build.parquet_store(args.out))
        elif args.command == "reports":
            result = build.run_all_reports(matches, deliveries, args.out)
        else:
            result = csv_tables.write_csv(matches, deliveries, args.out)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
