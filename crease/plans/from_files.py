"""Every query of the package over a folder of stored tables.

Each function takes ``(spark, root)`` where ``root`` is a folder holding the
service's tables as Parquet (``match_files.parquet``, ``index_pages.parquet``,
``fetch_log.parquet``, ``archives.parquet``) and returns a lazy DataFrame.

The current match files are parsed once per session and folder and staged
as Parquet in the work folder (see :mod:`crease.session`); the cleaned match
table and the flat ball rows are staged the same way.  Later queries read the staged files, pruned to
the columns they use, instead of re-reading and re-parsing the raw documents.
A staged table is used only while the stored files it came from are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import clean, flatten
from crease.plans import build, dashboard, ingest, innings, quality, ratings, recheck, records, reports, revisions
from crease.session import fresh_dir, stage
from crease.sources import archives as archive_source
from crease.sources import csv_tables, files, links

_staged: dict[tuple[str, str, str], tuple[int, DataFrame]] = {}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _version(spark: SparkSession, root: str) -> int:
    """A hash of the stored match files' names, sizes and times."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/match_files.parquet")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    seen = []
    while found.hasNext():
        file = found.next()
        seen.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hash(tuple(sorted(seen)))


def _memo(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    key, version = (spark.sparkContext.applicationId, root.rstrip("/"), name), _version(spark, root)
    if key not in _staged or _staged[key][0] != version:
        _staged[key] = version, stage(build(), name)
    return _staged[key][1]


def forget(spark: SparkSession, root: str) -> None:
    """Drop the staged tables of ``root`` so that they are rebuilt."""
    for key in [k for k in _staged if k[0] == spark.sparkContext.applicationId and k[1] == root.rstrip("/")]:
        del _staged[key]
    _built_dirs.pop((spark.sparkContext.applicationId, root.rstrip("/")), None)


# ------------------------------------------------------------- documents


def current_files(spark: SparkSession, root: str) -> DataFrame:
    return files.current_files(table(spark, root, "match_files"))


def parsed_documents(spark: SparkSession, root: str) -> DataFrame:
    return _memo(spark, root, "documents", lambda: files.parse_documents(current_files(spark, root)))


def documents(spark: SparkSession, root: str) -> DataFrame:
    return files.read_documents(parsed_documents(spark, root))


def quarantine_documents(spark: SparkSession, root: str) -> DataFrame:
    return files.quarantine_documents(parsed_documents(spark, root))


def match_id_from_path(spark: SparkSession, root: str) -> DataFrame:
    return files.match_ids(current_files(spark, root))


def flatten_matches(spark: SparkSession, root: str) -> DataFrame:
    return flatten.flatten_matches(documents(spark, root))


def outcome_margin(spark: SparkSession, root: str) -> DataFrame:
    return flatten.outcome_margin(documents(spark, root))


def routed(spark: SparkSession, root: str) -> DataFrame:
    return flatten.with_format(flatten_matches(spark, root))


def route_formats(spark: SparkSession, root: str) -> DataFrame:
    return flatten.route_formats(flatten_matches(spark, root))


def flatten_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The ball rows, staged flat once so that reports read only the two or
    three columns they use instead of the nested innings."""
    return _memo(spark, root, "deliveries", lambda: flatten.flatten_deliveries(documents(spark, root)))


def last_wicket(spark: SparkSession, root: str) -> DataFrame:
    return flatten.last_wicket(documents(spark, root))


def wicket_fielders(spark: SparkSession, root: str) -> DataFrame:
    return flatten.wicket_fielders(documents(spark, root))


# -------------------------------------------------------------- cleaning


def teams_key(spark: SparkSession, root: str) -> DataFrame:
    return clean.teams_key(routed(spark, root))


def impute_city(spark: SparkSession, root: str) -> DataFrame:
    return clean.impute_city(routed(spark, root))


def impute_result(spark: SparkSession, root: str) -> DataFrame:
    return clean.impute_result(routed(spark, root))


def impute_event_by_city(spark: SparkSession, root: str) -> DataFrame:
    return clean.impute_event_by_city(routed(spark, root))


def impute_event_by_teams(spark: SparkSession, root: str) -> DataFrame:
    return clean.impute_event_by_teams(routed(spark, root))


def coerce_match_number(spark: SparkSession, root: str) -> DataFrame:
    return clean.coerce_match_number(routed(spark, root))


def fill_match_number(spark: SparkSession, root: str) -> DataFrame:
    return clean.fill_match_number(routed(spark, root))


def drop_unkeyed_matches(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_unkeyed_matches(routed(spark, root))


def clean_matches(spark: SparkSession, root: str) -> DataFrame:
    return _memo(spark, root, "clean_matches", lambda: clean.clean_matches(routed(spark, root)))


# --------------------------------------------------------------- reports


def top_batters(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_batters(clean_matches(spark, root), flatten_deliveries(spark, root))


def top_bowlers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_bowlers(clean_matches(spark, root), flatten_deliveries(spark, root))


def win_percentage(spark: SparkSession, root: str) -> DataFrame:
    return reports.win_percentage(clean_matches(spark, root))


def outcome_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.outcome_distribution(clean_matches(spark, root))


def avg_margin_by_season(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_margin_by_season(clean_matches(spark, root))


def top_batters_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_batters_trend(clean_matches(spark, root), flatten_deliveries(spark, root))


def wins_by_season(spark: SparkSession, root: str) -> DataFrame:
    return reports.wins_by_season(clean_matches(spark, root))


def toss_vs_outcome(spark: SparkSession, root: str) -> DataFrame:
    return reports.toss_vs_outcome(clean_matches(spark, root))


def margin_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.margin_distribution(clean_matches(spark, root))


def top_venues(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_venues(clean_matches(spark, root))


def top_winners(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_winners(clean_matches(spark, root))


def player_of_match_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_of_match_frequency(clean_matches(spark, root))


def overs_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.overs_distribution(clean_matches(spark, root))


def number_vs_overs(spark: SparkSession, root: str) -> DataFrame:
    return reports.number_vs_overs(clean_matches(spark, root))


def deliveries_by_season(spark: SparkSession, root: str) -> DataFrame:
    return reports.deliveries_by_season(clean_matches(spark, root), flatten_deliveries(spark, root))


def best_economy(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_economy(clean_matches(spark, root), flatten_deliveries(spark, root))


def toss_winner_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.toss_winner_frequency(clean_matches(spark, root))


def outcome_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.outcome_trends(clean_matches(spark, root))


def top_cities(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_cities(clean_matches(spark, root))


def match_correlations(spark: SparkSession, root: str) -> DataFrame:
    return reports.match_correlations(clean_matches(spark, root))


def toss_outcome_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.toss_outcome_pivot(clean_matches(spark, root))


def outcome_trends_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.outcome_trends_pivot(clean_matches(spark, root))


def outcome_shares(spark: SparkSession, root: str) -> DataFrame:
    return reports.outcome_shares(clean_matches(spark, root))


def margin_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.margin_histogram(clean_matches(spark, root))


def margin_density(spark: SparkSession, root: str) -> DataFrame:
    return reports.margin_density(clean_matches(spark, root))


def overs_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.overs_histogram(clean_matches(spark, root))


def overs_density(spark: SparkSession, root: str) -> DataFrame:
    return reports.overs_density(clean_matches(spark, root))


# --------------------------------------------------------------- records


def player_careers(spark: SparkSession, root: str) -> DataFrame:
    return records.player_careers(clean_matches(spark, root), flatten_deliveries(spark, root))


def event_standings(spark: SparkSession, root: str) -> DataFrame:
    return records.event_standings(clean_matches(spark, root))


def partnerships(spark: SparkSession, root: str) -> DataFrame:
    return records.partnerships(documents(spark, root))


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_ratings(clean_matches(spark, root))


def expected_runs(spark: SparkSession, root: str) -> DataFrame:
    return innings.expected_runs(documents(spark, root))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    return revisions.revision_history(table(spark, root, "match_files"))


# ------------------------------------------------------------ acquisition


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return links.extract_links(table(spark, root, "index_pages"))


def select_archives(spark: SparkSession, root: str) -> DataFrame:
    return links.select_archives(extract_links(spark, root))


def pending_archives(spark: SparkSession, root: str) -> DataFrame:
    return links.pending_archives(table(spark, root, "index_pages"), table(spark, root, "fetch_log"))


def unzip_archives(spark: SparkSession, root: str) -> DataFrame:
    return archive_source.unzip_archives(table(spark, root, "archives"))


def ingest_archives(spark: SparkSession, root: str) -> DataFrame:
    """Run the acquisition job and return the files it added.

    The job appends files and manifest rows to tables of their own in a new
    folder of the work folder, beside the stored ones, which stay as they are.
    """
    out = fresh_dir(spark, "ingest")
    pages, log, stored = (table(spark, root, name) for name in ("index_pages", "fetch_log", "archives"))
    ingest.run_ingest(pages, log, stored, f"{out}/match_files", f"{out}/fetch_log")
    return spark.read.schema("path string, length bigint, content binary").parquet(f"{out}/match_files")


def recheck_extractions(spark: SparkSession, root: str) -> DataFrame:
    """Check listed members against stored files; the two tables that the job
    writes go to a new folder of the work folder."""
    out = fresh_dir(spark, "recheck")
    listed, stored, log = (table(spark, root, name) for name in ("unpack_log", "match_files", "fetch_log"))
    return recheck.recheck_extractions(listed, stored, log, f"{out}/problems", f"{out}/fetch_log")


# ------------------------------------------------------------ whole jobs
#
# The jobs below write their outputs to a new folder under the work folder
# and return their status rows.


def build_tables(spark: SparkSession, root: str) -> DataFrame:
    return build.build_tables(table(spark, root, "match_files"), fresh_dir(spark, "build"))


_built_dirs: dict[tuple[str, str], tuple[int, str]] = {}


def built(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The ``matches`` and ``deliveries`` tables of one build of ``root``,
    built once per session for the same stored files."""
    key, version = (spark.sparkContext.applicationId, root.rstrip("/")), _version(spark, root)
    if key not in _built_dirs or _built_dirs[key][0] != version:
        out = fresh_dir(spark, "build")
        build.build_tables(table(spark, root, "match_files"), out).collect()
        _built_dirs[key] = version, out
    return build.read_built(spark, _built_dirs[key][1])


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    matches, deliveries = built(spark, root)
    return build.publish_tables(matches, deliveries, build.parquet_store(fresh_dir(spark, "serving")))


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    matches, deliveries = built(spark, root)
    return csv_tables.write_csv(matches, deliveries, fresh_dir(spark, "csv"))


def build_dashboard_model(spark: SparkSession, root: str) -> DataFrame:
    matches, deliveries = built(spark, root)
    return dashboard.build_dashboard_model(matches, deliveries, build.parquet_store(fresh_dir(spark, "dashboard")))


def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    return build.run_all_reports(
        clean_matches(spark, root), flatten_deliveries(spark, root), fresh_dir(spark, "reports")
    )


# ---------------------------------------------------------- data quality


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.rejection_summary(parsed_documents(spark, root))


def venue_city_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.venue_city_conflicts(routed(spark, root))


def event_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_number_gaps(clean_matches(spark, root))
