"""Incremental upkeep of the delivery and match tables from a file stream.

Stored match files arrive as a stream of ``match_files`` rows, in any order:
a path may come again with a later ``modified_at``, an older version may
arrive after a newer one, and exact repeats occur.

* :func:`start_deliveries` replaces the balls of every path of which a newer
  version arrived.  :func:`current_deliveries` reads the balls.
* :func:`start_matches` keeps the current flat match rows and, beside them, the
  filled and numbered ones: one new file can change the donors and numbering
  groups of other matches, so the rows it can affect are refilled against
  the current pool and the touched numbering groups are renumbered.

Both run as ``foreachBatch`` jobs over bucketed tables (see
:mod:`crease.streaming.snapshots`): a small batch rewrites only the buckets of
the paths it changes, and rows of older versions disappear with it.  Both
checkpoint to a folder the caller names, so a stopped and restarted query
continues where it left off, losing and repeating nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions.columns import is_blank
from crease.operators import clean, flatten
from crease.schemas import DELIVERY_SCHEMA, MATCH_FILES_SCHEMA
from crease.session import scratch, stage
from crease.sources import files
from crease.streaming.snapshots import Snapshots


def file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``match_files`` rows from the Parquet files appearing under ``source``."""
    reader = spark.readStream.schema(MATCH_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None, buckets: int, merge: Callable[[Snapshots, DataFrame, int], None]) -> StreamingQuery:
    store = Snapshots(stream.sparkSession, folder, buckets)

    def run(batch: DataFrame, batch_id: int) -> None:
        with scratch(stream.sparkSession):
            merge(store, batch, batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _newer(batch: DataFrame, known: DataFrame | None) -> DataFrame:
    """The latest arriving version of each path, if newer than the ``known`` one."""
    latest = files.current_files(files.json_files(batch))
    if known is None:
        return latest
    old = known.select("path", F.col("modified_at").alias("_old"))
    return latest.join(old, "path", "left").where("_old is null or modified_at > _old").drop("_old")


def _committed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    store = Snapshots(spark, folder)
    commit = store.latest()
    if commit is None:
        raise RuntimeError(f"no committed batch under {folder}")
    return store.read(commit, table)


# --------------------------------------------------------------- deliveries


def merge_deliveries(store: Snapshots, batch: DataFrame, batch_id: int) -> None:
    """Replace the balls of every path of which the batch holds a newer version.

    ``versions`` keeps the applied version of every path, rejected ones with
    their reason, so that an older version arriving later changes nothing.
    """
    prior = store.open(batch_id)
    newer = _newer(batch, store.read(prior, "versions") if prior else None)
    parsed = stage(files.parse_documents(newer, keep=("modified_at",)), "stream-documents")
    tables = {
        "versions": parsed.select("path", "match_id", "modified_at", "reason"),
        "deliveries": flatten.flatten_deliveries(files.read_documents(parsed)),
    }
    store.commit(batch_id, {name: store.replace(prior, batch_id, name, parsed, rows) for name, rows in tables.items()})


def start_deliveries(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, buckets: int = 64) -> StreamingQuery:
    """Keep the delivery table under the folder ``table`` current.

    More ``buckets`` make smaller rewrites; they are fixed by the first batch.
    """
    return _start(stream, table, checkpoint, trigger, buckets, merge_deliveries)


def current_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """The balls of the latest version of every path."""
    return _committed(spark, table, "deliveries").select("path", *DELIVERY_SCHEMA.fieldNames())


def current_rejected(spark: SparkSession, table: str) -> DataFrame:
    """Paths whose latest streamed version was set aside, with the reason."""
    return _committed(spark, table, "versions").where("reason is not null").select("path", "match_id", "reason")


# ------------------------------------------------------------------ matches


def _flat_versions(newer: DataFrame) -> DataFrame:
    """Flat match rows; a rejected file keeps a row with ``accepted`` false, so that
    it replaces older versions."""
    parsed = files.parse_documents(newer, keep=("modified_at",))
    parsed = parsed.withColumn("accepted", F.col("doc").isNotNull())
    return flatten.flatten_matches(parsed, keep=("modified_at", "accepted", "reason"))


def _routed(snapshot: DataFrame) -> DataFrame:
    return flatten.with_format(snapshot.where(F.col("accepted")).drop("accepted", "modified_at", "reason"))


def _refill(prior: DataFrame, state: DataFrame, newer: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``newer`` changes in the filled and numbered rows ``state``: the paths
    whose rows are replaced, and the rows that replace them.

    Only rows whose values can change are refilled: the changed paths, rows
    with a blank city at a venue a changed row had or has, and rows with a
    blank event name whose team key a changed row had or has.  Their donors
    come from the current rows that share one of their venues or team keys.
    Numbering groups touched by a refilled row (before or after) are then
    renumbered whole; every other row stays as it is.
    """
    changed_paths = newer.select("path").distinct()
    changed = _routed(prior.join(changed_paths, "path", "left_semi")).unionByName(_routed(newer))
    changed = clean.with_teams_key(changed)
    venues = changed.where(F.col("venue").isNotNull()).select("venue").distinct().withColumn("_v", F.lit(True))
    keys = changed.select("teams_key").distinct().withColumn("_k", F.lit(True))
    routed = clean.with_teams_key(_routed(current))
    flagged = (
        routed.join(venues, "venue", "left")
        .join(keys, "teams_key", "left")
        .join(changed_paths.withColumn("_p", F.lit(True)), "path", "left")
    )
    redo = stage(
        flagged.where(
            F.col("_p").isNotNull()
            | (F.col("_v").isNotNull() & clean.needs_city())
            | (F.col("_k").isNotNull() & is_blank("event_name"))
        ).drop("_v", "_k", "_p", "teams_key"),
        "stream-redo",
    )
    redo_venues = redo.where(F.col("venue").isNotNull()).select("venue").distinct()
    redo_keys = clean.with_teams_key(redo).select("teams_key").distinct()
    pool = routed.join(redo_venues, "venue", "left_semi").unionByName(
        routed.join(redo_keys, "teams_key", "left_semi")
    ).drop("teams_key")
    refilled = stage(clean.filled_rows(redo, pool), "stream-refilled")

    replaced = redo.select("path").unionByName(changed_paths).distinct()
    groups = (
        state.join(replaced, "path", "left_semi").select(*clean.NUMBER_GROUP)
        .unionByName(refilled.select(*clean.NUMBER_GROUP))
        .distinct()
    )
    members = state.join(replaced, "path", "left_anti").join(groups, clean.NUMBER_GROUP, "left_semi").drop("event_match_number")
    renumbered = clean.fill_numbers(members.unionByName(refilled.select(*members.columns)))
    return stage(replaced.unionByName(members.select("path")), "stream-replaced"), renumbered.select(*state.columns)


def merge_matches(store: Snapshots, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch into the current match rows and the filled ones.

    The first batch fills and numbers every row; later batches refill only
    the rows the batch can affect (see :func:`_refill`).
    """
    prior = store.open(batch_id)
    before = store.read(prior, "snapshot") if prior else None
    newer = stage(_flat_versions(_newer(batch, before)), "stream-newer")
    snapshot = store.replace(prior, batch_id, "snapshot", newer, newer)
    current = store.read({"tables": {"snapshot": snapshot}}, "snapshot")
    if prior is None:
        rows = stage(clean.fill_numbers(clean.filled_rows(_routed(current))), "stream-filled")
        replaced = rows
    else:
        replaced, rows = _refill(before, store.read(prior, "filled"), newer, current)
    filled = store.replace(prior, batch_id, "filled", replaced, rows)
    store.commit(batch_id, {"snapshot": snapshot, "filled": filled})


def start_matches(stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None, buckets: int = 64) -> StreamingQuery:
    """Keep the cleaned match table under ``folder`` current."""
    return _start(stream, folder, checkpoint, trigger, buckets, merge_matches)


def current_rejected_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Paths whose latest version in the match stream was set aside."""
    return _committed(spark, folder, "snapshot").where("not accepted").select("path", "match_id", "reason")


def current_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The clean match table of the latest committed batch."""
    return clean.clean_columns(_committed(spark, folder, "filled"))
