"""Numbering rows within groups without putting a whole group in one task.

A plain ``row_number().over(Window.partitionBy(group))`` sends every row of a
group to one task, so a group that holds a third of the data becomes a third
of the job on one core.  :func:`number_within_groups` instead range-partitions
the rows by ``(group, order)``: Spark samples the keys and cuts a hot group
into several partitions.  Each partition numbers its rows locally, a small
table of per-partition counts gives each partition's offset within the
group, and a join on ``(group, partition)`` adds the offset back.  That join
is not skewed, since a hot group is spread over many partitions, and the
count table is small (at most one row per group and partition).

The range-partitioned, tagged rows are staged once in the work folder
before they are counted and joined: range bounds come from sampling, and a
second evaluation of the exchange could cut the partitions differently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import stage


def _null_safe_equal(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def number_within_groups(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    out: str = "position",
    counted: Column | None = None,
    base_max: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` to every row.

    For rows where ``counted`` holds (all rows by default), ``out`` is the
    row's 1-based position among the group's counted rows in ascending
    ``order``, plus the group's largest ``base_max`` value over all its rows
    (0 when there is none).  Other rows get NULL.  ``keys`` + ``order`` must
    identify rows so that the numbering is deterministic; NULL keys form a
    group of their own.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    flag = F.coalesce(counted, F.lit(False)) if counted is not None else F.lit(True)
    marked = df.withColumn("_counted", flag)
    # Counted rows sort first within a group, so within any partition a
    # group's counted rows form one run at the start of its segment.
    sort_cols = [F.col(c).asc_nulls_first() for c in keys] + [F.col("_counted").desc()]
    sort_cols += [F.col(c).asc_nulls_first() for c in order]
    tagged = stage(
        marked.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id()),
        "numbered",
    )
    base = F.max(F.col(base_max)) if base_max else F.lit(None).cast("bigint")
    stats = tagged.groupBy(*keys, "_part").agg(
        F.min("_seq").alias("_first"),
        F.count_if(F.col("_counted")).alias("_n"),
        base.alias("_m"),
    )
    group = Window.partitionBy(*keys)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.coalesce(F.max("_m").over(group), F.lit(0)),
    )
    s = stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("_part").alias("_s_part"), "_first", "_offset")
    cond = _null_safe_equal(tagged, s, [(k, f"_s_{k}") for k in keys]) & (tagged["_part"] == s["_s_part"])
    joined = tagged.join(s, cond, "inner")
    position = F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1
    return joined.withColumn(out, F.when(F.col("_counted"), position)).drop(
        "_counted", "_part", "_seq", "_first", "_offset", "_s_part", *[f"_s_{k}" for k in keys]
    )


def number_rows(df: DataFrame, order: list[str], out: str = "number") -> DataFrame:
    """Number all rows from 0 in ascending ``order``, without one task for all.

    Rows are range-partitioned and numbered within their partition; the sizes of
    the partitions before it, one number each, complete the position.  The result
    is staged, so a row keeps its number however often it is read.
    """
    columns = [F.col(c).asc_nulls_first() for c in order]
    numbered = stage(
        df.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("_seq", F.monotonically_increasing_id()),
        "rows",
    )
    part = F.shiftright("_seq", 33)
    starts, before = [], 0
    for found, rows in numbered.groupBy(part).count().orderBy(part).collect():
        starts.append((found, before))
        before += rows
    offsets = df.sparkSession.createDataFrame(starts, "_part bigint, _before bigint")
    place = F.col("_before") + F.col("_seq").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.join(F.broadcast(offsets), part == F.col("_part")).withColumn(out, place).drop("_seq", "_part", "_before")
