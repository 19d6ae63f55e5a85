"""Statistics behind the report charts, computed on the executors.

Histograms, density curves, correlations, shares and wide tables are
aggregations over the report rows; only their small results leave Spark.
Values are first reduced to ``(value, count)`` pairs with a map-side
combined aggregation and stored, so the report rows are read once and the cost
of a density curve grows with the number of distinct values, never with a
pairing of all rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import stage


def top_k(df: DataFrame, measure: str, key: str, k: int, ascending: bool = False) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``measure``.

    NULL measures rank last for a descending order and first for an ascending
    one; ties are broken by ``key`` ascending, NULL first.  Spark plans
    ``orderBy().limit()`` as a per-partition top-k followed by a merge of
    ``k`` rows per partition, so no full sort takes place.
    """
    m = F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last()
    return df.orderBy(m, F.col(key).asc_nulls_first()).limit(k)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """``(value, n)`` for the non-NULL values of ``col``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins over ``[min, max]`` of the non-NULL values.

    One row per bin ``0 .. bins-1`` with ``bin_lo``, ``bin_hi`` and
    ``count``, empty bins included; no rows when there are no values.  When
    all values are equal the range is widened by 0.5 on each side.  A value
    goes to bin ``floor(bins * (x - lo) / (hi - lo))`` computed in exact
    decimal arithmetic, the maximum into the last bin.
    """
    vc = stage(value_counts(df, col).withColumn("x", F.col("value").cast("decimal(24,6)")), "values")
    half = F.lit(Decimal("0.5"))
    stats = vc.agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.sum("n").alias("total"))
    stats = stats.where(F.col("total") > 0).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - half).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + half).otherwise(F.col("mx")).alias("hi"),
    )
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    # floor(num / den) from a decimal quotient rounded to a few places can be
    # one too high just below a bin edge; exact products settle it.
    num = (F.col("x") - lo) * F.lit(bins)
    den = hi - lo
    guess = F.floor(num / den)
    exact = F.when(guess * den > num, guess - 1).otherwise(guess)
    counts = (
        vc.withColumn("bin", F.least(exact, F.lit(bins - 1)).cast("int"))
        .groupBy("bin")
        .agg(F.sum("n").alias("count"))
    )
    width = (hi.cast("double") - lo.cast("double")) / F.lit(float(bins))
    grid = stats.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (lo.cast("double") + F.col("bin") * width).alias("bin_lo"),
            (lo.cast("double") + (F.col("bin") + 1) * width).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def density_curve(df: DataFrame, col: str, bins: int, points: int = 200) -> DataFrame:
    """Gaussian kernel density scaled to a ``bins``-bin histogram.

    Bandwidth ``h = s * n^(-1/5)`` with ``s`` the sample standard deviation;
    the curve is evaluated at ``points`` evenly spaced values from min to max
    and scaled by the bin width ``(max - min) / bins``, so it overlays the
    histogram counts.  No rows for fewer than two values or zero spread.
    Each distinct value contributes to every point, weighted by its count.
    """
    vc = stage(value_counts(df, col).withColumn("x", F.col("value").cast("double")), "values")
    n = F.sum("n")
    mean = F.try_divide(F.sum(F.col("n") * F.col("x")), n)
    stats = vc.agg(
        n.alias("total"),
        F.min("x").alias("mn"),
        F.max("x").alias("mx"),
        mean.alias("mean"),
    )
    # Sample variance from the distinct values, in two passes for accuracy.
    mean_s = stats.select("mean").scalar()
    var = vc.agg(
        F.try_divide(F.sum(F.col("n") * (F.col("x") - mean_s) * (F.col("x") - mean_s)), F.sum("n") - 1).alias("var")
    )
    total = stats.select(F.col("total").cast("double")).scalar()
    mn = stats.select("mn").scalar()
    mx = stats.select("mx").scalar()
    sd = var.select(F.sqrt("var")).scalar()
    h = sd * F.pow(total, F.lit(-0.2))
    step = (mx - mn) / F.lit(float(points - 1))
    contrib = vc.where((total >= 2) & (sd > 0)).select(
        "x", "n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    px = mn + F.col("point") * step
    z = (px - F.col("x")) / h
    scale = ((mx - mn) / F.lit(float(bins))) / (h * F.lit(math.sqrt(2 * math.pi)))
    return (
        contrib.groupBy("point")
        .agg(F.sum(F.col("n") * F.exp(-0.5 * z * z)).alias("_s"))
        .select(
            F.col("point").cast("int").alias("point"),
            (mn + F.col("point") * step).alias("x"),
            (F.col("_s") * scale).alias("density"),
        )
        .orderBy("point")
    )


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both values are present; NULL
    (never an error) for fewer than two such rows or a constant value."""
    if x == y:
        return F.when(F.regr_sxx(F.col(x), F.col(x)) > 0, F.lit(1.0)).otherwise(F.lit(None).cast("double"))
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """``col_a, col_b, corr`` for every ordered pair of ``cols``, computed in
    one aggregation pass."""
    names = [(a, b) for a in cols for b in cols]
    agg = df.agg(*[pearson(a, b).alias(f"c{i}") for i, (a, b) in enumerate(names)])
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"c{i}").cast("double").alias("corr"))
            for i, (a, b) in enumerate(names)
        ]
    )
    return agg.select(F.inline(pairs))


def wide_counts(df: DataFrame, key: str, category: str, count: str, columns: dict[str, str | None]) -> DataFrame:
    """Long counts to wide: one row per ``key`` and one column per listed
    category value (``None`` selects NULL), zero where a pair is absent.
    Values not listed go into no column."""
    aggs = []
    for name, value in columns.items():
        match = F.col(category).isNull() if value is None else (F.col(category) == F.lit(value))
        aggs.append(F.sum(F.when(match, F.col(count)).otherwise(F.lit(0))).cast("bigint").alias(name))
    return df.groupBy(key).agg(*aggs)


def shares(df: DataFrame, count: str = "count") -> DataFrame:
    """Add ``share``: each row's ``count`` over the sum of all counts.

    The input is an already aggregated, small table (one row per category).
    """
    total = df.select(F.sum(count)).scalar()
    return df.withColumn("share", (F.col(count) / total).cast("double"))


__all__ = [
    "correlation_matrix",
    "density_curve",
    "histogram",
    "pearson",
    "shares",
    "top_k",
    "value_counts",
    "wide_counts",
]
