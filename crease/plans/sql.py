"""Ad-hoc SQL over the serving tables.

:func:`register_tables` exposes the built tables under their serving names
(``test_matches``, ``odi_matches``, ``t20_matches``, ``deliveries``) as
temporary views, and :func:`run_sql` runs any query text against them with
named parameters bound by Spark, so values are never pasted into the text.
Errors raise instead of yielding an empty result.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crease.plans.build import serving_sources


def register_tables(matches: DataFrame, deliveries: DataFrame) -> list[str]:
    """Register the four serving views; returns their names."""
    names = []
    for name, df in serving_sources(matches, deliveries).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def run_sql(spark: SparkSession, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run ``text`` against the registered views; ``:name`` markers in the
    text take their values from ``args``."""
    return spark.sql(text, args=args or None)
