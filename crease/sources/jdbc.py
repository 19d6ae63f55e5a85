"""Loading tables into a JDBC database.

Each table is replaced whole with Spark's JDBC writer: ``mode('overwrite')``
creates the table if absent and replaces its rows, and ``batchsize`` bounds
the rows sent per batch.  The writer runs one connection per partition, so
``num_partitions`` caps the load the database sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 50_000


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = BATCH_ROWS,
    num_partitions: int | None = None,
) -> None:
    writer = df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_rows)).option("truncate", "false")
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def count_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Rows now in a JDBC table."""
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT COUNT(*) AS n FROM {table}"
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return int(reader.load().collect()[0][0])
