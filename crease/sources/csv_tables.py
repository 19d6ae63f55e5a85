"""CSV export and import of the built tables.

Each table is a folder of CSV part files written in parallel, one header
line per part file.  Fields holding a comma, quote or line break are quoted
with double quotes and inner quotes are doubled; NULL is an empty field.
Arrays and maps are written as JSON text and parsed back with the fixed
schemas, so the round trip restores the tables exactly, and text that looks
like a number (``2019``) or ``NA`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.schemas import DELIVERY_SCHEMA, FORMATS, MATCH_SCHEMA

MATCH_TABLES = {f"{fmt}_matches": fmt for fmt in FORMATS}
DELIVERY_TABLE = "deliveries"

_WRITE = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "lineSep": "\n"}
_WRITE |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "lineSep": "\n"}


def _nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ArrayType, T.MapType, T.StructType))


def _to_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name) if _nested(f.dataType) else F.col(f.name).cast(f.dataType)
            for f in schema.fields
        ]
    )


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, T.StringType() if _nested(f.dataType) else f.dataType, True) for f in schema.fields]
    )


def _from_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(
        *[F.from_json(F.col(f.name), f.dataType).alias(f.name) if _nested(f.dataType) else F.col(f.name) for f in schema.fields]
    )


def write_table_csv(df: DataFrame, schema: T.StructType, path: str) -> None:
    _to_text(df, schema).write.mode("overwrite").options(**_WRITE).csv(path)


def read_table_csv(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    raw = spark.read.schema(_text_schema(schema)).options(**_READ).csv(path)
    return _from_text(raw, schema)


def write_csv(matches: DataFrame, deliveries: DataFrame, folder: str) -> DataFrame:
    """Write ``test_matches``, ``odi_matches``, ``t20_matches`` (the 22 match
    columns of one format) and ``deliveries`` under ``folder``, replacing
    earlier files; returns ``table_name, rows`` read back from the files."""
    spark = matches.sparkSession
    folder = folder.rstrip("/")
    counts = []
    for name, fmt in MATCH_TABLES.items():
        write_table_csv(matches.where(F.col("format") == fmt), MATCH_SCHEMA, f"{folder}/{name}")
    write_table_csv(deliveries, DELIVERY_SCHEMA, f"{folder}/{DELIVERY_TABLE}")
    for name in [*MATCH_TABLES, DELIVERY_TABLE]:
        schema = DELIVERY_SCHEMA if name == DELIVERY_TABLE else MATCH_SCHEMA
        counts.append((name, read_table_csv(spark, schema, f"{folder}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def read_csv_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The three match exports as one table with its ``format`` column."""
    folder = folder.rstrip("/")
    parts = [
        read_table_csv(spark, MATCH_SCHEMA, f"{folder}/{name}").select(F.lit(fmt).alias("format"), "*")
        for name, fmt in MATCH_TABLES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_csv(spark, DELIVERY_SCHEMA, f"{folder.rstrip('/')}/{DELIVERY_TABLE}")
