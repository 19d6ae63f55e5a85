"""Tables that a stream keeps current, rewritten one bucket at a time.

Rows are dealt into buckets by a hash of their path.  A batch writes new files
only for the buckets it touches; its commit file names, for every bucket, the
batch whose files hold it.  Readers follow the newest commit, so they never see
a batch half written, and a replayed batch starts from the same earlier commit.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Snapshots:
    """The bucketed tables under one folder.

    ``buckets`` is fixed by the first commit.  Of the files written by this object,
    those that neither of the two newest commits names are removed; a replayed
    batch and readers of the commit before it still find theirs.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        self._written: set[str] = set()

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        fs, path = self._file(folder)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def latest(self, below: int | None = None) -> dict | None:
        """The newest commit, or the newest of a batch before ``below``."""
        found = [int(n) for n in self._names("_commits") if n.isdigit() and (below is None or int(n) < below)]
        if not found:
            return None
        fs, path = self._file(f"_commits/{max(found)}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _bucket(self, path: str | Column = "path") -> Column:
        return F.pmod(F.xxhash64(path), F.lit(self.buckets)).cast("int")

    def read(self, commit: dict, table: str, only: set[str] | None = None) -> DataFrame:
        """A table as of a commit; ``only`` names the buckets to read."""
        found = commit["tables"][table]
        schema = T.StructType.fromJson(found["schema"])
        files = [f"{self.folder}/{table}/v={batch}/bucket={b}" for b, batch in found["buckets"].items() if only is None or b in only]
        return self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)

    def replace(self, commit: dict | None, batch_id: int, table: str, paths: DataFrame, rows: DataFrame) -> dict:
        """Remove all rows of ``paths`` and add ``rows``, whose paths are among them.

        Returns what :meth:`commit` needs to know of the table.  Only the buckets of
        ``paths`` are read and written.
        """
        touched = {str(r.bucket) for r in paths.select(self._bucket().alias("bucket")).distinct().collect()}
        kept = {}
        if commit:
            rows = self.read(commit, table, touched).join(paths.select("path").distinct(), "path", "left_anti").select(*rows.columns).unionByName(rows)
            kept = {b: v for b, v in commit["tables"][table]["buckets"].items() if b not in touched}
        target = f"{table}/v={batch_id}"
        dealt = rows.withColumn("bucket", self._bucket()).repartition("bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/{target}")
        written = {n.partition("=")[2]: batch_id for n in self._names(target) if n.startswith("bucket=")}
        self._written |= {f"{target}/bucket={b}" for b in written}
        return {"schema": rows.schema.jsonValue(), "buckets": kept | written}

    def commit(self, batch_id: int, tables: dict[str, dict]) -> None:
        """Make a batch's tables the current ones and remove files out of use."""
        before = self.latest(below=batch_id)
        fs, path = self._file(f"_commits/{batch_id}")
        out = fs.create(path, True)
        try:
            out.write(bytearray(json.dumps({"batch": batch_id, "hash_buckets": self.buckets, "tables": tables}).encode()))
        finally:
            out.close()
        used = {
            f"{table}/v={batch}/bucket={b}"
            for state in (tables, before["tables"] if before else {})
            for table, found in state.items()
            for b, batch in found["buckets"].items()
        }
        for name in self._written - used:
            fs, path = self._file(name)
            fs.delete(path, True)
        self._written &= used

    def open(self, batch_id: int) -> dict | None:
        """The commit that a batch builds on; its number of buckets is taken over."""
        found = self.latest(below=batch_id)
        if found:
            self.buckets = found["hash_buckets"]
        return found
