"""Session helpers: the shared work folder and staged intermediate tables.

Jobs that need to materialise an intermediate result (to cut a long lineage
or to reuse it across several outputs) write it as Parquet under the folder
the cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors and survives the loss of any of them.  Only a local session with no
such setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or from ``spark.checkpoint.dir``.  When
    neither is set, a local-mode session gets a fresh temporary folder; a
    cluster session must name a shared folder, since a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "staged tables and checkpoints are written there"
            )
        configured = tempfile.mkdtemp(prefix="crease-work-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_scratch_stack: list[list[str]] = []


class scratch:
    """Context in which staged folders are temporary.

    Folders that :func:`stage` creates inside the block were made by this
    run and are deleted when the block ends, so a long-running job (a
    stream's micro-batches) does not leave one staged folder per batch.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self) -> "scratch":
        _scratch_stack.append([])
        return self

    def __exit__(self, *exc) -> None:
        made = _scratch_stack.pop()
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the work folder and read it back.

    The result has a short lineage: later stages read the files instead of
    recomputing the plan, and a lost executor costs only the tasks that ran
    on it.  Readers that use a few columns read only those columns.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    if _scratch_stack:
        _scratch_stack[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)
