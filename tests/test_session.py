"""The shared work folder and staged tables."""

from __future__ import annotations

from crease.session import fresh_dir, stage, work_dir


def test_work_dir_is_the_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")


def test_stage_round_trips_rows_and_schema(spark):
    df = spark.createDataFrame([(1, ["a"]), (2, None)], "k int, v array<string>")
    staged = stage(df, "probe")
    assert staged.schema == df.schema
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    empty = stage(df.where("k > 5"), "probe")
    assert empty.count() == 0 and empty.schema == df.schema
    path = staged.inputFiles()[0]
    assert path.split(":", 1)[-1].lstrip("/").startswith(work_dir(spark).split(":", 1)[-1].lstrip("/"))
