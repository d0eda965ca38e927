"""Cutting lineage: intermediate tables written to the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gantry.session import work_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the steps before them to run again.  What was
    shuffled for the table is freed at once, not when Spark's driver next
    collects garbage.
    """
    return _written(frame, work_dir(frame.sparkSession, name))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``saved`` whose tables are removed when the block ends."""
    paths = []

    def stored(frame: DataFrame, name: str) -> DataFrame:
        paths.append(work_dir(spark, name))
        return _written(frame, paths[-1])

    try:
        yield stored
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
