"""Compacting the small files of a rolling text archive.

The archive holds one folder per micro-batch (``batch_id=<n>``).  Batches that
the stream has committed are closed.  Each run merges the small files among
those closed since the last run, and the remainder that the last run left, into
files of at least the target size, and lists all files that count from then on.
Files of that size are never touched again, so a byte is rewritten a few times
at most.  Readers use :func:`read_current`.  Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.sinks.files import NO_SUCCESS_MARKER

#: The list of live files: ``full`` ones are done; ``upto`` is the last batch that the list covers.
LIVE = "path string, length long, full boolean, upto long"


def last_committed(spark: SparkSession, checkpoint: str) -> int:
    """The last batch with a commit entry in a stream's checkpoint, -1 without one."""
    try:
        files = spark.read.format("binaryFile").load(f"{checkpoint}/commits").select("path")
    except AnalysisException:
        return -1
    number = F.regexp_extract("path", r"/([0-9]+)$", 1).try_cast("long")
    return files.agg(F.coalesce(F.max(number), F.lit(-1))).first()[0]


def live_files(spark: SparkSession, archive: str) -> tuple[int, int, DataFrame]:
    """The number of the newest list of live files (0 without one), the last batch that it covers, and the list."""
    try:
        lists = spark.read.schema(f"{LIVE}, generation long").parquet(f"{archive}/_live")
    except AnalysisException:
        return 0, -1, spark.createDataFrame([], LIVE)
    generation = lists.agg(F.max("generation")).first()[0]
    newest = lists.where(F.col("generation") == generation).drop("generation")
    return generation, newest.agg(F.max("upto")).first()[0], newest


def _batch_files(spark: SparkSession, archive: str, after: int) -> DataFrame:
    """Path, length, batch and folder of the files of all batches later than ``after``; contents are not read."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(archive).select("path", "length")
    except AnalysisException:  # no batch had lines yet
        return spark.createDataFrame([], "path string, length long, batch long, folder string")
    batch = F.regexp_extract("path", r"/batch_id=([0-9]+)/", 1).try_cast("long")
    folder = F.regexp_extract("path", r"^(.*/batch_id=[0-9]+)/", 1)
    return files.withColumns({"batch": batch, "folder": folder}).where(F.col("batch") > after)


def _lines(spark: SparkSession, places: DataFrame) -> DataFrame:
    """Lines of the files and whole folders in the one column of ``places``."""
    paths = [place for place, in places.distinct().collect()]
    if not paths:
        return spark.createDataFrame([], "value string")
    return spark.read.options(lineSep="\n", recursiveFileLookup="true").text(paths)


def compact(spark: SparkSession, archive: str, checkpoint: str, target_bytes: int) -> int | None:
    """Merge small files of closed batches; returns the number of the new list of live files, None if no batch is new.

    Of ``total`` bytes in all, at most ``total / target_bytes + 1`` files remain.
    """
    generation, upto, live = live_files(spark, archive)
    closed = last_committed(spark, checkpoint)
    new = _batch_files(spark, archive, upto).where(F.col("batch") <= closed).withColumn("full", F.col("length") >= target_bytes).persist()
    try:
        if new.isEmpty():
            return None
        files = live.drop("upto").union(new.select("path", "length", "full"))
        small = files.where("NOT full")
        count, size = small.agg(F.count("*"), F.sum("length")).first()
        if count > 1:
            merged = f"{archive}/_compacted/{uuid.uuid4().hex}"
            parts = max(1, size // target_bytes)
            # Folders with small files only are read whole, as Spark takes long to look up very many single files.
            mixed = new.where("full").select("folder").distinct()
            whole = new.join(mixed, "folder", "left_anti").select("folder")
            single = new.where("NOT full").join(mixed, "folder", "left_semi").select("path")
            places = whole.union(single).union(live.where("NOT full").select("path"))
            _lines(spark, places).repartition(parts).write.options(**NO_SUCCESS_MARKER).text(merged)
            written = spark.read.format("binaryFile").load(merged).select("path", "length", F.lit(size >= target_bytes))
            files = files.where("full").union(written)
        files = files.withColumn("upto", F.lit(closed).cast("long"))
        files.coalesce(1).write.mode("overwrite").parquet(f"{archive}/_live/generation={generation + 1}")
        return generation + 1
    finally:
        new.unpersist()


def read_current(spark: SparkSession, archive: str) -> DataFrame:
    """Lines of the archive as readers should see them: live files, and batches that no compaction has covered."""
    _, upto, live = live_files(spark, archive)
    return _lines(spark, live.select("path").union(_batch_files(spark, archive, upto).select("folder")))
