"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch again after a failure, so every sink here
writes a batch to a location named by its batch id (or by the intervals it
touches) in overwrite mode: a replay replaces what the first attempt wrote.
"""

from __future__ import annotations

import math
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gantry.sinks.files import NO_SUCCESS_MARKER

DEFAULT_FILE_BYTES = 510 * 1024 * 1024
#: Bytes that one task writes into small files.
TASK_BYTES = 64 * 1024 * 1024


def _read_or_empty(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None,
                   **options) -> DataFrame | None:
    try:
        reader = spark.read.format(fmt).options(**options)
        return reader.load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema) if schema is not None else None
        raise


class UpdateLog:
    """Sink for update-mode aggregates: each batch's changed rows in ``batch_id=<n>``.

    :meth:`latest` folds the log into the current value of every key.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def latest(self, spark: SparkSession, keys: list[str], schema: T.StructType) -> DataFrame:
        log = _read_or_empty(spark, self.path, "parquet", None)
        if log is None:
            return spark.createDataFrame([], schema)
        values = [c for c in schema.fieldNames() if c not in keys]
        newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*schema.fieldNames())


class RollingTextSink:
    """Append each non-empty batch's lines to text files of about ``max_bytes`` each.

    Files end in ``.txt`` (``.txt.gz`` when compressed), no success marker is
    written, and a batch goes to ``batch_id=<n>`` so a replay replaces it.  The
    byte cap is soft: a batch is split into about ``bytes / max_bytes`` files of
    equally many lines.  A task writes several files if they are small, as
    starting one for each takes longer than writing it.
    """

    def __init__(self, path: str, max_bytes: int = DEFAULT_FILE_BYTES, compression: str | None = None,
                 value_col: str = "value"):
        self.path = path.rstrip("/")
        self.max_bytes = max_bytes
        self.compression = compression
        self.value_col = value_col

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.col(self.value_col).alias("value")).persist()
        try:
            size = lines.agg(F.count(F.lit(1)).alias("n"),
                             F.sum(F.octet_length("value") + 1).alias("bytes")).first()
            if not size["n"]:
                return
            files = max(1, math.ceil((size["bytes"] or 0) / self.max_bytes))
            tasks = min(files, max(4 * batch.sparkSession.sparkContext.defaultParallelism, math.ceil((size["bytes"] or 0) / TASK_BYTES)))
            writer = lines.repartition(tasks).write.mode("overwrite").options(**NO_SUCCESS_MARKER)
            if files > tasks:
                writer = writer.option("maxRecordsPerFile", math.ceil(size["n"] / files))
            if self.compression:
                writer = writer.option("compression", self.compression)
            writer.text(f"{self.path}/batch_id={batch_id}")
        finally:
            lines.unpersist()


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file below ``path`` (LF-separated), as ``value``."""
    df = _read_or_empty(spark, path, "text", T.StructType([T.StructField("value", T.StringType())]),
                        lineSep="\n", recursiveFileLookup="true")
    return df.select("value")


DAY_MS = 86_400_000


class IntervalStore:
    """Messages landed per day, for jobs that recompute whole intervals.

    Each batch writes its rows under ``day=<epoch day>/batch=<n>`` (replays
    overwrite the same partitions), ordered by their interval start ``ival``
    (epoch ms).  Reading some intervals opens the folders of their days only and
    skips the parts of files that hold other intervals; copies of a message
    delivered in different batches are removed on read.
    """

    def __init__(self, path: str, id_cols: list[str]):
        self.path = path.rstrip("/")
        self.id_cols = id_cols

    def land(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Store a batch and return the intervals that it touches."""
        rows = batch.withColumn("day", F.floor(F.col("ival") / DAY_MS).cast("long")) \
            .withColumn("batch", F.lit(batch_id))
        (rows.sortWithinPartitions("day", "batch", "ival").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(self.path))
        return sorted(r[0] for r in rows.select("ival").distinct().collect())

    def read(self, spark: SparkSession, ivals: list[int]) -> DataFrame:
        days = sorted({ival // DAY_MS for ival in ivals})
        df = spark.read.parquet(self.path).where(F.col("day").isin(days) & F.col("ival").isin(ivals))
        return df.drop("day", "batch").dropDuplicates(self.id_cols)


def recompute_intervals(spark: SparkSession, store: IntervalStore, out_path: str,
                        compute: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that lands a batch and computes the result of the
    intervals it touched anew, from all of their rows.

    Results of a batch lie beside those of earlier ones, and the list of its
    intervals, written last, makes them count; see :func:`read_intervals`.
    ``compute`` must return an ``interval_start``.  It runs in ``spark``, where
    adaptive execution can split frequent keys; the session of a micro-batch has
    that switched off.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ivals = store.land(batch, batch_id)
        finally:
            batch.unpersist()
        if not ivals:
            return
        compute(store.read(spark, ivals)).write.mode("overwrite").parquet(f"{out_path}/rows/batch_id={batch_id}")
        touched = spark.createDataFrame([(ival,) for ival in ivals], "ival long").coalesce(1)
        touched.write.mode("overwrite").parquet(f"{out_path}/intervals/batch_id={batch_id}")

    return run


def read_intervals(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """The newest result of every interval that :func:`recompute_intervals` wrote."""
    touched = _read_or_empty(spark, f"{out_path}/intervals", "parquet", None)
    if touched is None:
        return spark.createDataFrame([], schema)
    newest = touched.groupBy("ival").agg(F.max("batch_id").alias("newest"))
    rows = spark.read.schema(f"{schema}, batch_id int").parquet(f"{out_path}/rows")
    current = (F.unix_millis("interval_start") == F.col("ival")) & (F.col("batch_id") == F.col("newest"))
    return rows.join(newest, current).drop("ival", "newest", "batch_id")


def preview_text(batch: DataFrame, batch_id: int, num: int = 10) -> list[str]:
    """The lines a console preview prints for a batch: nothing when it is empty,
    otherwise a header, up to ``num`` rows and ``...`` when more rows exist."""
    rows = batch.limit(num + 1).collect()
    if not rows:
        return []
    out = ["-------------------------------------------", f"Batch: {batch_id}",
           "-------------------------------------------"]
    out += [str(tuple(r)) for r in rows[:num]]
    if len(rows) > num:
        out.append("...")
    return out
