"""Pairing two message streams per key and interval.

Both sides are landed (see :class:`IntervalStore`) and every interval that a
micro-batch touches is recomputed as a batch join of its two sides.  Messages only ever match within their own interval, so this is exact
whatever the arrival order, handles late messages without a watermark, and
emits unmatched rows of the last intervals too.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.session import work_dir
from gantry.sources.messages import MESSAGE_ID
from gantry.streaming.runner import run_available
from gantry.streaming.sinks import IntervalStore, read_intervals, recompute_intervals

JOIN_SCHEMA = ("interval_start timestamp, msg_key string, left_partition int, left_offset long, "
               "right_partition int, right_offset long")
COGROUP_SCHEMA = "interval_start timestamp, msg_key string, left_vals array<string>, right_vals array<string>"


def tag_sides(stream: DataFrame, left_topic: str, right_topic: str, width: str = "1 hour") -> DataFrame:
    """Messages of the two topics with their side and interval (``ival`` in epoch ms)."""
    start = F.window("msg_time", width).start
    return (stream.where(F.col("topic").isin(left_topic, right_topic))
            .withColumn("side", F.when(F.col("topic") == left_topic, F.lit("L")).otherwise(F.lit("R")))
            .withColumn("interval_start", start)
            .withColumn("ival", F.unix_millis(start)))


def join_interval_rows(rows: DataFrame, how: str) -> DataFrame:
    """Join left and right messages of the same key and interval (null keys never match)."""
    left = rows.where(F.col("side") == "L").select(
        "ival", F.col("interval_start").alias("l_start"), F.col("msg_key").alias("l_key"),
        F.col("partition").alias("left_partition"), F.col("offset").alias("left_offset"))
    right = rows.where(F.col("side") == "R").select(
        F.col("ival").alias("r_ival"), F.col("interval_start").alias("r_start"), F.col("msg_key").alias("r_key"),
        F.col("partition").alias("right_partition"), F.col("offset").alias("right_offset"))
    cond = (left["ival"] == right["r_ival"]) & (left["l_key"] == right["r_key"])
    joined = left.join(right, cond, how)
    return joined.select(
        F.coalesce("l_start", "r_start").alias("interval_start"),
        F.coalesce("l_key", "r_key").alias("msg_key"),
        "left_partition", "left_offset", "right_partition", "right_offset",
    )


def cogroup_interval_rows(rows: DataFrame) -> DataFrame:
    """Values of both sides side by side per (interval, key), each sorted by code point."""
    keyed = rows.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())
    return keyed.groupBy("interval_start", "msg_key").agg(
        F.sort_array(F.collect_list(F.when(F.col("side") == "L", F.col("msg_value")))).alias("left_vals"),
        F.sort_array(F.collect_list(F.when(F.col("side") == "R", F.col("msg_value")))).alias("right_vals"),
    )


def run_interval_job(spark: SparkSession, tagged: DataFrame, compute, schema: str, name: str,
                     root: str | None = None) -> DataFrame:
    """Land tagged messages and recompute touched intervals; return the final result."""
    root = root or work_dir(spark, name)
    store = IntervalStore(f"{root}/store", MESSAGE_ID)
    out = f"{root}/result"
    writer = tagged.writeStream.foreachBatch(recompute_intervals(spark, store, out, compute))
    run_available(writer, f"{root}/checkpoint")
    return read_intervals(spark, out, schema)


def stream_join(spark: SparkSession, stream: DataFrame, left_topic: str, right_topic: str,
                how: str = "inner", name: str = "stream_join") -> DataFrame:
    tagged = tag_sides(stream, left_topic, right_topic)
    return run_interval_job(spark, tagged, lambda rows: join_interval_rows(rows, how), JOIN_SCHEMA, name)


def stream_cogroup(spark: SparkSession, stream: DataFrame, left_topic: str, right_topic: str,
                   name: str = "stream_cogroup") -> DataFrame:
    tagged = tag_sides(stream, left_topic, right_topic)
    return run_interval_job(spark, tagged, cogroup_interval_rows, COGROUP_SCHEMA, name)


def transform_intervals(spark: SparkSession, stream: DataFrame, left_topic: str, right_topic: str,
                        function: Callable[[pd.Timestamp, pd.DataFrame, pd.DataFrame], pd.DataFrame], columns: list[str],
                        schema: str, name: str) -> DataFrame:
    """Apply a caller's function to each interval of two topics.

    It gets the interval's start and the rows of either topic, of which one may be
    empty, and returns rows of ``schema``; ``interval_start`` is put before them.
    Rows have the ``columns`` asked for, and those that agree in all come once, so
    that an interval with very many messages arrives as its distinct values.
    """
    result = f"interval_start timestamp, {schema}"

    def call(interval: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = function(interval[0], left[columns], right[columns])
        found.insert(0, "interval_start", interval[0])
        return found

    def compute(rows: DataFrame) -> DataFrame:
        rows = rows.select("interval_start", "side", *columns).distinct()
        left, right = (rows.where(F.col("side") == side).groupBy("interval_start") for side in "LR")
        return left.cogroup(right).applyInPandas(call, result)

    return run_interval_job(spark, tag_sides(stream, left_topic, right_topic), compute, result, name)
