"""Windowed and keyed stream aggregates, and filling empty intervals.

Intervals and windows are epoch-aligned and half-open, computed from the
message time with ``window()``, so results do not depend on when a message
arrives or how input is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.session import work_dir
from gantry.streaming.runner import run_available
from gantry.streaming.sinks import UpdateLog

HOUR = "1 hour"


def interval_start(ts: str = "msg_time", width: str = HOUR) -> Column:
    return F.window(F.col(ts), width).start


def sliding_window(ts: str = "msg_time", width: str = "2 hours", slide: str = HOUR) -> Column:
    return F.window(F.col(ts), width, slide)


def run_update_aggregate(spark: SparkSession, aggregated: DataFrame, keys: list[str], name: str,
                         checkpoint: str | None = None) -> DataFrame:
    """Run a streaming aggregate in update mode to completion and return its final rows.

    Changed rows of each micro-batch go to an :class:`UpdateLog`; the result
    keeps the newest version of every key.  State survives restarts in the
    checkpoint.
    """
    root = checkpoint or work_dir(spark, name)
    log = UpdateLog(f"{root}/updates")
    writer = aggregated.writeStream.outputMode("update").foreachBatch(log)
    run_available(writer, f"{root}/checkpoint")
    return log.latest(spark, keys, aggregated.schema)


def fill_interval_gaps(df: DataFrame, start_col: str, step: str, zeros: dict[str, Column],
                       end_offset: str | None = None, end_col: str | None = None) -> DataFrame:
    """One row per interval from the first to the last one present; gaps get ``zeros``.

    Only two bounds reach the expression; the interval sequence is generated
    by Spark and joined back to the counts.
    """
    spark = df.sparkSession
    bounds = df.agg(F.min(start_col).alias("lo"), F.max(start_col).alias("hi"))
    all_starts = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step}"))).alias(start_col))
    filled = all_starts.join(df, start_col, "left")
    cols = [F.col(start_col)]
    if end_col and end_offset:
        cols.append((F.col(start_col) + F.expr(f"INTERVAL {end_offset}")).alias(end_col))
    for c in df.columns:
        if c in (start_col, end_col):
            continue
        cols.append(F.coalesce(F.col(c), zeros[c]).alias(c) if c in zeros else F.col(c))
    del spark
    return filled.select(*cols)
