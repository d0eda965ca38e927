"""Keyed state over streams: running totals, seeded totals, per-record sequence.

Running totals are streaming aggregates whose state lives in the checkpoint.
A seed table is version 0 of that state and is combined with the streamed
totals by key.  The per-record sequence number is defined by a total order
within each key, so it is computed over the landed messages with a
distributed rank that splits very frequent keys across tasks.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def combine_with_seed(seed: DataFrame, streamed: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: seed value (0 if absent) plus streamed value (0 if absent)."""
    s = seed.select(F.col(key), F.col(value).alias("_seed"))
    t = streamed.select(F.col(key), F.col(value).alias("_stream"))
    joined = s.join(t, key, "full")
    return joined.select(key, (F.coalesce("_seed", F.lit(0)) + F.coalesce("_stream", F.lit(0))).cast("long")
                         .alias(value))


def sequence_within_key(df: DataFrame, key: str, order_cols: list[str], out: str = "seen",
                        partitions: int | None = None) -> DataFrame:
    """1-based position of every row within its key, in ``order_cols`` order.

    Rows are range-partitioned on (key, order) so a key with very many rows
    spans several tasks.  Each task numbers its rows per key while streaming
    through them; the counts per (task, key) are then turned into offsets
    with a small window and added back.  No key is ever gathered in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order_cols]) \
        .sortWithinPartitions(key, *order_cols)
    schema = T.StructType(df.schema.fields + [T.StructField("_pid", T.IntegerType()),
                                               T.StructField("_local", T.LongType())])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        seen: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key]
            before = keys.map(lambda k: seen.get(k, 0)).astype("int64")
            local = pdf.groupby(key, sort=False, dropna=False).cumcount().astype("int64") + 1 + before
            for k, c in keys.value_counts(dropna=False).items():
                seen[k] = seen.get(k, 0) + int(c)
            pdf = pdf.assign(_pid=pid, _local=local.values)
            yield pdf

    local = ordered.mapInPandas(number, schema=schema).persist()
    per_task = local.groupBy("_pid", key).agg(F.max("_local").alias("_cnt"))
    w = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    ranked = local.join(offsets, ["_pid", key], "inner")
    return ranked.withColumn(out, (F.col("_local") + F.col("_off")).cast("long")).drop("_pid", "_local", "_off")
