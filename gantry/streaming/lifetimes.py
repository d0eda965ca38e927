"""Keyed state under a caller's function, with deletion, timeout and a starting state."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

State = dict | None


def state_lifetimes(messages: DataFrame, update: Callable[[State, dict], State], state: str, idle: timedelta,
                    initial: DataFrame | None = None) -> DataFrame:
    """Run ``update`` over each key's messages in order and report every state that ended.

    ``update`` gets the key's state (None without one) and a message as a dict,
    and returns the new state, or None to delete it.  A state with no update for
    ``idle`` ends by timeout, as do all that are left after the last message.
    ``state`` is the schema of a state.  ``initial`` has a ``msg_key``, the
    ``msg_time`` of the last update and the ``state`` that a key starts with.

    Returns ``msg_key``, ``lifetime`` (the key's states from 1 on), the fields of
    the last state, and ``ended_by``.  Messages take effect by time, partition and
    offset.  They stream through a task in sorted order, so that a frequent key
    takes time but no memory.
    """
    schema = T.StructType.fromDDL(f"msg_key string, lifetime int, {state}, ended_by string")
    order = ["msg_time", "partition", "offset"]
    rows = messages.select("msg_key", *order, "msg_value", F.lit(None).cast(f"struct<{state}>").alias("state"))
    if initial is not None:
        rows = rows.unionByName(initial.select("msg_key", "msg_time", "state"), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_schema(schema)
        key = now = since = None
        lifetime = 0
        ended: list[dict] = []

        def end(reason: str) -> None:
            ended.append({"msg_key": key, "lifetime": lifetime, **now, "ended_by": reason})

        for batch in batches:
            for message in batch.to_pylist():
                first, at = message.pop("state"), message["msg_time"]
                if now is not None and (message["msg_key"] != key or at - since >= idle):
                    end("timeout")
                    now = None
                if message["msg_key"] != key:
                    key, lifetime = message["msg_key"], 0
                new = first if first is not None else update(now, message)
                if new is not None:
                    lifetime += now is None
                    since = at
                elif now is not None:
                    end("delete")
                now = new
            yield pa.RecordBatch.from_pylist(ended, kind)
            ended.clear()
        if now is not None:
            end("timeout")
            yield pa.RecordBatch.from_pylist(ended, kind)

    ordered = rows.repartition("msg_key").sortWithinPartitions("msg_key", F.col("state").isNull(), *order)
    return ordered.mapInArrow(run, schema)
