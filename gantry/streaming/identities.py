"""Remembering which messages of a topic have been seen, at one bit a message."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

#: Offsets that share a bitmap.
BLOCK = 1 << 13


class SeenOffsets(StatefulProcessor):
    """Passes on the rows of a block whose offset has not been seen, and marks it."""

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", T.StructType().add("bits", "binary"))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self.seen.get()
        seen = np.unpackbits(np.frombuffer(stored[0], np.uint8)) if stored else np.zeros(BLOCK, np.uint8)
        for part in rows:
            places = part["offset"].to_numpy(np.int64) % BLOCK
            first = np.zeros(len(part), bool)
            first[np.unique(places, return_index=True)[1]] = True
            yield part[first & (seen[places] == 0)]
            seen[places] = 1
        self.seen.update((np.packbits(seen).tobytes(),))


def _as_text(field: T.StructField) -> Column:
    """A value as text, as a data frame in Python would blur nulls, NaN and large numbers."""
    value = F.unix_micros(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name)
    return value.cast("string").alias(field.name)


def _from_text(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.TimestampType):
        return F.timestamp_micros(F.col(field.name).cast("long")).alias(field.name)
    return F.col(field.name).cast(field.dataType).alias(field.name)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """The rows of ``stream`` whose (topic, partition, offset) comes for the first time, however late.

    State grows by a kilobyte per ``BLOCK`` offsets of a partition, not by an entry
    per message.  Columns must be of simple types; the three identifying ones are
    never null.
    """
    identity = ["topic", "partition", "offset"]
    fields = [field for field in stream.schema if field.name not in identity]
    texts = [_as_text(field) for field in fields]
    rows = stream.select(*identity, F.floor(F.col("offset") / BLOCK).alias("block"), *texts)
    passed = rows.groupBy("topic", "partition", "block").transformWithStateInPandas(
        SeenOffsets(), rows.schema, outputMode="Append", timeMode="None")
    return passed.select(*(F.col(f.name) if f.name in identity else _from_text(f) for f in stream.schema))
