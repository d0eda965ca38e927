"""Message topics: decoding and de-duplicating broker messages.

A message is identified by (topic, partition, offset).  Brokers may deliver a
message twice; the copies are identical rows, so de-duplicating on the
identity is exact.  De-duplication plans as a partial aggregate before the
shuffle on the three identity columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["topic", "partition", "offset", "msg_key", "msg_value", "msg_time"]
MESSAGE_SCHEMA = (
    "topic string, partition int, offset long, msg_key string, msg_value string, msg_time timestamp"
)


def topic_messages(messages: DataFrame, topic: str | list[str] | None = None,
                   skip_null_values: bool = False, skip_null_keys: bool = False,
                   distinct: bool = True) -> DataFrame:
    """Messages of one or more topics, each delivered message once."""
    df = messages
    if topic is not None:
        topics = [topic] if isinstance(topic, str) else list(topic)
        df = df.where(F.col("topic").isin(topics))
    if skip_null_values:
        df = df.where(F.col("msg_value").isNotNull())
    if skip_null_keys:
        df = df.where(F.col("msg_key").isNotNull())
    if distinct:
        df = df.dropDuplicates(MESSAGE_ID)
    return df


def decode_broker_records(records: DataFrame) -> DataFrame:
    """Broker records (binary key and value, ``timestamp``) to text messages.

    Keys and values are decoded as UTF-8; null stays null.  Accepts the column
    layout of Spark's Kafka source.
    """
    return records.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
    )
