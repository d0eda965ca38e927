"""Stream sources: message topics (broker or message files), folders and sockets.

Messages have the columns ``topic, partition, offset, msg_key, msg_value,
msg_time``.  A broker topic is read with Spark's Kafka source; the same
messages stored as Parquet files (for example a topic export) are read with
the file source, which records consumed files in the checkpoint just as the
Kafka source records offsets there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.sources.messages import MESSAGE_ID, MESSAGE_SCHEMA, decode_broker_records
from gantry.streaming.identities import first_deliveries

DEFAULT_LATENESS: str | None = None


def message_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Messages stored as Parquet files under ``path`` (a folder or glob), as a stream.

    Files present at start are read first (the earliest position); files
    arriving later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                         starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Messages of broker topics, keys and values decoded as UTF-8 text.

    Consumed offsets are kept in the query's checkpoint (the source never
    auto-commits).  Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return decode_broker_records(reader.load())


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """UTF-8 lines read from a TCP socket (not replayable: for tests and demos)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def folder_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Lines of files arriving in a folder, with each file's path and modification time.

    Hidden files (names starting with ``_`` or ``.``) are skipped; files
    already present at start are read too.  Read files are recorded in the
    checkpoint, so each file counts once across restarts.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(path)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("line"),
    )


def distinct_messages(stream: DataFrame, lateness: str | None = DEFAULT_LATENESS, compact: bool = False) -> DataFrame:
    """Each (topic, partition, offset) once.

    By default the state is exact: every message identity is remembered (in
    the checkpoint's state store), so no message is ever dropped as late, even
    when topic partitions progress unevenly.  ``compact`` keeps a bit for every
    offset instead (see :func:`first_deliveries`), which suits streams that run
    for good in large batches, as each batch takes some seconds more.  Passing ``lateness`` (for
    example ``"1 day"``) bounds that state with a watermark on ``msg_time``;
    copies of a message share its time and are still caught, but messages
    later than ``lateness`` behind the newest message across all partitions
    are then discarded.
    """
    if lateness is None:
        return first_deliveries(stream) if compact else stream.dropDuplicates(MESSAGE_ID)
    return stream.withWatermark("msg_time", lateness).dropDuplicatesWithinWatermark(MESSAGE_ID)
