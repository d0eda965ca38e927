"""Stream jobs over the message topic and the landing folder.

Every job reads the topic as a message stream, runs it to completion
(``availableNow``) with its checkpoint under the session's shared folder and
returns its final result read back as a batch DataFrame.  On a live topic the
same plans run with a processing-time trigger (see :mod:`gantry.streaming.runner`).
"""

from __future__ import annotations

from datetime import datetime
from typing import Callable, Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.decode import checkin_fields, crossing_fields
from gantry.functions.text import tokens
from gantry.operators.custom import apply_partitions as map_partitions
from gantry.session import work_dir
from gantry.sources.messages import MESSAGE_COLUMNS, MESSAGE_ID, decode_broker_records
from gantry.streaming import aggregates as agg
from gantry.streaming import joins
from gantry.streaming.runner import run_available
from gantry.streaming.sinks import IntervalStore, RollingTextSink, _read_or_empty, preview_text, read_text_lines
from gantry.streaming.sources import distinct_messages, folder_line_stream, message_file_stream
from gantry.streaming.state import combine_with_seed, sequence_within_key
from gantry.tables import CROSSING_RECORDS, RESIDENTS, TOPIC_MESSAGES, read_table

CROSSINGS = "crossings"
CHECKINS = "checkins"
WORDLINES = "wordlines"

STREAM_INTERVAL_COMPARE_SQL = """
WITH keys AS (
    SELECT date_trunc('hour', msg_time) AS interval_start, msg_key,
           bool_or(topic = 'crossings') AS crossing, bool_or(topic = 'checkins') AS checkin
    FROM topic_messages WHERE topic IN ('crossings', 'checkins') AND msg_key IS NOT NULL GROUP BY ALL
)
SELECT interval_start, count(*) FILTER (crossing) AS crossing_keys, count(*) FILTER (checkin) AS checkin_keys,
       count(*) FILTER (crossing AND checkin) AS shared_keys
FROM keys GROUP BY interval_start
"""


def topic_source_path(folder: str) -> str:
    """The topic's message files, as a path the file stream source accepts."""
    return f"{folder.rstrip('/')}/{TOPIC_MESSAGES}.parque[t]"


def messages(spark: SparkSession, folder: str, topic: str | list[str] | None = None,
             skip_null_values: bool = False, skip_null_keys: bool = False,
             distinct: bool = True, keep: list[str | Column] | None = None) -> DataFrame:
    """The topic as a stream of distinct messages, optionally of some topics only.

    With ``keep``, only these columns and the message identity are shuffled to
    find repeated deliveries.
    """
    s = message_file_stream(spark, topic_source_path(folder))
    if topic is not None:
        s = s.where(F.col("topic").isin([topic] if isinstance(topic, str) else topic))
    if skip_null_values:
        s = s.where(F.col("msg_value").isNotNull())
    if skip_null_keys:
        s = s.where(F.col("msg_key").isNotNull())
    if keep is not None:
        s = s.select(*MESSAGE_ID, *keep)
    return distinct_messages(s) if distinct else s


def _append_and_read(spark: SparkSession, stream: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Append a stream to a Parquet folder (exactly once) and read the folder back."""
    root = root or work_dir(spark, name)
    writer = stream.writeStream.format("parquet").option("path", f"{root}/data").outputMode("append")
    run_available(writer, f"{root}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{root}/data")


# --- decoding, union, enrichment, parsing ---------------------------------

def message_decode_stream(spark: SparkSession, folder: str, starting_time: str | None = None) -> DataFrame:
    """The topic's raw bytes decoded to text messages, each delivered message once.

    Reading starts with the earliest message, or with those from ``starting_time`` on.
    """
    stored = message_file_stream(spark, topic_source_path(folder))
    raw = stored.select("topic", "partition", "offset", F.col("msg_key").cast("binary").alias("key"),
                        F.col("msg_value").cast("binary").alias("value"), F.col("msg_time").alias("timestamp"))
    if starting_time is not None:
        raw = raw.where(F.col("timestamp") >= F.lit(starting_time).cast("timestamp"))
    return _append_and_read(spark, distinct_messages(decode_broker_records(raw), compact=True), "message_decode")


def stream_append_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every micro-batch of the topic appended to one Parquet folder, no success marker."""
    sent = distinct_messages(messages(spark, folder, distinct=False), compact=True)
    return _append_and_read(spark, sent.select(*MESSAGE_COLUMNS), "append_folder")


def stream_union(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing and check-in streams merged by column name."""
    crossings = messages(spark, folder, CROSSINGS, distinct=False)
    checkins = messages(spark, folder, CHECKINS, distinct=False)
    merged = distinct_messages(crossings.unionByName(checkins))
    return _append_and_read(spark, merged.select("topic", "partition", "offset", "msg_key", "msg_time"), "union")


def stream_enrich_with_table(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing messages joined with the resident registry by document number."""
    residents = read_table(spark, folder, RESIDENTS).select("id_number", "person_id", "full_name") \
        .where(F.col("id_number").isNotNull())
    s = messages(spark, folder, CROSSINGS, skip_null_keys=True)
    enriched = s.join(residents, s["msg_key"] == residents["id_number"], "inner") \
        .select("partition", "offset", "msg_key", "person_id", "full_name")
    return _append_and_read(spark, enriched, "enrich")


def stream_parse_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing messages split into fields, keeping records of foreign countries."""
    names = ["system_id", "load_text", "unique_ref", "person_name", "doc_number", "person_category", "country_code"]
    s = messages(spark, folder, CROSSINGS, skip_null_values=True)
    parsed = s.select("partition", "offset", *crossing_fields("msg_value", names))
    kept = parsed.where(F.col("country_code").isNotNull() & (F.col("country_code") != "CHN"))
    return _append_and_read(spark, kept, "parse_filter")


def window_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every crossing message assigned to each sliding two-hour window holding it."""
    s = messages(spark, folder, CROSSINGS, keep=["msg_time"])
    rows = s.select(agg.sliding_window().alias("w"), "partition", "offset").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "partition", "offset")
    return _append_and_read(spark, rows, "window_rows")


# --- per-interval aggregates -------------------------------------------------

def _checkins_decoded(spark: SparkSession, folder: str) -> DataFrame:
    s = messages(spark, folder, CHECKINS, distinct=False)
    decoded, _rejected = checkin_fields(s, "msg_value", keep=[*MESSAGE_ID, "msg_time"])
    return distinct_messages(decoded.select(*MESSAGE_ID, "msg_time", "hotel_code", "fee"))


def stream_count_per_interval(spark: SparkSession, folder: str, source: DataFrame | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Messages per hourly interval (0 for empty intervals) and their value characters."""
    s = source if source is not None else messages(spark, folder, distinct=False)
    # Only lengths, not texts, are shuffled to find repeated deliveries.
    sized = s.select(*MESSAGE_ID, "msg_time", F.length("msg_value").alias("chars"))
    counts = distinct_messages(sized).groupBy(agg.interval_start().alias("interval_start")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("chars"), F.lit(0)).cast("long").alias("value_chars"))
    final = agg.run_update_aggregate(spark, counts, ["interval_start"], "count_per_interval", checkpoint)
    return agg.fill_interval_gaps(final, "interval_start", "1 hour",
                                  {"n": F.lit(0).cast("long"), "value_chars": F.lit(0).cast("long")})


def stream_count_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct text message value counted per hourly interval."""
    s = messages(spark, folder, WORDLINES, skip_null_values=True)
    counts = s.groupBy(agg.interval_start().alias("interval_start"), F.col("msg_value").alias("value")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return agg.run_update_aggregate(spark, counts, ["interval_start", "value"], "count_by_value")


def stream_group_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """All crossing values per document key and hourly interval, sorted."""
    s = messages(spark, folder, CROSSINGS, skip_null_values=True)
    grouped = s.groupBy(agg.interval_start().alias("interval_start"), "msg_key") \
        .agg(F.sort_array(F.collect_list("msg_value")).alias("vals"))
    return agg.run_update_aggregate(spark, grouped, ["interval_start", "msg_key"], "group_by_key")


def stream_reduce_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Check-in fee sum and count per hotel and hourly interval."""
    d = _checkins_decoded(spark, folder).where(F.col("hotel_code").isNotNull())
    sums = d.groupBy(agg.interval_start().alias("interval_start"), "hotel_code").agg(
        F.sum("fee").cast("decimal(20,2)").alias("fee_sum"), F.count(F.lit(1)).alias("n"))
    return agg.run_update_aggregate(spark, sums, ["interval_start", "hotel_code"], "reduce_by_key")


def stream_combine_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Check-in fee count, mean and maximum per hotel and hourly interval."""
    d = _checkins_decoded(spark, folder).where(F.col("hotel_code").isNotNull())
    combined = d.groupBy(agg.interval_start().alias("interval_start"), "hotel_code").agg(
        F.count("fee").alias("fees"), F.avg(F.col("fee").cast("double")).alias("fee_mean"),
        F.max("fee").alias("fee_max"))
    final = agg.run_update_aggregate(spark, combined, ["interval_start", "hotel_code"], "combine_by_key")
    return final.where(F.col("fees") > 0)


def stream_reduce_per_interval(spark: SparkSession, folder: str) -> DataFrame:
    """The largest check-in fee of each hourly interval that has one."""
    d = _checkins_decoded(spark, folder).where(F.col("fee").isNotNull())
    top = d.groupBy(agg.interval_start().alias("interval_start")).agg(F.max("fee").alias("fee_max"))
    return agg.run_update_aggregate(spark, top, ["interval_start"], "reduce_per_interval")


# --- sliding windows ---------------------------------------------------------

def _window_cols():
    w = agg.sliding_window()
    return [w.start.alias("window_start"), w.end.alias("window_end")]


def window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of check-in fees in each sliding two-hour window."""
    d = _checkins_decoded(spark, folder).where(F.col("fee").isNotNull())
    sums = d.groupBy(*_window_cols()).agg(F.sum("fee").cast("decimal(20,2)").alias("fee_sum"))
    return agg.run_update_aggregate(spark, sums, ["window_start", "window_end"], "window_reduce")


def window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per sliding two-hour window, 0 for empty windows."""
    counts = messages(spark, folder, keep=["msg_time"]).groupBy(*_window_cols()).agg(F.count(F.lit(1)).alias("n"))
    final = agg.run_update_aggregate(spark, counts, ["window_start", "window_end"], "window_count")
    return agg.fill_interval_gaps(final.drop("window_end"), "window_start", "1 hour",
                                  {"n": F.lit(0).cast("long")}, end_offset="2 hours", end_col="window_end") \
        .select("window_start", "window_end", "n")


def window_count_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing messages per country code in each sliding two-hour window."""
    code = F.get(F.split("msg_value", ",", -1), 6).alias("country_code")
    s = messages(spark, folder, CROSSINGS, skip_null_values=True, keep=["msg_time", code])
    counts = s.where("country_code is not null").groupBy(*_window_cols(), "country_code").agg(F.count(F.lit(1)).alias("n"))
    return agg.run_update_aggregate(spark, counts, ["window_start", "window_end", "country_code"],
                                    "window_count_by_value")


def window_group_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Record identifiers of crossing messages per key in each sliding two-hour window."""
    ref = F.get(F.split("msg_value", ",", -1), 2).alias("unique_ref")
    refs = messages(spark, folder, CROSSINGS, skip_null_values=True, keep=["msg_key", "msg_time", ref])
    grouped = refs.groupBy(*_window_cols(), "msg_key").agg(F.sort_array(F.collect_list("unique_ref")).alias("refs"))
    return agg.run_update_aggregate(spark, grouped, ["window_start", "window_end", "msg_key"], "window_group_by_key")


def _hotel_window_counts(spark: SparkSession, folder: str, min_count: int | None, name: str) -> DataFrame:
    d = _checkins_decoded(spark, folder).where(F.col("hotel_code").isNotNull())
    counts = d.groupBy(*_window_cols(), "hotel_code").agg(F.count(F.lit(1)).alias("n"))
    if min_count is not None:
        counts = counts.where(F.col("n") >= min_count)
    return agg.run_update_aggregate(spark, counts, ["window_start", "window_end", "hotel_code"], name)


def window_reduce_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins per hotel in each sliding two-hour window."""
    return _hotel_window_counts(spark, folder, None, "window_reduce_by_key")


def window_reduce_filtered(spark: SparkSession, folder: str, min_count: int = 3) -> DataFrame:
    """Busy (hotel, window) pairs: at least ``min_count`` check-ins."""
    return _hotel_window_counts(spark, folder, min_count, "window_reduce_filtered")


# --- word counts ---------------------------------------------------------------

def message_word_count_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Word counts of text messages per two-second interval, stored as ``word:n`` lines.

    The lines are written when all available messages are counted, so each count
    is stored once.  A later run that continues in ``root`` replaces them.
    """
    s = messages(spark, folder, WORDLINES, skip_null_values=True)
    words = s.select(F.window("msg_time", "2 seconds").start.alias("interval_start"),
                     F.explode(tokens("msg_value")).alias("word"))
    counts = words.groupBy("interval_start", "word").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("stored", F.concat("word", F.lit(":"), F.col("n").cast("string")))
    root = root or work_dir(spark, "message_word_count")
    final = agg.run_update_aggregate(spark, counts, ["interval_start", "word"], "message_word_count", root)
    RollingTextSink(f"{root}/stored", value_col="stored")(final, 0)
    return final


def folder_word_counts(spark: SparkSession, path: str, name: str = "folder_word_count") -> DataFrame:
    """Word counts per ten-second arrival interval of files landing under ``path``."""
    lines = folder_line_stream(spark, path)
    words = lines.select(F.window("modified_at", "10 seconds").start.alias("interval_start"),
                         F.explode(tokens("line")).alias("word"))
    counts = words.groupBy("interval_start", "word").agg(F.count(F.lit(1)).alias("n"))
    return agg.run_update_aggregate(spark, counts, ["interval_start", "word"], name)


def batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per micro-batch (not cumulative) of the text topic, as a socket job counts."""
    s = messages(spark, folder, WORDLINES, skip_null_values=True)
    root = work_dir(spark, "batch_word_count")

    def sink(batch: DataFrame, batch_id: int) -> None:
        counted = batch.select(F.explode(tokens("msg_value")).alias("word")).groupBy("word") \
            .agg(F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        counted.write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    run_available(s.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    out = _read_or_empty(spark, f"{root}/counts", "parquet", None)
    if out is None:
        return spark.createDataFrame([], "batch_id long, word string, n long")
    return out.select("batch_id", "word", "n")


# --- archive, folders and slices ----------------------------------------------

def archive_messages(spark: SparkSession, folder: str, max_bytes: int = 510 * 1024 * 1024,
                     compression: str | None = None, root: str | None = None) -> str:
    """Land raw crossing values in size-bounded rolling text files; returns the archive root."""
    root = root or work_dir(spark, "archive")
    s = messages(spark, folder, CROSSINGS, skip_null_values=True)
    lines = s.select(F.explode(F.split("msg_value", "\n", -1)).alias("value"))
    run_available(lines.writeStream.foreachBatch(RollingTextSink(f"{root}/files", max_bytes, compression)),
                  f"{root}/checkpoint")
    return root


def message_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all archive files written by the rolling archive job."""
    root = archive_messages(spark, folder)
    return read_text_lines(spark, f"{root}/files")


def compact_archive_files(spark: SparkSession, folder: str, small_cap: int = 2048,
                          target_bytes: int = 64 * 1024) -> DataFrame:
    """Archive written with a small file cap, then compacted; lines of the current generation."""
    from gantry.streaming.compaction import compact, read_current
    root = archive_messages(spark, folder, max_bytes=small_cap)
    compact(spark, f"{root}/files", f"{root}/checkpoint", target_bytes)
    return read_current(spark, f"{root}/files")


def _write_interval_folders(rows: DataFrame, root: str, prefix: str, suffix: str) -> None:
    """Rewrite the line file of every interval in ``rows`` in one distributed job.

    Lines stream into ``<prefix>-<ival>.<suffix>/part-00000`` in the order of
    intervals.  A file gets its name only when it is complete, so a task that runs
    twice leaves whole files.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root)
        hidden = f".part-{TaskContext.get().taskAttemptId()}"
        at, out, done = None, None, []

        def finish() -> None:
            if out is not None:
                out.close()
                fs.move(f"{at}/{hidden}", f"{at}/part-00000")
                done.append(at)

        for pdf in batches:
            for ival, group in pdf.groupby("ival"):
                place = f"{base}/{prefix}-{ival}.{suffix}"
                if place != at:
                    finish()
                    fs.create_dir(place, recursive=True)
                    at, out = place, fs.open_output_stream(f"{place}/{hidden}")
                out.write("".join(v + "\n" for v in group["msg_value"]).encode("utf-8"))
        finish()
        yield pd.DataFrame({"written": [len(done)]})

    by_interval = rows.select("ival", "msg_value").repartition("ival").sortWithinPartitions("ival")
    by_interval.mapInPandas(write, "written long").agg(F.sum("written")).collect()


def stream_batch_folders(spark: SparkSession, folder: str, prefix: str = "crossings",
                         suffix: str = "txt") -> DataFrame:
    """Each hourly interval of crossing values saved to ``<prefix>-<start ms>.<suffix>``."""
    root = work_dir(spark, "batch_folders")
    store = IntervalStore(f"{root}/store", MESSAGE_ID)
    s = messages(spark, folder, CROSSINGS, skip_null_values=True) \
        .withColumn("ival", F.unix_millis(agg.interval_start()))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ivals = store.land(batch, batch_id)
        finally:
            batch.unpersist()
        if ivals:
            _write_interval_folders(store.read(spark, ivals), f"{root}/out", prefix, suffix)

    run_available(s.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    lines = _read_or_empty(spark, f"{root}/out", "text", None, lineSep="\n", recursiveFileLookup="true")
    if lines is None:
        return spark.createDataFrame([], "folder string, value string")
    return lines.select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("folder"), "value")


def land_by_interval(spark: SparkSession, folder: str, root: str | None = None) -> str:
    """Store all topics in one folder per hourly interval of message time; returns the store path.

    A batch brings at most one file per interval and million offsets, so a busy
    hour is written by several tasks and a quiet one isn't split.
    """
    root = root or work_dir(spark, "interval_store")
    s = messages(spark, folder, distinct=False).withColumn("ival", F.unix_millis(agg.interval_start()))

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch", F.lit(batch_id)).repartition("ival", F.floor(F.col("offset") / 1_000_000))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ival", "batch").parquet(f"{root}/store"))

    run_available(s.writeStream.foreachBatch(land), f"{root}/checkpoint")
    return f"{root}/store"


def slice_intervals(spark: SparkSession, store_path: str, start: str, end: str,
                    width_ms: int = 3_600_000) -> DataFrame:
    """Stored messages of the intervals from ``start`` to ``end``, both floored and included.

    Reads only the folders of those intervals (partition pruning).
    """
    lo = int(datetime.fromisoformat(start + "+00:00").timestamp() * 1000) // width_ms * width_ms
    hi = int(datetime.fromisoformat(end + "+00:00").timestamp() * 1000) // width_ms * width_ms
    df = spark.read.parquet(store_path).where(F.col("ival").between(lo, hi))
    return df.dropDuplicates(MESSAGE_ID).select("topic", "partition", "offset", "msg_time")


def stream_slice(spark: SparkSession, folder: str, start: str = "2024-04-01 05:17:00",
                 end: str = "2024-04-01 09:42:00") -> DataFrame:
    """Messages of the hourly intervals between two times, read back from the interval store."""
    return slice_intervals(spark, land_by_interval(spark, folder), start, end)


# --- joins and cogroup -------------------------------------------------------

def _join(spark, folder, how):
    return joins.stream_join(spark, messages(spark, folder, [CROSSINGS, CHECKINS], distinct=False),
                             CROSSINGS, CHECKINS, how, f"stream_join_{how}")


def stream_join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing and check-in messages paired by key within the same hour."""
    return _join(spark, folder, "inner")


def stream_join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Inner pairs plus unmatched crossings."""
    return _join(spark, folder, "left")


def stream_join_right(spark: SparkSession, folder: str) -> DataFrame:
    """Inner pairs plus unmatched check-ins."""
    return _join(spark, folder, "right")


def stream_join_full(spark: SparkSession, folder: str) -> DataFrame:
    """Inner pairs plus unmatched messages of both sides."""
    return _join(spark, folder, "full")


def stream_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing and check-in values side by side per key and hour."""
    return joins.stream_cogroup(spark, messages(spark, folder, [CROSSINGS, CHECKINS], distinct=False),
                                CROSSINGS, CHECKINS)


def compare_keys(start: pd.Timestamp, crossings: pd.DataFrame, checkins: pd.DataFrame) -> pd.DataFrame:
    """How many document keys each side has in an interval and how many both share."""
    one, other = set(crossings["msg_key"]), set(checkins["msg_key"])
    return pd.DataFrame({"crossing_keys": [len(one)], "checkin_keys": [len(other)], "shared_keys": [len(one & other)]})


def stream_interval_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Document keys of crossings and check-ins compared hour by hour."""
    both = messages(spark, folder, [CROSSINGS, CHECKINS], skip_null_keys=True, distinct=False)
    schema = "crossing_keys long, checkin_keys long, shared_keys long"
    return joins.transform_intervals(spark, both, CROSSINGS, CHECKINS, compare_keys, ["msg_key"], schema, "interval_compare")


# --- state ---------------------------------------------------------------------

def state_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running message count and latest time per crossing key."""
    s = messages(spark, folder, CROSSINGS, skip_null_keys=True, keep=["msg_key", "msg_time"])
    totals = s.groupBy("msg_key").agg(F.count(F.lit(1)).alias("n"), F.max("msg_time").alias("last_time"))
    return agg.run_update_aggregate(spark, totals, ["msg_key"], "running_totals")


def state_seeded_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-document counts continued from the crossing table, plus the crossing stream."""
    seed = read_table(spark, folder, CROSSING_RECORDS).where(F.col("doc_number").isNotNull()) \
        .groupBy(F.col("doc_number").alias("msg_key")).agg(F.count(F.lit(1)).alias("n"))
    s = messages(spark, folder, CROSSINGS, skip_null_keys=True, keep=["msg_key"])
    streamed = agg.run_update_aggregate(
        spark, s.groupBy("msg_key").agg(F.count(F.lit(1)).alias("n")), ["msg_key"], "seeded_totals")
    return combine_with_seed(seed, streamed, "msg_key", "n")


def state_map_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """For every crossing message, its 1-based position among its key's messages."""
    s = messages(spark, folder, CROSSINGS, skip_null_keys=True, keep=["msg_key", "msg_time"]).drop("topic")
    landed = _append_and_read(spark, s, "map_per_record")
    ranked = sequence_within_key(landed, "msg_key", ["msg_time", "partition", "offset"])
    return ranked.select("partition", "offset", "msg_key", "seen")


# --- per-batch user functions ---------------------------------------------------

def run_foreach_batch(spark: SparkSession, stream: DataFrame, fn: Callable[[DataFrame, int, int], None],
                      name: str) -> str:
    """Hand every micro-batch, its id and its time (epoch ms) to ``fn``; returns the job root."""
    root = work_dir(spark, name)

    def call(batch: DataFrame, batch_id: int) -> None:
        fn(batch, batch_id, int(datetime.now().timestamp() * 1000))

    run_available(stream.writeStream.foreachBatch(call), f"{root}/checkpoint")
    return root


def stream_foreach_batch(spark: SparkSession, folder: str) -> DataFrame:
    """A user function per micro-batch: here, message counts per topic stored per batch."""
    out = work_dir(spark, "foreach_batch_out")

    def per_batch(batch: DataFrame, batch_id: int, batch_time: int) -> None:
        batch.groupBy("topic").agg(F.count(F.lit(1)).alias("n")) \
            .withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .withColumn("batch_time", F.lit(batch_time).cast("long")) \
            .write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_foreach_batch(spark, messages(spark, folder), per_batch, "foreach_batch")
    res = _read_or_empty(spark, out, "parquet", None)
    if res is None:
        return spark.createDataFrame([], "batch_id long, batch_time long, topic string, n long")
    return res.select("batch_id", "batch_time", "topic", "n")


def stream_preview(spark: SparkSession, folder: str, num: int = 10) -> DataFrame:
    """The console preview of each non-empty micro-batch, one row per printed line."""
    out = work_dir(spark, "preview_out")

    def per_batch(batch: DataFrame, batch_id: int, batch_time: int) -> None:
        lines = preview_text(batch.select(*MESSAGE_COLUMNS), batch_id, num)
        for line in lines:
            print(line)
        if lines:
            spark.createDataFrame([(batch_id, i, t) for i, t in enumerate(lines)],
                                  "batch_id long, line_no int, text string") \
                .write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_foreach_batch(spark, messages(spark, folder, distinct=False), per_batch, "preview")
    res = _read_or_empty(spark, out, "parquet", None)
    if res is None:
        return spark.createDataFrame([], "batch_id long, line_no int, text string")
    return res.select("batch_id", "line_no", "text")


def stream_partition_gather(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Each micro-batch repartitioned; every partition's message ids gathered into one array."""
    out = work_dir(spark, "partition_gather_out")

    def per_batch(batch: DataFrame, batch_id: int, batch_time: int) -> None:
        gathered = batch.repartition(partitions).select(
            F.spark_partition_id().alias("partition_id"),
            F.struct("topic", "partition", "offset").alias("id")) \
            .groupBy("partition_id").agg(F.collect_list("id").alias("rows")) \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        gathered.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_foreach_batch(spark, messages(spark, folder), per_batch, "partition_gather")
    res = _read_or_empty(spark, out, "parquet", None)
    if res is None:
        return spark.createDataFrame(
            [], "batch_id long, partition_id int, rows array<struct<topic:string,partition:int,offset:long>>")
    return res.select("batch_id", "partition_id", "rows")


def _value_stats(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """User function: message identity with the value's length in characters."""
    for pdf in rows:
        chars = pdf["msg_value"].map(lambda v: None if v is None else len(v))
        yield pd.DataFrame({"topic": pdf["topic"], "partition": pdf["partition"], "offset": pdf["offset"],
                            "value_chars": chars.astype("Int64")})


def apply_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """A user function run over whole partitions of the topic table."""
    msgs = read_table(spark, folder, TOPIC_MESSAGES).dropDuplicates(MESSAGE_ID)
    return map_partitions(msgs, _value_stats, "topic string, partition int, offset long, value_chars long")
