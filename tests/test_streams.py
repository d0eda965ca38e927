"""Streams run for real from staged files and must equal batch results.

Messages below are invented for the test: several files become several
micro-batches, with a duplicate delivery and a late message.
"""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from gantry.plans import streams
from gantry.session import work_dir
from gantry.sources.messages import MESSAGE_SCHEMA
from gantry.streaming import aggregates as agg
from gantry.streaming import joins
from gantry.streaming.compaction import compact, live_files, read_current
from gantry.streaming.runner import run_available
from gantry.streaming.sinks import RollingTextSink, read_text_lines
from gantry.streaming.sources import distinct_messages, message_file_stream
from gantry.tables import TOPIC_MESSAGES, read_table

T0 = dt.datetime(2024, 4, 1, 10, 0, 0)


def _msg(topic, part, off, key, value, minutes):
    return (topic, part, off, key, value, T0 + dt.timedelta(minutes=minutes))


BATCHES = [
    [_msg("crossings", 0, 1, "k1", "a,b,c", 1), _msg("checkins", 0, 1, "k1", "x", 5),
     _msg("crossings", 0, 2, None, "n", 7)],
    [_msg("crossings", 0, 3, "k1", "d", 65), _msg("checkins", 0, 1, "k1", "x", 5),
     _msg("checkins", 0, 2, "k2", "y", 70)],
    [_msg("crossings", 0, 4, "k2", "e", 2), _msg("checkins", 0, 3, "k1", None, 66)],
]


def _stage(spark):
    root = work_dir(spark, "test_stream_source")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/b{i}")
    return root


def _all_rows(spark):
    rows = {(r[0], r[1], r[2]): r for b in BATCHES for r in b}
    return spark.createDataFrame(list(rows.values()), MESSAGE_SCHEMA)


def test_interval_counts_equal_batch(spark):
    src = _stage(spark)
    stream = distinct_messages(message_file_stream(spark, f"{src}/*", max_files_per_trigger=1))
    counts = stream.groupBy(agg.interval_start().alias("interval_start")).agg(F.count(F.lit(1)).alias("n"))
    got = {tuple(r) for r in agg.run_update_aggregate(spark, counts, ["interval_start"], "t_counts").collect()}
    want = {tuple(r) for r in _all_rows(spark).groupBy(F.window("msg_time", "1 hour").start.alias("s"))
            .count().collect()}
    assert got == want


def test_full_join_equals_batch_and_keeps_last_interval(spark):
    src = _stage(spark)
    stream = message_file_stream(spark, f"{src}/*", max_files_per_trigger=1)
    got = Counter(tuple(r) for r in joins.stream_join(spark, stream, "crossings", "checkins", "full",
                                                      "t_join").collect())
    rows = _all_rows(spark).withColumn("s", F.window("msg_time", "1 hour").start)
    left = rows.where("topic = 'crossings'").alias("l")
    right = rows.where("topic = 'checkins'").alias("r")
    batch = left.join(right, (F.col("l.msg_key") == F.col("r.msg_key")) & (F.col("l.s") == F.col("r.s")), "full") \
        .select(F.coalesce("l.s", "r.s"), F.coalesce("l.msg_key", "r.msg_key"), "l.partition", "l.offset",
                "r.partition", "r.offset")
    want = Counter(tuple(r) for r in batch.collect())
    assert got == want
    assert sum(got.values()) == 5


def test_rolling_archive_and_compaction_keep_every_line(spark):
    src = _stage(spark)
    root = work_dir(spark, "t_archive")
    lines = distinct_messages(message_file_stream(spark, f"{src}/*", max_files_per_trigger=1)) \
        .where(F.col("msg_value").isNotNull()).select(F.explode(F.split("msg_value", "\n", -1)).alias("value"))
    run_available(lines.writeStream.foreachBatch(RollingTextSink(f"{root}/files", max_bytes=2)),
                  f"{root}/checkpoint")
    before = Counter(r[0] for r in read_text_lines(spark, f"{root}/files").collect())
    compact(spark, f"{root}/files", f"{root}/checkpoint", target_bytes=1 << 20)
    after = Counter(r[0] for r in read_current(spark, f"{root}/files").collect())
    assert before == after == Counter(["a,b,c", "n", "d", "x", "y", "e"])


def test_count_by_value_stream_equals_batch(spark, data_dir):
    got = Counter(tuple(r) for r in streams.stream_count_by_value(spark, data_dir).collect())
    msgs = read_table(spark, data_dir, TOPIC_MESSAGES).where("topic = 'wordlines' AND msg_value IS NOT NULL") \
        .dropDuplicates(["topic", "partition", "offset"])
    want = Counter(tuple(r) for r in msgs.groupBy(F.window("msg_time", "1 hour").start, "msg_value").count()
                   .collect())
    assert got == want


def test_map_per_record_is_a_total_order_rank(spark, data_dir):
    got = streams.state_map_per_record(spark, data_dir)
    assert got.count() == got.select("partition", "offset").distinct().count()
    per_key = got.groupBy("msg_key").agg(F.count(F.lit(1)).alias("c"), F.max("seen").alias("m"))
    assert per_key.where("c != m").count() == 0


def test_compaction_leaves_full_files_alone(spark):
    source, root = work_dir(spark, "compact-source"), work_dir(spark, "compact-archive")
    archive, checkpoint, sent = f"{root}/files", f"{root}/checkpoint", []

    def send(lines, size):
        texts = [f"{len(sent) + k:0{size}d}" for k in range(lines)]
        sent.extend(texts)
        spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1).write.mode("append").text(source)
        stream = spark.readStream.text(source)
        run_available(stream.writeStream.foreachBatch(RollingTextSink(archive, max_bytes=2_000)), checkpoint)

    def live():
        _, _, files = live_files(spark, archive)
        assert sorted(r.value for r in read_current(spark, archive).collect()) == sorted(sent)
        return {row.path: row.full for row in files.collect()}

    assert compact(spark, archive, checkpoint, 5_000) is None
    send(100, 99)  # 10,000 bytes
    assert compact(spark, archive, checkpoint, 5_000) == 1
    first = live()
    assert list(first.values()) == [True, True]
    assert compact(spark, archive, checkpoint, 5_000) is None
    for round_, lines in enumerate([10, 20, 30], start=2):  # 1,000, then 3,000, then 6,000 bytes of small files
        send(lines, 99)
        assert sorted(r.value for r in read_current(spark, archive).collect()) == sorted(sent)
        assert compact(spark, archive, checkpoint, 5_000) == round_
        now = live()
        assert set(first) < set(now) and len(now) == 3
    assert all(now.values())


def test_small_archive_files_share_tasks(spark):
    root = work_dir(spark, "small-files")
    lines = spark.range(5000).select(F.format_string("%09d", "id").alias("value"))
    RollingTextSink(root, max_bytes=100)(lines, 0)
    files = [row.path for row in spark.read.format("binaryFile").load(f"{root}/batch_id=0").select("path").collect()]
    tasks = {path.split("/part-")[1].split("-")[0] for path in files}
    assert 500 <= len(files) <= 500 + len(tasks) and len(tasks) <= 4 * spark.sparkContext.defaultParallelism
    assert sorted(r.value for r in read_text_lines(spark, root).collect()) == [f"{k:09d}" for k in range(5000)]


def test_compaction_of_a_batch_with_small_and_full_files(spark):
    source, root = work_dir(spark, "mixed-source"), work_dir(spark, "mixed-archive")
    spark.createDataFrame([(f"{k:099d}",) for k in range(100)], "value string").coalesce(1).write.text(source)

    def store(batch, batch_id):
        for large in (True, False, False):
            part = batch.where(F.col("value") >= f"{20:099d}") if large else batch.where(F.col("value") < f"{20:099d}")
            part.coalesce(1).write.mode("append").text(f"{root}/files/batch_id={batch_id}")

    run_available(spark.readStream.text(source).writeStream.foreachBatch(store), f"{root}/checkpoint")
    before = sorted(r.value for r in read_text_lines(spark, f"{root}/files").collect())
    assert compact(spark, f"{root}/files", f"{root}/checkpoint", 5_000) == 1 and len(before) == 120
    assert sorted(r.value for r in read_current(spark, f"{root}/files").collect()) == before
    _, _, live = live_files(spark, f"{root}/files")
    assert sorted(row.length for row in live.collect()) == [4_000, 8_000]
