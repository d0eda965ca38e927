"""Stream jobs against SQL over the stored topic."""

import datetime as dt
import os

import pytest

from gantry.plans import lifetimes, quality, streams
from gantry.session import work_dir
from gantry.sources.messages import MESSAGE_SCHEMA
from gantry.streaming import joins
from gantry.streaming.runner import run_available
from gantry.streaming.sinks import read_text_lines
from gantry.streaming.sources import distinct_messages, message_file_stream
from tests.helpers import duck_rows, same_multiset, spark_rows

ONCE = 'm AS (SELECT DISTINCT * FROM topic_messages), h AS (SELECT *, date_trunc(\'hour\', msg_time) AS hour FROM m)'
SIDES = ONCE + ", l AS (SELECT * FROM h WHERE topic = 'crossings'), r AS (SELECT * FROM h WHERE topic = 'checkins')"
PAIRS = (
    'SELECT coalesce(l.hour, r.hour), coalesce(l.msg_key, r.msg_key), l.partition, l."offset", r.partition, r."offset" '
    "FROM l {} JOIN r ON l.hour = r.hour AND l.msg_key = r.msg_key"
)
CHECKINS = """WITH s AS (SELECT DISTINCT partition, "offset", msg_time, CASE WHEN json_valid(msg_value) THEN CAST(msg_value AS JSON) END AS j
    FROM topic_messages WHERE topic = 'checkins'), c AS (
    SELECT date_trunc('hour', msg_time) AS hour, j->>'$.hotel' AS hotel, CAST(j->>'$.fee' AS DECIMAL(10,2)) AS fee FROM s WHERE json_type(j) = 'OBJECT')"""
WINDOW = "hour - i * INTERVAL 1 HOUR, hour + (2 - i) * INTERVAL 1 HOUR"
RESULTS = {
    streams.message_decode_stream: f"WITH {ONCE} SELECT * FROM m",
    streams.stream_append_folder: f"WITH {ONCE} SELECT * FROM m",
    streams.stream_union: f"WITH {ONCE} SELECT topic, partition, \"offset\", msg_key, msg_time FROM m WHERE topic IN ('crossings', 'checkins')",
    streams.stream_count_by_value: f"WITH {ONCE} SELECT hour, msg_value, count(*) FROM h WHERE topic = 'wordlines' AND msg_value IS NOT NULL GROUP BY ALL",
    streams.stream_group_by_key: f"WITH {ONCE} SELECT hour, msg_key, list_sort(list(msg_value)) FROM h WHERE topic = 'crossings' AND msg_value IS NOT NULL GROUP BY ALL",
    streams.stream_join_inner: f"WITH {SIDES} {PAIRS.format('INNER')}",
    streams.stream_join_left: f"WITH {SIDES} {PAIRS.format('LEFT')}",
    streams.stream_join_right: f"WITH {SIDES} {PAIRS.format('RIGHT')}",
    streams.stream_cogroup: f"""WITH {ONCE} SELECT hour, msg_key,
        coalesce(list_sort(list(msg_value) FILTER (topic = 'crossings')), []), coalesce(list_sort(list(msg_value) FILTER (topic = 'checkins')), [])
        FROM h WHERE topic IN ('crossings', 'checkins') AND msg_key IS NOT NULL AND msg_value IS NOT NULL GROUP BY ALL""",
    streams.stream_slice: f"""WITH {ONCE} SELECT topic, partition, "offset", msg_time FROM m
        WHERE msg_time >= '2024-04-01 05:00:00' AND msg_time < '2024-04-01 10:00:00'""",
    streams.stream_batch_folders: f"""WITH {ONCE} SELECT 'crossings-' || epoch_ms(hour) || '.txt', unnest(string_split(msg_value, chr(10)))
        FROM h WHERE topic = 'crossings' AND msg_value IS NOT NULL""",
    streams.window_rows: f"""WITH {ONCE} SELECT hour - i * INTERVAL 1 HOUR, hour + (2 - i) * INTERVAL 1 HOUR, partition, "offset"
        FROM h, range(2) r(i) WHERE topic = 'crossings'""",
    streams.window_count_by_value: f"""WITH {ONCE} SELECT hour - i * INTERVAL 1 HOUR, hour + (2 - i) * INTERVAL 1 HOUR,
        string_split(msg_value, ',')[7] AS code, count(*) FROM h, range(2) r(i) WHERE topic = 'crossings' AND code IS NOT NULL GROUP BY ALL""",
    streams.window_group_by_key: f"""WITH {ONCE} SELECT hour - i * INTERVAL 1 HOUR, hour + (2 - i) * INTERVAL 1 HOUR, msg_key,
        coalesce(list_sort(list(string_split(msg_value, ',')[3]) FILTER (string_split(msg_value, ',')[3] IS NOT NULL)), [])
        FROM h, range(2) r(i) WHERE topic = 'crossings' AND msg_value IS NOT NULL GROUP BY ALL""",
    streams.state_running_totals: f"""WITH {ONCE} SELECT msg_key, count(*), max(msg_time) FROM m
        WHERE topic = 'crossings' AND msg_key IS NOT NULL GROUP BY ALL""",
    streams.state_seeded_totals: f"""WITH {ONCE} SELECT k, count(*) FROM (SELECT doc_number AS k FROM crossing_records
        UNION ALL SELECT msg_key FROM m WHERE topic = 'crossings') WHERE k IS NOT NULL GROUP BY ALL""",
    lifetimes.keyed_state_lifetimes: lifetimes.KEYED_STATE_LIFETIMES_SQL,
    streams.stream_enrich_with_table: f"""WITH {ONCE} SELECT partition, "offset", msg_key, person_id, full_name
        FROM m JOIN residents ON msg_key = id_number WHERE topic = 'crossings'""",
    streams.stream_parse_filter: f"""WITH {ONCE}, f AS (SELECT partition, "offset", string_split(msg_value, ',') AS f FROM m WHERE topic = 'crossings')
        SELECT partition, "offset", f[1], f[2], f[3], f[4], f[5], f[6], f[7] FROM f WHERE f[7] <> 'CHN'""",
    streams.stream_reduce_by_key: f"{CHECKINS} SELECT hour, hotel, sum(fee), count(*) FROM c WHERE hotel IS NOT NULL GROUP BY ALL",
    streams.stream_combine_by_key: f"{CHECKINS} SELECT hour, hotel, count(fee), avg(CAST(fee AS DOUBLE)), max(fee) FROM c WHERE hotel IS NOT NULL AND fee IS NOT NULL GROUP BY ALL",
    streams.stream_reduce_per_interval: f"{CHECKINS} SELECT hour, max(fee) FROM c WHERE fee IS NOT NULL GROUP BY ALL",
    streams.window_reduce: f"{CHECKINS} SELECT {WINDOW}, sum(fee) FROM c, range(2) r(i) WHERE fee IS NOT NULL GROUP BY ALL",
    streams.window_reduce_by_key: f"{CHECKINS} SELECT {WINDOW}, hotel, count(*) FROM c, range(2) r(i) WHERE hotel IS NOT NULL GROUP BY ALL",
    streams.window_reduce_filtered: f"{CHECKINS} SELECT {WINDOW}, hotel, count(*) AS n FROM c, range(2) r(i) WHERE hotel IS NOT NULL GROUP BY ALL HAVING n >= 3",
}


@pytest.mark.parametrize("job", RESULTS, ids=lambda job: job.__name__)
def test_stream_equals_sql(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert same_multiset(spark_rows(job(spark, folder)), duck_rows(folder, RESULTS[job]))


def test_identities_are_kept_off_the_heap(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stream = distinct_messages(message_file_stream(spark, streams.topic_source_path(folder)))
    query = run_available(stream.writeStream.format("noop"), work_dir(spark, "state-check"))
    metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)


def test_identities_take_a_row_per_block(spark):
    source, root = work_dir(spark, "block-source"), work_dir(spark, "block-state")
    kinds = "topic string, partition int, offset long, n long, x double, at timestamp, flag boolean, fee decimal(10,2), raw binary"
    # Odd values, made up for the test, must pass unchanged.
    odd = [(2**60 + 1, float("nan"), dt.datetime(2500, 1, 1, 0, 0, 0, 1), True, None, b"\x00"), (None, None, None, None, None, None)]
    rows = [("t", 0, k, *odd[k % 2]) for k in range(20_000)]
    spark.createDataFrame(rows[:15_000] + rows[:10], kinds).write.parquet(f"{source}/one")
    spark.createDataFrame(rows[5_000:] + [("t", 1, 7, *odd[0])], kinds).write.parquet(f"{source}/two")
    stream = distinct_messages(spark.readStream.schema(kinds).option("maxFilesPerTrigger", 1).parquet(f"{source}/*"), compact=True)
    query = run_available(stream.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/checkpoint")
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4
    found = spark.read.parquet(f"{root}/out")
    wanted = spark.createDataFrame([*rows, ("t", 1, 7, *odd[0])], kinds)
    assert found.count() == 20_001 and found.exceptAll(wanted).isEmpty()


def test_decoding_can_start_later(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    start = "2024-05-01 00:00:00"
    found = streams.message_decode_stream(spark, folder, start).count()
    assert [(found,)] == duck_rows(folder, f"SELECT count(*) FROM (SELECT DISTINCT * FROM topic_messages WHERE msg_time >= '{start}')")


def test_late_message_recomputes_only_its_hour(spark):
    source, root = work_dir(spark, "late-source"), work_dir(spark, "late-join")
    start = dt.datetime(2024, 4, 1)

    def send(name, rows):  # messages made up for the test
        rows = [(topic, 0, offset, "k", "v", start + dt.timedelta(hours=hour)) for topic, offset, hour in rows]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{source}/{name}")

    def run():
        tagged = joins.tag_sides(message_file_stream(spark, f"{source}/*"), "crossings", "checkins")
        found = joins.run_interval_job(spark, tagged, lambda rows: joins.join_interval_rows(rows, "full"), joins.JOIN_SCHEMA, "late", root)
        return sorted(((r.interval_start - start).seconds // 3600, r.left_offset, r.right_offset) for r in found.collect())

    send("one", [("crossings", 1, 1), ("crossings", 2, 2)])
    assert run() == [(1, 1, None), (2, 2, None)]
    send("two", [("checkins", 7, 1)])
    assert run() == [(1, 1, 7), (2, 2, None)]
    assert spark.read.parquet(f"{root}/result/rows/batch_id=1").select("interval_start").distinct().count() == 1


def test_word_counts_are_stored_once(spark):
    folder, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), work_dir(spark, "stored-words")
    counts = streams.message_word_count_stream(spark, folder, root)
    assert same_multiset(spark_rows(read_text_lines(spark, f"{root}/stored")), spark_rows(counts.select("stored")))


def test_quality_gate_grades_each_record_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    graded = quality.crossing_quality_gate(spark, folder).persist()
    assert duck_rows(folder, "SELECT count(*) FROM crossing_records") == spark_rows(graded.selectExpr("sum(copies)"))
    audits = {"blank": quality.audit_blank, "national_id": quality.audit_national_id, "time_range": quality.audit_time_range,
              "code_lookup": quality.audit_code_lookup}
    for rule, audit in audits.items():
        assert graded.where(f"array_contains(broken, '{rule}')").selectExpr("sum(copies)").first()[0] == audit(spark, folder).count()
    shared = """SELECT count(*) FROM (SELECT DISTINCT * FROM crossing_records) WHERE unique_ref IS NULL OR unique_ref IN
                (SELECT unique_ref FROM (SELECT DISTINCT * FROM crossing_records) GROUP BY ALL HAVING count(*) > 1)"""
    assert [(graded.where("array_contains(broken, 'unique')").count(),)] == duck_rows(folder, shared)
    published = [t.name for t in spark.catalog.listTables() if t.name.startswith("crossings_published")]
    assert spark.table(published[-1]).count() == graded.where("size(broken) = 0").count()
