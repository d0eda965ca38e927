"""Live keyed state over several runs, from messages made up for the test."""

import datetime as dt
from gantry.session import work_dir
from gantry.sources.messages import MESSAGE_SCHEMA
from gantry.streaming.live_state import run_steps
from gantry.streaming.sources import message_file_stream

DAY = dt.datetime(2024, 4, 1)


def send(spark, source, rows):
    """Rows: offset, key, value, hours after DAY."""
    rows = [("t", 0, offset, key, value, DAY + dt.timedelta(hours=hour)) for offset, key, value, hour in rows]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def total(state, message):
    """Add up numbers; 'end' removes the state, and six hours of silence do too."""
    if state and message["msg_time"] >= state["last"] + dt.timedelta(hours=6):
        state = None
    if message["msg_value"] == "end":
        return None, None
    n = int(message["msg_value"]) + (state["n"] if state else 0)
    return {"n": n, "last": message["msg_time"]}, {"n": n}


def run(spark, source, root, **options):
    stream = message_file_stream(spark, source, max_files_per_trigger=1)
    found = run_steps(stream, total, "n long, last timestamp", "n long", root, **options)
    return {(row.msg_key, row.offset): row.n for row in found.collect()}


def test_update_removal_timeout_and_late_messages(spark):
    source, root = work_dir(spark, "live-source"), work_dir(spark, "live-state")
    begun = spark.createDataFrame([("a", 100, DAY), ("c", 5, DAY)], "msg_key string, n long, last timestamp")
    send(spark, source, [(1, "a", "1", 1), (2, "b", "2", 1), (3, None, "9", 1)])
    assert run(spark, source, root, initial=begun) == {("a", 1): 101, ("b", 2): 2}
    send(spark, source, [(4, "a", "3", 2), (5, "b", "end", 2), (1, "a", "1", 1)])
    send(spark, source, [(6, "a", "4", 8), (7, "b", "5", 3), (8, "c", "1", 1)])
    expected = {("a", 1): 101, ("a", 4): 104, ("a", 6): 4, ("b", 2): 2, ("b", 7): 5, ("c", 8): 6}
    assert run(spark, source, root, initial=begun) == expected
    # A late message fills the silence, and another takes effect before all others.
    send(spark, source, [(9, "a", "10", 5), (10, "b", "1", 0)])
    expected |= {("a", 9): 114, ("a", 6): 118, ("b", 10): 1, ("b", 2): 3}
    assert run(spark, source, root, initial=begun) == expected
    assert run(spark, source, root, initial=begun) == expected


def test_old_hours_are_forgotten(spark):
    source, root = work_dir(spark, "forget-source"), work_dir(spark, "forget-state")
    forget = dt.timedelta(hours=2)
    for offset, hour in enumerate([0, 5, 7]):
        send(spark, source, [(offset, "a", "1", hour), (offset + 100, "z", "1", hour)])
        assert run(spark, source, root, forget=forget)["a", offset] == offset + 1
    send(spark, source, [(50, "a", "1", 0)])  # later than two hours: dropped
    assert ("a", 50) not in run(spark, source, root, forget=forget)
