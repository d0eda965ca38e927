"""Keyed state under a caller's function, from messages made up for the test."""

import datetime as dt

from gantry.plans.lifetimes import ACTIVITY, land_keyed, track_activity
from gantry.session import work_dir
from gantry.sources.messages import MESSAGE_SCHEMA
from gantry.streaming.lifetimes import state_lifetimes
from gantry.streaming.sources import message_file_stream

DAY_0 = dt.datetime(2024, 4, 1)
WEEK = dt.timedelta(days=7)


def _messages(spark, rows):
    rows = [("crossings", 0, offset, key, value, DAY_0 + dt.timedelta(days=day)) for offset, key, value, day in rows]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)


def _found(frame):
    rows = frame.select("msg_key", "lifetime", "first_time", "last_time", "n", "ended_by").collect()
    return sorted((r[0], r[1], (r[2] - DAY_0).days, (r[3] - DAY_0).days, r[4], r[5]) for r in rows)


def test_states_end_by_deletion_and_timeout(spark):
    rows = [(1, "a", "x", 0), (2, "a", "x", 6), (3, "a", "x", 13), (4, "a", None, 14), (5, "a", None, 15), (6, "a", "x", 15),
            (7, "b", None, 0), (8, "c", "x", 0), (9, "c", None, 7)]
    found = _found(state_lifetimes(_messages(spark, rows), track_activity, ACTIVITY, WEEK))
    assert found == [("a", 1, 0, 6, 2, "timeout"), ("a", 2, 13, 13, 1, "delete"), ("a", 3, 15, 15, 1, "timeout"),
                     ("c", 1, 0, 0, 1, "timeout")]


def test_keys_can_start_with_a_state(spark):
    begun = spark.createDataFrame(
        [("a", DAY_0, (DAY_0 - WEEK, DAY_0, 40)), ("z", DAY_0, (DAY_0, DAY_0, 2))], f"msg_key string, msg_time timestamp, state struct<{ACTIVITY}>"
    )
    found = _found(state_lifetimes(_messages(spark, [(1, "a", "x", 1)]), track_activity, ACTIVITY, WEEK, begun))
    assert found == [("a", 1, -7, 1, 41, "timeout"), ("z", 1, 0, 0, 2, "timeout")]


def test_state_survives_a_restart_and_late_messages(spark):
    source, root = work_dir(spark, "keyed-source"), work_dir(spark, "keyed-state")

    def run():
        landed = land_keyed(message_file_stream(spark, f"{source}/*"), root)
        return _found(state_lifetimes(landed, track_activity, ACTIVITY, WEEK))

    _messages(spark, [(1, "a", "x", 0), (3, "a", "x", 10)]).write.parquet(f"{source}/one")
    assert run() == [("a", 1, 0, 0, 1, "timeout"), ("a", 2, 10, 10, 1, "timeout")]
    _messages(spark, [(2, "a", "x", 5)]).write.parquet(f"{source}/two")
    assert run() == [("a", 1, 0, 10, 3, "timeout")]
