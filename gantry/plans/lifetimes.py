"""How long documents stay active in the crossing stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gantry.plans.streams import CROSSINGS, messages
from gantry.session import work_dir
from gantry.streaming.lifetimes import State, state_lifetimes
from gantry.streaming.runner import run_available

ACTIVITY = "first_time timestamp, last_time timestamp, n long"

KEYED_STATE_LIFETIMES_SQL = """
WITH sent AS (
    SELECT DISTINCT partition, "offset", msg_key, msg_value, msg_time
    FROM topic_messages WHERE topic = 'crossings' AND msg_key IS NOT NULL
), placed AS (
    SELECT *, lag(msg_time) OVER w AS time_before, lag(msg_value) OVER w IS NULL AS none_before
    FROM sent WINDOW w AS (PARTITION BY msg_key ORDER BY msg_time, partition, "offset")
), numbered AS (
    SELECT *, sum(CAST(msg_value IS NOT NULL AND (none_before OR msg_time >= time_before + INTERVAL 7 DAY) AS INT))
              OVER (PARTITION BY msg_key ORDER BY msg_time, partition, "offset") AS lifetime
    FROM placed
)
SELECT msg_key, CAST(lifetime AS INT) AS lifetime, min(msg_time) FILTER (msg_value IS NOT NULL) AS first_time,
       max(msg_time) FILTER (msg_value IS NOT NULL) AS last_time, count(msg_value) AS n,
       CASE WHEN min(msg_time) FILTER (msg_value IS NULL) < max(msg_time) FILTER (msg_value IS NOT NULL) + INTERVAL 7 DAY
            THEN 'delete' ELSE 'timeout' END AS ended_by
FROM numbered WHERE lifetime > 0 GROUP BY msg_key, lifetime
"""


def track_activity(state: State, message: dict) -> State:
    """Count a document's crossings; a message without a value closes its record."""
    if message["msg_value"] is None:
        return None
    at = message["msg_time"]
    return {"first_time": state["first_time"] if state else at, "last_time": at, "n": state["n"] + 1 if state else 1}


def land_keyed(stream: DataFrame, root: str) -> DataFrame:
    """Append new messages of ``stream`` to those that earlier runs landed in ``root``, and return all of them."""
    run_available(stream.writeStream.format("parquet").option("path", f"{root}/messages"), f"{root}/checkpoint")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/messages")


def keyed_state_lifetimes(spark: SparkSession, folder: str, root: str | None = None,
                          initial: DataFrame | None = None) -> DataFrame:
    """When documents were active at the border: from the first crossing to a closing message or a week of silence.

    States follow from the landed messages, so they survive a restart in ``root``
    and late messages take effect at their own time.
    """
    stream = messages(spark, folder, CROSSINGS, skip_null_keys=True)
    landed = land_keyed(stream, root or work_dir(spark, "lifetimes"))
    return state_lifetimes(landed, track_activity, ACTIVITY, timedelta(days=7), initial)
