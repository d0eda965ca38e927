"""Reports on the warehouse: nightly hotel occupancy, deliveries of the message topic, and column profiles."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gantry.functions.quality import blank_violation
from gantry.sources.messages import MESSAGE_ID
from gantry.tables import CROSSING_RECORDS, LODGING_STAYS, RESIDENTS, TOPIC_MESSAGES, read_table

#: The tables that get a column profile.
PROFILED = [LODGING_STAYS, CROSSING_RECORDS, RESIDENTS]

DAY_US = 86_400_000_000

HOTEL_NIGHTLY_OCCUPANCY_SQL = """
SELECT hotel_code, CAST(midnight AS DATE) AS day, count(*) AS guests
FROM lodging_stays JOIN (
    SELECT unnest(generate_series((SELECT date_trunc('day', min(check_in)) FROM lodging_stays),
                                  TIMESTAMPTZ '2024-06-01 00:00:00+00', INTERVAL 1 DAY)) AS midnight
) ON check_in <= midnight AND (check_out > midnight OR check_out IS NULL)
GROUP BY ALL
"""

TOPIC_DELIVERY_AUDIT_SQL = """
WITH once AS (
    SELECT topic, partition, "offset", count(*) AS deliveries, min(msg_time) AS msg_time
    FROM topic_messages GROUP BY topic, partition, "offset"
), placed AS (
    SELECT *, max(msg_time) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM once
)
SELECT topic, partition, count(*) AS messages, CAST(sum(deliveries - 1) AS BIGINT) AS redelivered,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (msg_time < newest) AS late,
       coalesce(max(epoch_us(newest) - epoch_us(msg_time)) FILTER (msg_time < newest), 0) AS max_late_us
FROM placed GROUP BY topic, partition
"""


def _midnight_from(time: str) -> Column:
    """The first midnight (UTC) at or after a time, in days since 1970."""
    micros = F.unix_micros(time)
    return ((micros + F.pmod(-micros, F.lit(DAY_US))) / DAY_US).cast("int")


def nightly_occupancy(stays: DataFrame, as_of: dt.date) -> DataFrame:
    """Guests in house per hotel at 00:00 UTC of each day up to ``as_of``; days without guests give no row.

    Only arrivals and departures are counted, at most one sum per hotel and day,
    so a stay of many nights costs no more than a short one.
    """
    after = (as_of - dt.date(1970, 1, 1)).days + 1
    spans = stays.select(
        "hotel_code", _midnight_from("check_in").alias("first"),
        F.least(_midnight_from("check_out"), F.lit(after)).alias("until"),
    ).where("first < until")
    moves = spans.select("hotel_code", F.inline(F.array(*(
        F.struct(F.col(at).alias("at"), F.lit(change).alias("change")) for at, change in (("first", 1), ("until", -1))
    ))))
    days = moves.groupBy("hotel_code", "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("hotel_code").orderBy("at")
    levels = days.select("hotel_code", "at", F.sum("change").over(order).alias("guests"), F.lead("at").over(order).alias("next"))
    nights = levels.where("guests > 0").select("hotel_code", F.explode(F.sequence("at", F.col("next") - 1)).alias("day"), "guests")
    return nights.select("hotel_code", F.date_from_unix_date("day").alias("day"), "guests")


def hotel_nightly_occupancy(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """How many guests each hotel had in house on every night."""
    return nightly_occupancy(read_table(spark, folder, LODGING_STAYS), as_of)


def delivery_audit(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Missing, redelivered and late messages of each topic partition.

    A message is late if one with a smaller offset has a later time.  Offsets are
    compared in blocks, each with the newest time of all blocks before it, so
    that several tasks share a long topic partition.
    """
    once = messages.groupBy(*MESSAGE_ID).agg(F.count("*").alias("deliveries"), F.min("msg_time").alias("msg_time"))
    once = once.withColumn("block", F.floor(F.col("offset") / block))
    home = ["topic", "partition", "block"]
    past = (Window.unboundedPreceding, -1)
    blocks = once.groupBy(*home).agg(F.max("msg_time").alias("newest"))
    before = F.max("newest").over(Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(*past))
    within = F.max("msg_time").over(Window.partitionBy(*home).orderBy("offset").rowsBetween(*past))
    placed = once.join(blocks.select(*home, before.alias("before")), home).withColumn("within", within)
    lateness = F.unix_micros(F.greatest("before", "within")) - F.unix_micros("msg_time")
    return placed.withColumn("late_us", F.greatest(lateness, F.lit(0))).groupBy("topic", "partition").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("deliveries") - 1).alias("redelivered"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"),
        F.count_if(F.col("late_us") > 0).alias("late"),
        F.max("late_us").alias("max_late_us"),
    )


def topic_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether an archive of the topic is complete, and how long streams should wait for late messages."""
    return delivery_audit(read_table(spark, folder, TOPIC_MESSAGES))


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: rows, nulls, distinct values (estimated within about 2%), and for
    text also blank values and the greatest length.  All come from a single pass."""
    figures = []
    for field in table.schema:
        value = F.col(f"`{field.name}`")
        is_text = isinstance(field.dataType, T.StringType)
        # Hashes stand for values of any type; the sketch would skip empty texts.
        sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(14))
        blanks = F.count_if(value.isNotNull() & blank_violation(value)) if is_text else F.lit(None).cast("long")
        figures.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.hll_sketch_estimate(sketch).cast("double").alias("distinct_values"),
            blanks.alias("blanks"),
            (F.max(F.length(value)) if is_text else F.lit(None).cast("int")).alias("max_length"),
        ))
    return table.agg(F.array(*figures).alias("figures")).select(F.lit(name).alias("table_name"), F.inline("figures"))


def warehouse_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the tables that quality rules are written for."""
    return reduce(DataFrame.union, [column_profile(read_table(spark, folder, name), name) for name in PROFILED])
