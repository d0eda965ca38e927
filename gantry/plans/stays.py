"""Reports on lodging that share prepared tables or run a caller's function over each hotel's stays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gantry.session import unique_name
from gantry.sinks.catalog import save_bucketed
from gantry.tables import LODGING_STAYS, RESIDENTS, read_table

MONTHLY_LODGING_REPORT_SQL = """
WITH s AS (
    SELECT CAST(date_trunc('month', check_in) AS DATE) AS month, hotel_code, id_number, fee,
           id_number IN (SELECT id_number FROM residents WHERE id_number IS NOT NULL) AS known
    FROM lodging_stays
)
SELECT month, hotel_code, count(*) AS stays, count(DISTINCT id_number) AS guests,
       count(DISTINCT id_number) FILTER (known) AS registered, CAST(coalesce(sum(fee), 0) AS DECIMAL(20,2)) AS fees
FROM s GROUP BY GROUPING SETS ((month, hotel_code), (month), (hotel_code), ())
"""

HOTEL_REPORTING_RUNS_SQL = """
WITH g AS (
    SELECT hotel_code, check_in, coalesce(check_in - lag(check_in) OVER w > INTERVAL 24 HOUR, true) AS begins
    FROM lodging_stays WINDOW w AS (PARTITION BY hotel_code ORDER BY check_in)
), n AS (
    SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY hotel_code ORDER BY check_in) AS run FROM g
), r AS (
    SELECT hotel_code, CAST(run AS BIGINT) AS run, min(check_in) AS first_check_in, max(check_in) AS last_check_in, count(*) AS stays
    FROM n GROUP BY hotel_code, run
)
SELECT *, lead(first_check_in) OVER (PARTITION BY hotel_code ORDER BY run) AS next_check_in FROM r
"""


# --- one prepared table for several reports -----------------------------------

def prepare_stays(stays: DataFrame, residents: DataFrame, buckets: int = 64) -> str:
    """Store each guest's stays per month and hotel once, with whether the guest is a resident; returns the table's name.

    The table is laid out in buckets of ``id_number``, so reports that count or join
    guests read it without a shuffle by guest.  Stays without a number have rows
    of their own.
    """
    month = F.trunc("check_in", "month").alias("month")
    own = stays.groupBy("id_number", month, "hotel_code").agg(
        F.count("*").alias("stays"), F.coalesce(F.sum("fee"), F.lit(0)).cast("decimal(20,2)").alias("fees"))
    known = residents.where("id_number IS NOT NULL").select("id_number", F.lit(True).alias("registered")).distinct()
    prepared = own.join(known, "id_number", "left").withColumn("registered", F.coalesce("registered", F.lit(False)))
    name = unique_name("guest_months")
    save_bucketed(prepared, name, buckets, ["id_number"], ["id_number"])
    return name


def guests_per_level(prepared: DataFrame) -> DataFrame:
    """Stays, guests and fees per month and hotel, with totals per month, per hotel and overall (null)."""
    levels = []
    for keys in (["month", "hotel_code"], ["month"], ["hotel_code"], []):
        # A guest's rows lie in one bucket, so a guest is counted once per group before anything moves.
        guest = prepared.groupBy("id_number", *keys).agg(
            F.sum("stays").alias("stays"), F.sum("fees").alias("fees"), F.first("registered").alias("registered"))
        level = guest.groupBy(*keys).agg(
            F.sum("stays").alias("stays"), F.count("id_number").alias("guests"), F.count_if("registered").alias("registered"),
            F.sum("fees").cast("decimal(20,2)").alias("fees"))
        missing = {"month": "date", "hotel_code": "string"}
        levels.append(level.select(
            *(F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in missing.items()),
            "stays", "guests", "registered", "fees"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.where("stays IS NOT NULL")


def monthly_lodging_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stays, guests, registered residents and fees per hotel and month, with totals at every level."""
    name = prepare_stays(read_table(spark, folder, LODGING_STAYS), read_table(spark, folder, RESIDENTS))
    return guests_per_level(spark.table(name))


# --- a function over each group's ordered rows -----------------------------------

def apply_to_ordered(rows: DataFrame, group: str, order: list[str], function: Callable[[Iterator[dict]], Iterator[dict]],
                     schema: str) -> DataFrame:
    """Run ``function`` over the rows of each ``group`` in ``order``; it declares its own output columns in ``schema``.

    It gets an iterator of dicts and returns one, so a group of any size streams
    through it.  The group's column is put before its results.  Null forms a group.
    """
    result = T.StructType([rows.schema[group], *T.StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, found = to_arrow_schema(result), []
        ordered = (row for batch in batches for at in range(0, len(batch), 1000) for row in batch.slice(at, 1000).to_pylist())
        for key, members in groupby(ordered, lambda row: row[group]):
            for row in function(members):
                found.append({group: key, **row})
                if len(found) == 1000:
                    yield pa.RecordBatch.from_pylist(found, kind)
                    found = []
        yield pa.RecordBatch.from_pylist(found, kind)

    return rows.repartition(group).sortWithinPartitions(group, *order).mapInArrow(run, result)


def runs_without_gap(longest: timedelta) -> Callable[[Iterator[dict]], Iterator[dict]]:
    """Group check-ins into runs in which none is more than ``longest`` after the one before."""

    def runs(stays: Iterator[dict]) -> Iterator[dict]:
        run = None
        for row in stays:
            at, count = row["check_in"], row["stays"]
            if run and at - run["last_check_in"] <= longest:
                run["last_check_in"], run["stays"] = at, run["stays"] + count
                continue
            if run:
                yield run | {"next_check_in": at}
            run = {"run": run["run"] + 1 if run else 1, "first_check_in": at, "last_check_in": at, "stays": count}
        if run:
            yield run | {"next_check_in": None}

    return runs


def hotel_reporting_runs(spark: SparkSession, folder: str, longest: timedelta = timedelta(hours=24)) -> DataFrame:
    """When each hotel registered guests without a break, and when it was silent."""
    # Equal times always share a run, so they are counted before the rows move.
    stays = read_table(spark, folder, LODGING_STAYS).groupBy("hotel_code", "check_in").agg(F.count("*").alias("stays"))
    schema = "run long, first_check_in timestamp, last_check_in timestamp, stays long, next_check_in timestamp"
    return apply_to_ordered(stays, "hotel_code", ["check_in"], runs_without_gap(longest), schema)
