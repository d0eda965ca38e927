"""Reports and the lodging upsert against SQL over the same tables, and by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gantry.plans import reports
from gantry.sources.messages import MESSAGE_SCHEMA
from gantry.tables import read_table


def test_guests_count_at_midnight_only(spark):
    stays = spark.sql("""
        SELECT * FROM VALUES ('h', '2024-05-30 00:00:00', '2024-05-31 00:00:00'), ('h', '2024-05-30 00:00:01', '2024-05-30 23:59:59'),
            ('h', '2024-05-31 10:00:00', NULL), ('h', '2024-05-31 09:00:00', '2024-05-01 09:00:00') AS (hotel_code, a, b)
    """).selectExpr("hotel_code", "timestamp(a) as check_in", "timestamp(b) as check_out")
    found = reports.nightly_occupancy(stays, dt.date(2024, 6, 2)).collect()
    assert sorted(tuple(r) for r in found) == [("h", dt.date(2024, 5, 30), 1), ("h", dt.date(2024, 6, 1), 1), ("h", dt.date(2024, 6, 2), 1)]


def test_late_messages_are_found_across_blocks(spark):
    # Invented messages: offset 4 is missing, 2 came twice, 3 and 6 are late.
    minutes = {1: 10, 2: 30, 3: 20, 5: 40, 6: 5}
    rows = [("t", 0, k, None, None, dt.datetime(2024, 5, 1, 0, m)) for k, m in [*minutes.items(), (2, 30)]]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    for block in (1, 2, 100):
        assert [tuple(r) for r in reports.delivery_audit(messages, block).collect()] == [("t", 0, 5, 1, 1, 2, 35 * 60 * 1_000_000)]


def test_profile_of_every_column(spark):
    table = spark.createDataFrame([("", 1), (" ", 1), ("äb", None), (None, 2), ("äb", 2)], "name string, n int")
    found = {r.column_name: tuple(r)[2:] for r in reports.column_profile(table, "t").collect()}
    assert found == {"name": (5, 1, 3.0, 2, 2), "n": (5, 1, 2.0, None, None)}


TABLES = ["lodging_stays", "crossing_records", "residents"]


def test_profile_covers_the_audited_tables(spark, data_dir):
    found = {(r.table_name, r.column_name) for r in reports.warehouse_column_profile(spark, data_dir).collect()}
    assert found == {(name, column) for name in TABLES for column in read_table(spark, data_dir, name).columns}


def test_profile_estimates_stay_close(spark, data_dir):
    found = reports.warehouse_column_profile(spark, data_dir).where("table_name = 'lodging_stays'").collect()
    table = spark.read.parquet(f"{data_dir}/lodging_stays.parquet")
    exact = table.agg(*(F.count_distinct(c).alias(c) for c in table.columns)).first()
    assert len(found) == len(table.columns)
    for row in found:
        assert row.distinct_values == pytest.approx(exact[row.column_name], rel=0.05)
