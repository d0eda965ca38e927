"""What the file formats, decoders and audits promise, on small rows invented for the tests."""

import datetime as dt
import glob

import pandas as pd
import pytest
from gantry.operators.custom import apply_partitions
from gantry.operators.quality import code_lookup_violations, unique_violations
from gantry.tables import read_table


def test_user_function_sees_each_partition_once(spark):
    def count(rows):
        yield pd.DataFrame({"n": [sum(len(part) for part in rows)]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        found = apply_partitions(spark.range(0, 90, 1, 3), count, "n long").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.n for r in found] == [30, 30, 30]


def test_audits_read_their_table_no_more_than_needed(spark, data_dir):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    assert sorted(r.v for r in unique_violations(rows, "k").collect()) == [1, 2, 4]
    codes = spark.createDataFrame([("a",), ("a",), (None,)], "code string")
    assert sorted(r.v for r in code_lookup_violations(rows, "k", codes).collect()) == [3, 4]
    table = read_table(spark, data_dir, "crossing_records")
    scans = lambda df: df._jdf.queryExecution().executedPlan().toString().count("crossing_records.parquet")
    assert scans(unique_violations(table, "unique_ref")) == 2
    assert scans(code_lookup_violations(table, "country_code", codes)) == 1
