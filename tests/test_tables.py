"""Catalog tables and record binding against SQL over the same tables."""

import pytest
from pyspark.sql import functions as F

from gantry.operators.records import annotate_columns, conform
from gantry.operators.relational import inner_join
from gantry.plans import sources
from gantry.tables import read_table
from tests.helpers import duck_rows

ODD = "person_id % 2 <> 0"


def test_columns_take_their_comments(spark, data_dir):
    found = sources.annotate_columns(spark, data_dir).orderBy("position").collect()
    comments = dict(duck_rows(data_dir, """SELECT lower(column_name), coalesce(comments, '') FROM column_comments
        WHERE owner = 'LODGE_SRC' AND table_name = 'RESIDENTS'"""))
    columns = read_table(spark, data_dir, "residents").columns
    assert [tuple(row) for row in found] == [(k, c, comments[c]) for k, c in enumerate(columns, start=1)]
    table = spark.createDataFrame([(1, 2)], "person_id long, uncommented int")
    with pytest.raises(Exception, match="uncommented"):
        annotate_columns(table, read_table(spark, data_dir, "column_comments"), "LODGE_SRC", "RESIDENTS").collect()


def test_records_that_do_not_fit_are_refused(spark):
    rows = spark.createDataFrame([(2, "x", 1)], "AGE int, extra string, id long")
    assert [tuple(r) for r in conform(rows, "id long, age long").collect()] == [(1, 2)]
    for wrong in ("id long, missing string", "id int", "extra int", "id decimal(10,2)", "id double"):
        with pytest.raises(ValueError):
            conform(rows, wrong)
    assert conform(rows, "age decimal(12,2), id decimal(19,0)").first()[0] == 2


def test_a_key_frequent_on_both_sides_is_joined_by_several_tasks(spark):
    left = spark.range(3000).select("id", F.expr("CASE WHEN id < 2500 THEN '' WHEN id < 2990 THEN string(id) END").alias("doc"))
    right = spark.range(2400).select(F.col("id").alias("person"), F.expr("CASE WHEN id < 2000 THEN '' WHEN id < 2390 THEN string(id + 500) END").alias("number"))
    joined = inner_join(left, right, "doc", "number", ["person"])
    assert joined.columns == ["id", "doc", "person"]
    assert joined.distinct().count() == joined.count() == 2500 * 2000 + 390
    by_task = [row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert max(by_task) < 0.7 * sum(by_task)
