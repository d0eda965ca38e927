"""Copying a database owner's tables into the warehouse.

The migration works on any *source*: a function listing the owner's tables
and a function reading one of them.  :func:`jdbc_source` binds both to a
database over JDBC; the table list and comment queries are parameters
because every database names its dictionary views differently.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.types import narrow_decimals, narrowed_columns
from gantry.operators.records import annotate_columns
from gantry.session import work_dir

INTEGER_DECIMALS = ("decimal(38,0)", "decimal(31,0)", "decimal(2,0)")


def migrate_owner(spark: SparkSession, owner: str, tables: list[str], read: Callable[[str], DataFrame],
                  comments: DataFrame, mode: str = "errorifexists",
                  integer_types=INTEGER_DECIMALS, database: str | None = None) -> DataFrame:
    """Save every table of ``owner`` under its lower-case name, narrowed and commented.

    Returns one row per saved column: table_name, column_name, data_type,
    narrowed, comment and rows (the saved table's row count).  A column
    without a comment entry fails the table before anything is written.
    """
    reports = []
    for table in tables:
        src = read(table)
        narrowed = set(narrowed_columns(src, integer_types))
        out = annotate_columns(narrow_decimals(src, integer_types), comments, owner, table)
        name = table.lower()
        qualified = f"{database}.{name}" if database else name
        out.write.mode(mode).format("parquet").option("path", work_dir(spark, name)).saveAsTable(qualified)
        saved = spark.table(qualified)
        n = saved.count()
        rows = [(name, f.name, f.dataType.simpleString(), f.name in narrowed, f.metadata.get("comment", ""), n)
                for f in saved.schema.fields]
        reports.append(spark.createDataFrame(
            rows, "table_name string, column_name string, data_type string, narrowed boolean, "
                  "comment string, rows long"))
    return reduce(lambda a, b: a.unionByName(b), reports)


def jdbc_source(spark: SparkSession, url: str, props: dict, table_list_query: str,
                comment_query: str) -> tuple[list[str], Callable[[str], DataFrame], DataFrame]:
    """Table names, a table reader and the comment table of a database owner over JDBC."""
    def query(sql: str) -> DataFrame:
        return spark.read.format("jdbc").option("url", url).option("query", sql).options(**props).load()

    names = [r[0] for r in query(table_list_query).collect()]
    comments = query(comment_query).select(
        F.col("OWNER").alias("owner"), F.col("TABLE_NAME").alias("table_name"),
        F.col("COLUMN_NAME").alias("column_name"), F.col("COMMENTS").alias("comments")).persist()

    def read(table: str) -> DataFrame:
        return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props).load()

    return names, read, comments
