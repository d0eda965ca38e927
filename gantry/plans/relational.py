"""Relational jobs: joins, lookups, grouped counts, orders and simple metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.times import utc_literal
from gantry.operators import relational as ops
from gantry.operators.custom import reduce_by_key
from gantry.operators.records import write_with_metrics
from gantry.session import unique_name, work_dir
from gantry.tables import (CODE_TABLE, COLUMN_COMMENTS, CROSSING_RECORDS, INPUT_TABLES, LODGING_STAYS,
                           RESIDENTS, read_table)


def crossing_resident_join(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing records matched to residents by document number."""
    return ops.inner_join(read_table(spark, folder, CROSSING_RECORDS), read_table(spark, folder, RESIDENTS),
                          "doc_number", "id_number", ["person_id", "full_name", "phone"])


def stays_hotel_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay with its hotel's label from the code table."""
    stays = read_table(spark, folder, LODGING_STAYS).select("stay_id", "hotel_code")
    hotels = read_table(spark, folder, CODE_TABLE).where(F.col("code_type") == "hotel")
    return ops.lookup(stays, hotels, "hotel_code", "code", "label", "hotel_label")


def stays_per_id_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stays from April 2024 on, counted per document type and rendered as text."""
    stays = read_table(spark, folder, LODGING_STAYS) \
        .where(F.col("check_in") >= utc_literal("2024-04-01 00:00:00"))
    return ops.group_count_rendered(stays, "id_type")


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every input table, as a load check."""
    return ops.row_counts({name: read_table(spark, folder, name) for name in INPUT_TABLES})


def nights_shifted_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of nights + 1 over stays with known nights."""
    return ops.shifted_sum(read_table(spark, folder, LODGING_STAYS), "nights", 1, "total") \
        .select(F.col("total").cast("decimal(38,0)").alias("total"))


def run_metrics(spark: SparkSession, folder: str, seed: int = 10, out_path: str | None = None) -> DataFrame:
    """Row count, seeded nights sum and mean, gathered while the lodging table is written."""
    stays = read_table(spark, folder, LODGING_STAYS)
    m = write_with_metrics(stays, out_path or work_dir(spark, "run_metrics"), "nights", seed)
    return spark.createDataFrame([(m["n"], m["seeded_sum"], m["mean"])],
                                 "n long, seeded_sum decimal(38,0), mean double")


def stays_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Stays in check-in order, stay id breaking ties (a total order)."""
    return read_table(spark, folder, LODGING_STAYS).select("stay_id", "hotel_code", "check_in") \
        .orderBy(F.col("check_in").asc(), F.col("stay_id").asc())


def latest_stays_top(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most recent check-ins."""
    stays = read_table(spark, folder, LODGING_STAYS).select("stay_id", "hotel_code", "check_in")
    return ops.top_rows(stays, [F.col("check_in").desc(), F.col("stay_id").desc()], k)


def crossing_union_all(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Two overlapping slices of crossing records, unioned with duplicates and saved."""
    crossings = read_table(spark, folder, CROSSING_RECORDS)
    first = crossings.where(F.col("system_id") == "CRJ01")
    april = crossings.where(
        (F.col("load_time") >= utc_literal("2024-04-01 00:00:00"))
        & (F.col("load_time") < utc_literal("2024-05-01 00:00:00")))
    result = ops.union_all(first, april)
    name = table or unique_name("crossing_union")
    result.write.mode("errorifexists").option("path", work_dir(spark, name)).saveAsTable(name)
    return spark.table(name)


def comments_fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Column comments with missing comments replaced by ''."""
    return read_table(spark, folder, COLUMN_COMMENTS).na.fill("", ["comments"])


def resident_age_next_year(spark: SparkSession, folder: str) -> DataFrame:
    """Residents older than 21 with next year's age."""
    res = read_table(spark, folder, RESIDENTS)
    return res.where(F.col("age") > 21).select("person_id", "full_name", (F.col("age") + 1).alias("age_next"))


def crossing_sql_view(spark: SparkSession, folder: str, database: str = "default") -> DataFrame:
    """Crossing records as a view, counted per country in SQL for category '11'."""
    view = unique_name("crossing_view")
    read_table(spark, folder, CROSSING_RECORDS).createOrReplaceTempView(view)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(
            f"SELECT country_code, COUNT(*) AS n FROM {view} WHERE person_category = '11' GROUP BY country_code"
        )
    finally:
        spark.catalog.setCurrentDatabase(before)


def larger(a, b):
    """User reducer: the larger of two values."""
    return a if a >= b else b


def custom_reduce_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Largest fee per hotel through a user-supplied associative reducer."""
    stays = read_table(spark, folder, LODGING_STAYS)
    return reduce_by_key(stays, "hotel_code", "fee", larger, "decimal(10,2)", "fee_max")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
CROSSING_RESIDENT_JOIN_SQL = """
SELECT c.*, r.person_id, r.full_name, r.phone
FROM crossing_records c JOIN residents r ON c.doc_number = r.id_number
"""

STAYS_HOTEL_LOOKUP_SQL = """
SELECT s.stay_id, s.hotel_code, h.label AS hotel_label
FROM lodging_stays s
LEFT JOIN (SELECT DISTINCT ON (code) code, label FROM code_table WHERE code_type = 'hotel') h
  ON s.hotel_code = h.code
"""

STAYS_PER_ID_TYPE_SQL = """
SELECT id_type, CAST(count(*) AS BIGINT) AS n,
       'id_type:' || coalesce(CAST(id_type AS VARCHAR), 'null') || ',n:' || CAST(count(*) AS VARCHAR) AS shown
FROM lodging_stays WHERE check_in >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY id_type
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in INPUT_TABLES)

NIGHTS_SHIFTED_SUM_SQL = """
SELECT CAST(sum(nights + 1) AS DECIMAL(38,0)) AS total FROM lodging_stays WHERE nights IS NOT NULL
"""

STAYS_ORDERED_SQL = """
SELECT stay_id, hotel_code, check_in FROM lodging_stays ORDER BY check_in, stay_id
"""

LATEST_STAYS_TOP_SQL = """
SELECT stay_id, hotel_code, check_in FROM lodging_stays ORDER BY check_in DESC, stay_id DESC LIMIT 100
"""

CROSSING_UNION_ALL_SQL = """
SELECT * FROM crossing_records WHERE system_id = 'CRJ01'
UNION ALL
SELECT * FROM crossing_records
WHERE load_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND load_time < TIMESTAMPTZ '2024-05-01 00:00:00+00'
"""

COMMENTS_FILL_NULLS_SQL = """
SELECT owner, table_name, column_name, coalesce(comments, '') AS comments FROM column_comments
"""

RESIDENT_AGE_NEXT_YEAR_SQL = """
SELECT person_id, full_name, age + 1 AS age_next FROM residents WHERE age > 21
"""

CROSSING_SQL_VIEW_SQL = """
SELECT country_code, CAST(count(*) AS BIGINT) AS n FROM crossing_records
WHERE person_category = '11' GROUP BY country_code
"""

CUSTOM_REDUCE_PER_KEY_SQL = """
SELECT hotel_code, max(fee) AS fee_max FROM lodging_stays GROUP BY hotel_code
"""
