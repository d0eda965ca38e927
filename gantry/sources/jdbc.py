"""Relational databases over JDBC: range-split reads, truncating writes, exports.

These functions take a JDBC URL and connection properties; the database and
its driver are the caller's.  Only bounds, table lists and comments (one
row per table or column) reach the Spark driver; rows move between the
database and the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.types import database_write_types


def key_bounds(spark: SparkSession, url: str, table: str, key: str, props: dict) -> tuple[int, int] | None:
    """Minimum and maximum of a numeric key, computed by the database."""
    row = (spark.read.format("jdbc").option("url", url)
           .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
           .options(**props).load().first())
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_range_split(spark: SparkSession, url: str, table: str, key: str, props: dict,
                     num_partitions: int = 16, fetch_size: int = 100_000) -> DataFrame:
    """Read a table in ``num_partitions`` key ranges in parallel.

    Ranges split a real unique key between its minimum and maximum, so every
    row is read exactly once whatever the number of ranges; the fetch size
    only changes round trips.
    """
    bounds = key_bounds(spark, url, table, key, props)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", fetch_size).options(**props)
    if bounds is None or bounds[0] == bounds[1]:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", bounds[0])
            .option("upperBound", bounds[1] + 1).option("numPartitions", num_partitions).load())


def copy_to_warehouse(spark: SparkSession, url: str, table: str, key: str, props: dict, target: str,
                      location: str, num_partitions: int = 16, fetch_size: int = 100_000) -> DataFrame:
    """Copy a database table over its warehouse copy (overwrite), as legacy-layout Parquet."""
    df = read_range_split(spark, url, table, key, props, num_partitions, fetch_size)
    before = spark.conf.get("spark.sql.parquet.writeLegacyFormat", "false")
    spark.conf.set("spark.sql.parquet.writeLegacyFormat", "true")
    try:
        df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(target)
    finally:
        spark.conf.set("spark.sql.parquet.writeLegacyFormat", before)
    return spark.table(target)


def write_table(df: DataFrame, url: str, table: str, props: dict, batch_size: int = 1000,
                isolation_level: str = "READ_COMMITTED", mode: str = "overwrite") -> None:
    """Write rows in batches; overwrite truncates the table and keeps its definition."""
    (df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", batch_size)
     .option("isolationLevel", isolation_level).options(**props).save())


def create_table_ddl(table: str, df: DataFrame) -> str:
    """``CREATE TABLE`` text with the export column types of :mod:`gantry.functions.types`."""
    cols = ", ".join(f"{name.upper()} {db_type}" for name, db_type in database_write_types(df.schema))
    return f"CREATE TABLE {table} ({cols})"


def export_conformed(df: DataFrame, url: str, table: str, props: dict, create_ddl_runner=None) -> None:
    """Export rows into a table created beforehand with the conformed types.

    Timestamps keep whole seconds (the target type is DATE).  The table is
    created by ``create_ddl_runner(ddl)`` when given, since Spark's JDBC writer
    cannot create vendor-specific column types itself.
    """
    if create_ddl_runner is not None:
        create_ddl_runner(create_table_ddl(table, df))
    cols = []
    for name, dtype in df.dtypes:
        c = F.date_trunc("second", F.col(name)) if dtype == "timestamp" else F.col(name)
        cols.append(c.alias(name.upper()))
    write_table(df.select(*cols), url, table, props, mode="append")
