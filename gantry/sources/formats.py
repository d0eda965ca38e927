"""Format readers: JSON lines with an inferred schema and merged Parquet schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def json_lines(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines with the schema inferred from the data (whole numbers become long)."""
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def parquet_merged(spark: SparkSession, path: str) -> DataFrame:
    """Parquet folders of different column shapes read as one table.

    Columns are the union of all files' columns (absent ones null), and
    ``key=value`` folders become partition columns.
    """
    return spark.read.option("mergeSchema", "true").parquet(path)
