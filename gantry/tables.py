"""Reading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LODGING_STAYS = "lodging_stays"
CROSSING_RECORDS = "crossing_records"
RESIDENTS = "residents"
STB_LOG = "stb_log"
TOPIC_MESSAGES = "topic_messages"
LANDING_FILES = "landing_files"
CODE_TABLE = "code_table"
COLUMN_COMMENTS = "column_comments"

INPUT_TABLES = [
    LODGING_STAYS,
    CROSSING_RECORDS,
    RESIDENTS,
    STB_LOG,
    TOPIC_MESSAGES,
    LANDING_FILES,
    CODE_TABLE,
    COLUMN_COMMENTS,
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
