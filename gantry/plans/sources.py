"""Source jobs: decoding messages, parsing person lines, binding records,
reading lines with byte offsets and attaching column comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.decode import checkin_fields
from gantry.operators.records import annotate_columns as annotate
from gantry.operators.records import conform, schema_comments
from gantry.session import unique_name, work_dir
from gantry.sinks.catalog import save_table
from gantry.sources import files
from gantry.sources.messages import topic_messages
from gantry.tables import COLUMN_COMMENTS, LANDING_FILES, RESIDENTS, TOPIC_MESSAGES, read_table

PERSONS_FOLDER = "/landing/persons/"
RESIDENT_RECORD = "person_id long, full_name string, age long"


def teen_residents(residents: DataFrame) -> DataFrame:
    """Residents aged 13 to 19, both ends included (null ages excluded)."""
    return residents.where(F.col("age").between(13, 19)).select("person_id", "full_name", "age")


def checkin_json_decode(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Check-in messages decoded into typed fields; invalid JSON values stay in ``store`` with partition and offset."""
    msgs = topic_messages(read_table(spark, folder, TOPIC_MESSAGES), "checkins", skip_null_values=True)
    store = store or work_dir(spark, "checkin_values")
    return checkin_fields(msgs, "msg_value", keep=["partition", "offset"], store=store)[0]


def person_lines_typed(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Person lines parsed into id, name and age; unparsable lines stay in ``store`` with their file and number."""
    lines = files.file_lines(read_table(spark, folder, LANDING_FILES), PERSONS_FOLDER)
    return files.person_lines_typed(lines, store=store or work_dir(spark, "person_lines"))[0]


def person_lines_strings(spark: SparkSession, folder: str, field_list: str = "id name age",
                         store: str | None = None) -> DataFrame:
    """Person lines parsed into text columns named by a run-time field list; short lines stay in ``store``."""
    lines = files.file_lines(read_table(spark, folder, LANDING_FILES), PERSONS_FOLDER)
    return files.person_lines_strings(lines, field_list, store=store or work_dir(spark, "person_fields"))[0]


def resident_record_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Residents bound by name to the declared (person_id, full_name, age) record."""
    return conform(read_table(spark, folder, RESIDENTS), RESIDENT_RECORD)


def landing_line_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing file line with the byte offset where it starts."""
    return files.file_lines_with_offsets(read_table(spark, folder, LANDING_FILES), "/landing/")


def annotate_columns(spark: SparkSession, folder: str, owner: str = "LODGE_SRC",
                     table_name: str = "RESIDENTS") -> DataFrame:
    """The residents schema annotated with the source database's column comments."""
    annotated = annotate(read_table(spark, folder, RESIDENTS), read_table(spark, folder, COLUMN_COMMENTS),
                         owner, table_name)
    name = unique_name("residents_annotated")
    save_table(annotated, name)
    return schema_comments(spark, spark.table(name).schema)
