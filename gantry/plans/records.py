"""Record jobs: subscriber merge, field expansion, rendering, masking, typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.render import concat_columns, format_template, key_value_line, mask_columns
from gantry.functions.types import narrow_decimals as narrow
from gantry.operators import records as ops
from gantry.sinks.files import write_text
from gantry.session import work_dir
from gantry.sources.messages import topic_messages
from gantry.tables import CROSSING_RECORDS, LODGING_STAYS, RESIDENTS, STB_LOG, TOPIC_MESSAGES, read_table


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once and read back, for results that are used twice."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stb_user_merge(spark: SparkSession, folder: str, out_path: str | None = None, store: str | None = None) -> DataFrame:
    """One merged record per set-top-box user, also written as one text file; short lines stay in ``store``."""
    log = read_table(spark, folder, STB_LOG)
    merged = stored(ops.stb_user_merge(log, store=store or work_dir(spark, "stb_lines"))[0], "stb_users")
    target = out_path or work_dir(spark, "stb_user_merge")
    write_text(merged.select("out_line"), target, single_file=True)
    return merged


def stb_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscriber line expanded to one row per field by a user table function."""
    return ops.stb_line_fields(spark, read_table(spark, folder, STB_LOG))


def key_value_lines(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Messages as ``key TAB value`` lines, also written as text files."""
    msgs = topic_messages(read_table(spark, folder, TOPIC_MESSAGES))
    rendered = msgs.select("topic", "partition", "offset",
                           key_value_line("msg_key", "msg_value").alias("out_line")) \
        .where(F.col("out_line").isNotNull())
    rendered = stored(rendered, "rendered_messages")
    write_text(rendered.select("out_line"), out_path or work_dir(spark, "key_value_lines"))
    return rendered


def crossing_concat_line(spark: SparkSession, folder: str) -> DataFrame:
    """Every crossing record as one comma-joined line, nulls skipped."""
    df = read_table(spark, folder, CROSSING_RECORDS)
    return concat_columns(df, df.columns, ",", "line")


def resident_format_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Residents rendered through the ``Key: ..., Value: ...`` template."""
    df = read_table(spark, folder, RESIDENTS)
    return df.select("person_id", format_template("Key: %s, Value: %s", "person_id", "full_name").alias("shown"))


def mask_person_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Residents with name, identity number and phone de-identified."""
    return mask_columns(read_table(spark, folder, RESIDENTS), ["full_name", "id_number", "phone"])


def narrow_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Lodging table with integer-like decimal columns cast to int."""
    return narrow(read_table(spark, folder, LODGING_STAYS), ("decimal(38,0)", "decimal(2,0)"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
STB_USER_MERGE_SQL = """
WITH f AS (
  SELECT seq, string_split(regexp_replace(line, '\\r$', ''), '|') AS p FROM stb_log
), r AS (
  SELECT seq, p[1] AS user_id, p[2] AS area_code, p[3] AS create_date, p[4] AS stb_id,
         p[5] AS product_code, p[6] AS user_type, p[7] AS stb_type
  FROM f WHERE len(p) >= 7
), m AS (
  SELECT user_id,
         arg_min(create_date, seq) AS create_date,
         arg_min(area_code, seq) AS area_code,
         arg_max(stb_id, (stb_type, -seq)) AS stb_id,
         arg_max(stb_type, (stb_type, -seq)) AS stb_type,
         arg_max(product_code, (user_type, -seq)) AS product_code,
         arg_max(user_type, (user_type, -seq)) AS user_type
  FROM r GROUP BY user_id
)
SELECT user_id, create_date, stb_id, area_code, product_code, user_type, stb_type,
       user_id || ' ' || concat_ws('|', create_date, stb_id, area_code, product_code, user_type, stb_type) AS out_line
FROM m
"""

STB_LINE_FIELDS_SQL = """
SELECT seq, CAST(generate_subscripts(p, 1) AS INTEGER) AS field_no, unnest(p) AS field
FROM (SELECT seq, string_split(regexp_replace(line, '\\r$', ''), '|') AS p FROM stb_log)
"""

KEY_VALUE_LINES_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN msg_key IS NOT NULL AND msg_value IS NOT NULL THEN msg_key || chr(9) || msg_value
            ELSE coalesce(msg_key, msg_value) END AS out_line
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
WHERE msg_key IS NOT NULL OR msg_value IS NOT NULL
"""

RESIDENT_FORMAT_ROWS_SQL = """
SELECT person_id, 'Key: ' || CAST(person_id AS VARCHAR) || ', Value: ' || coalesce(full_name, 'null') AS shown
FROM residents
"""

MASK_PERSON_COLUMNS_SQL = """
SELECT person_id,
       CASE WHEN length(id_number) <= 1 THEN id_number ELSE left(id_number, 1) || repeat('*', length(id_number) - 1) END AS id_number,
       CASE WHEN length(full_name) <= 1 THEN full_name ELSE left(full_name, 1) || repeat('*', length(full_name) - 1) END AS full_name,
       address, age, gender,
       CASE WHEN length(phone) <= 1 THEN phone ELSE left(phone, 1) || repeat('*', length(phone) - 1) END AS phone,
       birthday, province_code, city_code, plate
FROM residents
"""
