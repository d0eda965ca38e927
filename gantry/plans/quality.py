"""Data-quality jobs over the crossing, resident and lodging tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions import quality as rules
from gantry.operators import quality as ops
from gantry.operators.custom import count_flagged
from gantry.session import unique_name, work_dir
from gantry.sinks.catalog import save_table
from gantry.tables import CODE_TABLE, CROSSING_RECORDS, LODGING_STAYS, RESIDENTS, read_table

AS_OF = "2024-06-01"
AS_OF_TIME = "2024-06-01 00:00:00"
ADDRESS_LENGTH = [(">=", 4), ("<=", 200)]
AGE_RANGE = [(">=", 0), ("<=", 150)]
LOAD_TIME_RANGE = [(">=", "2024-03-01 00:00:00"), ("<", "2024-06-01 00:00:00")]


def _crossings(spark, folder):
    return read_table(spark, folder, CROSSING_RECORDS)


def _residents(spark, folder):
    return read_table(spark, folder, RESIDENTS)


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CODE_TABLE).where(F.col("code_type") == "country")


def audit_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing records without a person name."""
    return ops.violating_rows(_crossings(spark, folder), "person_name", "blank")


def audit_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing records whose identifier is missing or shared."""
    return ops.unique_violations(_crossings(spark, folder), "unique_ref")


def audit_name(spark: SparkSession, folder: str) -> DataFrame:
    """Residents without a plausible Chinese personal name."""
    return ops.violating_rows(_residents(spark, folder), "full_name", "name").select("person_id", "full_name")


def audit_national_id(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing records with an invalid resident identity number."""
    return ops.violating_rows(_crossings(spark, folder), "doc_number", "national_id", as_of=AS_OF)


def audit_length(spark: SparkSession, folder: str) -> DataFrame:
    """Residents whose address length is outside the accepted range."""
    bad = ops.violating_rows(_residents(spark, folder), "address", "length", bounds=ADDRESS_LENGTH)
    return bad.select("person_id", "address", F.length("address").cast("int").alias("address_length"))


def audit_value_range(spark: SparkSession, folder: str) -> DataFrame:
    """Residents whose age is missing or outside the accepted range."""
    return ops.violating_rows(_residents(spark, folder), "age", "value_range", bounds=AGE_RANGE) \
        .select("person_id", "age")


def audit_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Residents with a missing or malformed mobile number."""
    return ops.violating_rows(_residents(spark, folder), "phone", "phone").select("person_id", "phone")


def audit_plate(spark: SparkSession, folder: str) -> DataFrame:
    """Residents with a missing or malformed vehicle plate."""
    return ops.violating_rows(_residents(spark, folder), "plate", "plate").select("person_id", "plate")


def audit_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing records whose country code is not in the country code list."""
    return ops.code_lookup_violations(_crossings(spark, folder), "country_code", country_codes(spark, folder))


def audit_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing records loaded outside the expected time range."""
    return ops.violating_rows(_crossings(spark, folder), "load_time", "time_range", bounds=LOAD_TIME_RANGE)


def audit_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and stale rows per hotel, for a 24-hour freshness window."""
    return ops.freshness_by_group(read_table(spark, folder, LODGING_STAYS), "hotel_code", "updated_at",
                                  AS_OF_TIME, "24 hours")


def audit_checks(spark: SparkSession, folder: str) -> list[ops.Check]:
    """The warehouse's standard audit: table, column, rule and parameters."""
    codes = country_codes(spark, folder)
    return [
        ops.Check(CROSSING_RECORDS, "person_name", 1),
        ops.Check(CROSSING_RECORDS, "unique_ref", 2),
        ops.Check(CROSSING_RECORDS, "doc_number", 4, {"as_of": AS_OF}),
        ops.Check(CROSSING_RECORDS, "country_code", 9, {"codes": codes}),
        ops.Check(CROSSING_RECORDS, "load_time", 10, {"bounds": LOAD_TIME_RANGE}),
        ops.Check(RESIDENTS, "full_name", 3),
        ops.Check(RESIDENTS, "address", 5, {"bounds": ADDRESS_LENGTH}),
        ops.Check(RESIDENTS, "age", 6, {"bounds": AGE_RANGE}),
        ops.Check(RESIDENTS, "phone", 7),
        ops.Check(RESIDENTS, "plate", 8),
        ops.Check(LODGING_STAYS, "updated_at", 11, {"as_of": AS_OF_TIME, "window": "24 hours"}),
    ]


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts per table, column and rule: one scan per audited table."""
    tables = {name: read_table(spark, folder, name) for name in (CROSSING_RECORDS, RESIDENTS, LODGING_STAYS)}
    return ops.quality_audit(tables, audit_checks(spark, folder))


def crossing_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Crossing records graded by every rule, the sound ones published and the others quarantined as tables."""
    row_rules = {
        "blank": rules.blank_violation(F.col("person_name")),
        "national_id": rules.national_id_violation(F.col("doc_number"), AS_OF),
        "time_range": rules.time_range_violation(F.col("load_time"), LOAD_TIME_RANGE),
    }
    records = read_table(spark, folder, CROSSING_RECORDS)
    graded = ops.graded_records(records, row_rules, "unique_ref", "country_code", country_codes(spark, folder))
    path = work_dir(spark, "graded-crossings")
    graded.write.parquet(path)
    stored = spark.read.schema(graded.schema).parquet(path)
    save_table(stored.where("size(broken) = 0").drop("broken"), unique_name("crossings_published"))
    save_table(stored.where("size(broken) > 0"), unique_name("crossings_quarantine"))
    return stored


_PHONE = re.compile(r"1[34578][0-9]{5,9}")


def phone_is_bad(value) -> bool:
    """Per-value phone rule as plain Python (true means a violation)."""
    return value is None or _PHONE.fullmatch(value) is None


def closure_phone_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Phone-rule violations counted through a user-supplied Python function."""
    return count_flagged(_residents(spark, folder), "phone", phone_is_bad)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
AUDIT_BLANK_SQL = r"""
SELECT * FROM crossing_records
WHERE person_name IS NULL OR NOT regexp_matches(person_name, '[^\x00-\x20]')
"""

AUDIT_UNIQUE_SQL = """
SELECT c.* FROM crossing_records c
WHERE c.unique_ref IS NULL
   OR c.unique_ref IN (SELECT unique_ref FROM crossing_records WHERE unique_ref IS NOT NULL
                       GROUP BY unique_ref HAVING count(*) > 1)
"""

AUDIT_LENGTH_SQL = """
SELECT person_id, address, CAST(length(address) AS INTEGER) AS address_length FROM residents
WHERE address IS NULL OR NOT (length(address) >= 4 AND length(address) <= 200)
"""

AUDIT_VALUE_RANGE_SQL = """
SELECT person_id, age FROM residents WHERE age IS NULL OR NOT (age >= 0 AND age <= 150)
"""

AUDIT_PHONE_SQL = """
SELECT person_id, phone FROM residents
WHERE phone IS NULL OR NOT regexp_full_match(phone, '1[34578][0-9]{5,9}')
"""

AUDIT_CODE_LOOKUP_SQL = """
SELECT * FROM crossing_records
WHERE country_code IS NULL
   OR country_code NOT IN (SELECT code FROM code_table WHERE code_type = 'country')
"""

AUDIT_TIME_RANGE_SQL = """
SELECT * FROM crossing_records
WHERE load_time IS NULL
   OR NOT (load_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND load_time < TIMESTAMPTZ '2024-06-01 00:00:00+00')
"""

AUDIT_FRESHNESS_SQL = """
SELECT hotel_code, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE updated_at IS NULL
             OR NOT (updated_at BETWEEN TIMESTAMPTZ '2024-05-31 00:00:00+00' AND TIMESTAMPTZ '2024-06-01 00:00:00+00'))
            AS BIGINT) AS stale
FROM lodging_stays GROUP BY hotel_code
"""

CLOSURE_PHONE_AUDIT_SQL = """
SELECT CAST(count(*) FILTER (WHERE phone IS NULL OR NOT regexp_full_match(phone, '1[34578][0-9]{5,9}')) AS BIGINT)
         AS violations,
       CAST(count(*) AS BIGINT) AS total_rows
FROM residents
"""
