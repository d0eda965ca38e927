"""Linking people across tables, and following subscribers over time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.quality import national_id_check, national_id_violation
from gantry.functions.text import strip_controls
from gantry.operators.records import stb_fields
from gantry.session import unique_name, work_dir
from gantry.sinks.catalog import save_table
from gantry.sinks.quarantine import divide
from gantry.tables import CROSSING_RECORDS, LODGING_STAYS, RESIDENTS, STB_LOG, read_table

FULL_WIDTH_DIGITS = "０１２３４５６７８９"

#: How a log line may write its date: what it looks like, and how to read it.
DATE_FORMS = {
    "[0-9]{4}-[0-9]{2}-[0-9]{2}": "yyyy-MM-dd",
    "[0-9]{8}": "yyyyMMdd",
    "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}": "yyyy-MM-dd HH:mm:ss",
    "[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}": "yyyy/MM/dd HH:mm:ss",
}

SUBSCRIBER_RETENTION_SQL = r"""
WITH f AS (
    SELECT string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM stb_log
), d AS (
    SELECT f[1] AS u, date_trunc('month', CASE
        WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[3], '%Y-%m-%d')
        WHEN regexp_full_match(f[3], '[0-9]{8}') THEN try_strptime(f[3], '%Y%m%d')
        WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(f[3], '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[3], '%Y/%m/%d %H:%M:%S')
        END) AS m FROM f WHERE len(f) >= 7
), c AS (SELECT DISTINCT u, m, min(m) OVER (PARTITION BY u) AS cohort FROM d WHERE m IS NOT NULL)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, m) AS INT) AS months_later, count(*) AS users FROM c GROUP BY ALL
"""


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repaired_number(entered: Column) -> Column:
    """An identity number without slips of typing, in its 18-character form; null if that is not valid.

    Padding goes, full-width digits become plain, a final ``x`` a capital, and the
    old form of 15 digits gets its century and check character.
    """
    plain = F.translate(strip_controls(entered), FULL_WIDTH_DIGITS, "0123456789")

    def modern(old: Column) -> Column:
        body = F.concat(F.substring(old, 1, 6), F.lit("19"), F.substring(old, 7, 9))
        longer = _once(body, lambda digits: F.concat(digits, national_id_check(digits)))
        return F.when(old.rlike(r"\A[0-9]{15}\z"), longer).otherwise(old)

    number = _once(F.regexp_replace(plain, r"x\z", "X"), modern)
    return _once(number, lambda n: F.when((F.length(n) == 18) & ~national_id_violation(n), n))


def number_crosswalk(crossings: DataFrame, stays: DataFrame, residents: DataFrame) -> DataFrame:
    """Each number entered in either table, its repaired form, and how many rows and residents have it."""

    def entered(table: DataFrame, column: str, name: str) -> DataFrame:
        return table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("entered")).agg(F.count("*").alias(name))

    both = entered(crossings, "doc_number", "crossings").unionByName(entered(stays, "id_number", "stays"), allowMissingColumns=True)
    numbers = both.groupBy("entered").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("crossings", "stays")))
    known = residents.groupBy(repaired_number(F.col("id_number")).alias("repaired")).agg(F.count("*").alias("residents"))
    linked = numbers.withColumn("repaired", repaired_number(F.col("entered"))).join(known, "repaired", "left")
    return linked.select("entered", "repaired", "crossings", "stays", F.coalesce("residents", F.lit(0)).alias("residents"))


def document_number_crosswalk(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Numbers as entered at borders and hotels, linked to the resident registry and saved as a lookup table."""
    tables = (read_table(spark, folder, name) for name in (CROSSING_RECORDS, LODGING_STAYS, RESIDENTS))
    table = table or unique_name("number_crosswalk")
    save_table(number_crosswalk(*tables), table)
    return spark.table(table)


def subscriber_retention(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """How many subscribers of each starting month are active again in later months.

    Lines without seven fields or a usable date stay in ``store``.
    """
    log = stb_fields(read_table(spark, folder, STB_LOG))
    date, read = F.get("_fields", F.lit(2)), F.lit(None).cast("timestamp")
    for form, pattern in DATE_FORMS.items():
        read = F.when(date.rlike(rf"\A{form}\z"), F.try_to_timestamp(date, F.lit(pattern))).otherwise(read)
    typed = log.select("seq", "line", F.get("_fields", F.lit(0)).alias("user_id"), F.trunc(read, "month").alias("month"), F.size("_fields").alias("n"))
    sound = (F.col("n") >= 7) & F.col("month").isNotNull()
    active, _ = divide(typed, sound, ["user_id", "month"], ["seq", "line"], store or work_dir(spark, "subscriber_lines"))
    # A subscriber has as many entries as there are months at most.
    months = active.groupBy("user_id").agg(F.collect_set("month").alias("months"))
    each = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return each.groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("users"))
