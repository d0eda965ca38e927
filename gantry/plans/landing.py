"""Loading the landing folder's files once each, with every rejected line kept."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.text import is_hidden_file
from gantry.operators.text import INTEGER_PATTERN
from gantry.plans.storage import PERSON_HEADER
from gantry.session import work_dir
from gantry.sources.files import INT_TEXT, file_lines_with_offsets
from gantry.tables import LANDING_FILES, read_table

PERSONS, PAIRS = "/landing/persons/", "/landing/pairs/"

#: The warehouse tables that a load fills, by the outcome of a line.
TABLES = {
    "person": "path string, offset long, id string, name string, age int, rksj string",
    "pair": "path string, offset long, line string, first_value long, second_value long",
    "rejected": "path string, offset long, line string, reason string",
}


def parsed_lines(files: DataFrame) -> DataFrame:
    """Each line of the person and pair files with its ``outcome`` and the columns of all ``TABLES``.

    Person files may begin with a header, which is ignored, as are their empty
    lines.  ``reason`` is ``fields`` if a line has too few, else ``number``.
    """
    wanted = files.where(F.col("path").startswith(PERSONS) | F.col("path").startswith(PAIRS))
    lines = file_lines_with_offsets(wanted, "/landing/")
    person = F.col("path").startswith(PERSONS)
    fields, parts = F.split("line", ",", -1), F.split("line", " ", -1)

    def whole(text, pattern: str, kind: str):
        return F.when(text.rlike(pattern), text.try_cast(kind))

    typed = lines.select(
        "path", "offset", "line", person.alias("is_person"),
        F.get(fields, 0).alias("id"), F.get(fields, 1).alias("name"), whole(F.get(fields, 2), INT_TEXT, "int").alias("age"),
        F.get(fields, 3).alias("rksj"), (F.size(fields) >= 4).alias("four"), (F.size(parts) >= 2).alias("two"),
        whole(F.get(parts, 0), INTEGER_PATTERN, "long").alias("first_value"),
        whole(F.get(parts, 1), INTEGER_PATTERN, "long").alias("second_value"),
    )
    ignored = (F.col("line") == "") | ((F.col("offset") == 0) & (F.col("line") == PERSON_HEADER))
    enough = F.when(F.col("is_person"), F.col("four")).otherwise(F.col("two"))
    outcome = (
        F.when(F.col("is_person") & ignored, "ignored")
        .when(F.col("is_person") & F.col("four") & F.col("age").isNotNull(), "person")
        .when(~F.col("is_person") & F.col("first_value").isNotNull() & F.col("second_value").isNotNull(), "pair")
        .otherwise("rejected")
    )
    reason = F.when(enough, "number").otherwise("fields")
    return typed.withColumns({"outcome": outcome, "reason": reason}).drop("is_person", "four", "two")


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The files that have been loaded into ``root``: ``path`` and the number of their ``load``."""
    schema = "path string, load int"
    try:
        return spark.read.schema(schema).parquet(f"{root}/files")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_new_files(files: DataFrame, root: str) -> int:
    """Load those of ``files`` (``path``, ``body``) that no earlier run loaded; return how many there were.

    Lines are parsed and written once, each outcome to its own folder.  The list
    of files comes last and makes the load count, so a run that was broken off is
    simply repeated.
    """
    spark = files.sparkSession
    done = loaded_files(spark, root)
    load = (done.agg(F.max("load")).first()[0] or 0) + 1
    new = files.where(~is_hidden_file("path")).join(done, "path", "left_anti")
    listed = new.where(F.col("path").startswith(PERSONS) | F.col("path").startswith(PAIRS)).select("path")
    count = listed.count()
    if count:
        parsed_lines(new).write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/lines/load={load}")
        listed.write.mode("overwrite").parquet(f"{root}/files/load={load}")
    return count


def landing_table(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    """One of ``TABLES`` with the lines of all complete loads."""
    complete = loaded_files(spark, root).select("load").distinct()
    schema = TABLES[outcome]
    if complete.isEmpty():
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, load int, outcome string").parquet(f"{root}/lines").where(F.col("outcome") == outcome)
    return rows.join(complete, "load", "left_semi").drop("load", "outcome")


def landing_load_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load new person and pair files into the warehouse under ``root``; return all rejected lines with their place.

    :func:`landing_table` reads the accepted lines.
    """
    root = root or work_dir(spark, "landing_warehouse")
    load_new_files(read_table(spark, folder, LANDING_FILES), root)
    return landing_table(spark, root, "rejected")
